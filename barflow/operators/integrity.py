"""Key rules applied to whole tables: insert-if-absent users, orphan predictions, idempotent appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.sequence import numbered_by_task, with_task_places

MAX_USERNAME = 50


def orphan_predictions(log: DataFrame, users: DataFrame) -> DataFrame:
    """Logged predictions whose user is missing ('no_user') or unknown ('unknown_user')."""
    no_user = log.filter(F.col("user_id").isNull()).select("id", "user_id", F.lit("no_user").alias("reason"))
    unknown = (
        log.filter(F.col("user_id").isNotNull())
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
        .select("id", "user_id", F.lit("unknown_user").alias("reason"))
    )
    return no_user.unionByName(unknown)


def register_users(requests: DataFrame, users: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Outcome of each signup request taken in (requested_at, request_id) order.

    'invalid' for a NULL name or one longer than 50 characters; 'exists' when
    a user, or an earlier request, already holds the exact name; otherwise
    'created' with a new id above every existing id.  Names compare exactly.
    New ids number the created names by their request order.  ``stage`` stores these names
    once sorted; the place of a name in its part of that table then gives its id.
    """
    valid = F.col("username").isNotNull() & (F.char_length("username") <= MAX_USERNAME)
    invalid = requests.filter(~valid | F.col("username").isNull()).select(
        "request_id", "username", F.lit("invalid").alias("outcome"), F.lit(None).cast("bigint").alias("user_id")
    )
    candidates = requests.filter(valid)
    existing = users.select("username", F.col("id").alias("__existing_id"))
    matched = candidates.join(existing, "username", "left")
    known = matched.filter(F.col("__existing_id").isNotNull()).select(
        "request_id", "username", F.lit("exists").alias("outcome"), F.col("__existing_id").alias("user_id")
    )
    fresh = matched.filter(F.col("__existing_id").isNull()).drop("__existing_id")
    first = fresh.groupBy("username").agg(F.min(F.struct("requested_at", "request_id")).alias("__first"))
    in_order = with_task_places(first.orderBy("__first")).withColumn("creator_request_id", F.col("__first.request_id"))
    base = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = numbered_by_task(stage(in_order.drop("__first")), base + 1, "new_id")
    new_names = fresh.join(numbered, "username").select(
        "request_id",
        "username",
        F.when(F.col("request_id") == F.col("creator_request_id"), F.lit("created"))
        .otherwise(F.lit("exists"))
        .alias("outcome"),
        F.col("new_id").cast("bigint").alias("user_id"),
    )
    return invalid.unionByName(known).unionByName(new_names)


def created_users(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """User rows to append for the 'created' outcomes."""
    return (
        outcomes.filter(F.col("outcome") == "created")
        .join(requests.select("request_id", "requested_at"), "request_id")
        .select(F.col("user_id").alias("id"), "username", F.col("requested_at").alias("created_at"))
    )


def greatest_per_key(rows: DataFrame, keys: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``rank`` columns, then every other column in order.

    NULL ranks lowest and NaN highest, as in Spark's ordering.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys and c not in rank]
    order = [*rank, *others]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*[F.col(c).alias(c) for c in order])).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order]).select(*rows.columns)


def new_keys_only(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in ``existing`` (an anti join; keys compare exactly)."""
    return rows.join(existing.select(*keys), list(keys), "left_anti")
