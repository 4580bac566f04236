"""The tree of conversation beginnings: which turns many conversations share, and what sharing them saves.

Conversations that start with the same turns need their common beginning stored, or
computed by a model, only once.  Every distinct sequence of first turns is a node.  Figures
of a node cover its whole subtree, and a tree may be as deep as its longest conversation.
So the depths are cut into bands of fixed height: within a band every node adds to its
ancestors there, and the completed totals of the nodes on top of a band are then handed
to the band above.  The tops form a tree of their own, which is summed in the same way, so
the number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.staging import staged

#: Turns of one conversation are put in order in buckets of so many turn numbers, and ids listed in ranges as wide.
_BUCKET = 1 << 16
#: A node is a common parent if it has more than one in so many of all nodes as its children.
_COMMON = 1000

#: 128 bits that stand for a sequence of turns.
_NODE = ["a", "b"]
_PARENT = ["parent_a", "parent_b"]


def _running(rows: DataFrame, order: list[Column], sums: dict[str, Column], merge) -> DataFrame:
    """Add running aggregates per conversation, taken per bucket and then over the buckets before."""
    within = Window.partitionBy("conv", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv", "bucket").agg(*[merge(value).alias(name) for name, value in sums.items()])
    earlier = totals.select("conv", "bucket", *[merge(F.col(name)).over(before).alias(f"{name}_before") for name in sums])
    # Few conversations have a second bucket, so this side is nearly empty.
    earlier = earlier.filter(F.col(f"{next(iter(sums))}_before").isNotNull())
    out = rows.withColumns({name: merge(value).over(within) for name, value in sums.items()})
    return out.join(earlier, ["conv", "bucket"], "left")


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn as a step down the tree: its depth, the node it leads to and the node it comes from."""
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("h1"), F.col("h2")]
    bucket = F.coalesce(F.floor(F.col("turn") / _BUCKET), F.lit(-(1 << 62)))
    rows = turns.withColumn("bucket", bucket)
    rows = _running(rows, order, {"depth": F.lit(1)}, F.sum)
    rows = rows.withColumn("depth", F.col("depth") + F.coalesce("depth_before", F.lit(0))).drop("depth_before")
    rows = rows.withColumns({"x1": F.xxhash64("depth", "h1"), "x2": F.xxhash64("h2", "depth")})
    rows = _running(rows, [F.col("depth")], {"a": F.col("x1"), "b": F.col("x2")}, F.bit_xor)
    none = F.lit(0).cast("long")
    rows = rows.withColumns({name: F.col(name).bitwiseXOR(F.coalesce(f"{name}_before", none)) for name in _NODE})
    return rows.select(
        "conv", "depth", *_NODE, F.col("a").bitwiseXOR(F.col("x1")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("x2")).alias("parent_b"), "chars",
    )


def _subtree_sums(paths: DataFrame, sums: list[str], height: int, deepest: int) -> DataFrame:
    """Per node, the ``sums`` over its subtree.

    ``paths`` has the nodes on the way of each conversation, with the values of a node
    in one of these rows (where ``own`` is 1) and zeros in the others.
    """
    paths = paths.withColumn("band", F.floor(F.col("depth") / height))
    below = Window.partitionBy("conv", "band").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    reached = paths.withColumns({c: F.sum(c).over(below) for c in [*sums, "own"]}).filter("own > 0")
    total = [F.sum(c).alias(c) for c in sums]
    within = reached.groupBy(_NODE).agg(*total)
    if deepest < height:
        return within
    within = staged(within, "band-totals")
    tops = paths.filter(F.col("depth") % height == 0).select("conv", F.col("band").alias("depth"), *_NODE, "own", *sums)
    own = tops.filter("own = 1").drop(*sums).join(within, _NODE).select(tops.columns)
    tops = staged(own.unionByName(tops.filter("own = 0")), "band-tops")
    complete = _subtree_sums(tops, sums, height, deepest // height)
    handed = (
        tops.filter("own = 1 and depth > 0").drop(*sums).join(complete, _NODE)
        .select("conv", (F.col("depth") - 1).alias("band"), *sums)
    )
    above = paths.drop(*sums).join(handed, ["conv", "band"]).select(*_NODE, *sums)
    return within.unionByName(above).groupBy(_NODE).agg(*total)


def _list_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its conversations' ids in ascending order, joined by commas.

    Ids are joined range by range; the digest then takes in one range after the other, so
    no task ever holds the whole list of a node.
    """
    ranges = ends.groupBy(*_NODE, F.floor(F.col("conv") / _BUCKET).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in [*_NODE, "ids"]), strict=True):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node is not None:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield _digests(done)
        yield _digests([] if node is None else [(*node, sha.hexdigest())])

    sorted_ranges = ranges.repartition(*_NODE).sortWithinPartitions(*_NODE, "range").select(*_NODE, "ids")
    return sorted_ranges.mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], [*_NODE, "ends_sha256"]
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  The few nodes with very many children are sent to all tasks instead of joined by key."""
    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(_NODE, _PARENT, strict=True)], F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = nodes.count() / _COMMON
    common = F.broadcast(parents.filter(F.col("n_children") > limit).drop("n_children"))
    others = parents.filter(F.col("n_children").between(1, limit)).drop("n_children")
    rows = nodes.join(common, _PARENT, "left")
    known = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    return rows.filter(known).unionByName(rows.filter(~known).drop("parent_conv_id").join(others, _PARENT))


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    height: int = 16,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    A node is named by ``conv_id``, the least id of the conversations that start with it
    (its members), and its ``depth`` in turns.  ``parent_conv_id`` names the beginning one turn
    shorter.  ``n_convs`` counts members, ``n_children`` the beginnings one turn longer,
    and ``n_leaves`` those in its subtree that no other continues.  ``saved_tokens`` sums,
    over its subtree, the characters of each last turn times the members beyond the first.
    ``ends_sha256`` is the digest of the ids of the members that end there, ascending and
    joined by commas.

    Turns are in order of ``turn_col``, null first; equal ones in order of their role, then in
    a fixed order that depends on their text.  A null role or text counts as empty.  Rows without an
    id belong to no conversation and are left out.  ``conversations`` may name further ids
    that have no turn.  Without any conversation there is no node.  Ids are whole numbers.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role).alias("h2"), F.length(text).cast("long").alias("chars"),
    )
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv")).dropna())
    none = F.lit(0).cast("long")
    root = ids.distinct().select("conv", none.alias("depth"), *[none.alias(c) for c in [*_NODE, "chars"]])
    root = root.withColumns({c: F.lit(None).cast("long") for c in _PARENT})
    steps = staged(_steps(rows).unionByName(root), "conversation-steps")

    nodes = steps.groupBy(_NODE).agg(
        F.min("conv").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in [*_PARENT, "chars"]],
    )
    nodes = staged(nodes, "conversation-nodes")
    children = nodes.filter("depth > 0").groupBy(_PARENT).agg(F.count("*").alias("n_children")).toDF(*_NODE, "n_children")
    nodes = staged(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", none)), "conversation-nodes")

    own = nodes.select(
        F.col("conv_id").alias("conv"), "depth", F.lit(1).cast("long").alias("own"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    paths = steps.select("conv", "depth", *_NODE).join(own, ["conv", "depth"], "left").fillna(0, ["own", "n_leaves", "saved_tokens"])
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(staged(paths, "conversation-paths"), ["n_leaves", "saved_tokens"], height, deepest)

    ends = steps.groupBy("conv").agg(F.max(F.struct("depth", *_NODE)).alias("end")).select("conv", *[f"end.{c}" for c in _NODE])
    return _with_parents(nodes).join(sums, _NODE).join(_list_digests(ends), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
