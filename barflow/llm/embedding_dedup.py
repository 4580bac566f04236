"""Near-duplicate embeddings: spherical k-means cells, cosine products in blocks, one vector kept per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.staging import staged


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of ``k`` cells of unit vectors, by Lloyd's steps on the sphere."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _compare(min_cosine: float):
    """Links within one pair of blocks: how many each vector has, and the least vector that they reach."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        cell, low, high = (x.as_py() for x in key[-3:])
        block = np.array(table["block"])
        ids, weights = np.array(table["node"]), np.array(table["copies"])
        x = _unit(table["vector"].to_pylist())
        cells = table["cells"].to_pylist()
        # Vectors that also meet in a lower-numbered cell are counted there.
        lower = sorted({c for row in cells for c in row if c < cell})
        earlier = np.array([[c in row for c in lower] for row in map(set, cells)], np.float32).reshape(len(ids), len(lower))
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        link = (x[a] @ x[b].T >= min_cosine) & (earlier[a] @ earlier[b].T == 0)
        if low == high:
            np.fill_diagonal(link, False)
        counts, root = np.zeros(len(ids), np.int64), ids.copy()
        counts[a] += link @ weights[b]
        if low != high:
            counts[b] += link.T @ weights[a]
        top = np.iinfo(np.int64).max
        while len(a) and len(b):
            before = root.copy()
            root[a] = np.minimum(root[a], np.where(link, root[b], top).min(axis=1))
            root[b] = np.minimum(root[b], np.where(link, root[a][:, None], top).min(axis=0))
            if (root == before).all():
                break
        some = counts > 0
        return pa.table({"node": ids[some], "links": counts[some], "root": root[some]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_rows: int = 4096,
    block_rows: int = 1024,
    margin: float = 0.1,
    sample_rows: int = 20_000,
    max_cells: int = 4096,
) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors linked to it), ``component_id`` and ``kept``.

    Vectors of equal, non-null labels are linked when their cosine is at least
    ``min_cosine``; the one with the least id of all that links reach is kept.
    Equal vectors are compared once, as one with a weight.  Centres are fitted on
    about ``sample_rows`` vectors; every vector is placed in its best cell and in
    those nearly as good (within ``margin`` of cosine), so that pairs astride a
    border still meet.  Cells larger than ``block_rows`` are compared block by
    block in separate tasks.

    Vectors that are null, zero or hold a null or non-finite component, and rows
    with a null id or label, link with nothing.  Vectors of different lengths are
    never compared.  Rows that share an id count as one vector where groups are named.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", _usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    usable = rows.filter("usable")
    classes = staged(
        usable.groupBy("label", "vector").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
        .withColumn("dim", F.size("vector")),
        "distinct-vectors",
    )
    centres = {}
    for dim, n, largest in classes.groupBy("label", "dim").count().groupBy("dim").agg(F.sum("count"), F.max("count")).collect():
        k = min(max_cells, -(-largest // cell_rows))
        if k > 1:
            pick = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < (1 << 30) * sample_rows / n
            sample = classes.filter((F.col("dim") == dim) & pick).select("vector").toPandas()["vector"]
            centres[dim] = fit_cells(_unit(sample.tolist()), k)
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[0]] * batch.num_rows
            dims = np.array(batch.column("dim"))
            for dim, middle in shared.value.items():
                own = np.flatnonzero(dims == dim)
                if len(own):
                    near = _unit(batch.column("vector").take(pa.array(own)).to_pylist()) @ middle.T
                    for i, row in zip(own, near >= near.max(axis=1, keepdims=True) - margin, strict=True):
                        cells[i] = np.flatnonzero(row).tolist()
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    placed = classes.mapInArrow(place, f"{fields}, cells array<int>").withColumn("cell", F.explode("cells"))
    placed = staged(placed, "vector-cells")
    where = ["label", "dim", "cell"]
    sizes = placed.groupBy(where).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = placed.join(sizes, where).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = staged(
        dealt.select(*where, "low", "high", "block", "node", "copies", "vector", "cells")
        .groupBy(*where, "low", "high").applyInArrow(_compare(min_cosine), "node long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.join(links, "node", "left").join(groups, "node", "left")
        .select("label", "vector", F.lit(True).alias("usable"), "copies", "node", "links", "component")
    )
    component = F.coalesce("component", "node", F.col("id").cast("long"))
    out = rows.join(named, ["label", "vector", "usable"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("usable"), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
