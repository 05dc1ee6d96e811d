"""Find near-duplicate vectors, exactly.

Pivots split the vectors into cells. The angle between a vector and a pivot, and that of
the cell's farthest member, say whether the cell can hold anything in range. Each
vector is compared with all members of every such cell. Cells and the vectors
that ask them are cut into blocks, so no task depends on how crowded a cell is,
and each block returns counts and spanning links instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import extended, persisted
from tallyframe.llm.graph import components, spanning_links
from tallyframe.llm.vectors import finite, matrix

BLOCK_ROWS = 8_192
MOST_PIVOTS = 1_024
_CHUNK = 256


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # neither overflows nor vanishes when squared
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _angles(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ pivots.T, -1, 1))


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after the groups of a[i] and b[i] have become one."""
    nodes, roots = spanning_links(group[a], group[b])
    now = np.arange(len(group))
    now[nodes] = roots
    return now[group]


def block_links(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links, a, b): how many rows each of ``q`` is linked with, and id pairs that join all linked vectors."""
    names, at = np.unique(np.concatenate([q_ids, ids]), return_inverse=True)
    asker, member = at[: len(q)], at[len(q) :]
    group = np.arange(len(names))
    links = np.zeros(len(q), np.int64)
    for start in range(0, len(q), _CHUNK):
        here = asker[start : start + _CHUNK]
        hit = (q[start : start + _CHUNK] @ x.T >= least) & (here[:, None] != member)
        some, hit_by = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
        if not len(some):
            continue
        links[start + some] = hit[some] @ copies
        # One link of each vector joins nearly all of a dense group, so few others are left to look at.
        group = _joined(group, np.concatenate([here[some], here[hit[:, hit_by].argmax(0)]]), np.concatenate([member[hit[some].argmax(1)], member[hit_by]]))
        row, column = np.nonzero(hit & (group[here][:, None] != group[member]))
        group = _joined(group, here[row], member[column])
    linked = np.flatnonzero(group != np.arange(len(group)))
    return links, names[linked], names[group[linked]]


def near_vectors(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Vectors linked by a cosine of ``least`` or more.

    Returns one row per row of ``vectors``: ``key`` (an integer), n_links (other rows linked
    directly), component_id (smallest key reachable by links, its own included) and kept (whether that
    is its own). Vectors that are null, zero or hold null or non-finite components are
    linked with nothing. Equal vectors are always linked and count as one node with so many rows. Of
    vectors of different lengths, the shorter is filled up with zeros.
    """
    context = vectors.sparkSession.sparkContext
    good = finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)
    # -0.0 equals 0.0 but hashes differently.
    plain = F.transform(vector, lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x.cast("double")))
    rows = persisted(vectors.select(F.col(key).alias("key"), F.when(good, F.xxhash64(plain)).alias("node"), F.when(good, F.col(vector)).alias("vector")))
    nodes = persisted(rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    size = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = size.dims or 0
    if size.n:
        picked = nodes.orderBy(F.xxhash64("node"), "node").limit(min(MOST_PIVOTS, size.n // BLOCK_ROWS + 1)).select("vector").toArrow()["vector"]
        pivots = context.broadcast(_unit(matrix(picked.combine_chunks(), dims)))
    else:
        pivots = context.broadcast(np.empty((0, dims)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _angles(_unit(matrix(batch.column("vector"), dims)), pivots.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))], names=[*batch.schema.names, "cell", "away"])

    placed = persisted(nodes.mapInArrow(assign, extended(nodes.schema, cell="int", away="double")))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas()  # at most MOST_PIVOTS rows
    summary = context.broadcast((cells.cell.to_numpy(), cells.radius.to_numpy(float)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every cell that may hold one in range."""
        cell, radius = summary.value
        reach = radius + np.arccos(np.clip(least, -1, 1)) + 1e-6  # for rounding
        for batch in batches:
            if batch.num_rows:
                asker, target = np.nonzero(_angles(_unit(matrix(batch.column("vector"), dims)), pivots.value[cell]) <= reach)
                part = batch.take(pa.array(asker))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("vector"), pa.array(cell[target], pa.int32())], names=["node", "vector", "cell"])

    asked = nodes.select("node", "vector").mapInArrow(route, f"node bigint, vector {nodes.schema['vector'].dataType.simpleString()}, cell int")
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    shape = F.broadcast(persisted(placed.groupBy("cell").agg(blocks.alias("members")).join(asked.groupBy("cell").agg(blocks.alias("askers")), "cell")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own kind, and copied for each block of the other."""
        return df.join(shape, "cell").withColumn(own, F.pmod(F.xxhash64("node"), own).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def compare(askers: pa.Table, members: pa.Table) -> pa.Table:
        if not askers.num_rows or not members.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        q, x = (_unit(matrix(t["vector"].combine_chunks(), dims)) for t in (askers, members))
        ids = askers["node"].to_numpy()
        links, a, b = block_links(q, ids, x, members["node"].to_numpy(), members["copies"].to_numpy(), least)
        some = links > 0
        return pa.table({"a": np.concatenate([ids[some], a]), "b": np.concatenate([ids[some], b]), "links": np.concatenate([links[some], np.zeros(len(a), np.int64)])})

    by = ("cell", "askers", "members")
    left, right = dealt(asked, "askers", "members"), dealt(placed.drop("away"), "members", "askers")
    found = persisted(left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(compare, "a bigint, b bigint, links bigint"))
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = components(found.where("a <> b"))
    told = nodes.select("node", "copies").join(counts, "node", "left").join(classes, "node", "left")
    told = told.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("class"))
    named = persisted(rows.select("key", "node").join(told, "node", "left"))
    least_key = named.where("class IS NOT NULL").groupBy("class").agg(F.min("key").alias("component_id"))
    component = F.coalesce("component_id", "key")
    return named.join(least_key, "class", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("key")).alias("kept"))


def audit(vectors: DataFrame, found: DataFrame, least: float = 0.95, queries: int = 200, key: str = "vec_id", vector: str = "embedding") -> float:
    """Share of the links of about ``queries`` vectors, by comparison with all rows, that ``found`` (from ``near_vectors``) counts."""
    good = vectors.where(finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    dims = good.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = good.orderBy(F.xxhash64("key"), "key").limit(queries).toArrow()
    if not asked.num_rows:
        return 1.0
    sought = vectors.sparkSession.sparkContext.broadcast((asked["key"].to_numpy(), _unit(matrix(asked["vector"].combine_chunks(), dims))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, x = sought.value
        links = np.zeros(len(keys), np.int64)
        for batch in batches:
            if batch.num_rows:
                links += (x @ _unit(matrix(batch.column("vector"), dims)).T >= least).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links)], names=["key", "links"])

    true = good.mapInArrow(compare, "key bigint, links bigint").groupBy("key").agg((F.sum("links") - 1).alias("links"))
    both = true.join(found.select(F.col(key).alias("key"), "n_links"), "key").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return both[0] / both[1] if both[1] else 1.0
