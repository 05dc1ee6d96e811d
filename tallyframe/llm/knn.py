"""Exact top-k search by inner product as a Voronoi join.

Pivots split the rows into cells. A cell's summary (its size, and the distance
of its farthest row from the pivot) bounds the product of a query with any of
its rows from both sides. A query goes only to cells that may hold one of its
best k, and each cell is searched where it lies. Cells and their queries are
cut into blocks, so no task depends on how crowded a cell is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import extended, persisted
from tallyframe.llm.vectors import finite, matrix

PIVOTS = 256
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, within the range of 64-bit integers."""
    return np.clip(np.floor(vectors * scale), -(2.0**63), 2.0**63 - 1024)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; beyond 64 bits they wrap around."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _pivots(rows: DataFrame, dims: int, scale: int, number: int) -> np.ndarray:
    picked = rows.orderBy(F.xxhash64("id", "row")).limit(number).select("vector").toArrow()["vector"].combine_chunks()
    return scaled(matrix(picked, dims), scale)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(1)[:, None] - 2 * (x @ pivots.T) + (pivots**2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    Products are of floor(``scale`` * x) of each component. Returns query_id,
    rank (from 1), ``key`` and score; equal scores go to the smaller key. Every
    row but the query's own is a candidate, so rows that repeat a key count, and
    fewer than ``k`` are returned only if there are no more. Vectors that are null or hold
    null or non-finite components take no part; of vectors of different
    lengths, the shorter is filled up with zeros.
    """
    named = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = persisted(named.where(finite(F.col("vector"))).withColumn("row", F.monotonically_increasing_id()))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = size.dims or 0
    context = vectors.sparkSession.sparkContext
    pivots = context.broadcast(_pivots(rows, dims, scale, int(min(PIVOTS, size.n // 64 + 1)))) if size.n else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(scaled(matrix(batch.column("vector"), dims), scale), pivots.value)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell])], names=[*batch.schema.names, "cell", "away"])

    schema = extended(rows.schema, cell="int", away="double")
    if not size.n:
        return vectors.sparkSession.createDataFrame([], f"query_id {named.schema['id'].dataType.simpleString()}, rank int, {key} {named.schema['id'].dataType.simpleString()}, score bigint")
    placed = rows.mapInArrow(assign, schema)
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas().sort_values("cell")  # at most PIVOTS rows
    summary = context.broadcast((cells.cell.to_numpy(), cells.n.to_numpy(), cells.radius.to_numpy()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every cell that may hold one of its best k."""
        cell, count, radius = summary.value
        for batch in batches:
            if not batch.num_rows:
                continue
            q = scaled(matrix(batch.column("vector"), dims), scale)
            middle, reach = q @ pivots.value[cell].T, np.sqrt((q**2).sum(1))[:, None] * radius
            slack = 1e-9 * (np.abs(middle) + reach) + 1  # for rounding
            least, most = middle - reach - slack, middle + reach + slack
            # At least k rows besides the query's own score as much as the cell where the counts reach k + 1.
            order = np.argsort(-least, axis=1)
            enough = np.cumsum(count[order], axis=1) > k
            at = np.where(enough.any(1), enough.argmax(1), len(cell) - 1)
            floor = np.take_along_axis(least, order[np.arange(len(q)), at][:, None], 1)
            if pivots.value.shape[0] > k:  # pivots are rows themselves
                own = np.sort(q @ pivots.value.T, axis=1)[:, -k - 1][:, None]
                floor = np.maximum(floor, own - slack.max(1, keepdims=True))
            asker, target = np.nonzero(most >= floor)
            part = batch.take(pa.array(asker))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), part.column("vector"), pa.array(cell[target], pa.int32())], names=["id", "row", "vector", "cell"])

    kind = rows.schema["id"].dataType.simpleString()
    asked = rows.where("asks").select("id", "row", "vector").mapInArrow(route, f"id {kind}, row bigint, vector {rows.schema['vector'].dataType.simpleString()}, cell int")
    asked = persisted(asked)
    questions = {r.cell: r["count"] for r in asked.groupBy("cell").count().collect()}
    row_blocks = {int(c): -(-int(n) // BLOCK_ROWS) for c, n in zip(cells.cell, cells.n)}
    query_blocks = {c: -(-n // BLOCK_QUERIES) for c, n in questions.items()}

    def blocks(of: dict[int, int]) -> Column:
        """Blocks of the row's cell."""
        return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in (of or {-1: 1}).items() for x in pair]), F.col("cell")), F.lit(1))

    def dealt(df: DataFrame, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        """Each row in one block of its own kind, and copied for each block of the other."""
        return df.withColumn(names[0], F.pmod(F.xxhash64("row"), blocks(own)).cast("int")).withColumn(names[1], F.explode(F.sequence(F.lit(0), blocks(other) - 1)))

    left = dealt(asked, query_blocks, row_blocks, ("qb", "rb"))
    right = dealt(placed.where(F.col("cell").isin(list(questions)) if questions else F.lit(False)).select("id", "row", "vector", "cell"), row_blocks, query_blocks, ("rb", "qb"))

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            data = data.sort_by("id")
            q, x = (scaled(matrix(t["vector"].combine_chunks(), dims), scale) for t in (queries, data))
            rows_, ids = data["row"].to_numpy(), data["id"]
            for at in range(0, len(q), 256):
                scores = products(q[at : at + 256], x)
                own = queries["row"].to_numpy()[at : at + 256][:, None] == rows_
                for i in range(len(scores)):
                    open_ = np.flatnonzero(~own[i])
                    s = scores[i][open_]
                    if len(s) > k:
                        best = np.flatnonzero(s >= np.partition(s, -k)[-k])
                        open_, s = open_[best], s[best]
                    best = np.argsort(-s, kind="stable")[:k]  # rows stand in order of their key
                    found.append((at + i, open_[best], s[best]))
        asker = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        hit = np.concatenate([f[1] for f in found]) if found else np.empty(0, np.int64)
        score = np.concatenate([f[2] for f in found]) if found else np.empty(0, np.int64)
        return pa.table({"query_id": queries["id"].take(pa.array(asker)), "asker": queries["row"].take(pa.array(asker)), key: data["id"].take(pa.array(hit)), "score": pa.array(score, pa.int64())})

    by = ("cell", "qb", "rb")
    near = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(solve, f"query_id {kind}, asker bigint, {key} {kind}, score bigint")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), F.col(key).asc_nulls_last())
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), key, "score")
