"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Rows are cut into buckets by length, longest first. An anchor meets the buckets
whose rows are long enough to reach the score it needs; there many anchors are
multiplied with all rows at once, and only the scores that count are sorted. A
sample of rows gives each anchor scores to start from, which decides how much is
skipped, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import extended, persisted
from tallyframe.llm.knn import products, scaled
from tallyframe.llm.vectors import finite, matrix

BUCKET_ROWS = 8_192
BLOCK_ANCHORS = 8_192
SAMPLE_ROWS = 4_096
MULTIPLIED_AT_ONCE = 256  # anchors
NONE = -(2**63)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x**2).sum(1))


def _labels(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The labels of each column as numbers, equal where the labels are."""
    chunks = pa.chunked_array([chunk for c in columns for chunk in c.chunks], columns[0].type).combine_chunks()
    codes = chunks.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.split(codes, np.cumsum([len(c) for c in columns])[:-1])


def _searched(anchors: DataFrame, rows: DataFrame, dims: int, scale: int, same: bool, pick: Callable[[dict, np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """For each anchor and bucket, the rows that ``pick`` takes by their scores: asker, place, id, score.

    Only rows of the anchor's label count if ``same``, else only those of others.
    ``pick`` gets the anchor and the scores that reach its ``floor``, best
    first; it yields a place and which rows belong there.
    """
    buckets = rows.groupBy("bucket").agg(F.max("length").alias("longest")).collect()  # one for each BUCKET_ROWS rows
    shared = rows.sparkSession.sparkContext.broadcast((np.array([b.bucket for b in buckets], np.int32), np.array([b.longest for b in buckets], float)))
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor once for every bucket with rows long enough."""
        number, length = shared.value
        for batch in batches:
            most = batch.column("length").to_numpy()[:, None] * length * (1 + 1e-9)
            asker, bucket = np.nonzero(most >= batch.column("floor").to_numpy()[:, None])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(asker)).columns, pa.array(number[bucket])], names=[*batch.schema.names, "bucket"])

    asked = anchors.mapInArrow(route, extended(anchors.schema, bucket="int")).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    asked = persisted(asked)
    pairs = asked.select(*[F.col(c).alias(c) for c in ("bucket", "block")]).distinct()
    copied = rows.select("id", "row", "label", "vector", "bucket").join(pairs, "bucket")
    kind = rows.schema["id"].dataType.simpleString()

    def solve(anchors: pa.Table, data: pa.Table) -> pa.Table:
        found = [(NONE, 0, np.empty(0, np.int64), np.empty(0, np.int64))]
        if anchors.num_rows and data.num_rows:
            data = data.sort_by("id")
            x, vectors = (scaled(matrix(t["vector"].combine_chunks(), dims), scale) for t in (data, anchors))
            own, theirs = _labels(anchors["label"], data["label"])
            asker, row, floor = anchors["row"].to_numpy(), data["row"].to_numpy(), anchors["floor"].to_numpy()
            known = anchors.drop(["vector"]).to_pylist()
            for at in range(0, len(known), MULTIPLIED_AT_ONCE):
                some = slice(at, at + MULTIPLIED_AT_ONCE)
                scores = products(vectors[some], x)
                counts = (scores >= floor[some, None]) & ((own[some, None] == theirs) == same) & (asker[some, None] != row)
                for anchor, score, counted in zip(known[some], scores, counts):
                    near = np.flatnonzero(counted)  # in order of their ids
                    near = near[np.argsort(-score[near], kind="stable")]
                    for place, taken in pick(anchor, score[near]):
                        found.append((anchor["row"], place, near[taken], score[near[taken]]))
        sizes = [len(f[2]) for f in found]
        asker, place = (np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1))
        hit, score = (np.concatenate([f[i] for f in found]) for i in (2, 3))
        return pa.table({"asker": asker, "place": place, "id": data["id"].take(pa.array(hit)), "score": pa.array(score, pa.int64())})

    by = ("bucket", "block")
    return asked.groupBy(*by).cogroup(copied.groupBy(*by)).applyInArrow(solve, f"asker bigint, place bigint, id {kind}, score bigint")


def _best(found: DataFrame, number: int) -> DataFrame:
    """The first ``number`` rows of each asker and place, ranked by score, then id."""
    order = Window.partitionBy("asker", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: Fraction = Fraction(50, 100),
    most: Fraction = Fraction(95, 100),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The best rows of other labels that score between ``least`` and ``most`` of each positive's score.

    Scores are inner products with the anchor, of floor(``scale`` * x) of each
    component; equal scores go to the smaller key. An anchor's positives are the
    best ``positives`` other rows of its label. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; a positive without
    negatives has no rows. Rows take no part if their label or vector is null
    or a component is null or not finite; of vectors of different lengths,
    the shorter is filled up with zeros.
    """
    named = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usable = named.where(F.col("label").isNotNull() & finite(F.col("vector"))).withColumn("row", F.monotonically_increasing_id())
    size = usable.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = size.dims or 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = _lengths(scaled(matrix(batch.column("vector"), dims), scale))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], names=[*batch.schema.names, "length"])

    measured = persisted(usable.mapInArrow(measure, extended(usable.schema, length="double")))
    ordered = measured.repartitionByRange(-(-size.n // BUCKET_ROWS) or 1, F.desc("length"), "row")
    rows = persisted(ordered.withColumn("bucket", F.spark_partition_id()))
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).select("row", "label", "vector").toArrow()
    shared = rows.sparkSession.sparkContext.broadcast(sample)

    def started(floors: Callable[[dict, np.ndarray, np.ndarray], dict], add: dict[str, str], anchors: DataFrame) -> DataFrame:
        """Anchors with what ``floors`` makes of their scores in the sample, given like those of ``pick``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            some = scaled(matrix(shared.value["vector"].combine_chunks(), dims), scale)
            row = shared.value["row"].to_numpy()
            for batch in batches:
                table = pa.Table.from_batches([batch])
                own, theirs = _labels(table["label"], shared.value["label"])
                made = []
                for anchor, q, mine in zip(table.drop(["vector"]).to_pylist(), scaled(matrix(batch.column("vector"), dims), scale), own):
                    scores = products(q[None], some)[0]
                    best = np.argsort(-scores, kind="stable")
                    best = best[row[best] != anchor["row"]]
                    made.append(floors(anchor, scores[best], theirs[best] == mine))
                new = [pa.array([m[name] for m in made], pa.list_(pa.int64()) if "array" in t else pa.int64()) for name, t in add.items()]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *add])

        return persisted(anchors.mapInArrow(run, extended(anchors.schema, **add)))

    def positive_floor(_: dict, scores: np.ndarray, same: np.ndarray) -> dict:
        known = scores[same]
        return {"floor": int(known[positives - 1]) if len(known) >= positives else NONE}

    def pick_positives(_: dict, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, np.arange(len(scores))[:positives]

    anchors = rows.where("asks").select("id", "row", "label", "vector", "length")
    asking = started(positive_floor, {"floor": "bigint"}, anchors)
    found = persisted(_best(_searched(asking, rows, dims, scale, True, pick_positives), positives))
    scores = found.groupBy("asker").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))

    def negative_floor(anchor: dict, scores: np.ndarray, same: np.ndarray) -> dict:
        lows, highs = [], []
        for p in anchor["positives"]:
            low, high = -(-p * least.numerator // least.denominator), p * most.numerator // most.denominator
            known = scores[~same & (scores >= low) & (scores <= high)]
            lows.append(int(known[negatives - 1]) if len(known) >= negatives else low)
            highs.append(high)
        # Where the range is empty, as below zero, nothing has to be reached.
        return {"lows": lows, "highs": highs, "floor": min((a for a, b in zip(lows, highs) if a <= b), default=2**63 - 1)}

    def pick_negatives(anchor: dict, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for place, (low, high) in enumerate(zip(anchor["lows"], anchor["highs"]), 1):
            yield place, np.flatnonzero((scores >= low) & (scores <= high))[:negatives]

    asking = started(negative_floor, {"lows": "array<bigint>", "highs": "array<bigint>", "floor": "bigint"}, anchors.join(scores, anchors["row"] == scores["asker"]).drop("asker"))
    mined = _best(_searched(asking, rows, dims, scale, False, pick_negatives), negatives).select("asker", "place", F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    of = found.select("asker", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named_anchors = anchors.select(F.col("row").alias("asker"), F.col("id").alias("anchor_id"))
    return mined.join(of, ["asker", "place"]).join(named_anchors, "asker").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
