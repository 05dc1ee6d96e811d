"""Score document quality with supervised subword embeddings.

Words and character n-grams are hashed to vectors; a document is the average
of its vectors, and a softmax layer turns the average into a probability. The
vectors and the layer are learned together by stochastic gradient descent on a
bounded sample of labelled documents. With one vector per hash bucket and a
linear layer on top, scoring only needs one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import extended, text_slices

BITS = 18  # 2^BITS hash buckets
DIMS = 8
EPOCHS = 6
RATE = 0.5
SAMPLE_ROWS = 3_000
_BLOCK = 1 << 20


def _hashed(value: np.ndarray, kind: int) -> np.ndarray:
    return ((value + np.uint32(kind * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def features(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of a text's words, of n-grams of 3 and 4 bytes within words, and of words said twice in a row.

    One array for each megabyte of text, so a long text needs no more memory.
    White space marks both ends of a word. The first array has one bucket that all texts share.
    """
    raw = text.encode("utf-8", "replace")
    yield _hashed(np.zeros(1, np.uint32), 0)
    for at in range(0, len(raw), _BLOCK):
        b = np.frombuffer(b" " + raw[at : at + _BLOCK] + b" ", np.uint8).astype(np.uint32)
        space = (b == 32) | ((b >= 9) & (b <= 13))
        b[space] = 32
        inner = ~space
        three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        yield _hashed(three[inner[1:-1]], 1)
        yield _hashed((three[:-1] | b[3:] << 24)[inner[1:-2] & inner[2:-1]], 2)
        starts = np.flatnonzero(inner[1:] & space[:-1]) + 1
        if len(starts):
            sizes = np.flatnonzero(space[1:] & inner[:-1]) + 1 - starts
            place = np.arange(sizes.sum(), dtype=np.uint32) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint32)
            mixed = (b[inner] + np.uint32(1)) * (place * np.uint32(0x9E3779B1) + np.uint32(0x85EBCA6B) | np.uint32(1))
            words = np.add.reduceat(mixed ^ mixed >> np.uint32(15), np.cumsum(sizes) - sizes, dtype=np.uint32)
            yield _hashed(words, 3)
            yield np.repeat(_hashed(np.zeros(1, np.uint32), 4), np.count_nonzero(words[1:] == words[:-1]))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Evidence for label 1 of each bucket, from (buckets, shares of the text) and labels 0 or 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMS, 1 / DIMS, (1 << BITS, DIMS))
    layer = np.zeros((DIMS, 2))
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            buckets, shares = texts[i]
            rate = RATE * (1 - done / steps)
            mean = shares @ vectors[buckets]
            logits = mean @ layer
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum() - (np.arange(2) == labels[i])
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            # A bucket with a small share would hardly move; fastText's rule moves each of a text's vectors alike.
            vectors[buckets] -= rate * np.minimum(shares * len(buckets), 4.0)[:, None] * back
            done += 1
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(np.concatenate([*features(text)]), return_counts=True)
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their key.

    Documents whose label is null, neither 0 nor 1, or contradicted by another
    row are left out. Without any labelled document all scores are 0.5.
    """
    agreed = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("y"), F.max(label).alias("most")).where("y = most")
    picked = agreed.select(F.col(key).alias("key"), F.col("y").cast("int")).orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")  # sample_rows rows at most

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += [(k, y, _shares(t or "")) for k, y, t in zip(*(batch.column(c).to_pylist() for c in ("key", "y", "text")))]
        if rows:
            rows.sort(key=lambda r: (str(r[0]), r[1], len(r[2][0])))
            evidence = train([r[2] for r in rows], np.array([r[1] for r in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([evidence.tobytes()], pa.binary())], names=["evidence"])

    model = sample.repartition(1).mapInArrow(learn, "evidence binary").first()
    return np.frombuffer(model.evidence, np.float32) if model else np.zeros(1 << BITS, np.float32)


def score(docs: DataFrame, evidence: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 added; null texts count as empty.

    An empty text has only the bucket that all texts share, so its score says what that alone is worth.
    """
    shared = docs.sparkSession.sparkContext.broadcast(evidence)
    kept = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = shared.value
        for batch in batches:
            found = []
            for texts in text_slices((t.as_py() for t in batch.column(text))):
                for t in texts:
                    total, n = 0.0, 0
                    for part in features(t):
                        total += float(worth[part].sum(dtype=np.float64))
                        n += len(part)
                    found.append(1 / (1 + np.exp(-total / n)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.float64())], names=[*kept, into])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(run, extended(rows.schema, **{into: "double"}))
