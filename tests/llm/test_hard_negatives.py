"""Hard negatives against a comparison of all rows, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import hard_negatives as h

SCHEMA = "vec_id bigint, embedding array<double>, label int, row string, bucket string"


def brute_force(rows, every):
    whole = {i: [int(np.floor(256 * c)) for c in v] for i, v, *_ in rows}
    label = {i: l for i, _, l, *_ in rows}
    out = []
    for a in (i for i in whole if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in scored if label[i] == label[a]][:5]:
            fit = [(-s, i) for s, i in scored if label[i] != label[a] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [1, 4096])
@pytest.mark.parametrize("shift", [0.0, 0.4])
def test_matches_a_comparison_of_all_rows(spark, monkeypatch, sample, shift):
    monkeypatch.setattr(h, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(h, "BUCKET_ROWS", 100)
    monkeypatch.setattr(h, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    x = np.round(centres[rng.integers(0, 12, 600)] + rng.normal(scale=0.3, size=(600, 8)) + shift, 2) * rng.choice([0.5, 1, 3], size=(600, 1))
    x[40:70], x[100:105] = x[0], 0
    labels = rng.integers(0, 4, 600)
    labels[:300] = 1  # a hot label
    rows = [(i, v.tolist(), int(l), "r", None) for i, (v, l) in enumerate(zip(x, labels))]
    odd = [(900, None, 1, "", ""), (910, [1.0] * 8, None, "", ""), (920, [None] * 8, 1, "", ""), (930, [float("nan")] * 8, 1, "", ""), (940, [float("inf")] * 8, 2, "", "")]
    found = h.hard_negatives(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, 10)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300


def test_few_rows(spark):
    def mined(rows):
        return sorted(map(tuple, h.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()))

    assert mined([]) == mined([(0, [1.0], 1, "", "")]) == mined([(0, [1.0], 1, "", ""), (1, [0.6], 2, "", "")]) == []
    assert mined([(0, [1.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.75, 1.0], 2, "", "")]) == [(0, 1, 1, 2, 65536, 49152)]


def test_anchors_are_multiplied_together(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    def counted(a, b, product=h.products):
        calls.add(1)
        return product(a, b)

    monkeypatch.setattr(h, "products", counted)
    monkeypatch.setattr(h, "BUCKET_ROWS", 100)
    made = np.random.default_rng(3).normal(size=(600, 4)) + 2
    rows = spark.createDataFrame([(i, i % 3, v) for i, v in enumerate(made.tolist())], "vec_id bigint, label int, embedding array<double>")
    assert h.hard_negatives(rows, F.col("vec_id") % 10 == 0).count()
    # One for each of 60 anchors and the sample, and one for each of about 6 buckets, both twice.
    assert 0 < calls.value < 2 * 60 + 2 * 20
