"""Vector operators against brute force on small made-up vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import graph, knn, near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, row string, cell string"
ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.0, 0.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "r", None) for i, v in enumerate(vectors)], SCHEMA)


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(300, 8)), 1).astype(np.float32)
    x[50:80] = x[0]
    found = knn.top_k(table(spark, [*x.tolist(), *ODD[2:5], None]), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(1024 * x.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[j]), j) for j in range(300) if j != q)[:5]
        expected += [(q, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_top_k_of_nothing(spark):
    assert knn.top_k(table(spark, ODD[:1]), F.col("vec_id") >= 0).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    x = (centres[rng.integers(0, 60, 900)] + rng.normal(scale=0.17, size=(900, 16))).astype(np.float32)
    x[10:20] = x[0]
    vectors = table(spark, [*x.tolist(), *ODD])
    found = near_vectors.near_vectors(vectors)
    rows = {r.vec_id: r for r in found.collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([rows[i].n_links for i in range(900)])
    assert (got == links).all() and links.any()
    assert all(rows[i].component_id == rows[0].component_id for i in range(10, 20))
    assert all(rows[900 + i].n_links == 0 and rows[900 + i].kept for i in range(len(ODD)))
    assert near_vectors.audit(vectors, found) == 1


def test_all_links_of_a_large_group_are_counted(spark):
    x = np.ones(64) + np.random.default_rng(3).normal(scale=0.175, size=(30_000, 64))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array([*x.astype(np.float32)])}))
    found = near_vectors.near_vectors(vectors).cache()
    assert near_vectors.audit(vectors, found) == 1
    assert found.where("kept").count() == 1 and found.agg(F.min("n_links")).first()[0] > 10_000


def test_near_vectors_of_nothing(spark):
    assert [r.n_links for r in near_vectors.near_vectors(table(spark, ODD[:2])).collect()] == [0, 0]


@pytest.mark.parametrize("links, expected", [([(i, i + 1) for i in range(60)], {0}), ([(5, 5), (None, 1)], set()), ([(9, 3), (3, 9), (7, -2), (9, 8)], {3, -2})])
def test_components(spark, links, expected):
    found = graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for a, b in links if a != b and a is not None for n in (a, b)}
    assert {r.node for r in found} == nodes and len(found) == len(nodes)
    assert {r.component for r in found} == expected
