import numpy as np
import pytest
from pyspark.sql import functions as F

from linger.llm import neighbours as nn


def brute_force(rows, queries, k=10):
    ok = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in queries:
        if q in ok:
            found = sorted((float(np.sqrt(((v - ok[q]) ** 2).sum())), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
            out[q] = found[:k]
    return out


def test_exact_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(1500)]
    rows += [(i, [1.0] * 8) for i in range(1500, 2200)]
    rows += [(3000, None), (3100, [0.0] * 8), (3200, [float("nan")] * 8), (3300, [None] + [1.0] * 7), (3400, [1.0, 2.0]), (3500, [])]
    monkeypatch.setattr(nn, "SHARD_ROWS", 500)
    monkeypatch.setattr(nn, "SAMPLE", 200)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute_force(rows, range(0, 4000, 100))
    got = {}
    for r in nn.nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == {q for q, found in expected.items() if found}
    for q, found in got.items():
        assert [i for _, i in found] == [i for _, i in expected[q]]
        assert [s for s, _ in found] == pytest.approx([s for s, _ in expected[q]], abs=1e-12)


def test_a_smaller_factor_looks_at_less_and_finds_most():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20, 16))[rng.integers(0, 20, 6000)] + rng.normal(size=(6000, 16)) * 0.2
    ids = np.arange(6000)
    tree = nn.VantagePointTree(ids, vectors)
    _, exact = tree.search(ids[:100], vectors[:100], 10, 1.0)
    _, near = tree.search(ids[:100], vectors[:100], 10, 0.7)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, near)]) >= 0.9


def test_empty_tables_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>, score string"
    empty = spark.createDataFrame([], schema)
    assert nn.nearest_neighbours(spark, empty, empty).collect() == []
    rows = [(1, [1.0], "x"), (1, [1.0], "x"), (2, [2.0], "y"), (None, [3.0], "z")]
    got = nn.nearest_neighbours(spark, spark.createDataFrame(rows, schema), spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]


def test_a_query_goes_only_to_cells_that_may_hold_its_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(16, 8))[np.arange(4000) % 16] * 10 + rng.normal(size=(4000, 8)) * 0.1
    monkeypatch.setattr(nn, "SHARD_ROWS", 250)
    monkeypatch.setattr(nn, "SAMPLE", 1000)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("dims", F.size("embedding"))
    cells = nn.sampled_cells(vectors)[8]
    ids, asked = np.arange(0, 4000, 100), points[::100]
    sent, reached = cells.near(ids, asked, 10, 1.0)
    assert cells.next == 16 and len(sent) < 4 * len(ids)
    apart = nn.distances(asked, points)
    apart[np.arange(len(ids)), ids] = np.inf
    held = cells.holding(points)
    assert {(q, held[v]) for q, near in enumerate(np.argsort(apart)[:, :10]) for v in near} <= set(zip(sent, reached))


def test_rare_lengths_and_rows_repeated_many_times(spark, monkeypatch):
    monkeypatch.setattr(nn, "SAMPLE", 4)
    rows = [(i, [float(i), 1.0]) for i in range(200)] + [(1, [1.0, 1.0])] * 30 + [(1000 + i, [1.0] * (3 + i % 5)) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nn.nearest_neighbours(spark, vectors, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == brute_force(rows, dict(rows))
