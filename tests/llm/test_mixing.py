from collections import Counter

import pytest
from pyspark.sql import functions as F

from linger.llm import mixing


def test_shortages_go_to_siblings_before_ancestors():
    tokens = {("web", "a"): 10, ("web", "b"): 1000, ("books", "c"): 1000}
    budgets = mixing.leaf_budgets(tokens, lambda path, n: 1.0, 400, 1)
    assert budgets == {("web", "a"): 10, ("web", "b"): 190, ("books", "c"): 200}
    tokens[("web", "b")] = 20
    budgets = mixing.leaf_budgets(tokens, lambda path, n: 1.0, 400, 1)
    assert budgets == {("web", "a"): 10, ("web", "b"): 20, ("books", "c"): 370}


def test_each_leaf_gets_its_budget_to_within_a_document(spark):
    rows = [(i, "word " * (i % 37), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)] + [(-1, None, None), (-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("epoch", F.lit("old"))
    weights = {"hot": 1.0, "s0": 2.0}
    weight_of = lambda path, n: weights.get(path[-1], 1.0)
    got = mixing.mix_sources(spark, docs, {"source": F.col("source")}, weight_of, lambda t: 30_000, epochs=3, seed=4)
    size = lambda text: -(-(len(text or "") + 1) // 4)
    tokens = Counter()
    for _, text, source in rows:
        tokens[(source,)] += size(text)
    expected = mixing.leaf_budgets(dict(tokens), weight_of, 30_000, 3)
    taken, times = Counter(), Counter()
    for r in got.collect():
        taken[(r.source,)] += size(r.text)
        times[r.doc_id, r.source, r.epoch] += 1
    for leaf, amount in expected.items():
        assert taken[leaf] == pytest.approx(amount, abs=50)
    assert max(e for _, _, e in times) == 2
    assert all(n == 1 for (d, _, _), n in times.items() if d != -1)


def test_corpus_mixture_leaves_nothing_out(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = mixing.mix_corpus(spark, docs)
    assert got.columns == [*docs.columns, "epoch"]
    assert got.where("epoch = 0").count() == docs.count()
    assert got.count() > docs.count()
    assert mixing.mix_corpus(spark, docs.limit(0)).collect() == []


def test_a_leaf_reads_a_prefix_of_its_seeded_order(spark):
    rows = [(i, "word " * (i % 37), "hot" if i % 3 else "cold") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def taken(budget, seed):
        got = mixing.mix_sources(spark, docs, {"source": F.col("source")}, lambda path, n: 1.0, lambda t: budget, seed=seed)
        return {r.doc_id for r in got.collect()}

    some, more, others = taken(2000, 1), taken(4000, 1), taken(2000, 2)
    assert some < more
    assert len(some & others) < len(some) / 2
