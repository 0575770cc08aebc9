import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from linger.llm import near_duplicates as nd


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=80):
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def made_up_documents():
    """Texts made up for the test: copies, chains of small edits, odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows, number = [], 0
    for _ in range(40):
        base = [word() for _ in range(rng.choice([3, 30, 120, 400]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            rows.append((number, " ".join(text)))
            number += 1
            base = text if rng.random() < 0.5 else base
    odd = [None, "", " \t\n", "one", "One", "a b c d", "A  b\tc d", "Éa b c d e", "éa b c d e", "x " * 30000, "x " * 29000]
    return rows + [(number + i, t) for i, t in enumerate(odd)]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(nd.near_duplicate_groups(spark, docs, percent=85)) == brute_force(rows, 85)


def test_small_blocks_and_many_rounds_change_nothing(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(130)]
    rows = []
    for i in range(60):  # each copy has its own edits, so similarities lie around the threshold
        text = list(base)
        for k in range(1 + i % 3):
            text[rng.randrange(130)] = f"e{i}-{k}"
        rows.append((i, " ".join(text)))
    monkeypatch.setattr(nd, "BLOCK", 16)
    monkeypatch.setattr(nd, "GUIDES", 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(nd.near_duplicate_groups(spark, docs)) == brute_force(rows)


def test_empty_table_repeated_rows_and_other_columns(spark):
    schema = "doc_id long, text string, component long, signature string"
    assert nd.near_duplicate_groups(spark, spark.createDataFrame([], schema)).collect() == []
    rows = [(2, "a b c d e f", 7, "x"), (2, "a b c d e f", 7, "x"), (1, "a b c d e f", None, None), (None, "a b c d e f", 1, "")]
    got = nd.near_duplicate_groups(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 1, False), (1, 1, True), (2, 1, False), (2, 1, False)]


def test_keys_bring_every_pair_within_the_distance_together():
    rng = np.random.default_rng(0)
    keys = nd.chunk_keys()
    for _ in range(2000):
        differs = set(rng.choice(nd.VALUES, nd.DISTANCE, replace=False).tolist())
        assert any(not differs & set(places) for places in keys)


def test_rows_sent_for_a_large_family_grow_in_proportion(spark):
    for n in (20_000, 80_000):
        rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).alias("component"), F.lit(n).alias("members"))
        assert n <= nd._with_guides(rows, "component").count() < 1.1 * n
        # All but three are joined after the first look: those three meet every other row once more.
        parts = rows.withColumn("part", F.when(F.col("doc_id") < 3, F.col("doc_id")).otherwise(5))
        again = nd._across_parts(spark, parts, "component", "part")
        assert again.count() < 1.1 * n
        assert again.where("doc_id < 3").select("group").distinct().count() == again.select("group").distinct().count()
        assert nd._across_parts(spark, rows.withColumn("part", F.lit(5)), "component", "part").count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, "a b c d e f", 1), (None, "a b c d e f", 1)]
    rows += [(None, "g h", 1), (None, "g h", 1), (None, None, 1), (3, None, 1), (4, "i j", 1), (5, "", 1)]
    got = nd.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, rows int")).collect()
    expected = [(1, "a b c d e f"), (3, None), (4, "i j"), (5, ""), (None, "g h"), (None, None)]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got))) == sorted(map(repr, expected))
