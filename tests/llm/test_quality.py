import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from linger.llm import quality


def test_rejects_held_out_bad_documents_and_keeps_good_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = quality.quality_labels(spark, sf001)
    known = {r.doc_id: r.good for r in labels.collect()}
    got = {r.doc_id: r.selected for r in quality.quality_sample(spark, docs, labels.where("doc_id % 2 = 0")).collect()}
    assert len(got) == docs.count()
    unseen = [(good, got[d]) for d, good in known.items() if d % 2]
    assert np.mean([s for good, s in unseen if good]) > 0.97
    assert np.mean([not s for good, s in unseen if not good]) > 0.85


def test_draw_follows_the_weights(spark, monkeypatch):
    """Rows of weight 3 are drawn about three times as often as rows of weight 1."""
    rows = [(i, "heavy" if i % 2 else "light") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = docs.selectExpr("doc_id", "if(text = 'heavy', ln(3D), 0D) log_weight", "xxhash64(doc_id) seed")
    monkeypatch.setattr(quality, "weighed", lambda docs, ratios: weights)
    monkeypatch.setattr(quality, "_number_to_draw", lambda weights, labels: 600)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    chosen = [r.doc_id % 2 for r in quality.quality_sample(spark, docs, labels).collect() if r.selected]
    assert len(chosen) == 600
    assert 0.68 < np.mean(chosen) < 0.80


def test_odd_tables(spark):
    schema = "doc_id long, text string, target int, selected int"
    labels = spark.createDataFrame([(1, True), (1, False), (None, True), (2, None)], "doc_id long, good boolean")
    assert quality.quality_sample(spark, spark.createDataFrame([], schema), labels).collect() == []
    rows = [(1, None, 1, 1), (1, None, 1, 1), (None, "", 0, 0), (2, "word " * 50000, None, None)]
    got = quality.quality_sample(spark, spark.createDataFrame(rows, schema), labels).collect()
    assert len(got) == 4 and all(r.selected for r in got)


def test_weights_equal_plain_counts(spark):
    # made-up texts
    rows = [("Buy now !! buy now", False), ("the old mill stood by the river", True), ("the river ran, and ran", True), ("now now now", False), ("", False)]
    marks = re.escape(string.punctuation)

    def grams(text):
        tokens = re.findall(rf"[{marks}]+|[^\s{marks}]+", text.lower())
        # a word said twice in a row is one feature, whatever the word
        return tokens, tokens + [(a, b) if a != b else "twice" for a, b in zip(tokens, tokens[1:])]

    raw, target = (Counter(g for text, good in rows if good or every for g in grams(text)[1]) for every in (True, False))
    buckets = 1 << quality.BUCKET_BITS
    ratio = lambda g: math.log((target[g] + 1) / (target.total() + buckets)) - math.log((raw[g] + 1) / (raw.total() + buckets))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, target boolean")
    got = {r.doc_id: r.log_weight for r in quality.weighed(docs, quality.log_ratios(docs.select("text", "target"))).collect()}
    for i, (text, _) in enumerate(rows):
        tokens, features = grams(text)
        assert got[i] == pytest.approx(quality.LENGTH * sum(map(ratio, features)) / max(1, len(tokens)))
