import hashlib

import numpy as np
import pyarrow as pa
import pytest

from linger.llm import fingerprints as fp
from linger.llm.text_hashes import shingle_sets


def hashes(text):
    return next(shingle_sets(pa.array([text]), 5))[2]


def test_estimates_are_near_the_truth_between_unequal_documents():
    rng = np.random.default_rng(1)
    long = [f"w{x}" for x in rng.integers(0, 9000, 40000)]
    a, b = hashes(" ".join(long)), hashes(" ".join(long[:3000] + [f"v{i}" for i in range(1000)]))
    shared = len(np.intersect1d(a, b))
    ka, kb = fp.retained(a), fp.retained(b)
    assert fp.containment(kb, ka) == pytest.approx(shared / len(b), abs=0.08)
    assert fp.likeness(ka, kb) == pytest.approx(shared / len(np.union1d(a, b)), abs=0.03)
    assert np.array_equal(fp.merged(ka, kb), fp.retained(np.union1d(a, b)))
    assert np.array_equal(fp.from_text(fp.to_text(ka)), ka)


def test_short_texts_are_compared_exactly():
    a, b = hashes("a b c d e f g h"), hashes("a b c d e f x y")
    assert fp.likeness(fp.retained(a), fp.retained(b)) == pytest.approx(2 / 6)
    assert fp.likeness(fp.retained(hashes("")), fp.retained(a)) == 0.0


def test_each_text_is_followed_by_that_of_the_next_smaller_id(spark):
    same = lambda df: df
    schema = "doc_id long, text string"
    rows = [(i * i, f"text {i}") for i in range(200)] + [(-5, None)]
    ordered = [t for _, t in sorted(rows, key=lambda r: -r[0])]
    for count in (1, 2, 3, 9, 201):
        some, texts = sorted(rows)[-count:], ordered[:count]
        got = fp.beside_next(spark, spark.createDataFrame(some, schema), same).collect()
        assert len(got) == count and {r.text: r.next_text for r in got} == dict(zip(texts, texts[1:] + texts[:1]))
    assert fp.beside_next(spark, spark.createDataFrame([], schema), same).collect() == []
    again = fp.beside_next(spark, spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (None, "c")], schema), same).collect()
    assert sorted(r.text for r in again) == sorted(r.next_text for r in again) == ["a", "b", "b", "c"]


def test_stored_documents(spark, sf0001):
    got = fp.document_fingerprints(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    for r in got:
        text = texts[r.doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[following[r.doc_id]][:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fp.to_text(fp.retained(hashes(text)))
        assert 0 <= r.near_next <= 1
    long = [r for r in got if r.n_chars > 600]
    assert np.mean([r.near_edited for r in long]) > 0.4


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string, fingerprint int"
    rows = [(1, "a b", 3), (1, "a b", 3), (None, None, None)]
    got = fp.fingerprinted(spark.createDataFrame(rows, schema), {"text": "fingerprint"})
    assert got.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r.fingerprint for r in got.collect()) == ["", *[fp.to_text(hashes("a b"))] * 2]
    assert fp.fingerprinted(spark.createDataFrame([], schema), {"text": "fingerprint"}).collect() == []
