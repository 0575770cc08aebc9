import numpy as np
from pyspark.sql import functions as F

from linger.llm import language


def test_held_out_documents_are_recognised(spark, sf001):
    got = language.document_languages(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text").collect()
    lang = {r.doc_id: r.lang for r in docs}
    assert len(got) == len(docs)
    held_out = [r for r in got if r.held_out and r.lang_pred != "und" and lang[r.doc_id]]
    right = np.array([r.lang_pred == lang[r.doc_id] for r in held_out])
    assert len(right) > 200 and right.mean() > 0.97
    assert abs(np.mean([r.score for r in held_out]) - right.mean()) < 0.05
    assert all(0 <= r.score <= 1 for r in got)


def test_penalties_leave_useless_features_out():
    rng = np.random.default_rng(0)
    examples = []
    for i in range(400):
        at = np.array([i % 2, *rng.choice(np.arange(2, 200), 5, replace=False)])
        examples.append((i % 2, at, np.full(6, 6**-0.5)))
    weights = language.fit_weights(examples, 2, 1000, l1=1.0)
    assert weights[0, 0] > 0 > weights[1, 0] and (weights[:, 200:] == 0).all()
    assert (weights[:, 2:200] == 0).mean() > 0.5


def test_copies_of_a_text_count_as_one_example(spark, monkeypatch):
    rows = [("the same text", "en")] * 5000 + [(f"text {i}", "en") for i in range(900)] + [("the same text", "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    drawn = language.drawn_examples(labelled, {"en": 901, "de": 1}).collect()
    assert sorted((r.text, r.lang) for r in drawn) == sorted(set(rows))
    taken = []
    fit = language.fit_weights
    monkeypatch.setattr(language, "fit_weights", lambda examples, *a: taken.append(len(examples)) or fit(examples, *a))
    language.train_language_model(labelled)
    assert 600 < taken[0] <= 902


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.train_language_model(labelled)
    assert model.languages == ["de", "en"]
    rows = [(None, 1), ("", 2), ("123 !?", 3), ("Der Hund", 4), ("Der Hund", 4), ("the dog " * 40000, None)]
    docs = spark.createDataFrame(rows, "text string, score int")
    got = language.identify_language(docs, model)
    assert got.columns == ["text", "lang_pred", "score"]
    assert [r.lang_pred for r in got.orderBy("lang_pred").collect()] == ["de", "de", "en", "und", "und", "und"]
    assert language.train_language_model(labelled.where("false")) is None
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}
    assert language.identify_language(docs.where("false"), model).collect() == []


def test_held_out_documents_leave_the_model_unchanged(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    swapped = docs.withColumns({"lang": F.when(held_out, "xx").otherwise(F.col("lang")), "text": F.when(held_out, F.reverse("text")).otherwise(F.col("text"))})
    swapped.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = ({r.doc_id: r for r in language.document_languages(spark, t).collect() if not r.held_out} for t in (sf0001, str(tmp_path)))
    assert before == after and len(before) > 100
