from collections import Counter

import corpus_pipeline as pipeline
from linger.llm.near_duplicates import near_duplicate_groups
from linger.llm.personal_data import find_personal_data
from linger.llm.tables import written


def test_every_stage_takes_effect_and_keeps_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = written(spark, stage(spark, docs, sf0001), name.replace(" ", "-"))
        assert docs.columns == columns
        counts.append(docs.count())
    raw, good, distinct, clean, mixed = counts
    assert 0.8 * raw < good < raw and distinct < good and clean == distinct and mixed > clean
    assert find_personal_data(docs).where("exists(spans, s -> s.kind = 'email')").count() == 0
    assert near_duplicate_groups(spark, docs.dropDuplicates(["doc_id"])).where("not kept").count() == 0
    packed = pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_an_empty_corpus_and_missing_values(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for rows in ([], [(None, None, None, None, None), (1, "", None, None, None), (1, "", None, None, None), (2, None, "en", "s", 0)]):
        odd = spark.createDataFrame(rows, docs.schema)
        for _, stage in pipeline.STAGES:
            odd = written(spark, stage(spark, odd, sf0001), "odd")
        assert (odd.count() > 0) == bool(rows)
