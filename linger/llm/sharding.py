"""Sharding by histogram sort: shards of nearly equal bytes, each a range of keys.

The key of a document is the hash of its text, then of its id. Equal texts are
neighbours and stay in one shard, unless only a cut between them can keep the
shards' sizes within the tolerance, as when one text fills several shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.llm.ranges import HASH_SPAN, KEY, cuts_below, find_cuts, hashed
from linger.llm.tables import written
from linger.sources.tables import read_table

# Bytes that a row takes besides its text.
ROW_BYTES = 8


def row_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shard_documents(
    spark: SparkSession, docs: DataFrame, shards: int, tolerance: float = 0.01, part_bytes: int = 256 << 20
) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``size`` in bytes, ``shard`` from 0 and ``slot``, the row's place in its shard.

    Splitters are searched on keys and sizes alone; whole rows are exchanged
    once. A shard's size differs from the mean by at most ``tolerance`` of it, or
    by one row where rows are larger than that. A shard is numbered in parts of
    about ``part_bytes``, dealt by id, so that no task sorts a whole one however
    large the table; the number of splitters is that of the shards.

    Null ids and texts are keys like any other. Rows that repeat both id and text
    stay together. Columns named like the new ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    key = hashed("text") * HASH_SPAN + hashed("doc_id")
    keys = written(spark, docs.select(key.cast(KEY).alias("key"), row_bytes(F.col("text")).alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(total / shards / part_bytes))
    cuts = find_cuts(keys, [total * i // shards for i in range(1, shards)], tolerance * total / shards / 2, grain=HASH_SPAN)

    def placed(rows: DataFrame) -> DataFrame:
        part = F.pmod("__key", F.lit(HASH_SPAN).cast(KEY)) % parts
        return rows.withColumns({"shard": cuts_below(F.col("__key"), [c.key for c in cuts]), "__part": part.cast("int")})

    counts = placed(keys.withColumnRenamed("key", "__key")).groupBy("shard", "__part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("__part")) - F.col("rows")
    firsts = written(spark, counts.select("shard", "__part", before.alias("__first")), "shard-parts")
    numbered = placed(docs.withColumns({"size": row_bytes(F.col("text")), "__key": key.cast(KEY)}))
    place = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__key")) - 1
    # The rows already lie by shard and part, so the join moves only the small table.
    joined = numbered.withColumn("__place", place).join(firsts, ["shard", "__part"])
    return joined.select(*docs.columns, "size", "shard", (F.col("__first") + F.col("__place")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each stored document goes when the corpus is cut into 24 shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_documents(spark, docs, 24).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
