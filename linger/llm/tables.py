"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linger.session import run_folder


def written(spark: SparkSession, df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` stored once and read back, so that later steps, and retries after a lost executor, do not repeat it."""
    folder = run_folder(spark, name)
    df.write.parquet(folder, **options)
    return spark.read.schema(df.schema).parquet(folder)
