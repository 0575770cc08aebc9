"""Batch readers for the stored tables.

Each table lives as ``<tables_dir>/<name>.parquet``. Readers select the columns
of the declared schema, so a scan reads only what a job asks for and any filter
on them reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linger.schemas import (
    ARCHIVE_SCHEMA,
    COMMITTED_SCHEMA,
    LEDGER_SCHEMA,
    LOG_SCHEMA,
    SNAPSHOT_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored record log: topic, partition, offset, arrival, value."""
    return read_table(spark, tables_dir, "sighting_log", LOG_SCHEMA)


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed sighting archive: 13 sighting fields plus arrival."""
    return read_table(spark, tables_dir, "sightings", ARCHIVE_SCHEMA)


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-seen snapshot with text keys ``site:device``."""
    return read_table(spark, tables_dir, "last_seen", SNAPSHOT_SCHEMA)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored consumer progress: next offset per group and partition."""
    return read_table(spark, tables_dir, "offset_ledger", LEDGER_SCHEMA)


def read_committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second copy of consumer progress, as committed to the broker."""
    return read_table(spark, tables_dir, "committed_offsets", COMMITTED_SCHEMA)
