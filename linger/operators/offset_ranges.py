"""Sets of log offsets as ranges: one row for each unbroken run of a partition, however many records it stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.functions.batches import floor_div

PART = ["topic", "partition"]

# Offsets that are put in order together; also the unit by which records find their range.
BLOCK = 1 << 16


def offset_runs(positions: DataFrame, *alike: str, **totals: Column) -> DataFrame:
    """``topic, partition, block, from_offset, until_offset`` of distinct ``positions``, cut at every block.

    A run goes on while the next offset is there and the columns ``alike`` keep their values. ``totals`` are aggregates over it.
    """
    blocks = positions.withColumn("block", floor_div(F.col("offset"), BLOCK))
    order = Window.partitionBy(*PART, "block").orderBy("offset")
    same = F.lag("offset").over(order) == F.col("offset") - 1
    for c in alike:
        same = same & F.lag(c).over(order).eqNullSafe(F.col(c))
    staged = blocks.withColumn("new", F.coalesce((~same).cast("int"), F.lit(1)))
    numbered = staged.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = numbered.groupBy(*PART, "block", "run").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        *(F.first(c).alias(c) for c in alike), *(c.alias(n) for n, c in totals.items()),
    )
    return found.drop("run")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """``topic, partition, from_offset, until_offset, received`` with ranges that touch or overlap made one."""
    order = Window.partitionBy(*PART).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    staged = ranges.withColumn("new", F.coalesce((F.col("from_offset") > reached).cast("int"), F.lit(1)))
    numbered = staged.withColumn("range", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*PART, "range").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"), F.sum("received").alias("received")
    ).drop("range")


def by_block(ranges: DataFrame) -> DataFrame:
    """Each range once for every block that it reaches into."""
    blocks = F.sequence(floor_div(F.col("from_offset"), BLOCK), floor_div(F.col("until_offset") - 1, BLOCK))
    return ranges.withColumn("block", F.explode(blocks))


def with_range(records: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``records`` joined with the range that holds their offset; ``ranges`` have a row for each block."""
    r = ranges.withColumnsRenamed({"topic": "r_topic", "partition": "r_partition"})
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    place = (F.col("topic") == F.col("r_topic")) & (F.col("partition") == F.col("r_partition"))
    return records.join(r, place & (floor_div(F.col("offset"), BLOCK) == F.col("block")) & inside, how)
