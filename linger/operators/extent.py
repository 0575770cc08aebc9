"""Per key and batch extremes of event time.

The original job computed the batch maximum and minimum in two reductions and
joined them back together; one grouped aggregate gives both at once. Spark
runs it as a partial aggregate on the map side, so a hot key (a busy site's
always-on device) reaches the shuffle as one row per map task and batch, not
as its raw sightings. Min and max ignore repeated rows, so copies of a record
need no deduplication before this step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.settings import KEY


def key_batch_extent(sightings: DataFrame, key=KEY, extra: dict[str, Column] | None = None) -> DataFrame:
    """``key…, batch_id, batch_time, min_ts, max_ts`` plus any ``extra`` aggregates.

    ``sightings`` carries the key columns, ``batch_id``, ``batch_time`` and the
    event ``timestamp``. ``batch_time`` depends on ``batch_id`` only.
    """
    aggs = [
        F.max("batch_time").alias("batch_time"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return sightings.groupBy(*key, "batch_id").agg(*aggs)
