"""Processing batches cut from arrival time.

The job runs on a fixed processing tick. On stored data the tick of a record is
``batch_id = floor(unix seconds of arrival / B)`` and the tick ends at
``batch_time = B * (batch_id + 1)``, in unix seconds. Integer arithmetic on
microseconds keeps the cut exact at the tick edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a long by a positive integer constant."""
    d = F.lit(int(divisor))
    return ((value - F.pmod(value, d)) / d).cast("long")


def unix_seconds_exact(ts: Column) -> Column:
    """Unix seconds of a timestamp, with the fraction, as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000)


def arrival_batch(arrival: Column, batch_seconds: int) -> tuple[Column, Column]:
    """``(batch_id, batch_time)`` of an arrival timestamp."""
    batch_id = floor_div(F.unix_micros(arrival), int(batch_seconds) * 1_000_000)
    batch_time = (batch_id + F.lit(1)) * F.lit(int(batch_seconds))
    return batch_id, batch_time.cast("long")
