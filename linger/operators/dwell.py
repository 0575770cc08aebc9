"""The dwell rule: seconds a device added at a site in one batch.

For one key in one batch, ``min`` and ``max`` are its extreme event times and
``prev`` is the ``max`` of the key's most recent earlier batch, read from
last-seen state. That state is written at the batch's ``batch_time`` and lives
``ttl`` seconds of processing time; when it is missing or expired ``prev`` is 0.
The first matching branch wins:

==========  =====================  ===============
branch      condition              increment
==========  =====================  ===============
overlap     prev >= min            max - min
reset       min - prev > gap       0
continue    max - prev <= gap      max - prev
straddle    otherwise              min - prev
==========  =====================  ===============

``reset`` is reported as ``first`` (the key was never seen), ``expired`` (its
state timed out) or ``gap`` (state alive, but too old in event time). State
becomes the batch ``max`` in every branch, even when that moves it backwards,
so a wholly late batch can make the next one count time twice. Late rows are
never dropped: there is no watermark.

The state read is a ``lag`` over each key's batches in order, so a whole run
is one window pass after the aggregate: no lookups and no self-joins. State
that existed before the run (a snapshot, or the previous micro-batch) enters as
leading rows of the same window, so a key's first batch in the run reads it
with the same expression as any later batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.settings import GAP_SECONDS, KEY, TTL_SECONDS

_SEED = "__seed"
_WRITTEN = "__written_us"

NEW_VISIT_BRANCHES = ("first", "expired", "gap")


def increment_rule(min_ts: Column, max_ts: Column, prev: Column, gap: int = GAP_SECONDS) -> Column:
    """The four-branch increment of one key batch."""
    g = F.lit(int(gap))
    return (
        F.when(prev >= min_ts, max_ts - min_ts)
        .when(min_ts - prev > g, F.lit(0).cast("long"))
        .when(max_ts - prev <= g, max_ts - prev)
        .otherwise(min_ts - prev)
    )


def dwell_window(
    extents: DataFrame,
    seed: DataFrame | None = None,
    *,
    key=KEY,
    gap: int = GAP_SECONDS,
    ttl: int = TTL_SECONDS,
) -> DataFrame:
    """The rule over every key batch, keeping the seed rows and marking each key's last row.

    Rows from ``seed`` carry ``is_seed`` true. ``is_last`` marks the row that
    leaves the key's state after the run: its latest batch, or its seed entry
    when the run never saw the key. :func:`dwell_trace` drops the seed rows and
    :func:`linger.operators.state.state_from_window` keeps the last rows, so
    results and new state come from one exchange and one sort. ``next_batch`` is
    the key's next batch in the run.
    """
    rows = extents.withColumn(_SEED, F.lit(False)).withColumn(
        _WRITTEN, F.col("batch_time").cast("long") * F.lit(1_000_000)
    )
    if seed is None or "written_in" not in seed.columns:
        rows = rows.withColumn("written_in", F.lit(None).cast("long"))
    if seed is not None:
        seeded = seed.select(
            *key,
            F.lit(True).alias(_SEED),
            F.col("last_ts").cast("long").alias("max_ts"),
            F.col("written_us").cast("long").alias(_WRITTEN),
            *(["written_in"] if "written_in" in seed.columns else []),
        )
        rows = rows.unionByName(seeded, allowMissingColumns=True)

    w = Window.partitionBy(*key).orderBy(F.col(_SEED).desc(), "batch_id", "written_in", _WRITTEN, "max_ts")
    traced = (
        rows.withColumn("__prev_max", F.lag("max_ts").over(w))
        .withColumn("__prev_written", F.lag(_WRITTEN).over(w))
        .withColumn("is_last", F.lead(_WRITTEN).over(w).isNull())
        .withColumn("next_batch", F.lead("batch_id").over(w))
    )
    had_state = F.col("__prev_written").isNotNull()
    alive = had_state & (
        F.col("batch_time").cast("long") * F.lit(1_000_000) - F.col("__prev_written") <= F.lit(int(ttl) * 1_000_000)
    )
    prev = F.when(alive, F.col("__prev_max")).otherwise(F.lit(0)).cast("long")
    status = F.when(~had_state, F.lit("none")).when(alive, F.lit("alive")).otherwise(F.lit("expired"))
    traced = traced.withColumn("prev", prev).withColumn("prev_status", status)
    p, lo, hi = F.col("prev"), F.col("min_ts"), F.col("max_ts")
    reset = (
        F.when(F.col("prev_status") == "none", F.lit("first"))
        .when(F.col("prev_status") == "expired", F.lit("expired"))
        .otherwise(F.lit("gap"))
    )
    branch = (
        F.when(p >= lo, F.lit("overlap"))
        .when(lo - p > F.lit(int(gap)), reset)
        .when(hi - p <= F.lit(int(gap)), F.lit("continue"))
        .otherwise(F.lit("straddle"))
    )
    return (
        traced.withColumn("branch", branch)
        .withColumn("increment", increment_rule(lo, hi, p, gap))
        .withColumnRenamed(_SEED, "is_seed")
        .withColumnRenamed(_WRITTEN, "written_us")
        .drop("__prev_max", "__prev_written")
    )


def dwell_trace(
    extents: DataFrame,
    seed: DataFrame | None = None,
    *,
    key=KEY,
    gap: int = GAP_SECONDS,
    ttl: int = TTL_SECONDS,
) -> DataFrame:
    """Apply the rule to every key batch.

    ``extents`` has ``key…, batch_id, batch_time, min_ts, max_ts`` (and may
    carry more columns, passed through). ``seed`` is earlier state:
    ``key…, last_ts, written_us`` with ``written_us`` the write time in unix
    microseconds; a key may appear in it more than once, the latest write wins.

    Adds ``prev``, ``prev_status`` (none, expired, alive), ``branch`` and
    ``increment``. The window partitions by key only, so the exchange carries
    one row per key batch and a key's rows are bounded by its batch count.
    """
    window = dwell_window(extents, seed, key=key, gap=gap, ttl=ttl)
    return window.where(~F.col("is_seed")).drop("is_seed", "written_us", "written_in", "is_last", "next_batch")


def with_visits(trace: DataFrame, key=KEY) -> DataFrame:
    """Number each key's visits: one starts at its first batch and at every reset."""
    w = Window.partitionBy(*key).orderBy("batch_id")
    starts = F.when(
        F.col("branch").isin(*NEW_VISIT_BRANCHES) | F.lag("batch_id").over(w).isNull(), F.lit(1)
    ).otherwise(F.lit(0))
    staged = trace.withColumn("__start", starts)
    running = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.withColumn("visit_no", F.sum("__start").over(running).cast("long")).drop("__start")


def result_rows(trace: DataFrame, with_batch: bool = True) -> DataFrame:
    """The published record of each key batch, plus ``batch_id``."""
    cols = [
        F.col("max_ts").alias("timestamp"),
        F.col("client_mac"),
        F.col("asset_group_id"),
        F.col("increment").alias("orig_row"),
        F.col("asset_group_id").alias("ap_mac"),
    ]
    if with_batch:
        cols.append(F.col("batch_id"))
    return trace.select(*cols)
