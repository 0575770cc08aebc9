"""Last-seen state as a table.

The original job kept one store entry per text key holding the last batch
maximum, renewed with a lifetime on every write. Here state is a table with
one row per key: ``asset_group_id, client_mac, last_ts, written_at, batch_id``.
A run reads the previous version and writes a new one; expiry is a filter on
``written_at`` against the run's processing clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linger.functions.keys import split_state_key
from linger.settings import KEY, TTL_SECONDS


def snapshot_entries(snapshot: DataFrame) -> DataFrame:
    """Split stored text keys into ``asset_group_id, client_mac`` at the first ``:``."""
    site, device = split_state_key(F.col("state_key"))
    return snapshot.select(
        site.alias("asset_group_id"),
        device.alias("client_mac"),
        F.col("last_ts"),
        F.col("written_at"),
    )


def as_seed(state: DataFrame) -> DataFrame:
    """State rows in the form the dwell rule reads: ``key…, last_ts, written_us``, and the batch that wrote them."""
    batch = F.col("batch_id") if "batch_id" in state.columns else F.lit(None)
    return state.select(*KEY, "last_ts", F.unix_micros("written_at").alias("written_us"), batch.cast("long").alias("written_in"))


def alive_at(written_at: Column, at_seconds: Column, ttl: int = TTL_SECONDS) -> Column:
    """State written at ``written_at`` is still alive at ``at_seconds`` (inclusive)."""
    return at_seconds.cast("long") * F.lit(1_000_000) - F.unix_micros(written_at) <= F.lit(int(ttl) * 1_000_000)


def upsert_state(
    extents: DataFrame,
    previous: DataFrame | None = None,
    *,
    horizon: Column | None = None,
    ttl: int = TTL_SECONDS,
) -> DataFrame:
    """Merge a run's key batches into earlier state: the last write wins.

    A key seen in the run takes the max of its latest batch, even when that is
    older than what was stored, written at that batch's ``batch_time``. Other
    keys keep their earlier entry. Entries older than ``ttl`` at ``horizon``
    (default: the run's latest ``batch_time``) are dropped.

    One aggregate by key over both inputs; no join.
    """
    fresh = extents.select(
        *KEY,
        F.col("max_ts").alias("last_ts"),
        F.timestamp_seconds(F.col("batch_time")).alias("written_at"),
        F.col("batch_id"),
        F.lit(True).alias("__from_run"),
    )
    if previous is not None:
        carried = previous.select(
            *KEY,
            "last_ts",
            "written_at",
            (F.col("batch_id") if "batch_id" in previous.columns else F.lit(None)).cast("long").alias("batch_id"),
            F.lit(False).alias("__from_run"),
        )
        rows = fresh.unionByName(carried)
    else:
        rows = fresh
    order = F.struct(F.col("__from_run"), F.col("batch_id"), F.col("written_at"), F.col("last_ts"))
    latest = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("last_ts", "written_at", "batch_id"), order).alias("s")
    )
    state = latest.select(*KEY, "s.last_ts", "s.written_at", "s.batch_id")
    if horizon is None:
        horizon = extents.select(F.max("batch_time")).scalar()
    return state.where(alive_at(F.col("written_at"), horizon, ttl))


def state_from_window(window: DataFrame, horizon: Column, ttl: int = TTL_SECONDS) -> DataFrame:
    """New state from :func:`linger.operators.dwell.dwell_window`: each key's last row.

    Equal to :func:`upsert_state` over the same input and seed, without a second
    exchange: the window already holds every key's rows in order. A run without
    records has no horizon and leaves the state as it was.
    """
    last = window.where(F.col("is_last")).select(
        *KEY,
        F.col("max_ts").alias("last_ts"),
        F.timestamp_micros(F.col("written_us")).alias("written_at"),
        F.when(F.col("is_seed"), F.col("written_in")).otherwise(F.col("batch_id")).alias("batch_id"),
    )
    return last.where(horizon.isNull() | alive_at(F.col("written_at"), horizon, ttl))


def written_entries(window: DataFrame) -> DataFrame:
    """The entries that a run itself leaves: the last batch of each key in :func:`linger.operators.dwell.dwell_window`."""
    return window.where("is_last and not is_seed").select(
        *KEY, F.col("max_ts").alias("last_ts"), F.timestamp_micros("written_us").alias("written_at"), "batch_id"
    )


def state_changes(window: DataFrame, first: Column, until: Column, expires_in: Column, ttl: int = TTL_SECONDS) -> DataFrame:
    """``key…, batch_id, change, last_ts``: what each batch of a run changes in the state.

    A batch sets the entries of its keys. An entry that is not set again expires in the first batch
    more than ``ttl`` seconds after it was written: ``expires_in``, or the run's ``first`` one if that
    is later. ``until`` is the time of the run's last batch.
    """
    batch = F.when(F.col("change") == "set", F.col("batch_id")).otherwise(F.greatest(expires_in, first)).cast("long")
    due = F.col("written_us") + int(ttl) * 1_000_000 < until * 1_000_000
    # an earlier entry with a later one beside it in the state was renewed before the run
    kept_to_the_end = F.col("is_last") | (F.col("next_batch") > F.greatest(expires_in, first))
    changes = F.filter(
        F.array(F.when(~F.col("is_seed"), F.lit("set")), F.when(due & kept_to_the_end, F.lit("expire"))), lambda c: c.isNotNull()
    )
    listed = window.select("*", F.explode(changes).alias("change"))
    return listed.select(*KEY, batch.alias("batch_id"), "change", F.when(F.col("change") == "set", F.col("max_ts")).alias("last_ts"))


def expiry_events(extents: DataFrame, ttl: int = TTL_SECONDS) -> DataFrame:
    """Each key batch whose state runs out before the key's next batch renews it.

    ``last_ts`` is the state the batch wrote and ``expires_at`` the processing
    time at which it lapses; the key's last batch always lapses.
    """
    w = Window.partitionBy(*KEY).orderBy("batch_id")
    next_time = F.lead("batch_time").over(w)
    return (
        extents.withColumn("__next", next_time)
        .where(F.col("__next").isNull() | (F.col("__next") - F.col("batch_time") > F.lit(int(ttl))))
        .select(
            *KEY,
            "batch_id",
            F.col("max_ts").alias("last_ts"),
            (F.col("batch_time") + F.lit(int(ttl))).cast("long").alias("expires_at"),
        )
    )
