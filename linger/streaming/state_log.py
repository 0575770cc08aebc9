"""Last-seen state as a log of changes.

A micro-batch writes the entries of its own keys and nothing else. Every ``MERGE_EVERY`` micro-batches
the entries still alive are merged into one table. Changes and merged tables go round a fixed
number of places, so what no restart needs is written over: a repeated micro-batch reads what
the ones before it left, which is still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.operators.state import alive_at
from linger.schemas import STATE_SCHEMA
from linger.settings import KEY, TTL_SECONDS

MERGE_EVERY = 30


class StateLog:
    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame | None = None, ttl: int = TTL_SECONDS, merge_every: int = MERGE_EVERY):
        self.spark, self.folder, self.initial, self.ttl, self.merge_every = spark, folder, initial, ttl, merge_every

    def _changes(self, epoch: int) -> str:
        return f"{self.folder}/changes/place={epoch % self.merge_every}"

    def _merged(self, epoch: int) -> str:
        """The table merged just before ``epoch``."""
        return f"{self.folder}/merged/place={epoch // self.merge_every % 2}"

    def before(self, epoch: int, at: int | None = None) -> DataFrame | None:
        """Entries that micro-batch ``epoch`` may read, alive at ``at``. A key may have several; the one written last counts."""
        first = epoch // self.merge_every * self.merge_every
        paths = [self._merged(epoch)] * bool(first) + [self._changes(n) for n in range(first, epoch)]
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else None
        if not first and self.initial is not None:
            initial = self.initial
            if "batch_id" not in initial.columns:
                initial = initial.withColumn("batch_id", F.lit(None).cast("long"))
            initial = initial.select(*STATE_SCHEMA.fieldNames())
            rows = initial if rows is None else initial.unionByName(rows)
        return rows if rows is None or at is None else rows.where(alive_at(F.col("written_at"), F.lit(at), self.ttl))

    def current(self, epoch: int, at: int | None = None) -> DataFrame:
        """One row for each key alive after the micro-batches before ``epoch``."""
        rows = self.before(epoch, at)
        return self.spark.createDataFrame([], STATE_SCHEMA) if rows is None else newest(rows)

    def write(self, epoch: int, changes: DataFrame, at: int | None) -> None:
        """Store the entries that micro-batch ``epoch`` wrote; ``at`` is the time of its last batch."""
        changes.select(*STATE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self._changes(epoch))
        if (epoch + 1) % self.merge_every == 0:
            written = self.spark.read.schema(STATE_SCHEMA).parquet(self._changes(epoch))
            earlier = self.before(epoch, at)
            alive = newest(written if earlier is None else earlier.unionByName(written))
            alive.write.mode("overwrite").parquet(self._merged(epoch + 1))


def newest(entries: DataFrame) -> DataFrame:
    """The entry of each key that was written last. Entries from before the job, without a batch, count as written first."""
    order = F.struct(F.col("batch_id").isNotNull(), "batch_id", "written_at", "last_ts")
    found = entries.groupBy(*KEY).agg(F.max_by(F.struct("last_ts", "written_at", "batch_id"), order).alias("s"))
    return found.select(*KEY, "s.*")
