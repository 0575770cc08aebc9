"""The intake cap: which batch takes in a record when a partition may bring only so many to each.

A batch takes the smallest offsets that have arrived and were not taken before. So in order of
offset, each record goes to the first batch from its arrival on that smaller offsets left room in.
Neighbouring offsets that arrived together are placed together, as a run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linger.operators.offset_ranges import PART, offset_runs, with_range

_TAKEN = "topic string, partition int, block long, from_offset long, until_offset long, taken_in long"


def _first_fit(cap: int):
    def place(runs: pd.DataFrame) -> pd.DataFrame:
        """Runs of one partition in order of offset, cut where a batch is full."""
        taken: dict[int, int] = {}
        following: dict[int, int] = {}
        out = []
        for r in runs.sort_values("from_offset").itertuples(index=False):
            start, batch = r.from_offset, r.arrived_in
            while start < r.until_offset:
                passed = []
                while batch in following:
                    passed.append(batch)
                    batch = following[batch]
                following.update(dict.fromkeys(passed, batch))
                count = min(cap - taken.get(batch, 0), r.until_offset - start)
                out.append((r.topic, r.partition, r.block, start, start + count, batch))
                taken[batch] = taken.get(batch, 0) + count
                if taken[batch] == cap:
                    following[batch] = batch + 1
                start += count
        return pd.DataFrame(out, columns=[c.split()[0] for c in _TAKEN.split(", ")])

    return place


def with_intake(records: DataFrame, cap: int, folder: str) -> DataFrame:
    """``records(topic, partition, offset, arrived_in, ...)``, each stored position once, with ``taken_in``: the batch that takes it in.

    Where no batch exceeds the cap, records are taken in as they arrive and nothing is placed.
    """
    positions = records.select(*PART, "offset", "arrived_in").distinct()
    busiest = positions.groupBy(*PART, "arrived_in").count().agg(F.max("count")).first()[0]
    if busiest is None or busiest <= cap:
        return records.withColumn("taken_in", F.col("arrived_in"))
    # Only runs, a few for each batch and partition, are placed one after another.
    runs = offset_runs(positions, "arrived_in")
    runs.groupBy(*PART).applyInPandas(_first_fit(cap), _TAKEN).write.mode("overwrite").parquet(folder)
    placed = with_range(records, records.sparkSession.read.schema(_TAKEN).parquet(folder), "inner")
    return placed.select(*records.columns, "taken_in")
