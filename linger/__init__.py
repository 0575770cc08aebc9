"""Presence and dwell-time analytics on Spark.

Access points report that they heard a device: a *sighting*. This package turns
those sightings, raw JSON records in a partitioned log or typed rows in an
archive, into the seconds each device stayed at each site, batch by batch. It
follows one rule for visit gaps, late data and expiring last-seen state, and it
keeps the consumer offsets that let a run resume. The same DataFrame step runs
over stored tables and over a Structured Streaming source.

Layout:

* ``sources``   readers for the log, the archive and the state tables
* ``functions`` column expressions: batches, keys, payload decoding, encoding
* ``operators`` DataFrame steps: extents, the dwell rule, state, offsets, rollups
* ``plans``     named jobs of (spark, tables_dir) that return a DataFrame
* ``streaming`` the continuous job built on ``foreachBatch``
"""

from linger.settings import DwellSettings

__all__ = ["DwellSettings"]
