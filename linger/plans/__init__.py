"""Named jobs. Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the stored tables as ``<name>.parquet``. Modules:

* ``archive``  dwell over the typed sighting archive, and its diagnostics
* ``reports``  rollups of the dwell results: hourly, daily, visits, occupancy
* ``records``  the raw log: batches, decoding, quarantine, validation
* ``runs``     the dwell job over the log: plain, seeded, resumed, capped, legacy
* ``offsets``  consumer progress: ledger, restart offsets, lag, drift
"""
