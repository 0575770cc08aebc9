"""Readers for the record log, the sighting archive and the state tables."""

from linger.sources.tables import (
    read_archive,
    read_committed,
    read_ledger,
    read_log,
    read_snapshot,
    read_table,
)
from linger.sources.log import deliver_records, distinct_records, log_stream

__all__ = [
    "read_archive",
    "read_committed",
    "read_ledger",
    "read_log",
    "read_snapshot",
    "read_table",
    "distinct_records",
    "log_stream",
    "deliver_records",
]
