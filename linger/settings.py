"""Parameters of the dwell job, with the defaults the job has always used."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of the original job: a 120 s processing tick, a 30 minute visit gap
# that is also the lifetime of last-seen state, 15 topic partitions, and an
# intake cap of 2,500 records per second per partition.
BATCH_SECONDS = 120
GAP_SECONDS = 1800
TTL_SECONDS = 1800
PARTITIONS = 15
MAX_RATE_PER_PARTITION = 2500

DEFAULT_GROUP = "dwell-main"
KEY = ("asset_group_id", "client_mac")


@dataclass(frozen=True)
class DwellSettings:
    """Knobs of one dwell run.

    ``gap_seconds`` is the event-time gap that starts a new visit and
    ``ttl_seconds`` the wall-clock lifetime of last-seen state. They are one
    constant in the original job and two parameters here. ``on_error`` says what
    an unreadable record does: ``fail`` stops the run, ``quarantine`` sets it aside.
    """

    batch_seconds: int = BATCH_SECONDS
    gap_seconds: int = GAP_SECONDS
    ttl_seconds: int = TTL_SECONDS
    max_rate_per_partition: int = MAX_RATE_PER_PARTITION
    on_error: str = "fail"

    @property
    def cap_per_batch(self) -> int:
        """Offsets one partition may contribute to a batch."""
        return self.max_rate_per_partition * self.batch_seconds

    def __post_init__(self):
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError(f"on_error must be 'fail' or 'quarantine', not {self.on_error!r}")
        for name in ("batch_seconds", "gap_seconds", "ttl_seconds", "max_rate_per_partition"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


# The stored log holds unreadable records; the jobs over it set them aside.
QUARANTINE = DwellSettings(on_error="quarantine")
