"""Column expressions shared by the jobs. All are built-in Spark functions."""

from linger.functions.batches import arrival_batch, floor_div, unix_seconds_exact
from linger.functions.keys import (
    legacy_key_text,
    legacy_parts,
    lower_key,
    split_state_key,
)
from linger.functions.messages import result_json
from linger.functions.payload import decode_payload, normalize_payload

__all__ = [
    "arrival_batch",
    "floor_div",
    "unix_seconds_exact",
    "legacy_key_text",
    "legacy_parts",
    "lower_key",
    "split_state_key",
    "result_json",
    "decode_payload",
]
