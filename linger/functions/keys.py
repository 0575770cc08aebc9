"""Presence keys: the two-column key and the old text key.

The key of a sighting is ``(asset_group_id, client_mac)``: sightings from every
access point of a site merge. Ids are lower-cased with Unicode rules and never
trimmed; a MAC with colons stays distinct from the same MAC without. A missing
part is SQL null and is a key value of its own.

The old job instead kept one text key, ``site + ":" + device`` with a missing
part written as the text ``null``, and split it on ``:`` to publish. That
truncates a MAC written with colons to its first two digits and lets different
pairs collide. ``legacy_*`` reproduces it for consumers that still depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def lower_key(value: Column) -> Column:
    return F.lower(value)


def legacy_key_text(asset_group_id: Column, client_mac: Column) -> Column:
    """The old text key ``site:device``, a null part written as ``null``."""
    return F.concat(
        F.coalesce(asset_group_id, F.lit(NULL_TEXT)),
        F.lit(":"),
        F.coalesce(client_mac, F.lit(NULL_TEXT)),
    )


def _after_first_colon(text: Column) -> Column:
    return F.get(F.split(text, ":", 2), 1)


def legacy_parts(key_text: Column) -> tuple[Column, Column]:
    """Site and device as the old job split its key.

    Site is the text before the first ``:`` (all of it without one). Device is
    the text between the first and second ``:``, or to the end without a second
    one; null when nothing follows the first ``:``.
    """
    site = F.substring_index(key_text, ":", 1)
    rest = _after_first_colon(key_text)
    device = F.when(rest.isNull() | (rest == ""), F.lit(None).cast("string")).otherwise(
        F.substring_index(rest, ":", 1)
    )
    return site, device


def full_device(key_text: Column) -> Column:
    """All text after the first ``:``, null without one."""
    return _after_first_colon(key_text)


def split_state_key(key_text: Column) -> tuple[Column, Column]:
    """Site and full device of a stored state key, at its first ``:``.

    Colons inside the MAC are kept. A part that is exactly the text ``null``
    stands for a missing value, as the store wrote it.
    """
    site = F.substring_index(key_text, ":", 1)
    device = _after_first_colon(key_text)

    def unnull(c: Column) -> Column:
        return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)

    return unnull(site), unnull(device)
