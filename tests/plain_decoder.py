"""A plain-Python decoder of sighting payloads, used to check the Spark one row by row."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

NUMBER_FIELDS = {"timestamp": 64, "freq": 32, "signal": 32, "associated": 32}
STRING_FIELDS = [
    "ap_mac", "client_mac", "bssid", "organization_id", "group_id",
    "asset_group_id", "province", "city", "district",
]
_DIGITS = re.compile("[0-9]+")


class NumberText(str):
    """A JSON number as it stands in the text."""


class _Bad(Exception):
    def __init__(self, reason):
        self.reason = reason


def _number(value, bits):
    if value is None or value == "":
        return 0
    if isinstance(value, bool):
        raise _Bad("bad_number")
    if isinstance(value, NumberText):
        try:
            out = int(Decimal(value))
        except (InvalidOperation, ValueError, OverflowError):
            raise _Bad("bad_number")
    elif isinstance(value, str):
        if not _DIGITS.fullmatch(value):
            raise _Bad("bad_number")
        out = int(value)
    else:
        raise _Bad("bad_number")
    if not -(2 ** (bits - 1)) <= out < 2 ** (bits - 1):
        raise _Bad("bad_number")
    return out


def decode(value):
    """(reason, fields) of one stored value; fields is None for unreadable records."""
    if value is None:
        return "null_value", None
    if value == "":
        return "empty", None
    text = value.lower()
    try:
        doc = json.loads(text, parse_float=NumberText, parse_int=NumberText, object_pairs_hook=dict)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    fields = {}
    try:
        for name, bits in NUMBER_FIELDS.items():
            fields[name] = _number(doc.get(name), bits)
    except _Bad as bad:
        return bad.reason, None
    for name in STRING_FIELDS:
        v = doc.get(name)
        if isinstance(v, (dict, list)):
            return "bad_string", None
        if v is None:
            fields[name] = None
        elif isinstance(v, bool):
            fields[name] = "true" if v else "false"
        else:
            fields[name] = str(v)
    if fields["timestamp"] == 0:
        return "no_timestamp", fields
    return None, fields
