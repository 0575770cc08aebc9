"""The published JSON message of a result row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.schemas import RESULT_FIELDS


def result_json(df: DataFrame) -> Column:
    """``{"timestamp":…,"client_mac":…,"asset_group_id":…,"orig_row":…,"ap_mac":…}``.

    Fields in that order, no white space, integers as integers and nulls
    written out rather than omitted.
    """
    return F.to_json(F.struct(*[df[c] for c in RESULT_FIELDS]), {"ignoreNullFields": "false"})
