"""Fixed schemas of the tables the jobs read and write.

Nothing is inferred: a stream or a reader declares these up front.
"""

from pyspark.sql import types as T

# The raw record log of the sighting topic, one row per stored record.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The 13 fields of one sighting, in the order of the original record.
# Fields absent from a payload are null (strings) or 0 (numbers).
SIGHTING_NUMBER_FIELDS = {
    "timestamp": T.LongType(),
    "freq": T.IntegerType(),
    "signal": T.IntegerType(),
    "associated": T.IntegerType(),
}
SIGHTING_FIELDS = [
    ("ap_mac", T.StringType()),
    ("timestamp", T.LongType()),
    ("freq", T.IntegerType()),
    ("signal", T.IntegerType()),
    ("associated", T.IntegerType()),
    ("client_mac", T.StringType()),
    ("bssid", T.StringType()),
    ("organization_id", T.StringType()),
    ("group_id", T.StringType()),
    ("asset_group_id", T.StringType()),
    ("province", T.StringType()),
    ("city", T.StringType()),
    ("district", T.StringType()),
]
SIGHTING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SIGHTING_FIELDS])

ARCHIVE_SCHEMA = T.StructType(SIGHTING_SCHEMA.fields + [T.StructField("arrival", T.TimestampType())])

# Snapshot of the last-seen store: text key "site:device", last event time,
# and when the entry was written.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("state_key", T.StringType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Last-seen state as the jobs keep it: one row per key.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("asset_group_id", T.StringType()),
        T.StructField("client_mac", T.StringType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)

COMMITTED_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# The published result record. ``orig_row`` holds dwell seconds and ``ap_mac``
# a copy of the site id: the names are kept for existing consumers.
RESULT_FIELDS = ["timestamp", "client_mac", "asset_group_id", "orig_row", "ap_mac"]
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("client_mac", T.StringType()),
        T.StructField("asset_group_id", T.StringType()),
        T.StructField("orig_row", T.LongType()),
        T.StructField("ap_mac", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
