"""Payload decoding: crafted payloads, and whole tables against a plain-Python decoder."""

import os

import pytest

from linger.functions.payload import decode_payload

from .plain_decoder import decode

# Payloads made up for this test, covering each way a record can be bad.
PAYLOADS = [
    '{"Ap_mac":"0A0000000001","Timestamp":1700000140,"Client_mac":"02AABBCCDD01","Asset_group_id":"AG1"}',
    '{"Timestamp":1,"timestamp":2,"client_mac":"x"}',
    '{"timestamp":"5"}',
    '{"timestamp":5.9,"signal":-61.7}',
    '{"timestamp":""}',
    '{"timestamp":null}',
    '{}',
    '{"client_mac":12,"timestamp":3}',
    '{"timestamp":"abc"}',
    '{"timestamp":true}',
    '{"timestamp":7,"client_mac":{"a":1}}',
    '{"timestamp":7,"city":["x"]}',
    '{"timestamp":7,"district":"\\u00D8st"}',
    '{"timestamp":7,"vendor_ie":"abcdef","extra":{"nested":[1,2]}}',
    '{"timestamp":7',
    "{'timestamp':7}",
    "[1,2]",
    "null",
    "",
    None,
    '{"timestamp":7} trailing',
    '{"freq":99999999999,"timestamp":7}',
    '  {"timestamp":8}  ',
]


def test_crafted_payloads_match_plain_python(spark):
    rows = [("t", 0, i, None, v) for i, v in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival timestamp, value string")
    got = {r.offset: r for r in decode_payload(df).collect()}
    for i, v in enumerate(PAYLOADS):
        reason, fields = decode(v)
        g = got[i]
        assert g.reason == reason, v
        if fields is not None:
            assert {k: getattr(g, k) for k in fields} == fields, v


def test_text_must_be_one_object_and_numbers_keep_their_text(spark):
    # Made up, with the expected reason or the expected device.
    cases = {
        '{"timestamp":7}{"timestamp":8}': "malformed",
        '{"timestamp":7} junk }': "malformed",
        '{"timestamp":7} }': "malformed",
        '{"timestamp":7},{"timestamp":8}': "malformed",
        "null x": "malformed",
        "[1] x": "malformed",
        '{"timestamp":"12\\n"}': "bad_number",
        '{"timestamp":7,"client_mac":1.50}': ("1.50",),
        '{"timestamp":7,"client_mac":1e3}': ("1e3",),
        '{"timestamp":7,"Client_MAC": 22334455E612}': ("22334455e612",),
        '{"timestamp":7,"client_mac":"1.50","city":2}': ("1.50",),
        '{"client_mac":3,"timestamp":7,"client_mac":null}': (None,),
        '{"timestamp":7,"client_mac":5,"extra":{"client_mac":9}}': ("5",),
        '{"extra":{"client_mac":9},"timestamp":7,"client_mac":5.0}': ("5.0",),
        '{"timestamp":7,"client_mac":-5,"extra":[{"client_mac":9},"\\"client_mac\\":8"]}': ("-5",),
        '{"timestamp":7,"client_mac":5,"city":"\\"client_mac\\": 8","x":true}': ("5",),
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.reason or (r.client_mac,) for r in decode_payload(df).collect()}
    assert got == cases


def test_case_can_be_kept(spark):
    # Made up, with the expected device and city.
    cases = {
        '{"Timestamp":7,"Client_MAC":"02aaBB","CITY":"Øst \\"City\\": \\u00D8"}': ("02aaBB", 'Øst "City": Ø'),
        '{"Client_MAC":"A","client_mac":"B","Client_Mac":"C","timestamp":7}': ("C", None),
        '{"timestamp":7,"Client_mac":1E3,"city":{"a":"B"}}': "bad_string",
        '{"timestamp":7,"Client_mac":1E3,"city":"Ab 1"}': ("1E3", "Ab 1"),
        '{"timestamp":7,"client_mac":"AB","bssid":NULL}': ("ab", None),
        '{"timestamp":7,"client_mac":"AB"': "malformed",
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.reason or (r.client_mac, r.city) for r in decode_payload(df, keep_case=True).collect()}
    assert got == cases


def test_escapes_decode_after_lower_casing(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, None, '{"timestamp":7,"district":"\\u00D8st"}')],
        "topic string, partition int, offset long, arrival timestamp, value string",
    )
    assert decode_payload(df).collect()[0].district == "Øst"


def test_fail_mode_passes_a_clean_log(spark):
    # made-up records, all readable
    rows = [("t", 0, i, None, f'{{"timestamp":{100 + i},"client_mac":"m{i}"}}') for i in range(5)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival timestamp, value string")
    from linger.functions.payload import fail_on_unreadable

    assert fail_on_unreadable(decode_payload(df)).where("reason is null").count() == 5
