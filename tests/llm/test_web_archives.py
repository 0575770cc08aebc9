"""Archives written and read back, whole and deliberately damaged."""

import base64
import glob
import gzip
import hashlib
import random

import pytest

from linger.llm import web_archives as wa
from linger.llm.warc_records import build_record, read_records
from linger.session import run_folder


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name, payload):
    """A made-up record with its end."""
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    return build_record(headers, payload, len(payload)) + b"\r\n\r\n"


def names(data):
    return [e.headers["warc-record-id"].strip("<>") if e.gap is None else None for e in read_records(data)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "members"])
def test_every_record_outside_the_damage_is_recovered(pack):
    rng = random.Random(2)
    payloads = [rng.randbytes(rng.randrange(600)) + b"\r\n\r\nWARC/1.1\r\nnot a record" * (i % 3 == 0) for i in range(12)]
    packed = [pack(record(f"r{i}", p)) for i, p in enumerate(payloads)]
    whole = b"".join(packed)
    starts = [sum(map(len, packed[:i])) for i in range(len(packed) + 1)]
    assert names(whole) == [f"r{i}" for i in range(12)]
    assert [e.payload for e in read_records(whole)] == payloads
    for _ in range(150):
        i = rng.randrange(12)
        # a member's checksum covers all of it, a plain record's digest its payload
        a = rng.randrange(starts[i] if pack is gzip.compress else starts[i + 1] - len(payloads[i]) - 4, starts[i + 1])
        b = min(starts[i + 1], a + rng.randrange(1, 40))
        kind = rng.choice(["cut", "junk", "more"])
        damage = b"" if kind == "cut" else rng.randbytes(b - a) if kind == "junk" else whole[a:b] + b"\0junk"
        got = names(whole[:a] + damage + whole[b:])
        assert [n for n in got if n] in ([f"r{j}" for j in range(12) if j != i], [f"r{j}" for j in range(12)])
        assert len(got) <= 14


def test_gaps_are_reported_with_their_place():
    first, second, third = (record(f"r{i}", b"x" * 50) for i in range(3))
    entries = list(read_records(first + second[:-20] + b"\r\n" + third))
    assert [(e.offset, e.length, e.gap) for e in entries][1] == (len(first), len(second) - 18, "wrong content length")
    assert names(b"") == [] and names(b"junk") == [None] and names(first[:-9]) == [None]


def test_records_before_the_damage_in_a_shared_member_are_kept():
    data = gzip.compress(b"".join(record(f"r{i}", random.Random(i).randbytes(20_000)) for i in range(9)))
    cut = data[:120_000] + data[120_100:] + gzip.compress(record("last", b""))
    got = names(cut)
    assert got[:4] == ["r0", "r1", "r2", "r3"] and got[-2:] == [None, "last"]


def test_written_pages_come_back(spark):
    rows = [(1, "http://a.example/ b\r\nX: y", "same é"), (2, None, "same é"), (3, "u", "same é"), (4, "u", None), (5, "u", ""), (6, "u", "alone" * 9999), (None, "u", "same é"), (7, "u", "7")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id int, url string, html string, sha1 string")
    folder = run_folder(spark, "archives")
    wa.write_archives(spark, pages, f"{folder}/a")
    records, gaps = wa.salvage(spark, f"{folder}/a", f"{folder}/b")
    got = {r.record_id: r for r in records.collect()}
    assert gaps.count() == 0 and len(got) == 8
    refers = {i: r.refers_to for i, r in got.items()}
    assert refers == {f"urn:page:{i}": to and f"urn:page:{to}" for i, to in {1: 3, 2: 3, 3: None, 4: 5, 5: None, 6: None, 7: None, "": 3}.items()}
    for page_id, _, html in rows:
        r, payload = got[f"urn:page:{page_id or ''}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest, r.record_type) == (len(payload), digest(payload), "revisit" if r.refers_to else "response")
        assert r.payload == (b"" if r.refers_to else payload)
    assert got["urn:page:1"].target_uri == "http://a.example/%20b%0D%0AX:%20y" and got["urn:page:2"].target_uri is None
    text = b"".join(gzip.open(f.removeprefix("file:")).read() for f in glob.glob(f"{folder}/a/part-*"))
    assert text.count(b"WARC-Type: response") == 4


def test_short_payloads_are_always_stored(spark):
    pages = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "page_id long, html string").selectExpr("*", "'u' url")
    folder = run_folder(spark, "archives")
    wa.write_archives(spark, pages, folder, least_bytes=3)
    assert wa.read_archives(spark, folder).where("record_type = 'revisit'").select("record_id").collect() == [("urn:page:3",)]
    wa.write_archives(spark, pages.limit(0), f"{folder}-empty")
    assert wa.read_archives(spark, f"{folder}-empty").count() == 0


def test_stored_pages(spark, sf0001):
    got = {r.page_id: r for r in wa.archived_pages(spark, sf0001).collect()}
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    assert len(got) == len(pages)
    for p in pages:
        payload = (p.html or "").encode()
        assert got[p.page_id][1:3] == (len(payload), digest(payload))
