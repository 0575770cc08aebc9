"""Web pages in WARC archives: written with repeated payloads stored once, and read back around damage.

Spark writes the archives as files of text: every record is a gzip member of its own, and an
empty member, which decompresses to nothing, stands where a text file has its line ends.
Reading takes archives apart in parallel, one task for each file. Bytes that hold no
whole record do not stop it: they are reported as gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.tables import written
from linger.llm.warc_records import SAME_PAYLOAD, base32_sha1, build_record, read_records
from linger.session import run_folder
from linger.sources.tables import read_table

# A gzip member that holds nothing.
EMPTY_MEMBER = zlib.compress(b"", 6, 31)

# Pages in one archive at most; a task reads a whole archive.
PAGES_PER_ARCHIVE = 10_000

# Payload bytes that leave a reading task at a time.
OUTPUT_BYTES = 1 << 22

RECORD_ID = "urn:page:"

ENTRY = (
    "archive string, offset long, length long, within long, gap string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row as a compressed record."""
    for batch in batches:
        columns = [batch.column(n) for n in ("page_id", "url", "date", "sha1", "length", "refers_to", "body")]
        out, size = [], 0
        for i in range(batch.num_rows):
            page_id, url, date, sha1, length, refers_to, body = (c[i].as_py() for c in columns)
            headers = {
                "WARC-Type": "response" if refers_to is None else "revisit",
                "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha1:{base32_sha1(sha1)}",
                "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
                "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
            }
            out.append(zlib.compress(build_record(headers, body or b"", length) + b"\r\n\r\n", 3, 31))
            size += len(out[-1])
            if size > OUTPUT_BYTES:
                yield pa.record_batch([pa.array(out, pa.binary())], names=["member"])
                out, size = [], 0
        yield pa.record_batch([pa.array(out, pa.binary())], names=["member"])


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as archives in ``folder``, one record for each row.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` is stored; the others revisit it. A null page is empty. Repeated rows of the
    stored page are stored again; pages without ``page_id`` revisit one that has it. White space in
    addresses is escaped.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("body"))
    rows = rows.withColumns({"length": F.octet_length("body").cast("long"), "sha1": F.unhex(F.sha1("body"))})
    # Only the digests of payloads that come twice are joined with the pages.
    stored = rows.where(F.col("length") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages"))
    stored = written(spark, stored.where("pages > 1").select("sha1", "stored"), "repeated-payloads")
    revisits = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = rows.join(stored, "sha1", "left").select(
        "page_id", "url", date.alias("date"), "sha1", "length",
        F.when(revisits, F.col("stored")).alias("refers_to"),
        F.when(~revisits, F.col("body")).alias("body"),
    )
    members = records.mapInArrow(_members, "member binary").select(F.col("member").cast("string"))
    options = {"encoding": "ISO-8859-1", "lineSep": EMPTY_MEMBER.decode("latin-1"), "maxRecordsPerFile": PAGES_PER_ARCHIVE}
    members.write.options(**options).text(folder)


def _entries(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in ENTRY.split(", "))]
        )
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for e in read_records(memoryview(content.as_buffer()) if content.is_valid else b""):
                    name = lambda header: e.headers.get(header, "").strip("<>") or None
                    digest = e.headers.get("warc-payload-digest", "").rpartition(":")[2]
                    rows.append(
                        (path.as_py(), e.offset, e.length, e.within, e.gap, name("warc-type"), name("warc-record-id"), name("warc-refers-to"),
                         name("warc-target-uri"), digest or None, e.payload_bytes, e.payload if with_payload and e.gap is None else None)
                    )
                    size += len(rows[-1][-1] or b"") + 500
                    if size > OUTPUT_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record and every gap of the archives under ``path``, compressed or not.

    A gap has its reason in ``gap`` and the bytes it takes in ``offset`` and ``length``. A revisit has
    no payload; its ``payload_bytes`` are those of the page that it revisits.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_entries(with_payload), ENTRY)


def salvage(spark: SparkSession, path: str, folder: str, with_payload: bool = True) -> tuple[DataFrame, DataFrame]:
    """The archives' records, and the log of gaps set aside, both stored in ``folder``."""
    entries = read_archives(spark, path, with_payload).withColumn("readable", F.col("gap").isNull())
    entries.write.partitionBy("readable").parquet(folder)
    stored = spark.read.schema(entries.schema).parquet(folder)
    return stored.where("readable").drop("readable", "gap"), stored.where("not readable").select("archive", "offset", "length", "within", "gap")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored page to archives and read them back: size, digest and kind of each page's record."""
    folder = run_folder(spark, "web-archives")
    write_archives(spark, read_table(spark, tables_dir, "pages"), f"{folder}/archives")
    records, _ = salvage(spark, f"{folder}/archives", f"{folder}/salvaged", with_payload=False)
    page = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
