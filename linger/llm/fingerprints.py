"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint retains every shingle hash below a fixed fraction of the hash
range, so it grows with its document, and what it says of overlap holds between
documents of very unequal length. So that short texts have one too, at least the
``LEAST`` smallest hashes stay. Both rules survive merging: the fingerprint of
two texts together is the same rule applied to the union of their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.tables import written
from linger.llm.text_hashes import shingle_sets
from linger.sources.tables import read_table

SHINGLE_WORDS = 5
FRACTION = 1 / 16
LEAST = 32

_CUT = np.uint64(int(FRACTION * 2**64))
_ALL = np.uint64(2**64 - 1)


def retained(hashes: np.ndarray) -> np.ndarray:
    """The part of ascending, distinct ``hashes`` that a fingerprint keeps."""
    return hashes[: max(LEAST, int(np.searchsorted(hashes, _CUT)))]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both documents together."""
    return retained(np.union1d(a, b))


def _reach(kept: np.ndarray) -> np.uint64:
    """The hash up to which a fingerprint holds everything that its document has."""
    if len(kept) < LEAST:
        return _ALL
    return max(kept[-1], _CUT)


def _comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    reach = min(_reach(a), _reach(b))
    a, b = a[a <= reach], b[b <= reach]
    return a, b, len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 if neither document has a word."""
    a, b, shared = _comparable(a, b)
    together = len(a) + len(b) - shared
    return shared / together if together else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first document's shingles that the second has too; 1 if it has none."""
    a, _, shared = _comparable(a, b)
    return shared / len(a) if len(a) else 1.0


def to_text(kept: np.ndarray) -> str:
    """16 hex digits for each hash, ascending."""
    return kept.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def _sketches(column: pa.Array) -> list[np.ndarray]:
    return [retained(h[x:y]) for _, _, h, b in shingle_sets(column, SHINGLE_WORDS) for x, y in zip(b[:-1], b[1:])]


def fingerprinted(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``columns`` maps the text's name to the new one's.

    A text that is null, empty or only white space has the empty fingerprint.
    """
    places = [docs.columns.index(c) for c in columns]
    schema = docs.drop(*columns.values()).withColumns({c: F.lit("") for c in columns.values()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([to_text(k) for k in _sketches(batch.column(p))], pa.string()) for p in places]
            kept = [i for i, c in enumerate(batch.schema.names) if c not in columns.values()]
            names = [batch.schema.names[i] for i in kept] + list(columns.values())
            yield pa.record_batch([*(batch.column(i) for i in kept), *new], names=names)

    return docs.mapInArrow(run, schema)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the text of the one after it, which the last row of a task lacks.

    ``edge`` is 1 for the first row, 2 for the last and 3 for one that is both.
    """
    part, edge, ids, texts = TaskContext.get().partitionId(), 1, None, None

    def rows(following: pa.Array, last: int) -> pa.RecordBatch:
        n = len(following)
        edges = np.zeros(n, np.int32)
        edges[0] = edge
        edges[-1] += last
        columns = [ids.slice(0, n), texts.slice(0, n), following, pa.array(np.full(n, part, np.int32)), pa.array(edges)]
        return pa.record_batch(columns, names=["doc_id", "text", "next_text", "part", "edge"])

    for batch in batches:
        if batch.num_rows:
            ids = batch.column(0) if ids is None else pa.concat_arrays([ids, batch.column(0)])
            texts = batch.column(1) if texts is None else pa.concat_arrays([texts, batch.column(1)])
            if len(ids) > 1:
                yield rows(texts.slice(1), 0)
                edge = 0
            ids, texts = ids.slice(len(ids) - 1), texts.slice(len(texts) - 1)
    if ids is not None:
        yield rows(pa.nulls(1, texts.type), 2)


def beside_next(spark: SparkSession, docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs(doc_id, text)`` with ``next_text``, the text of the next smaller ``doc_id``; the smallest is followed by the largest.

    Rows are exchanged once, by ranges of ``doc_id``, as many as the session has
    shuffle partitions, and pass through each task in order. Only the last row of
    a range waits for the first of the next one. Rows with equal ids follow each
    other by a hash of their texts. ``work`` goes row by row and keeps columns it does not know.
    """
    order = [F.desc("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, next_text string"
    followed = ordered.mapInArrow(_followed, f"{schema}, part int, edge int").withColumn("edge_text", F.when(F.col("edge") > 0, F.col("text")))
    # Hexadecimal digits take half the space under a coding by frequency.
    done = written(spark, work(followed), "documents-beside-next", compression="zstd")
    # One row for each range; the last range is followed by the first.
    heads = done.where("edge in (1, 3)").select("part", F.col("edge_text").alias("next_text"))
    ranges = heads.select("part").selectExpr("part", "coalesce(lead(part) over (order by part), min(part) over ()) as next_part")
    tails = done.where("edge >= 2").select("doc_id", F.col("edge_text").alias("text"), "part").join(ranges, "part")
    tails = tails.join(heads.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "text", "next_text")
    return done.where("edge < 2").drop("part", "edge", "edge_text").unionByName(work(tails))


def _likeness_to(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, edited, following = ([from_text(x) for x in batch.column(c).to_pylist()] for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
        near = [pa.array([likeness(a, b) for a, b in zip(own, other)], pa.float64()) for other in (edited, following)]
        kept = batch.drop_columns(["next_fingerprint"])
        yield pa.record_batch([*kept.columns, *near], names=[*kept.schema.names, "near_edited", "near_next"])


def edited_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``texts(text, next_text, ...)`` and of each text with its last third replaced by the beginning of the next one."""
    texts = texts.withColumns({"n_chars": F.length("text").cast("long"), "third": F.expr("cast(length(text) div 3 as int)")})
    texts = texts.withColumn("edited", F.concat(F.expr("left(text, length(text) - third)"), F.expr("left(next_text, third)")))
    texts = texts.withColumn("edited_sha256", F.sha2("edited", 256)).drop("third")
    sketched = fingerprinted(texts, {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"})
    sketched = sketched.drop("text", "edited", "next_text")
    near = sketched.drop("next_fingerprint").withColumns({"near_edited": F.lit(0.0), "near_next": F.lit(0.0)})
    return sketched.mapInArrow(_likeness_to, near.schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edited version has its last third replaced by the beginning of the next
    document, which shows how the estimate follows a known change.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return beside_next(spark, docs, edited_likeness).select(columns)
