"""Quality classifier by importance resampling with hashed n-gram models.

Two generative models of words and word pairs, hashed into a fixed number of
buckets, describe the target (texts labelled good) and the raw corpus. A
document's weight is the ratio of its likelihoods under the two. Documents are
then drawn without replacement in proportion to their weights: the top ones
after adding Gumbel noise to the logarithm of each weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm.ranges import KEY, find_cuts
from linger.llm.tables import written
from linger.llm.text_hashes import WORDS_AND_MARKS, mixed, per_text, text_slices, word_hashes
from linger.sources.tables import read_table

BUCKET_BITS = 16

# Labelled documents used at most, drawn by a hash of their id.
LABELLED = 100_000

# Tokens that a document counts for: weights compare documents of any length on equal terms.
LENGTH = 100

# Losing a good document counts like keeping so many bad ones when the number to draw is set.
GOOD_WORTH = 20

_REPEATED = np.uint64(0xD6E8FEB86659FD93)


def _ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, buckets of words then pairs, bounds of words); a pair's bucket is -1 at a text's end."""
    shift = np.uint64(64 - BUCKET_BITS)
    for row, end, data, bounds in text_slices(column):
        words, first = word_hashes(data, bounds, WORDS_AND_MARKS)
        following = np.append(words[1:], np.uint64(0))
        pairs = np.where(words == following, _REPEATED, mixed(words * np.uint64(3) + following))
        buckets = np.stack([words >> shift, pairs >> shift]).astype(np.int64)
        buckets[1, first[1:][first[1:] > first[:-1]] - 1] = -1
        yield row, end, buckets, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for row, end, buckets, first in _ngrams(batch.column(0)):
            of_target = np.repeat(target[row:end], np.diff(first))
            for x in buckets:
                counts[0] += np.bincount(x[x >= 0], minlength=1 << BUCKET_BITS)
                counts[1] += np.bincount(x[(x >= 0) & of_target], minlength=1 << BUCKET_BITS)
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(seen), *(pa.array(c[seen]) for c in counts)], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each bucket, from every row of ``docs(text, target)``."""
    counted = docs.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, raw, target in counted.collect():
        counts[:, bucket] = raw, target
    smoothed = np.log(counts + 1) - np.log(counts.sum(1, keepdims=True) + (1 << BUCKET_BITS))
    return smoothed[1] - smoothed[0]


def weighed(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight, seed): the mean log ratio of a text's tokens times ``LENGTH``; 0 for a text without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.append(ratios, 0.0)  # the last entry serves bucket -1
        for batch in batches:
            for row, end, buckets, first in _ngrams(batch.column(1)):
                total = per_text(np.add, table[buckets].sum(0), first, 0.0)
                mean = total / np.maximum(1, np.diff(first))
                part = batch.slice(row, end - row)
                yield pa.record_batch([part.column(0), pa.array(mean * LENGTH), part.column(2)], names=["doc_id", "log_weight", "seed"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("seed")).mapInArrow(
        run, "doc_id long, log_weight double, seed long"
    )


def _number_to_draw(weights: DataFrame, labels: DataFrame) -> int:
    """How many documents weigh at least as much as the bound that best parts labelled good from bad ones."""
    known = weights.join(F.broadcast(labels), "doc_id").select("log_weight", "target").toPandas().sort_values("log_weight")
    good, bad = known.target.to_numpy(bool), ~known.target.to_numpy(bool)
    if not good.any() or not bad.any():
        return weights.count()
    cost = np.append(0, np.cumsum(good)) * GOOD_WORTH + np.append(bad[::-1].cumsum()[::-1], 0)
    values = np.r_[-np.inf, known.log_weight.to_numpy(), np.inf]
    best = int(np.argmin(cost))
    bound = (values[best] + values[best + 1]) / 2
    return weights.where(F.col("log_weight") >= float(bound)).count()


def quality_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, selected, seed) for every row of ``docs(doc_id, text, ...)``; ``seed`` is a hash of both.

    ``labels(doc_id, good)`` marks good and bad examples; at most about
    ``LABELLED`` of them are used, and labels that contradict each other are not.
    Both models and the draw cover the whole corpus. The number drawn is that of
    documents on the good side of the labelled ones, or all of them if there is
    nothing to tell good from bad by. Null and empty texts have a log weight of 0.
    Equal rows are drawn together.
    """
    known = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("target"), F.max("good").alias("other"))
    known = known.where("target = other").select(F.col("doc_id").cast("long").alias("doc_id"), "target")
    share = LABELLED / max(1, known.count())
    known = written(spark, known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))), "labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.join(F.broadcast(known), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    weights = written(spark, weighed(texts, log_ratios(marked)), "log-weights")
    drawn = _number_to_draw(weights, known)
    uniform = (F.shiftrightunsigned(F.xxhash64("seed", F.lit(seed)), 12) + 0.5) / (1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    key = F.round(noisy * 1e9).cast(KEY)
    rank = weights.select(key.alias("key"), F.lit(1).alias("size"))
    cut = find_cuts(rank, [weights.count() - drawn])[0]
    return weights.select("doc_id", "log_weight", (key >= F.lit(str(cut.key)).cast(KEY)).alias("selected"), "seed")


def selected_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_sample` selects, as they are."""
    rejected = quality_sample(spark, docs, labels).where("not selected").select(F.col("seed").alias("__seed")).distinct()
    seed = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.join(rejected, seed == F.col("__seed"), "left_anti")


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good: labelled of quality and not toxic. Toxic texts of quality say nothing about quality and are left out."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where("quality = 0 or coalesce(toxic, 0) = 0").select("doc_id", (F.col("quality") == 1).alias("good"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality weight of every stored document and whether the draw selects it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_sample(spark, docs, quality_labels(spark, tables_dir)).drop("seed")
