"""Best-fit packing of tokenized documents into sequences of fixed length.

Packing looks at the histogram of piece lengths alone. Its configuration linear
program, how often to use each way of filling a sequence so that all lengths are
covered, is solved approximately by multiplicative weights: lengths have prices,
a knapsack dynamic program finds the configurations of highest price, and prices
fall as their lengths get covered. Rounding down leaves a few pieces of each
length, which are packed largest first. The outcome is a list of patterns and
how often each is used; every piece finds its place from its rank among the
pieces of its length, so no step gathers sequences or pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linger.llm.tables import written
from linger.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters from which a text goes to the slower encoder. The fast one gives up on
# about a million white space characters in a row; the ids of both are the same.
LONG_TEXT = 500_000

# The pieces of one length are numbered in groups, since one length may hold most pieces: so many
# groups at least, and one for so many pieces.
GROUPS = 64
PIECES_PER_GROUP = 1 << 24

ROUNDS = 24
NEAR_BEST = 0.02
PRICE_STEP = 0.5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def long_text_encoding(path: str) -> Tokenizer:
    """The same vocabulary from the .json file beside ``path``."""
    tokenizer = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None, path: str) -> np.ndarray:
    """A document's ids and the separator. Control strings in a text are ordinary text."""
    text = text or ""
    if len(text) < LONG_TEXT:
        ids = encoding(path).encode_ordinary(text)
    else:
        ids = long_text_encoding(path).encode(text, add_special_tokens=False).ids
    return np.array([*ids, SEPARATOR], "<u4")


def cut_points(length: int, capacity: int = CAPACITY) -> list[int]:
    """Where a document's pieces start: only the first may be shorter than a sequence."""
    if length <= capacity:
        return [0]
    first = length % capacity
    return [0] * bool(first) + list(range(first, length, capacity))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, with_ids: bool = False, path: str | None = None) -> DataFrame:
    """The pieces of every row of ``docs(doc_id, text)``: where each starts, its length and checksum, and its ids if asked for."""
    path = path or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), path)
                starts = cut_points(len(ids), capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[a:b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), *([part.astype(np.int32)] * with_ids)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest total price that fits each room, and a length to take first (0: leave one token empty)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    priced = prices[lengths]
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            totals = best[room - lengths[:n]] + priced[:n]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], first[room] = totals[top], lengths[top]
    return best, first


def _configuration(lead: int, first: np.ndarray, room: int) -> Counter:
    chosen = Counter({lead: 1})
    while room > 0:
        if first[room]:
            chosen[int(first[room])] += 1
        room -= max(1, int(first[room]))
    return chosen


def fractional_configurations(counts: np.ndarray) -> dict[tuple, float]:
    """How often to use each configuration, ((length, times), ...), so that about every length is covered."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    prices = np.arange(capacity + 1) / capacity
    covered = np.zeros(capacity + 1)
    used: dict[tuple, float] = {}
    for _ in range(ROUNDS if len(lengths) else 0):
        best, first = _knapsack(prices, lengths, capacity)
        gained = np.zeros(capacity + 1)
        worth = prices[lengths] + best[capacity - lengths]
        for lead in lengths[worth >= (1 - NEAR_BEST) * best[capacity]]:
            chosen = _configuration(int(lead), first, capacity - int(lead))
            amount = min(counts[n] / times for n, times in chosen.items())
            key = tuple(sorted(chosen.items()))
            used[key] = used.get(key, 0.0) + amount
            for n, times in chosen.items():
                gained[n] += amount * times / counts[n]
        covered += gained
        prices *= np.exp(-PRICE_STEP * gained / gained.max())
    scale = np.median(covered[lengths]) if len(lengths) else 1.0
    return {c: x / max(scale, 1e-9) for c, x in used.items()}


def packing_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """(how many pieces of each length, number of sequences) that together hold exactly ``counts`` pieces."""
    left = np.array(counts, np.int64)
    patterns = []

    def use(chosen: dict[int, int], times: int) -> None:
        times = min([times, *(int(left[n]) // k for n, k in chosen.items())])
        if times > 0:
            patterns.append((chosen, times))
            for n, k in chosen.items():
                left[n] -= k * times

    for key, amount in sorted(fractional_configurations(left.copy()).items(), key=lambda x: (-x[1], x[0])):
        use(dict(key), int(amount))
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        chosen: dict[int, int] = {}
        room = len(counts) - 1
        at = len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            if k := min(room // n, int(left[n])):
                chosen[n] = k
                room -= n * k
            at = min(at - 1, bisect_right(lengths, room) - 1)
        use(chosen, int(left.max()))
        lengths = [n for n in lengths if left[n]]
    return patterns


def _places(patterns: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, pieces a sequence, first sequence, offset), by length and rank."""
    rows, rank, sequence = [], Counter(), 0
    for chosen, times in patterns:
        offset = 0
        for n, k in chosen.items():
            rows.append((n, rank[n], k, sequence, offset))
            rank[n] += k * times
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``; ``length`` is from 1 to ``capacity``."""
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    groups = max(GROUPS, -(-pieces.count() // PIECES_PER_GROUP))
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    counted = pieces.groupBy("length", group).count().collect()
    table = np.zeros((capacity + 1, groups), np.int64)
    for length, g, n in counted:
        table[length, g] = n
    before = np.cumsum(table, axis=1) - table
    places = _places(packing_patterns(table.sum(1)))
    bounds = places[:, 0] << 48 | places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, g, rank = (batch.column(i).to_numpy().astype(np.int64) for i in range(-3, 0))
            rank = rank + before[length, g]
            _, start, share, sequence, offset = places[np.searchsorted(bounds, length << 48 | rank, "right") - 1].T
            new = [sequence + (rank - start) // share, offset + (rank - start) % share * length]
            yield pa.record_batch([*batch.columns[:-3], *map(pa.array, new)], names=[*columns, "sequence_id", "offset"])

    order = F.row_number().over(Window.partitionBy("__length", "__group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.select("*", F.col("length").alias("__length"), group.alias("__group")).withColumn("__rank", order)
    return ranked.mapInArrow(run, pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every row of ``docs(doc_id, text, ...)`` goes.

    A null or empty text is one separator. Repeated rows are packed as often as
    they come. Other columns are ignored.
    """
    return pack_pieces(spark, written(spark, token_pieces(docs, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences themselves: (sequence_id, ids, doc_ids), each of at most ``capacity`` ids."""
    packed = pack_pieces(spark, written(spark, token_pieces(docs, capacity, with_ids=True), "token-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", F.coalesce("doc_id", F.lit(-1)).alias("doc_id"))))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every stored document, or piece of one, in sequences of 2,048 tokens."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"))
