"""Hashes of words, word shingles and character n-grams for whole Arrow batches.

Texts of a batch lie one after another in a single buffer, so words are found
and hashed for all of them at once. A word's hash is the difference of two
prefix sums of ``value(byte) * BASE**position``, shifted back to position 0,
which makes it independent of where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; bounds a task's memory. A longer text is one slice.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_ABSENT = np.uint64(0x5851F42D4C957F2D)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """Reproducible 64-bit constants."""
    return mixed((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20)) * _STRIDE)


def _byte_values() -> np.ndarray:
    values = constants(256, 1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


# A-Z hash like a-z.
_BYTE_VALUES = _byte_values()

# 0: white space; 1: part of a word.
PLAIN_WORDS = np.ones(256, np.uint8)
PLAIN_WORDS[list(WHITE_SPACE)] = 0

# As above, but runs of ASCII punctuation (2) are tokens of their own.
WORDS_AND_MARKS = PLAIN_WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

_powers: dict[str, np.ndarray] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES) + 1
        inverse = pow(_BASE, -1, 1 << 64)
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, inverse))
        up[0] = down[0] = 1
        if size > 2 * SLICE_BYTES:  # an exceptionally long text: do not keep its tables
            return np.multiply.accumulate(up), np.multiply.accumulate(down)
        _powers["up"], _powers["down"] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, text bounds) of consecutive rows; a null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word (one more entry than texts)."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = kinds[data]
    edge = np.empty(n + 1, bool)
    edge[0] = edge[n] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[bounds] = True
    inside = kind > 0
    starts, ends = np.flatnonzero(edge[:n] & inside), np.flatnonzero(edge[1:] & inside) + 1
    up, down = _powers_up_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's bounds among them.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    n = len(words)
    at = np.arange(n)
    counts = np.diff(first)
    start, last = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    following = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(size, 2) | np.uint64(1)):
        total += np.where(at + k < last, following[k : k + n], _ABSENT) * factor
    keep = (at + size <= last) | (at == start)
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(keep)])[first]


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, hashes, bounds): the distinct shingles of each text of a column."""
    for row, end, data, bounds in text_slices(column):
        yield row, end, *distinct_per_text(*shingle_hashes(*word_hashes(data, bounds), size))


def per_text(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` reduced over each text's values; ``empty`` for a text without any."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        out[filled] = ufunc.reduceat(values, bounds[:-1][filled])
    return out
