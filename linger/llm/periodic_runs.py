"""Periodic runs: stretches of text in which the same few words repeat over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal), at least ``LEAST_WORDS`` long and ``LEAST_EXPONENT`` periods long, that
cannot be made longer on either side. Runs are found with a dictionary of basic
factors. Every stretch of 1, 2, 4, 8, ... words gets a name, made of the names
of its halves. Within a run of period ``q``, each stretch of at least ``q`` words
comes again exactly ``q`` words later, so neighbouring places whose stretch comes
again after the same distance form an arithmetic progression that spans the run.
Stretches that occur once in their text are dropped before they are doubled, which
leaves little of ordinary text after a few doublings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.llm.text_hashes import text_slices

LEAST_WORDS = 6
LEAST_EXPONENT = 4

FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, parted by ASCII white space, and where each text's words begin (one more entry than texts)."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    offsets = pieces.offsets.to_numpy()
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[offsets - offsets[0]]


def _longest(words: np.ndarray, start: int, end: int, period: int, first: int, last: int) -> tuple[int, int]:
    """A stretch with a period, extended as far as the period holds between ``first`` and ``last``."""
    while start > first and words[start - 1] == words[start - 1 + period]:
        start -= 1
    while end < last and words[end] == words[end - period]:
        end += 1
    return start, end


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period) for texts whose word numbers lie one after another in ``words``.

    ``start`` counts from the text's first word. Rows are ordered by text, start and period.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end_of = bounds[1:][text]
    longest = int(np.diff(bounds).max(initial=0))
    at, parts = np.arange(len(words)), (text, words)
    names = np.full(len(words) + 1, -1)
    found, size = [], 1
    while size // 2 * LEAST_EXPONENT < longest and len(at):
        # names of the stretches of ``size`` words, from the names of their halves
        _, name = np.unique(parts[0] * (int(parts[1].max()) + 1) + parts[1], return_inverse=True)
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        distance = np.zeros(len(at), np.int64)
        distance[order[:-1][again]] = at[order[1:][again]] - at[order[:-1][again]]
        # neighbouring places with one distance propose a stretch with that period
        near = np.flatnonzero((distance > 0) & (distance <= 2 * size))
        if len(near):
            i, d = at[near], distance[near]
            new = np.r_[True, (np.diff(i) != 1) | (np.diff(d) != 0) | (np.diff(text[i]) != 0)]
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(i)] - 1
            start, end, period = i[first], i[last] + size + d[first], d[first]
            for k in np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * period)):
                t, q = text[start[k]], int(period[k])
                a, b = _longest(words, int(start[k]), int(end[k]), q, bounds[t], bounds[t + 1])
                found.append((t, a - bounds[t], b - a, q))
        # keep what occurs again in its text and has a second half that does
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        names[:] = -1
        names[at[repeated]] = name[repeated]
        at = at[repeated]
        at = at[at + 2 * size <= end_of[at]]
        at = at[names[at + size] >= 0]
        parts = names[at], names[at + size]
        size *= 2
    if not found:
        return np.empty((0, 4), np.int64)
    runs = np.unique(np.array(found, np.int64), axis=0)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of each text."""
    words, bounds = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(numbers, bounds)
    keep = np.ones(len(numbers), bool)
    for t, start, length, period in runs:
        keep[bounds[t] + start + period : bounds[t] + start + length] = False
    left = np.concatenate([[0], np.cumsum(keep)])[bounds]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep)).cast(pa.string()))
    spans = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], names=["start", "length", "period"])
    of_text = pa.array(np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(of_text, spans), pc.binary_join(lists, " ")], names=["runs", "collapsed"]
    )


def _runs_of(texts: pa.Array) -> pa.Array:
    parts = [_collapsed(texts.slice(row, end - row)) for row, end, _, _ in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else _collapsed(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``runs`` (start, length, period; by start, then period) and ``collapsed``.

    ``collapsed`` has the words that no run holds after its first period, joined by
    one space. A text that is null, empty or only white space has no runs and
    collapses to the empty text. Rows are taken one by one, so repeated rows give equal
    results. Columns named ``runs`` or ``collapsed`` are replaced, others stay.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = F.arrow_udf(_runs_of, FOUND)(F.col("text").cast("string"))
    return docs.select(*kept, found.alias("__found")).select(
        *kept, F.col("__found.runs").alias("runs"), F.col("__found.collapsed").alias("collapsed")
    )


def _main_run(runs: Column) -> Column:
    """The longest run; of equally long ones the first, then the one with the smallest period."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """For ``docs(doc_id, text)``: the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    The checksums let two versions of a corpus be compared without their texts.
    """
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("main", _main_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "main.start",
        "main.length",
        "main.period",
        F.expr("main.length * 1000 div main.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
