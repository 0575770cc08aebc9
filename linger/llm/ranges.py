"""Cutting a table by key at given cumulative sizes, without sorting it.

This is the splitter search of a histogram sort: count exactly what lies below
candidate keys, narrow the candidates around each target, and repeat until every
target is met. Only counts of cells reach the driver, a fixed number per target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "decimal(38,0)"

# Bits of a hash used as part of a key.
HASH_BITS = 53
HASH_SPAN = 1 << HASH_BITS

# Cells counted in one pass.
CELLS = 4096


@dataclass(frozen=True)
class Cut:
    """Rows with a key below ``key`` number ``rows`` and add up to ``size``."""

    key: int
    size: int
    rows: int


def hashed(*columns: str | Column) -> Column:
    """A hash of the columns from 0 to 2**53 - 1, as a key."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS).cast(KEY)


def _literals(values: list[int]) -> Column:
    return F.array(*(F.lit(Decimal(v)).cast(KEY) for v in values))


def cuts_below(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``key``, found in two steps of about sqrt(n) comparisons."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts) - 1) + 1
    if step < 8:
        return F.size(F.filter(_literals(cuts), lambda c: c <= key))
    blocks = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    block = F.size(F.filter(_literals([b[0] for b in blocks]), lambda c: c <= key))
    within = F.size(F.filter(F.element_at(F.array(*map(_literals, blocks)), F.greatest(block, F.lit(1))), lambda c: c <= key))
    return F.greatest(block - 1, F.lit(0)) * step + within


def find_cuts(keys: DataFrame, targets: list[int], tolerance: float = 0, grain: int = 1) -> list[Cut]:
    """For each target the key below which ``keys(key, size)`` adds up to it, as nearly as ``tolerance`` asks.

    Rows with equal keys stay together. Keys that agree when divided by
    ``grain`` stay together too unless the tolerance cannot be met that way.
    """
    least, most, size, rows = keys.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("key")).first()
    if not rows:
        return [Cut(0, 0, 0) for _ in targets]
    found: dict[int, Cut] = {t: Cut(int(least), 0, 0) for t in targets if t <= 0}
    found |= {t: Cut(int(most) + 1, size, rows) for t in targets if t >= size}
    open_at = {t: (int(least), int(most), 0, 0) for t in targets if t not in found}
    while open_at:
        spans = sorted({x[:2] for x in open_at.values()})
        fan = max(8, CELLS // len(spans))
        starts, widths = [], []
        for low, high in spans:
            unit = grain if low // grain != high // grain else 1
            starts.append(low // unit * unit)
            widths.append(max(1, -(-(high - starts[-1] + 1) // (fan * unit))) * unit)
        at = cuts_below(F.col("key"), [low for low, _ in spans])
        inside = keys.withColumn("span", at).where("span > 0").where(F.col("key") <= F.element_at(_literals([h for _, h in spans]), F.col("span")))
        offset = F.col("key") - F.element_at(_literals(starts), F.col("span"))
        cells = (
            inside.withColumn("offset", offset.cast(KEY))
            .withColumn("width", F.element_at(_literals(widths), F.col("span")))
            .groupBy("span", F.expr("offset div width").alias("cell"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
        )
        by_span: dict[tuple[int, int], list] = {s: [] for s in spans}
        for c in cells.collect():
            by_span[spans[c.span - 1]].append(c)
        for cell_list in by_span.values():
            cell_list.sort(key=lambda c: c.cell)
        for target, (low, high, below, rows_below) in list(open_at.items()):
            for c in by_span[low, high]:
                if below + c.size > target:
                    break
                below, rows_below = below + c.size, rows_below + c.rows
            before, after = Cut(int(c.low), below, rows_below), Cut(int(c.high) + 1, below + c.size, rows_below + c.rows)
            nearest = min(before, after, key=lambda x: abs(x.size - target))
            if abs(nearest.size - target) <= tolerance or c.low == c.high:
                found[target] = nearest
                del open_at[target]
            else:
                open_at[target] = (int(c.low), int(c.high), below, rows_below)
    return [found[t] for t in targets]
