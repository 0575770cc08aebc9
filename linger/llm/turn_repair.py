"""Repair of conversations whose turns were lost, cut off, repeated or given to the wrong speaker.

A sound conversation may open with a system turn, then users and assistants take
turns, the assistant having the last word. Blank turns and turns said before are
deleted; beyond that the cheapest edits are taken that make a conversation sound:
delete a turn, put in an empty one, or give one to the other speaker. Turns that end
without a full stop, question mark or exclamation mark count as cut off and cost extra
when they stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linger.llm.turn_grammar import cheapest_repairs

REPAIR = "struct<blank:bigint,duplicate:bigint,truncated:bigint,cost:bigint,audit:string,turns:array<struct<turn:int,role:string>>>"


def _repairs(symbols: pa.Array, said: pa.Array) -> pa.Array:
    """Repairs of conversations given as one symbol and one hash of role and text for each turn."""
    lengths = np.array([len(s) for s in symbols.to_pylist()])
    bounds = np.r_[0, np.cumsum(lengths)]
    codes = np.frombuffer("".join(symbols.to_pylist()).encode(), np.uint8).copy()
    conversation, blank = np.repeat(np.arange(len(lengths)), lengths), codes == ord("x")
    hashes = said.flatten().to_numpy(zero_copy_only=False)
    order = np.lexsort((np.arange(len(codes)), hashes, conversation))
    again = np.zeros(len(codes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (conversation[order[1:]] == conversation[order[:-1]])
    again &= ~blank
    codes[again] = ord("x")
    cut = (codes >= ord("A")) & (codes <= ord("Z"))
    counts = [np.bincount(conversation[x], minlength=len(lengths)) for x in (blank, again, cut)]
    text = codes.tobytes().decode()
    sequences = [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    distinct = {s: None for s in sequences}
    solved = {s: (*r, _turns(s, r[1])) for s, r in zip(distinct, cheapest_repairs(list(distinct)))}
    rows = [
        dict(blank=int(b), duplicate=int(d), truncated=int(t), cost=solved[s][0], audit=solved[s][1], turns=solved[s][2])
        for s, b, d, t in zip(sequences, *counts)
    ]
    turn = pa.struct([("turn", pa.int32()), ("role", pa.string())])
    return pa.array(
        rows,
        pa.struct([*((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "cost")), ("audit", pa.string()), ("turns", pa.list_(turn))]),
    )


def _turns(symbols: str, audit: str) -> list[dict]:
    """The turns left: the number of the turn each was, none if put in, and its role if that is new."""
    out, turn, expected = [], 0, "user"
    for edit in audit:
        if edit != "D":
            opening = not out and edit == "K" and symbols[turn] in "sS"
            out.append({"turn": None if edit == "I" else turn, "role": None if edit == "K" else expected})
            if not opening:
                expected = "assistant" if expected == "user" else "user"
        turn += edit != "I"
    return out


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages(conv_id, turn, role, text)``, with ``said`` and ``repaired`` turns.

    Turns are ordered by ``turn``, nulls first, equal ones by role and text. Also
    returned: ``gaps``, turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, turns by their first fault; ``illegal``,
    neighbours who should not follow each other; and the ``cost`` and ``audit`` of
    the repair, one letter for each edit (Delete, Insert, Keep, Rerole). Of equally cheap
    repairs the one with the smallest audit is taken.

    A null text is blank. Only a role's first letter counts; roles other than s, u and a, null or
    empty ones too, cannot stay. Rows without ``conv_id`` form a conversation. Other columns are ignored.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = messages.select("conv_id", turn.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("said"))
    initial = lambda row: F.left(row["role"], F.lit(1))

    def symbol(row):
        role = F.when(initial(row).isin("s", "u", "a"), initial(row)).otherwise("o")
        last = F.right(F.rtrim(F.translate(row["text"], "\t\n\x0b\x0c\r", "     ")), F.lit(1))
        return F.when(last == "", "x").when(last.isin(".", "!", "?"), role).otherwise(F.upper(role))

    repair = F.arrow_udf(_repairs, REPAIR)(
        F.array_join(F.transform("said", symbol), ""), F.transform("said", lambda row: F.xxhash64(row["role"], row["text"]))
    )
    numbers = F.array_distinct(F.filter(F.col("said")["turn"], lambda t: t.isNotNull()))
    follows = F.zip_with(
        F.slice("said", F.lit(1), F.size("said") - 1), F.slice("said", F.lit(2), F.size("said")), lambda a, b: F.concat(initial(a), initial(b))
    )
    taken = lambda t: F.struct(
        F.coalesce(t["role"], F.get("said", t["turn"])["role"]).alias("role"), F.coalesce(F.get("said", t["turn"])["text"], F.lit("")).alias("text")
    )
    return grouped.select("*", repair.alias("repair")).select(
        "conv_id",
        "said",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        *(f"repair.{n}" for n in ("blank", "duplicate", "truncated")),
        F.size(F.filter(follows, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", taken).alias("repaired"),
    )


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each of ``conversations(conv_id)``, with a checksum of the repaired turns.

    One without messages has no faults and needs no repair.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = repair_conversations(messages)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = found.select("conv_id", *counts, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
