"""Conversation repair compared with a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np

from linger.llm import turn_grammar as grammar
from linger.llm.turn_repair import repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest edits of turns (initial, has to go, cut off), tried in order of cost and spelling."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        state = at, roles[-1:]
        if state in seen or not (SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")):
            continue
        seen.add(state)
        step = lambda c, edit, n, role: heapq.heappush(heap, (cost + c, audit + edit, at + n, roles + role))
        step(2, "I", 0, "u"), step(2, "I", 0, "a")
        if at < len(turns):
            initial, gone, cut = turns[at]
            step(3, "D", 1, "")
            if not gone:
                step(cut, "K", 1, initial), step(2 + cut, "R", 1, "u"), step(2 + cut, "R", 1, "a")


def turn_of(symbol):
    return symbol.lower(), symbol == "x", symbol.isupper()


def test_cheapest_repairs_equal_a_search():
    rng = random.Random(3)
    sequences = ["", *grammar.SYMBOLS] + ["".join(rng.choices("suaUAox", (1, 6, 6, 2, 2, 1, 2), k=rng.randrange(2, 14))) for _ in range(3000)]
    for s, found in zip(sequences, grammar.cheapest_repairs(sequences)):
        assert found == plain_repair([turn_of(c) for c in s]), s


def test_pairs_expand_to_the_sequences_they_came_from():
    rng = np.random.default_rng(1)
    for alphabet in (1, 2, 5):
        symbols = rng.integers(0, alphabet, 3000)
        symbols[rng.random(3000) < 0.05] = -1
        short, rules = grammar.paired(symbols, alphabet)
        text = {i: (i,) for i in range(-1, alphabet)}
        for i, (a, b) in enumerate(rules):
            text[alphabet + i] = text[a] + text[b]
        assert [x for s in short.tolist() for x in text[s]] == symbols.tolist() and len(short) < len(symbols)


def test_a_very_long_conversation():
    ((cost, audit),) = grammar.cheapest_repairs(["s" + "ua" * 200_000 + "u"])
    assert cost == 2 and audit == "K" * 400_002 + "I"


def plain_report(rows):
    """What the report says of turns in order: faults, illegal neighbours, repair."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1] if role[:1] in tuple("sua") else "o", fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = plain_repair(turns)
    out, at = [], 0
    for edit in audit:
        if edit in "KR":
            out.append(rows[at])
        elif edit == "I":
            out.append((None, ""))
        if edit in "RI":
            spoken = len(out) - (out[0][0] or "")[:1].count("s") * (len(out) > 0)
            out[-1] = ("user" if spoken % 2 else "assistant", out[-1][1])
        at += edit != "I"
    return (*faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_reports_equal_a_plain_model(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    texts = ["Yes.", "No!", "Why?", "Well", "", " \t\n", "Hm. \x0b", "é", "."]
    for conv in range(400):
        said = [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", "unknown"]), rng.choice(texts)) for _ in range(rng.randrange(1, 9))]
        expected[conv] = plain_report(said)
        rows += [(conv, 10 * t, r, x, "y") for t, (r, x) in enumerate(said)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, said string")
    ids = spark.range(401).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in repair_report(messages, ids).collect()}
    for conv, want in expected.items():
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == want
    assert tuple(got[400]) == (400, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_missing_values(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 3, "user", "Hi."), (None, 6, "assistant", "Ho."), (2, None, "user", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(messages).collect()}
    assert (got[None].gaps, got[None].blank, got[None].duplicate, got[None].audit) == (2, 1, 1, "DKDK")
    assert [tuple(t) for t in got[None].repaired] == [("user", "Hi."), ("assistant", "Ho.")]
    assert (got[2].gaps, got[2].cost, got[2].repaired) == (0, 3, [])
    assert repair_conversations(messages.limit(0)).count() == 0
