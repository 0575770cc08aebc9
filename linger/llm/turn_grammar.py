"""Cheapest repairs of many conversations at once, by dynamic programming over a shared grammar.

A conversation is a sequence of turn symbols. What one turn does to the state of a
repair is a small matrix: from each state to each state, the least cost and, of
equally cheap edits, those that spell the smallest text. Such matrices multiply
(min-plus), so a pair of symbols that occurs in many places, in one conversation or in
several, becomes a new symbol whose matrix is computed once. Edits are kept
as ropes: a pair's edits refer to those of its parts instead of copying them.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Symbols: the role of a turn (s, u, a, or o for any other), upper case if the turn
# was cut off, or x if it has to go.
SYMBOLS = "suaoSUAOx"

# States: nothing said yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

# A user may speak at the start and after anyone but a user, an assistant after a user.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

_PRIME, _BASE = (1 << 61) - 1, 1_000_003

# A rope is (length, hash, BASE**length, text) or, joined, (length, hash, BASE**length, left, right).
EMPTY = (0, 0, 1, "")


def rope(text: str) -> tuple:
    value = 0
    for c in text:
        value = (value * _BASE + ord(c)) % _PRIME
    return len(text), value, pow(_BASE, len(text), _PRIME), text


def joined(a: tuple, b: tuple) -> tuple:
    if not a[0]:
        return b
    if not b[0]:
        return a
    return a[0] + b[0], (a[1] * b[2] + b[1]) % _PRIME, a[2] * b[2] % _PRIME, a, b


def less(a: tuple, b: tuple) -> bool:
    """Whether rope ``a`` spells a smaller text than ``b``. Equal parts are skipped by their hashes."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if len(x) == 5 and (x[0] >= y[0] or len(y) == 4):
            left += x[4], x[3]
            right.append(y)
        elif len(y) == 5:
            right += y[4], y[3]
            left.append(x)
        else:
            p, q = x[3], y[3]
            n = min(len(p), len(q))
            if p[:n] != q[:n]:
                return p < q
            left += [rope(p[n:])] * (len(p) > n)
            right += [rope(q[n:])] * (len(q) > n)
    return bool(right)


def spelled(a: tuple) -> str:
    parts, rest = [], [a]
    while rest:
        x = rest.pop()
        if len(x) == 5:
            rest += x[4], x[3]
        else:
            parts.append(x[3])
    return "".join(parts)


def times(a: list[dict], b: list[dict]) -> list[dict]:
    """The min-plus product of two matrices, each a row of {state: (cost, edits)} for every state that it starts from."""
    out = []
    for row in a:
        best: dict = {}
        for middle, (cost, edits) in row.items():
            for state, (more, further) in b[middle].items():
                known = best.get(state)
                if known is None or cost + more < known[0]:
                    best[state] = cost + more, joined(edits, further)
                elif cost + more == known[0]:
                    tied = joined(edits, further)
                    if less(tied, known[1]):
                        best[state] = known[0], tied
        out.append(best)
    return out


@cache
def inserts() -> list[dict]:
    """Turns put in: from a state to itself for nothing, to others over one or two new turns."""
    out = []
    for state in range(4):
        row, here = {state: (0, EMPTY)}, state
        for n in (1, 2):
            here = _NEXT[here]
            row.setdefault(here, (n * INSERT, rope("I" * n)))
        out.append(row)
    return out


@cache
def turn_matrix(symbol: str) -> list[dict]:
    """What a turn allows, with turns put in before it."""
    role, extra = symbol.lower(), CUT_OFF * symbol.isupper()
    out = []
    for state in range(4):
        row = {state: (DELETE, rope("D"))}
        if symbol != "x":
            then = _NEXT[state]
            kept = role == ("a" if then == ASSISTANT else "u")
            row[then] = (extra, rope("K")) if kept else (REROLE + extra, rope("R"))
            if state == START and role == "s":
                row[SYSTEM] = (extra, rope("K"))
        out.append(row)
    return times(inserts(), out)


def paired(symbols: np.ndarray, count: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """``symbols`` (below ``count``; -1 parts sequences) with repeated pairs replaced by new symbols, and those pairs.

    In each round all pairs go that are more frequent than the pairs they overlap with, until none occurs twice.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pair = np.where(inside, symbols[:-1] * (count + len(rules)) + symbols[1:], -1)
        kinds, kind, often = np.unique(pair, return_inverse=True, return_counts=True)
        often[kinds < 0] = 0
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((kinds, often))] = np.arange(len(kinds))
        # equal neighbours ("aaa") form a stretch, of which every other place counts
        first = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        height = np.r_[-1, rank[kind[first]], -1]
        top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:]) & (often[kind[first]] > 1)
        stretch = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(kind)]))
        chosen = np.flatnonzero(top[stretch] & ((np.arange(len(kind)) - first[stretch]) % 2 == 0))
        if not len(chosen):
            break
        new, number = np.unique(kind[chosen], return_inverse=True)
        total = count + len(rules)
        rules += [divmod(int(k), total) for k in kinds[new]]
        symbols = symbols.copy()
        symbols[chosen] = total + number
        symbols = np.delete(symbols, chosen + 1)
    return symbols, rules


def cheapest_repairs(sequences: list[str]) -> list[tuple[int, str]]:
    """The least cost of each sequence of symbols and its edits, one letter each: Delete, Insert, Keep, Rerole."""
    if not sequences:
        return []
    code = np.full(256, -1)
    code[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
    symbols, rules = paired(code[np.frombuffer("".join(s + "." for s in sequences).encode(), np.uint8)], len(SYMBOLS))
    matrices = [turn_matrix(s) for s in SYMBOLS]
    for left, right in rules:
        matrices.append(times(matrices[left], matrices[right]))
    out, state = [], [{START: (0, EMPTY)}]
    for symbol in symbols.tolist():
        if symbol >= 0:
            state = times(state, matrices[symbol])
            continue
        (ends,) = times(state, inserts())
        costs = [ends[s] for s in (START, ASSISTANT) if s in ends]
        cost, edits = min(costs, key=lambda e: e[0])
        for other in costs:
            if other[0] == cost and less(other[1], edits):
                edits = other[1]
        out.append((cost, spelled(edits)))
        state = [{START: (0, EMPTY)}]
    return out
