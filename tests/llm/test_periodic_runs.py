"""Runs compared with a search that tries every start and period."""

import hashlib
import random
import re

import numpy as np
import pytest

from linger.llm import periodic_runs as pr


def plain_runs(words):
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs))


def made_up_texts(count=150, seed=4):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while rng.random() < 0.8:
            piece = rng.choices("abc" if rng.random() < 0.7 else "abA", k=rng.randrange(1, 7))
            words += piece * rng.randrange(1, 9) + piece[: rng.randrange(len(piece))]
        yield "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words)


def test_runs_equal_a_plain_search(spark):
    texts = [*made_up_texts(), "", " \n", None, "é é é é é é", "a a a a", "x " * 5, " y" * 6, "A a " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    longest = 0
    for r in pr.collapse_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed == plain_collapse(words, runs)
        longest = max(longest, len(runs))
    assert longest > 2


def test_report(spark):
    text = "go " * 6 + "b c " * 5 + "d e f " * 4
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None)], "doc_id int, text string, runs string")
    first, second, empty = sorted(pr.run_report(docs).collect(), key=lambda r: r.doc_id is None)
    assert first == second and first[:6] == (1, 3, 16, 12, 3, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n6,10,2\n16,12,3\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"go b c d e f").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (None, 0, None, None, None, None, nothing, nothing)
    assert pr.run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 7, 1000, 60_000])
def test_very_long_texts(period):
    words = np.tile(np.arange(period), 300_000 // period)
    words = np.r_[-np.arange(2, 5000), words, -1] + 5000
    assert pr.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 4998, 300_000 // period * period, period]]
