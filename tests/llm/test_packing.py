import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linger.llm import packing


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_document_is_packed_once_and_tightly(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = packing.pack_documents(spark, docs).collect()
    rows = docs.collect()
    ids = dict(zip([r.doc_id for r in rows], reference_ids([r.text for r in rows])))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for doc_id, parts in pieces.items():
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) == len(ids[doc_id])
        assert all(r.length == 2048 for r in parts[1:])
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= 2048
    assert set(pieces) == set(ids)
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 2048 + 1


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=200))
def test_patterns_hold_exactly_the_pieces(lengths):
    counts = np.bincount(lengths, minlength=61) if lengths else np.zeros(61, int)
    held, sequences = np.zeros(61, int), 0
    for chosen, times in packing.packing_patterns(counts):
        assert times > 0 and sum(n * k for n, k in chosen.items()) <= 60
        sequences += times
        for n, k in chosen.items():
            held[n] += k * times
    assert (held == counts).all()
    assert sequences <= 1.5 * sum(lengths) / 60 + 1 or sequences <= sum(n > 20 for n in lengths)


def test_sequences_round_trip_with_odd_rows(spark):
    texts = [None, "", "<|endoftext|>", "same text", "same text", "long " * 5000, "z" * 3000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(3, "same text", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.packed_sequences(spark, docs, 512).collect()
    expected = reference_ids([r[1] for r in rows])
    assert all(len(r.ids) <= 512 for r in got)
    assert sorted(np.concatenate([r.ids for r in got]).tolist()) == sorted(np.concatenate(expected).tolist())
    assert packing.pack_documents(spark, docs.where("false")).collect() == []


def test_very_long_runs_of_white_space(spark):
    texts = [" " * 1_000_000 + "end", "\n" * 1_200_000, "start <|endoftext|>" + " \t" * 600_000, "word " * 120_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.token_pieces(docs, 1 << 30).collect()
    assert {r.doc_id: r.ids_crc32 for r in got} == {
        i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(reference_ids(texts))
    }


def test_more_pieces_are_numbered_in_more_groups(spark, monkeypatch):
    pieces = spark.range(3000).selectExpr("id doc_id", "0 piece", "if(id % 3 = 0, 700, 1024L) length")

    def places():
        found = packing.pack_pieces(spark, pieces, 2048).collect()
        return sorted((r.sequence_id, r.offset, r.length) for r in found), {r.doc_id for r in found}

    few = places()
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 10)
    assert places() == few and len(set(few[0])) == len(few[1]) == 3000
