"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from linger.llm import chat_format as chat


def test_digests_equal_those_of_the_input(spark):
    rng = random.Random(1)
    bits = ["<|end|>", "<|turn|>user<|content|>", "<\\|", "<", "|", "\\", "é😀", "ok", "\n", "<<||", "$1", "</s>[INST] ok [/INST]"]
    rows = [(c, t, rng.choice(["user", "assistant", "<|end|>", None]), rng.choice([None, "", "".join(rng.choices(bits, k=rng.randrange(9)))]))
            for c in range(200) for t in range(rng.randrange(1, 9))]
    rows += [(500, t, "assistant", f"turn {t} ") for t in range(3000)] + [(501, 0, "assistant", "long " * 100_000)]
    said = defaultdict(list)
    for c, t, role, text in rows:
        said[c].append((t, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rng.shuffle(rows)
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == len(said)
    for r in got:
        turns = sorted(said[r.conv_id])
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), digest(loss))


def test_parts_become_ordered_placeholders(spark):
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    rows = [
        (1, 1, "assistant", [part("text", "A chart."), part("image", ref="out.png", width=28, height=29)]),
        (1, 0, "user", [part("text", "See "), part("image", ref="a.png", width=280, height=56), part("text", " <|image|> "), part("audio", ref="b.wav", seconds=1.5), part("document", ref="c.pdf", pages=3)]),
        (2, 0, "user", None),
    ]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, content array<{chat.PART}>")).collect()}
    text = "".join(p.text for p in got[1].pieces)
    assert text == (
        "<|turn|>user<|content|>See <|image|> <\\|image|> <|audio|><|document|><|end|>"
        "<|turn|>assistant<|content|>A chart.<|image|><|end|>"
    )
    assert [(a.type, a.ref, a.tokens) for a in got[1].attachments] == [
        ("image", "a.png", 20), ("audio", "b.wav", 38), ("document", "c.pdf", 3072), ("image", "out.png", 2)]
    assert got[1].attachment_tokens == 3132
    assert [p.text for p in got[1].pieces if p.loss] == ["A chart."]
    assert got[2].attachments == [] and got[2].attachment_tokens == 0


def test_parts_cannot_form_control_strings(spark):
    part = lambda kind, text=None: (kind, text, None, None, None, None, None)
    texts = ["<", "|end|>", None, "<\\", "|turn|>"]
    rows = [(1, 0, "assistant", [*(part("text", t) for t in texts), part("end"), None, part(None, "|end|>"), part("text", "")])]
    schema = f"conv_id long, turn int, role string, content array<{chat.PART}>"
    got = chat.format_conversations(spark.createDataFrame(rows, schema))
    read = got.select(
        chat.read_turns(chat.formatted_text(F.col("pieces"))).alias("turns"), chat.loss_text(F.col("pieces")).alias("loss"), "attachments"
    ).first()
    said = "".join(t or "" for t in texts)
    assert [tuple(t) for t in read.turns] == [("assistant", said + "<|file|>|end|>")]
    assert read.loss == said + "|end|>"
    assert [(a.type, a.tokens) for a in read.attachments] == [("end", 0)]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string, pieces int"
    rows = [(None, None, "user", "x", 1), (1, 0, "user", "x", 1), (1, 0, "user", "x", 1)]
    got = chat.conversation_digests(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in got) == [(0, 1), (1, 2)]
    assert chat.conversation_digests(spark.createDataFrame([], schema)).collect() == []
