"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order: text is escaped, neighbouring texts as one; anything else
becomes a placeholder, whose attachment and the tokens it expands to are recorded
in the same order. A part of an unknown type is a file that expands to nothing. The
outcome is a list of pieces, each in or out of the loss; joined, they are the
formatted conversation. Column expressions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

# Tokens that attachments expand to: an image one per patch of 28 x 28 pixels, audio
# 25 a second, a document page as many as an image of 1,024 patches.
PATCH = 28
AUDIO_TOKENS = 25
PAGE_TOKENS = 1024

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PIECE = "struct<text:string,loss:boolean,attachment:struct<type:string,ref:string,tokens:bigint>>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: every "<|", with any backslashes between, gets one more."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *(F.lit(None) for _ in range(5))).cast(PART))


def _expanded_tokens(part: Column) -> Column:
    patches = lambda side: F.ceil(F.greatest(F.coalesce(side, F.lit(1)), F.lit(1)) / PATCH)
    return (
        F.when(part["type"] == "image", patches(part["width"]) * patches(part["height"]))
        .when(part["type"] == "audio", F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(0.0)), F.lit(0.0)) * AUDIO_TOKENS))
        .when(part["type"] == "document", F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * PAGE_TOKENS)
        .otherwise(0)
        .cast("bigint")
    )


def _visited(part: Column, role: Column) -> Column:
    """The piece that a part becomes, its text not yet escaped. Only an assistant's text counts in the loss."""
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    kind = F.when(part["type"].isin("image", "audio", "document"), part["type"]).otherwise("file")
    attachment = F.struct(part["type"], part["ref"], _expanded_tokens(part).alias("tokens"))
    return F.struct(
        F.when(is_text, F.coalesce(part["text"], F.lit(""))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>"))).alias("text"),
        (is_text & (role == "assistant")).alias("loss"),
        F.when(~is_text, attachment).alias("attachment"),
    ).cast(PIECE)


def _flattened(content: Column, role: Column) -> Column:
    """The pieces of a turn. Neighbouring texts are joined before escaping, or a control string could arise where they meet."""
    none = F.array().cast(f"array<{PIECE}>")

    def add(done: Column, piece: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        meet = (F.size(done) > 0) & last["attachment"].isNull() & piece["attachment"].isNull()
        joined = piece.withField("text", F.concat(last["text"], piece["text"]))
        return F.when(meet, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(piece)))

    visited = F.transform(content, lambda part: _visited(part, role))
    pieces = F.when(F.size(content) > 1, F.aggregate(visited, none, add)).otherwise(visited)
    safe = lambda p: p.withField("text", F.when(p["attachment"].isNull(), escaped(p["text"])).otherwise(p["text"]))
    return F.coalesce(F.transform(pieces, safe), none)


def _mark(text: Column) -> Column:
    return F.array(F.struct(text, F.lit(False), F.lit(None)).cast(PIECE))


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, pieces, attachments, attachment_tokens) from ``messages(conv_id, turn, role, content)``.

    Turns are ordered by ``turn``, equal ones by role and content. A null role or
    text is empty, a null content has no parts, and rows without ``conv_id`` form
    a conversation. Repeated rows are repeated turns. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    head = _mark(F.concat(F.lit(TURN), escaped(role), F.lit(CONTENT)))
    turns = messages.select("conv_id", F.struct("turn", F.concat(head, _flattened(F.col("content"), role), _mark(F.lit(END))).alias("pieces")).alias("said"))
    ordered = turns.groupBy("conv_id").agg(F.flatten(F.sort_array(F.collect_list("said"))["pieces"]).alias("pieces"))
    attachments = F.filter(F.col("pieces")["attachment"], lambda a: a.isNotNull())
    return ordered.select(
        "conv_id",
        F.transform("pieces", lambda p: F.struct(p["text"].alias("text"), p["loss"].alias("loss"))).alias("pieces"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def formatted_text(pieces: Column) -> Column:
    return F.array_join(pieces["text"], "")


def loss_text(pieces: Column) -> Column:
    """All text that the loss covers, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation; placeholders stay in the text."""
    turns = F.split(formatted, r"<\|turn\|>", -1)
    said = lambda turn: F.split(turn, r"<\|content\|>|<\|end\|>", -1)
    return F.transform(
        F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda turn: F.struct(unescaped(said(turn)[0]).alias("role"), unescaped(said(turn)[1]).alias("text")),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Checksums of ``messages(conv_id, turn, role, text)`` read back from their formatted form.

    Comparing them with the same checksums of the input shows that formatting lost
    nothing and that the loss covers the assistant's words alone.
    """
    formatted = format_conversations(messages.withColumn("content", text_part(F.col("text"))))
    read = formatted.select("conv_id", formatted_text(F.col("pieces")).alias("formatted"), loss_text(F.col("pieces")).alias("loss"))
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
