"""Personal data: patterns propose spans, validators confirm them, nearby words adjust their scores.

Everything is a column expression. For each kind, splitting a text at a pattern
gives what lies between the matches, and the lengths of both give each match's
place, so a text is read a fixed number of times however many matches it holds.
Patterns never try a position twice: a run of characters that has failed is not
entered again, and repeated groups do not recurse, so long texts take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.sources.tables import read_table

# Characters before a span that are searched for context words, other spans among them.
CONTEXT = 40

# Score a span needs to count.
ENOUGH = 0.5

CONTEXT_STEP = 0.3


# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """The first four characters of an account number, and as a group the rest, which is only looked at.

    The country gives the length, so words after a number are not taken for a part
    of it. Numbers of other countries reach as far as they can.
    """
    group = r"\x20?[A-Z0-9]"
    after = lambda codes: f"(?:{codes.replace(' ', '|')})[0-9]{{2}}"
    rests = [
        f"(?<={after(codes)})(?:{group}{{4}}){{{n // 4 - 1}}}" + f"{group}{{{n % 4}}}" * bool(n % 4)
        for n, codes in IBAN_COUNTRIES.items()
    ]
    rests.append(f"(?<!{after(' '.join(IBAN_COUNTRIES.values()))})(?:{group}{{4}}){{2,7}}+(?:{group}{{1,3}})?+")
    return rf"\b[A-Z]{{2}}[0-9]{{2}}(?=({'|'.join(rests)})\b)"


@dataclass(frozen=True)
class Kind:
    """``hint`` must occur in a text for the pattern to be worth trying; ``digits`` bounds a match's digits.

    If ``ahead``, a span goes on with the pattern's first group, in which the next span may start.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    digits: tuple[int, int] | None = None
    ahead: bool = False


# In the order in which spans with equal starts are listed. The first four count on
# form and checksum alone; an account number needs its checksum, a number without a
# country code needs a word that says what it is.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.7,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", 0.7, "card|visa|credit|payment", (12, 19)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|call|tel|mobile|fax", (9, 15)),
    Kind("iban", _iban_pattern(), r"[A-Z]{2}[0-9]{2}", 0.7, "iban|account|bank|konto", ahead=True),
    Kind(
        "local_phone",
        r"(?<![0-9+.()/-])(?<![0-9]\x20)\(?0[0-9]{1,4}\)?[\x20/-][0-9]{3,8}(?:[\x20-][0-9]{2,6}){0,2}+(?![0-9])",
        r"0[0-9]{1,4}\)?[\x20/-][0-9]{3}",
        0.3,
        "phone|call|tel|mobile|fax|telefon|appelez|llame",
        (7, 14),
    ),
)
BASE = ("email", "ip", "card", "phone")

# Matches or spans taken together. What a fold gathers is copied at every step, so long lists are folded block by block.
BLOCK = 512


def _in_blocks(items: Column) -> Column:
    number = lambda all_items: F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int"))
    cut = lambda all_items: F.transform(number(all_items), lambda n: F.slice(all_items, n * BLOCK + 1, F.lit(BLOCK)))
    return _with(items, lambda all_items: F.when(F.size(all_items) > BLOCK, cut(all_items)).otherwise(F.array(all_items)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _mod_97(iban: Column) -> Column:
    """Remainder of an account number read as digits, its first four characters moved to the end."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _valid(kind: Kind, match: Column) -> Column:
    checks = F.lit(True)
    if kind.digits:
        digits = F.regexp_replace(match, "[^0-9]", "")
        checks = F.length(digits).between(*kind.digits)
        if kind.name == "card":
            checks = F.when(checks, F.call_function("luhn_check", digits)).otherwise(False)
    if kind.name == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255)
        checks = F.forall(F.split(match, r"\."), lambda p: F.coalesce(part(p), F.lit(False)))
    if kind.name == "iban":
        plain = F.replace(match, F.lit(" "), F.lit(""))
        checks = F.length(plain).between(15, 34) & (_mod_97(plain) == 1)
    return checks


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, in order. ``end`` is exclusive; both count code points from 0."""
    between, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    rests = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)) if kind.ahead else F.transform(matches, lambda _: F.lit(""))
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), rests.alias("rest"))
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT))
    state = lambda at, before, found: F.struct(at.cast("bigint").alias("at"), before.alias("before"), found.alias("found"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        passed = begin + F.length(pair["match"])
        end = passed + F.length(pair["rest"])
        near = F.lower(last(done["before"], pair["gap"])).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_STEP).otherwise(0.0)
        kept = _valid(kind, F.concat(pair["match"], pair["rest"])) & (score >= ENOUGH)
        # Text grows faster than an array of structs.
        span = F.when(kept, F.concat_ws(":", begin, end, F.round(score, 2)).cast("string"))
        return state(passed, last(done["before"], pair["gap"], pair["match"]), F.concat_ws(",", F.nullif(done["found"], F.lit("")), span))

    def add_block(done: Column, block: Column) -> Column:
        joined = lambda new: state(new["at"], new["before"], F.concat(done["found"], F.split(new["found"], ",")))
        return F.aggregate(block, state(done["at"], done["before"], F.lit("")), add, joined)

    def parsed(span: Column) -> Column:
        part = F.split(span, ":")
        types = {"start": "bigint", "end": "bigint", "score": "double"}
        start, end, score = (part[i].cast(t).alias(n) for i, (n, t) in enumerate(types.items()))
        return F.struct(start, F.lit(rank).alias("rank"), end, score)

    none = F.array().cast("array<string>")
    found = F.aggregate(_in_blocks(pairs), state(F.lit(0), F.lit(""), none), add_block, lambda done: done["found"])
    found = F.when(text.rlike(kind.hint), found).otherwise(none)
    return F.transform(F.filter(found, lambda x: x != ""), parsed)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``spans``: kind, start, end and score of everything found, by start.

    A null text has no spans. A column named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    by_kind = docs.drop("spans").withColumns({f"__{k.name}": _spans(text, k, i) for i, k in enumerate(KINDS)})
    names = F.array(*(F.lit(k.name) for k in KINDS))
    named = lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"], s["end"], s["score"])
    spans = F.transform(F.sort_array(F.concat(*(F.col(f"__{k.name}") for k in KINDS))), named)
    return by_kind.withColumn("spans", spans).drop(*(f"__{k.name}" for k in KINDS))


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of the spans, or spans that overlap, replaced by the kind of the first."""
    state = lambda at, clean: F.struct(at.alias("at"), clean.alias("clean"))
    piece = lambda of, start, end: F.substr(of, (start + 1).cast("int"), F.greatest(F.lit(0), end - start).cast("int"))

    def add_block(done: Column, block: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(block["end"]))

        def within(chunk: Column) -> Column:
            def add(new: Column, span: Column) -> Column:
                gap = piece(chunk, new["at"] - done["at"], span["start"] - done["at"])
                fresh = F.concat(new["clean"], gap, F.lit("<"), span["kind"], F.lit(">"))
                return state(F.greatest(new["at"], span["end"]), F.when(span["start"] >= new["at"], fresh).otherwise(new["clean"]))

            joined = lambda new: state(new["at"], F.concat(done["clean"], F.array(new["clean"])))
            return F.aggregate(block, state(done["at"], F.lit("")), add, joined)

        return _with(piece(text, done["at"], end), within)

    rest = lambda done: F.concat(F.array_join(done["clean"], ""), F.substr(text, (done["at"] + 1).cast("int")))
    return F.aggregate(_in_blocks(spans), state(F.lit(0).cast("bigint"), F.array().cast("array<string>")), add_block, rest)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with every span found in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. Other
    columns, null texts and texts without personal data stay as they are.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"))
    clean = F.when(F.size("spans") > 0, _replaced(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every stored document: counts by kind and the place of each span."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
