"""Decoding raw sighting payloads.

Firmware spells field names and ids in several cases, so the whole payload is
lower-cased first, names and values alike (escape sequences too, so ``\\u00D8``
still decodes to an upper-case letter). The text must then be exactly one JSON
object. Of its fields only the 13 sighting fields are read; a repeated name
keeps its last value (the session sets ``spark.sql.variant.allowDuplicateKeys``).

Numbers (``timestamp``, ``freq``, ``signal``, ``associated``) accept a JSON
integer, a string of digits, or a decimal truncated toward zero; null, absent
or an empty string mean 0. String fields accept a JSON string or a number (as
its text); null or absent mean null.

Parsing goes through Spark's VARIANT type, which keeps the JSON type of each
field, so a record can be checked field by field without leaving the JVM.

Each record gets a ``reason``, the first that applies, or null when it is good:

=============  ==========================================================
null_value     the record value is null
empty          the value is the empty text
malformed      not valid JSON (truncated, single-quoted, trailing text)
not_object     valid JSON but not an object (an array, the text null)
bad_number     a number field holds anything else (junk text, an object)
bad_string     a string field holds an object or an array
no_timestamp   decodes, but its event time is 0 (absent, null, empty, 0)
=============  ==========================================================

``no_timestamp`` rows are usable sightings; jobs in quarantine mode set them
aside because a zero event time inflates an increment to a whole epoch value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linger.schemas import SIGHTING_FIELDS, SIGHTING_NUMBER_FIELDS

REASONS = [
    "null_value",
    "empty",
    "malformed",
    "not_object",
    "bad_number",
    "bad_string",
    "no_timestamp",
]
UNREADABLE = REASONS[:-1]

_NUMERIC_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\\(.*\\)|DOUBLE|FLOAT)$"
_DIGITS = "^[0-9]+\\z"


# What a parsed number can look like as text.
_LIKE_A_NUMBER = "(?m)^-?([0-9][0-9.eE+-]*|Infinity)$"


def _numbers_quoted(text: Column) -> Column:
    """A JSON text with every number as a string: its text as sent, which its parsed value would not keep (1.50, 1e3)."""
    other = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
    return F.regexp_replace(text, rf"(?s)\G({other})(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def _names_lowered(text: Column, names: list[str]) -> Column:
    """A JSON text with the given field names in lower case, all else as sent."""
    for name in names:
        text = F.regexp_replace(text, f'(?i)"{name}"(\\s*:)', f'"{name}"$1')
    return text


def normalize_payload(value: Column) -> Column:
    """Lower-case the whole payload by Unicode rules; null stays null."""
    return F.lower(value)


def _stage(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One projection step; later steps read these columns instead of repeating them."""
    return df.select("*", *[expr.alias(name) for name, expr in columns.items()])


def decode_payload(df: DataFrame, value_col: str = "value", keep_case: bool = False) -> DataFrame:
    """Add the 13 typed sighting fields and ``reason`` to a frame of records.

    Fields are null for records that are not good JSON objects. The record
    value itself is left as stored. The work is staged so that each field is
    extracted from the parsed document once and typed once.

    With ``keep_case`` text fields keep the case in which they were sent. A payload
    that is only valid JSON in lower case (``NULL``) gives lower-case text all the same.
    """
    # Repeated names must keep their last value rather than fail the parse; the
    # parser reads this setting when the expression is built.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(value_col)
    names = [name for name, _ in SIGHTING_FIELDS]
    numbers = {name: dtype.simpleString() for name, dtype in SIGHTING_FIELDS if name in SIGHTING_NUMBER_FIELDS}

    # 1. parse the lower-cased text; a JSON text starting with "{" is an object.
    #    The parser stops after the first value, so the text is read as the first
    #    element of an array whose second one is a hash of it: finding the hash
    #    there proves that the text is one value and nothing else.
    staged = _stage(df, {"__low": normalize_payload(raw)})
    lowered, mark = F.col("__low"), F.xxhash64("__low")
    staged = _stage(
        staged,
        {
            "__doc": F.try_parse_json(F.concat(F.lit("["), lowered, F.lit(","), mark.cast("string"), F.lit("]"))),
            # almost every record opens on a brace; the white-space trimming copy
            # is made only for the others
            "__opens": F.when(lowered.startswith("{"), F.lit(True)).otherwise(
                F.regexp_replace(lowered, "^\\s+", "").startswith("{")
            ),
        },
    )
    # 2. all sighting fields in one cast of the document to a struct: number
    #    fields stay variants (their JSON type decides how they read), string
    #    fields become text (a number gives its text, an object its JSON text)
    fields_type = ", ".join(f"{n}: {'variant' if n in numbers else 'string'}" for n in names)
    staged = _stage(staged, {"__f": F.try_variant_get(F.col("__doc"), "$[0]", f"struct<{fields_type}>"), "__whole": F.try_variant_get(F.col("__doc"), "$[1]", "bigint").eqNullSafe(mark)})
    # 3. text fields anew where one of them may hold a number, or the case counts
    texts = [n for n in names if n not in numbers]
    numbered = F.concat_ws("\n", *(F.col(f"__f.{n}") for n in texts)).rlike(_LIKE_A_NUMBER)
    sent = _names_lowered(raw, texts) if keep_case else lowered
    as_text = lambda text: F.try_variant_get(F.try_parse_json(text), "$", f"struct<{', '.join(f'{n}: string' for n in texts)}>")
    again = F.when(numbered, as_text(_numbers_quoted(sent)))
    staged = _stage(staged, {"__t": again.otherwise(as_text(sent)) if keep_case else again})
    # 4. the JSON type of each number field, and its text
    typed = {f"__k_{n}": F.schema_of_variant(F.col(f"__f.{n}")) for n in numbers}
    typed.update({f"__s_{n}": F.try_variant_get(F.col(f"__f.{n}"), "$", "string") for n in numbers})
    staged = _stage(staged, typed)

    # 5. typed values and per-field checks
    values = {}
    for n in names:
        if n in numbers:
            t, text, kind = numbers[n], F.col(f"__s_{n}"), F.col(f"__k_{n}")
            absent = kind.isNull() | (kind == "VOID")
            values[n] = (
                F.when(absent, F.lit(0).cast(t))
                .when(kind == "STRING", F.when(text == "", F.lit(0).cast(t)).when(text.rlike(_DIGITS), text.try_cast(t)))
                .when(kind.rlike(_NUMERIC_TYPES), F.try_variant_get(F.col(f"__f.{n}"), "$", t))
            )
        else:
            values[n] = F.when(F.col("__t").isNotNull(), F.col(f"__t.{n}")).otherwise(F.col(f"__f.{n}"))
    staged = _stage(staged, {f"__x_{n}": values[n] for n in names})

    def container(n: str):
        # Only text that opens like an object or array can be one; the JSON
        # type is looked up for those few values alone.
        text = F.col(f"__x_{n}")
        kind = F.schema_of_variant(F.variant_get(F.col("__doc"), f"$[0].{n}", "variant"))
        return F.coalesce(
            (text.startswith("{") | text.startswith("[")) & (kind.startswith("OBJECT") | kind.startswith("ARRAY")),
            F.lit(False),
        )

    number_bad = [F.col(f"__x_{n}").isNull() for n in numbers]
    string_bad = [container(n) for n in names if n not in numbers]

    def any_of(flags):
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return out

    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(raw == "", F.lit("empty"))
        .when(~F.col("__whole"), F.lit("malformed"))
        .when(~F.col("__opens"), F.lit("not_object"))
        .when(any_of(number_bad), F.lit("bad_number"))
        .when(any_of(string_bad), F.lit("bad_string"))
        .when(F.col("__x_timestamp") == 0, F.lit("no_timestamp"))
    )
    staged = _stage(staged, {"__reason": reason})
    good = F.col("__reason").isNull() | (F.col("__reason") == "no_timestamp")
    record = F.struct(
        F.col("__reason").alias("reason"),
        *[F.when(good, F.col(f"__x_{n}")).cast(dtype).alias(n) for n, dtype in SIGHTING_FIELDS],
    )
    # The decoded record leaves through a one-row generator. A later filter on
    # ``reason`` then stays above it instead of being pushed down with every
    # stage above inlined into the predicate, which would decode twice.
    return staged.select(*df.columns, F.inline(F.array(record)))


def fail_on_unreadable(decoded: DataFrame) -> DataFrame:
    """Fail mode: stop at the first record that cannot be read.

    The check is a ``raise_error`` inside the plan, so the task that meets the
    record fails the job with its position; nothing is collected to check it.
    """
    message = F.concat(
        F.lit("unreadable record ("),
        F.col("reason"),
        F.lit(") at "),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")),
    )
    return decoded.withColumn(
        "reason", F.when(F.col("reason").isin(*UNREADABLE), F.raise_error(message)).otherwise(F.col("reason"))
    )
