"""All personal data here is made up for the tests."""

import hashlib
import random
import re

from linger.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if good:
                spans.append((m.start(), order, kind, m.end()))
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)]


def base(spans):
    return [f"{s.kind}:{s.start}:{s.end}" for s in spans if s.kind in pd.BASE]


def test_base_spans_equal_plain_regular_expressions(spark):
    rng = random.Random(8)
    bits = ["a@b.co", "x.y+z@mail-host.example.org", "é", "1.2.3.4", "256.1.1.1", "001.002.03.4", "1.2.3.4.5", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "0", "7", " ", ".", "-", "+", "@", "word", "\n", "5500005555555559", "_", "a@b.c_d@e.f", "😀"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 14))) for _ in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in pd.find_personal_data(docs).collect():
        assert base(r.spans) == expected(r.text), r.text


def test_validators_and_context_words(spark):
    texts = {
        "pay to IBAN DE89 3704 0044 0532 0130 00 now": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB82WEST12345698765431": [],
        "call 030 1234567 today": ["local_phone"],
        "item 030 1234567 today": [],
        "Phone: 030 1234567 or 040 7654321": ["local_phone"] * 2,
        "Tel. 030 1234567, 040 7654321, 050 1112223": ["local_phone"] * 3,
        "Phone: 030 1234567 and, much further on in this text, 040 7654321": ["local_phone"],
    }
    got = pd.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [s.kind for s in r.spans] for r in got} == texts


def test_account_numbers_end_where_their_country_says(spark):
    texts = {
        "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": ["ES91 2100 0418 4502 0005 1332"],
        "BE68539007547034 BANK": ["BE68539007547034"],
        "BE68 5390 0754 7034 12 EUR": ["BE68 5390 0754 7034"],
        "AT61 1904 3002 3457 3201 PL61 1090 1014 0000 0712 1981 2874 A": ["AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874"],
        "NR12 BE68 5390 0754 7034": ["BE68 5390 0754 7034"],
        "MA64 0115 1900 0001 2050 0053 4921 RABAT": ["MA64 0115 1900 0001 2050 0053 4921"],
        "ST23 0001 0001 0051 8453 1014 6 STP": ["ST23 0001 0001 0051 8453 1014 6"],
        "NO93 8601 1117 947 KTO": ["NO93 8601 1117 947"],
        "DE89 3704 0044 0532 0130 01 BIC": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = pd.find_personal_data(docs).collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] for r in got} == texts
    clean = {r.text for r in pd.without_personal_data(docs).collect()}
    assert {"<iban> BIC CAIXESBB", "<iban> BANK", "<iban> <iban> A"} <= clean


def test_replacing_spans(spark):
    rows = [("write to é@a.b.co or a@b.co, 1.2.3.4!", 1), ("+4111111111111 1111", 2), (None, 3), ("", 4), ("clean 12", 5)]
    docs = spark.createDataFrame(rows, "text string, spans int")
    got = pd.without_personal_data(docs).orderBy("spans").collect()
    assert got[0].text == "write to é@a.b.co or <email>, <ip>!"
    assert [r.text for r in got[2:]] == [None, "", "clean 12"]


def test_very_long_texts(spark):
    texts = ["7" * 200_000, "7 " * 100_000, "a" * 200_000, "a@" + "b." * 100_000 + "c", "+1" * 9000, "a@b.co " * 3000, "A" * 100_000, "1.2" * 9000]
    got = pd.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {len(r.text): len(r.spans) for r in got}[21_000] == 3000
    # the plain pattern takes quadratic time on long runs of letters
    for r in got:
        if r.text.startswith(("+1", "1.2", "a@b.co")):
            assert base(r.spans) == expected(r.text)


def replaced(text):
    """``text`` with the base spans of plain regular expressions replaced, overlapping ones under the kind of the first."""
    parts, at = [], 0
    for kind, start, end in (s.split(":") for s in expected(text)):
        if int(start) >= at:
            parts += text[at : int(start)], f"<{kind}>"
        at = max(at, int(end))
    return "".join(parts) + text[at:]


def test_texts_with_very_many_matches(spark):
    log = " ".join(f"é {i % 200}.7.{i % 31}.9 {'x@y.zz' if i % 3 else '+4917012345'}" for i in range(60_000))
    mixed = "+4111111111111 1111 a@b.co;" * 700
    docs = spark.createDataFrame([(log,), (mixed,)], "text string")
    found, clean = pd.find_personal_data(docs).collect(), pd.without_personal_data(docs).collect()
    for text, spans, new in zip((log, mixed), found, clean):
        assert base(spans.spans) == expected(text)
        assert new.text == replaced(text)


def test_stored_documents(spark, sf0001):
    got = pd.document_personal_data(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(got) == len(texts)
    for r in got:
        spans = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
    assert sum(r.n_email for r in got) > 0
