"""Personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from gridpulse.llm import personal_data as P

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub(r"\D", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_search(text):
    found = [(m.start(), i, m.end()) for i, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if valid(kind, m.group())]
    return sorted(found)


def by_form(text):
    return [s for s in P.find_spans(text) if s[1] < len(FORMS)]


def test_spans_equal_plain_search():
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "1", "22", "255", "256", "0", "4111", "a", "b.c", "é", "(", ")", "_", "\n", "4111 1111 1111 1111", "1.2.3.4", "x@y.z", "+49 30 1234567"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 24)))
        assert by_form(text) == plain_search(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1.1.1.." * 40_000, "1" * 300_000, "account" * 40_000, "account 1" + " 1" * 100_000 + "x", "+1" + "(" * 300_000, "@a" * 150_000, "1" * 9000 + ".1.1.1"):
        assert by_form(text) == []
    long = "word " * 200_000 + "jo@mail.example.com"
    assert by_form(long) == [(1_000_000, 0, 1_000_019)]


def test_announced_accounts_and_logins():
    def found(text):
        return [(P.KINDS[k], text[s:e]) for s, k, e in P.find_spans(text) if k >= len(FORMS)]

    assert found("see ftp://ann:pw1@host.example for it") == [("login", "ann:pw1")]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 BY MAIL") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("IBAN: GB83 WEST 1234 5698 7654 32") == []
    assert found("Account number: 00123456, passport X1234567.") == [("account", "00123456"), ("account", "X1234567")]
    assert found("accountant 12345678, account 12, on account of 1234567 people; http://a.example:80/x") == []


def test_document_columns_and_redaction(spark, scratch):
    texts = ["Mail a@b.cd or +44 20 7946 0958.", None, "", "plain words", "é 10.0.0.1 é"]
    rows = [(i, t, "a clashing name") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, found string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = sorted(P.document_personal_data(spark, scratch).collect())
    for row in got:
        spans = [f"{P.KINDS[k]}:{s}:{e}" for s, k, e in plain_search(texts[row.doc_id] or "")]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans) and row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert [r.doc_id for r in got] == [0, 0, 1, 2, 3, 4]
    hidden = [r.t for r in docs.orderBy("doc_id").select(P.redact(F.col("text"), P.personal_data("text")).alias("t")).collect()]
    assert hidden[1:] == ["Mail [EMAIL] or [PHONE].", None, "", "plain words", "é [IP] é"]
    assert docs.limit(0).select(P.personal_data("text")).count() == 0
