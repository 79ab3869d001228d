"""Personal data in texts, found by expanding anchors.

Each kind of personal data holds a short string that it can't do without: an
e-mail address its at-sign, an IP address a dot between digits, a login the
scheme of its address, an account the word that names it. One Aho-Corasick
automaton finds all these anchors in a single pass. At each, the parser of its
kind moves outwards to the bounds of the candidate and checks it, so time is
spent only where something can be. Matches of one kind never overlap: the next
one starts where the last one, valid or not, has ended.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.sources.tables import table_path

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
# Kinds that are defined by their form alone.
BY_FORM = KINDS[:4]

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

DIGITS = frozenset("0123456789")
MAILBOX = DIGITS | frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-")
# Words that announce an account; also searched with a capital and in capitals.
ACCOUNT_WORDS = ("account", "acct", "konto", "kontonummer", "cuenta", "compte", "ssn", "passport")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@[A-Za-z0-9\[])")
_IBAN = re.compile(r"[\s:#=.-]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[\s:#=.]{1,3}(?:number|num|no|nr|id|is)\b)?[\s:#=.]{1,4}([A-Z]{0,3}[0-9]++(?:[ -][0-9]++)*+)(?![A-Za-z0-9])")

# Start and end of a candidate, and whether it is valid.
Candidate = tuple[int, int, bool]


def _count_digits(text: str) -> int:
    return len(text) - len(text.translate(_NO_DIGITS))


_NO_DIGITS = dict.fromkeys(map(ord, DIGITS))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether the two check digits of an account number fit the rest."""
    turned = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _back(text: str, at: int, free: int, allowed: frozenset[str]) -> int:
    while at > free and text[at - 1] in allowed:
        at -= 1
    return at


def _email(text: str, at: int, free: int) -> Candidate | None:
    start = _back(text, at, free, MAILBOX)
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, free: int) -> Candidate | None:
    start = _back(text, at + 1, free, DIGITS)
    found = _IP.match(text, start)
    if not found:
        return None
    parts = [p.lstrip("0") for p in found.group().split(".")]
    return start, found.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _card(text: str, at: int, free: int) -> Candidate | None:
    found = _CARD.match(text, at)
    digits = re.sub("[ -]", "", found.group())
    return at, found.end(), 14 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, free: int) -> Candidate | None:
    found = _PHONE.match(text, at)
    return (at, found.end(), 10 <= _count_digits(found.group()) <= 15) if found else None


def _login(text: str, at: int, free: int) -> Candidate | None:
    found = _LOGIN.match(text, at + 3)
    return (found.start(), found.end(), True) if found else None


def _iban(text: str, at: int, free: int) -> Candidate | None:
    found = _IBAN.match(text, at + 4)
    if not found:
        return None
    start, end = found.span(1)
    # A word in capitals may follow; the number ends at the last place where its check digits fit.
    ends = [end, *(start + i for i in range(end - start - 1, 14, -1) if text[start + i] == " ")]
    fits = [e for e in ends if 15 <= len(n := text[start:e].replace(" ", "")) <= 34 and passes_mod_97(n)]
    return (start, fits[0], True) if fits else None


def _account(text: str, at: int, free: int) -> Candidate | None:
    if at > 0 and text[at - 1].isalnum():
        return None
    after = at
    while after < len(text) and text[after].isalpha():
        after += 1
    if text[at:after].lower() not in ACCOUNT_WORDS:
        return None
    found = _ACCOUNT.match(text, after)
    return (*found.span(1), 6 <= _count_digits(found.group(1)) <= 20) if found else None


def _anchors() -> Iterable[tuple[str, str, Callable]]:
    yield "@", "email", _email
    yield "://", "login", _login
    for a in sorted(DIGITS):
        yield f"+{a}", "phone", _phone
        for b in sorted(DIGITS):
            yield f"{a}.{b}", "ip", _ip
            for between in ("", " ", "-"):
                yield f"{a}{between}{b}", "card", _card
    for word in ("IBAN", "iban", "Iban"):
        yield word, "iban", _iban
    for word in ACCOUNT_WORDS:
        for form in (word, word.capitalize(), word.upper()):
            yield form, "account", _account


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind, parse in _anchors():
        found.add_word(anchor, (len(anchor), KINDS.index(kind), parse))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of all personal data, in order."""
    free = [0] * len(KINDS)
    spans = []
    for last, (length, kind, parse) in _automaton().iter(text):
        at = last + 1 - length
        if at < free[kind]:
            continue
        candidate = parse(text, at, free[kind])
        if candidate:
            start, free[kind], valid = candidate
            if valid:
                spans.append((start, kind, candidate[1]))
    return sorted(spans)


@F.arrow_udf(SPANS)
def personal_data(text: pa.Array) -> pa.Array:
    """Kind, start and end (exclusive) in code points of each span; none in null or empty texts."""
    counts, spans = [0], []
    for value in text:
        spans += find_spans(value.as_py() or "")
        counts.append(len(spans))
    found = np.array(spans, np.int64).reshape(-1, 3)
    kinds = pa.array(KINDS, pa.string()).take(pa.array(found[:, 1]))
    rows = pa.StructArray.from_arrays([kinds, pa.array(found[:, 0]), pa.array(found[:, 2])], ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), rows)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Of spans that overlap, the one that starts first hides the others up to
    its end. A null text stays null.
    """
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        hidden = F.struct(F.concat(state["done"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("done"), span["end"].alias("at"))
        seen = F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= state["at"], hidden).otherwise(seen)

    return F.aggregate(spans, begin, step, lambda state: F.concat(state["done"], F.substr(text, (state["at"] + 1).cast("int"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum of the spans known by their form, and all spans, of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", personal_data(F.col("text").cast("string")).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BY_FORM]
    return found.select("doc_id", *counts, F.sha2(_listed(of_kinds(*BY_FORM)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
