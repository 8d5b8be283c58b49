"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import ship_package
from shopstream.sources.tables import read_table

#: Order of kinds among spans with the same start.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

#: Kinds that are reported whatever their context says.
CERTAIN_KINDS = KINDS[:4]

#: Possessive quantifiers keep every pattern linear on long runs.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Characters of an IBAN by its country code.
IBAN_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}

#: Words that make a kind likelier when they stand close before a span.
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "ssn": ("ssn", "social", "security"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

#: Score of a confirmed span without any context word.
CONFIRMED_SCORE = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.4}
REPORTED_FROM = 0.5


class Span(NamedTuple):
    """Code points from ``start`` up to ``end``."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long words cost nothing."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            taken = domain.end()
            yield start, taken
        at = text.find("@", max(at + 1, taken))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """IBANs; capital words and numbers that stand before or after one are not part of it."""
    found = _IBAN.search(text)
    while found:
        start, next_at = found.start(), found.start() + 1
        for word in reversed([*re.finditer("[A-Z0-9]+", found[0])]):
            account = found[0][:word.end()].replace(" ", "")
            if len(account) == IBAN_LENGTHS.get(account[:2], max(15, len(account))) and mod_97(account):
                next_at = start + word.end()
                yield start, next_at
                break
        found = _IBAN.search(text, next_at)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255
               for part in (part.lstrip("0") for part in found[0].split("."))):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        if 14 <= len(found[0]) <= 37 and 14 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield "phone", *found.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for found in _SSN.finditer(text):
        yield "ssn", *found.span()


def find_spans(text: str | None) -> list[Span]:
    """Spans by start, then kind; spans of different kinds may overlap."""
    text = text or ""
    spans = []
    for kind, start, end in _confirmed(text):
        near = set(re.findall("[a-z]+", text[max(0, start - CONTEXT_CHARS):start].lower()))
        score = CONFIRMED_SCORE[kind] + CONTEXT_BONUS * bool(near.intersection(CONTEXT_WORDS[kind]))
        if kind in CERTAIN_KINDS or score >= REPORTED_FROM:
            spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row's whole text.

    Null and empty texts have no spans.  Repeated rows are answered each.
    """
    ship_package(docs.sparkSession)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[span._asdict() for span in find_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(searched, "doc_id bigint, spans array<struct<"
                                  "kind: string, start: bigint, end: bigint, score: double>>"))


def masked(text: str | None) -> str | None:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in brackets."""
    if not text:
        return text
    parts, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars`` counted anew."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return (docs.withColumn("text", mask("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the table ``documents``: counts, a digest of the certain kinds, all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in CERTAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*CERTAIN_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
