import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm.personal_data import find_spans, luhn, mask_personal_data, masked, mod_97, personal_data
from tests.llm.texts import documents, odd_documents

#: The certain kinds as plain patterns, and what a match must hold.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text, digits: all(int(p) <= 255 for p in text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda text, digits: 14 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def plain(text):
    return sorted((m.start(), list(PLAIN).index(kind), kind, m.end()) for kind, (pattern, holds) in PLAIN.items()
                  for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0])))


# Numbers and addresses below are made up or published test values.
PARTS = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (286) 555-5136", "192.168.0.1", "300.1.1.1", "a@b.co",
         "x.y+z@mail.example.com.", "@@", "a@b@c.d.e", "é@é.com", "1.2.3.4.5.6.7.8", "+12", "0" * 30, " ", "-", ".", "+"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(alphabet="0123456789.@+-() aZ%_é", max_size=9)), max_size=9))
def test_certain_kinds_are_those_of_the_plain_patterns(parts):
    text = "".join(parts)
    found = [(s.start, s.kind, s.end) for s in find_spans(text) if s.kind in PLAIN]
    assert found == [(start, kind, end) for start, _, kind, end in plain(text)]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("DE89370400440532013000") and not mod_97("DE88370400440532013000")


def test_context_decides_on_uncertain_kinds():
    assert [s.kind for s in find_spans("IBAN DE89 3704 0044 0532 0130 00 thanks")] == ["iban"]
    assert find_spans("number 536-22-1234") == []
    assert [s.kind for s in find_spans("social security 536-22-1234")] == ["ssn"]


# Published example accounts.
@pytest.mark.parametrize("text, accounts", [
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("IBAN DE89370400440532013000 2024", ["DE89370400440532013000"]),
    ("REF AB12 DE89370400440532013000 GB82 WEST 1234 5698 7654 32 EUR 50",
     ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
    ("IBAN DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX", []),
])
def test_accounts_end_where_their_country_says(text, accounts):
    assert [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"] == accounts


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a." * 150_000 + "@", "+1" + " (" * 150_000,
                                  "A1" * 150_000, "1 " * 150_000, "AB12 " * 60_000])
def test_long_runs_take_no_longer(text):
    find_spans(text)


def test_masking_replaces_overlapping_spans_once(spark):
    assert masked("call +1 (286) 555-5136 or a@b.co!") == "call [PHONE] or [EMAIL]!"
    assert masked(None) is None
    rows = odd_documents(random.Random(7)) + [(50, "mail é a@b.co")]
    out = mask_personal_data(documents(spark, rows, "n_chars bigint, spans int"))
    assert out.columns == ["doc_id", "text", "n_chars", "spans"]
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str) == sorted(
        ((n, masked(text), None if text is None else len(masked(text))) for n, text in rows), key=str)


def test_every_row_is_answered(spark):
    rows = odd_documents(random.Random(8)) + [(50, "\U0001F600 a@b.co")]
    found = {r.doc_id: r.spans for r in personal_data(documents(spark, rows)).collect()}
    assert len(found) == len(dict(rows))
    assert [(s.start, s.end) for s in found[50]] == [(2, 8)]
    assert personal_data(documents(spark, [])).count() == 0
