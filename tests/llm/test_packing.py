import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstream.llm.packing import (TOKENIZER_FILE, WordTokenizer, best_fit_plan, packed_documents, packed_pieces,
                                    token_pieces)
from tests.llm.texts import documents, odd_documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
PLAIN = Tokenizer.from_file(PATH)
BY_WORD = WordTokenizer(PATH)


def plain_ids(text):
    return PLAIN.encode(text, add_special_tokens=False).ids


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(
    st.text(max_size=12),
    st.text(alphabet="aEsStT'’.,!?;:-+ \n\t̸́İıßΣσςéÉ1२²<|>", max_size=12),
    st.sampled_from(["<|endoftext|>", "<|startoftext|>.", "it's.", "WE'LL,", "ÀÉ.", "3.", "a..", "̸", "x̸"])),
    max_size=8))
def test_word_by_word_ids_are_the_tokenizers_own(parts):
    for joiner in (" ", "", "\n"):
        text = joiner.join(parts)
        assert ids_of(BY_WORD.ids(text)) == plain_ids(text)


def test_pieces_hold_whole_documents(spark):
    rows = odd_documents(random.Random(1))
    found = {}
    for row in token_pieces(documents(spark, rows), PATH, 512).collect():
        found.setdefault(row.doc_id, []).append(row)
    for doc_id, text in rows:
        pieces = sorted(found[doc_id], key=lambda row: row.piece)
        pieces = pieces[::2] if doc_id == 9 else pieces  # the repeated row
        assert [p.start for p in pieces] == [512 * n for n in range(len(pieces))]
        assert [i for p in pieces for i in ids_of(p.ids)] == plain_ids(text or "") + [1]
        assert all(p.length == 512 for p in pieces[:-1]) and 1 <= pieces[-1].length <= 512


def check_places(rows, capacity):
    """Pieces lie side by side from 0, none beyond the capacity; returns the number of sequences."""
    used = {}
    for row in rows:
        used.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(used)


def best_fit(lengths, capacity):
    """Best-fit decreasing, item by item."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [n for n, room in enumerate(rooms) if room >= length]
        if not fitting:
            rooms.append(capacity)
            fitting = [len(rooms) - 1]
        rooms[min(fitting, key=lambda n: rooms[n])] -= length
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=20))
def test_plan_is_best_fit_over_counts(counts):
    rows = []
    for length, first_rank, ranks, first, each, offset in best_fit_plan(counts, 60):
        rows += [{"length": length, "rank": first_rank + n, "sequence_id": first + n // each,
                  "offset": offset + n % each * length} for n in range(ranks)]
    assert sorted((r["length"], r["rank"]) for r in rows) == sorted(
        (length, n) for length, number in counts.items() for n in range(number))
    lengths = [length for length, number in counts.items() for _ in range(number)]
    assert check_places(rows, 60) == best_fit(lengths, 60)


def test_packing_places_every_piece(spark, monkeypatch):
    monkeypatch.setattr("shopstream.llm.packing.RANK_BLOCK_ROWS", 50)
    rng = random.Random(2)
    rows = odd_documents(rng) + [(n, sentence(rng, rng.choice([3, 3, 40, 90]))) for n in range(20, 300)]
    packed = packed_pieces(documents(spark, rows, "sequence_id int, offset int"), PATH, 256).collect()
    assert check_places(packed, 256) <= 1.02 * sum(r.length for r in packed) / 256 + 1
    text_of = dict(rows)
    for row in packed:
        ids = (plain_ids(text_of[row.doc_id] or "") + [1])[row.start:row.start + row.length]
        assert ids_of(row.ids) == ids
    assert len(packed) == sum(-(-(len(plain_ids(text or "")) + 1) // 256) for _, text in rows)


def test_report_has_checksums_of_the_packed_ids(spark, tmp_path):
    docs = documents(spark, odd_documents(random.Random(3)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = sorted((r.doc_id, r.piece, r.length, zlib.crc32(r.ids)) for r in token_pieces(docs, PATH).collect())
    found = packed_documents(spark, str(tmp_path), PATH)
    assert "ids" not in found.columns
    assert sorted((r.doc_id, r.piece, r.length, r.ids_crc32) for r in found.collect()) == want


def test_no_documents(spark):
    assert packed_pieces(documents(spark, []), PATH).count() == 0
