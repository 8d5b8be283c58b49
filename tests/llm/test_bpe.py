import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstream.llm import bpe
from tests.llm.texts import documents, odd_documents, sentence


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


def assert_same_as_library(codec, library, texts):
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:200]
        assert codec.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_random_texts_are_encoded_as_by_the_library(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 500)  # forgets words all the time
    codec, library = bpe.Codec(vocabulary), Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    # Made up to hold repeats, contractions, rare white space, marks that join letters, and special tokens.
    scraps = ["aab", "ther ing", "the and", "a'sb'll", "\n \t.,;!?-#$", "0123½²", "ΣÅÄΩσ日本語", "é̌j",
              "\x1c\x85\xa0　", "JIİßÉ", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choice(rng.choice(scraps)) if rng.random() < 0.9 else rng.choice(scraps)
                     for _ in range(rng.randrange(60))) for _ in range(3000)]
    assert_same_as_library(codec, library, texts)
    assert_same_as_library(codec, library, ["", "a" * 5001, "ab" * 3000, "!" * 999, sentence(rng, 20_000)])


def test_every_letter_is_cut_as_by_the_library(vocabulary):
    codec, library = bpe.Codec(vocabulary), Tokenizer.from_file(vocabulary)
    letters = [chr(n) for n in [*range(0x3000), *range(0x3000, 0x110000, 97)] if not 0xD800 <= n < 0xE000]
    assert_same_as_library(codec, library, [f"a{one}b {one}{one} 1{one}" for one in letters])


def test_unknown_ids_are_left_out(vocabulary):
    codec, library = bpe.Codec(vocabulary), Tokenizer.from_file(vocabulary)
    ids = [320, 999_999, 321, 49_407]
    assert codec.decode(np.array(ids, "<u4").tobytes()).decode() == library.decode(ids, skip_special_tokens=False)
    assert codec.decode(b"") == b""


def test_documents_are_encoded_and_decoded(spark, vocabulary):
    rows = odd_documents(random.Random(2)) + [(None, "no id")]
    docs = documents(spark, rows, "ids string, decoded int")
    library = Tokenizer.from_file(vocabulary)
    want = sorted((str(n), library.encode(text or "", add_special_tokens=False).ids) for n, text in rows)
    found = bpe.encoded(docs, vocabulary, decode=True).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    texts = sorted((str(r.doc_id), r.text) for r in bpe.decoded(bpe.encoded(docs, vocabulary), vocabulary).collect())
    assert texts == sorted((str(r.doc_id), r.decoded) for r in found)
    assert texts == sorted((n, library.decode(ids, skip_special_tokens=False)) for n, ids in want)


def test_no_documents(spark, vocabulary):
    assert bpe.encoded(documents(spark, []), vocabulary, decode=True).count() == 0
