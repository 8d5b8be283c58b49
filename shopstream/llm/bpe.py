"""Byte-pair encoding in linear time, and decoding by an offset table.

A word's encoding is the only row of tokens in which no two neighbours would
have been merged differently.  So the encoder takes the longest token at each
place, keeps it if it may follow the one before, tries shorter ones else, and
steps back where none fits.  No merge is ever carried out.
"""

from __future__ import annotations

import functools
import json
import math
import os
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import ship_package
from shopstream.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Bytes of one token id in the ``ids`` column.
ID_BYTES = 4

#: Words whose ids one Python worker remembers (about 160 bytes each).  The half
#: learned first, which holds the frequent ones, outlives the rest.
WORDS_KEPT = 500_000

#: Longer words are coded each time they occur.
LONGEST_KEPT = 64

#: Pairs of tokens whose compatibility is remembered.
PAIRS_KEPT = 1 << 17

#: Characters encoded at once, ids decoded at once, and bytes passed on from Python at once.
BLOCK_CHARACTERS = 1 << 20
BLOCK_IDS = 1 << 16
BATCH_BYTES = 4 << 20

#: Stands for the end of a word.
END = "\n"

#: From here on, letters may change by normalisation.
FIRST_RARE = "\u0100"

#: Vocabulary files write bytes as visible characters; those without one follow byte 255.
HIDDEN_BYTES = {byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class Codec:
    """Encodes and decodes texts by a vocabulary file of byte-level BPE with word ends.

    The file is in the JSON format of the ``tokenizers`` library, its texts
    normalised by NFC and lower case.  Results equal that library's, special
    tokens found in a text included.  Ids are packed little-endian unsigned
    32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if not suffix:
            raise ValueError(f"{path} has no mark for word ends")
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {added["content"]: added["id"] for added in spec["added_tokens"]}
        self._cut_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # The library cuts words of rare letters; its rules alone are loaded, without the vocabulary.
        rules = spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        self._rules = Tokenizer.from_str(json.dumps(rules))
        self._cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")

        spelled = {token.removesuffix(suffix) + END * token.endswith(suffix): number
                   for token, number in vocabulary.items()}
        self._tokens = ahocorasick.Automaton()
        for token, number in spelled.items():
            self._tokens.add_word(token, number)
        self._tokens.make_automaton()
        room = 1 + max([*vocabulary.values(), *self.special.values()])
        self._size = [0] * room
        self._shorter: list[int | None] = [None] * room
        for token, number in spelled.items():
            self._size[number] = len(token)
            endings = (spelled.get(token[start:]) for start in range(1, len(token)))
            self._shorter[number] = next((ending for ending in endings if ending is not None), None)

        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            if any(self._made.get(part, (-1,))[0] >= rank for part in pair) or vocabulary[left + right] in self._made:
                raise ValueError(f"merge {rank} of {path} is out of order")
            self._rank[pair] = rank
            self._made[vocabulary[left + right]] = rank, *pair

        self._fits = functools.lru_cache(PAIRS_KEPT)(self.compatible)
        self._packed = [number.to_bytes(ID_BYTES, "little") for number in range(room)]
        self._known: dict[str | int, bytes] = {"": b""} | {n: self._packed[n] for n in self.special.values()}

        texts = [b""] * room
        for token, number in (vocabulary | self.special).items():
            texts[number] = token.encode() + b" "
        self._starts = np.cumsum([0, *map(len, texts)])
        self._texts = np.frombuffer(b"".join(texts), np.uint8)

    def compatible(self, one: int, two: int) -> bool:
        """Whether the texts of two tokens, side by side, are encoded as just these two.

        They are not if some part at the end of ``one`` and some part at the
        start of ``two`` would merge while both still stand alone.  Of equal
        merges the left one comes first.
        """
        rank, made = self._rank, self._made
        left, left_gone = one, math.inf
        while True:
            right, right_gone = two, math.inf
            while True:
                merged = rank.get((left, right), math.inf)
                if merged < left_gone and merged <= right_gone and merged < math.inf:
                    return False
                if right not in made:
                    break
                right_gone, right, _ = made[right]
            if left not in made:
                return True
            left_gone, _, left = made[left]

    def merged(self, parts: list[str]) -> list[bytes]:
        """Ids of word parts, given in the letters of the vocabulary; each place is left at most once.

        One scan finds the longest token that ends at each place.  A part is
        then read from its end, so that the word end comes first.
        """
        text = END.join([*parts, ""])
        longest = dict(reversed(list(self._tokens.iter(text))))  # of one place, the longest comes last
        size, shorter, fits, packed = self._size, self._shorter, self._fits, self._packed
        found = []
        start = 0
        for part in parts:
            at = start + len(part) + 1
            token = longest[at - 1]
            tokens: list[int] = []
            closed = set()
            while True:
                while token is not None and (at - size[token] in closed or tokens and not fits(token, tokens[-1])):
                    token = shorter[token]
                if token is not None:
                    tokens.append(token)
                    at -= size[token]
                    if at == start:
                        break
                    token = longest[at - 1]
                else:
                    closed.add(at)
                    last = tokens.pop()
                    at += size[last]
                    token = shorter[last]
            found.append(b"".join([packed[token] for token in reversed(tokens)]))
            start += len(part) + 1
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words and of their parts."""
        known = self._known
        common = [word for word in words if word.isascii() or max(word) < FIRST_RARE]
        pieces = self._cut.findall(" ".join([*common, ""]).lower())
        new = [piece for piece in set(pieces) if piece not in known and piece != " "]
        spelled = [piece if piece.isascii() and piece.isprintable()
                   else piece.encode().decode("latin-1").translate(HIDDEN_BYTES) for piece in new]
        ids = dict(zip(new, self.merged(spelled)))
        found: list[bytes] = []
        at = iter(common)
        for piece in pieces:
            if piece == " ":
                known[next(at)] = b"".join(found)
                found = []
            else:
                found.append(ids[piece] if piece in ids else known[piece])
        known.update(ids)
        for word in words.difference(common):
            plain = self._rules.normalizer.normalize_str(word)
            known[word] = b"".join(self.merged([part for part, _ in self._rules.pre_tokenizer.pre_tokenize_str(plain)]))

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            text = text.lower()  # these letters stay in this set and are in NFC
        except UnicodeEncodeError:
            pass
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        split: list[list[str | int]] = []
        for text in texts:
            if any(token in text for token in self.special):
                parts = self._cut_special.split(text)
                split.append([word for n, part in enumerate(parts)
                              for word in ([self.special[part]] if n % 2 else self._words(part))])
            else:
                split.append(self._words(text))
        if len(self._known) > WORDS_KEPT:
            self._known = dict(islice(self._known.items(), WORDS_KEPT // 2))
        known = self._known
        new = set().union(*split).difference(known)
        self._learn(new)
        found = [b"".join([known[word] for word in words]) for words in split]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return found

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts in UTF-8, with a space between them; unknown ids are left out."""
        numbers = np.frombuffer(ids, "<u4")
        numbers = numbers[numbers < len(self._packed)]
        found = []
        for block in (numbers[at:at + BLOCK_IDS] for at in range(0, len(numbers), BLOCK_IDS)):
            starts = self._starts[block]
            sizes = self._starts[block + 1] - starts
            before = np.cumsum(sizes) - sizes
            found.append(self._texts[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(found)[:-1]


@functools.cache
def _codec(path: str) -> Codec:
    return Codec(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of documents, so many at once that new words are worth a scan."""
    doc_ids: list[int | None] = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARACTERS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    yield doc_ids, texts


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    size = 0
    for row in rows:
        kept.append(row)
        size += sum(len(value) for value in row[1:])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*kept), schema)], schema=schema)


def encoded(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and token ``ids`` of every whole text; with ``decode``, ``decoded`` too.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  ``ids`` are
    packed little-endian unsigned 32-bit numbers, ``decoded`` is the text that
    they stand for.  A null text counts as empty and has no ids; every row is
    answered, repeated ones each.  ``tokenizer_file`` must be readable on
    every executor.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())][:3 if decode else 2])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file)

        def rows() -> Iterator[tuple]:
            for doc_ids, texts in _blocks(batches):
                for doc_id, ids in zip(doc_ids, codec.encode(texts)):
                    yield (doc_id, ids, codec.decode(ids)) if decode else (doc_id, ids)
        yield from _batches(rows(), schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(coded, "doc_id bigint, ids binary" + ", decoded string" * decode))


def decoded(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that its token ``ids`` stand for; null ids count as none."""
    ship_package(coded.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file)
        yield from _batches(((doc_id, codec.decode(ids.as_py() or b"")) for batch in batches
                             for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"])), schema)

    return (coded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("binary"))
            .mapInArrow(texts, "doc_id bigint, text string"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode the table ``documents``; SHA-256 digests stand for ids and texts.

    ``tokenizer_file`` defaults to the vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = encoded(read_table(spark, tables_dir, "documents"), path, decode=True)
    return found.select("doc_id", (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
