"""Best-fit packing of tokenized documents into training sequences.

The plan is made over the histogram of lengths, not over documents: there are
at most ``capacity`` different lengths, so planning costs the same for a
thousand documents and for a billion.  Each document then takes the place
planned for its rank among the documents of its length.
"""

from __future__ import annotations

import functools
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 1

#: Bytes of one token id in the ``ids`` column.
ID_BYTES = 4

#: Words whose ids one Python worker remembers during a task (160 bytes each), and
#: after it: those learned first, which are the frequent ones.
WORDS_KEPT = 700_000
WORDS_LEFT = 250_000

#: Plain words tokenized in one call; the ids that end a word tell them apart.
WORDS_AT_ONCE = 64
WORD_END = "</w>"

#: Punctuation whose ids follow those of the letter or digit before it.
ENDS = ".,;:!?"

#: Letters and digits below this code point keep their class in lower case.
STABLE_LETTERS = "\u0100"

#: The vocabulary spells letters byte by byte; these bytes have signs of their own.
HIDDEN_BYTES = {byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

#: Rows ranked together; see :func:`pack`.  Rows carry up to ``CAPACITY`` ids
#: (16 KiB), so a block sorts 330 MB at most.
RANK_BLOCK_ROWS = 20_000

#: Plan rows that may be broadcast (48 bytes each).
BROADCAST_PLAN_ROWS = 200_000

#: Ids passed on from Python at once, in bytes.
BATCH_BYTES = 4 << 20

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class WordTokenizer:
    """Token ids of texts, as packed little-endian unsigned 32-bit numbers.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words one after another, and a word is tokenized once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit
        self.tokenizer = Tokenizer.from_file(path)
        # For plain words, the same model without the rules that clean and cut text.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        self.known: dict[str, bytes] = {"": b""}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if token.endswith(WORD_END)]] = True

    def ids(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            lower = text.lower()  # as the tokenizer does; these letters lose nothing
            # In capitals, a special token's text is ordinary text.
            if not any(token in lower for token in self.special):
                text = lower
        except UnicodeEncodeError:
            pass
        words = text.replace("\n", " ").split(" ")
        if missing := [word for word in set(words) if word not in self.known]:
            if len(self.known) > WORDS_KEPT:
                self.forget()
                missing = [word for word in set(words) if word not in self.known]
            self._learn(missing)
        known = self.known
        return b"".join([known[word] for word in words])

    def forget(self) -> None:
        """Keep only the words learned first."""
        if len(self.known) > WORDS_LEFT:
            self.known = dict(islice(self.known.items(), WORDS_LEFT))

    def _learn(self, words: Iterable[str]) -> None:
        known = self.known
        ended = [word for word in words if word[-1] in ENDS and word[-2:-1].isalnum() and word[-2] < STABLE_LETTERS]
        new = {word[:-1] for word in ended}.union(ENDS, words).difference(ended)
        new = [part for part in new if part not in known]
        plain = [part for part in new if part.isalpha() and (part.isascii() or max(part) < STABLE_LETTERS)]
        groups = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        for group, coded in zip(groups, self._encode([spelled(group) for group in groups], self.plain)):
            ends = [ID_BYTES * (at + 1) for at in np.flatnonzero(self.ends_word[coded]).tolist()]
            if len(ends) == len(group):
                ids = coded.tobytes()
                known.update(zip(group, [ids[a:b] for a, b in zip([0, *ends], ends)]))
        single = [part for part in new if part not in known]
        known.update(zip(single, [coded.tobytes() for coded in self._encode(single, self.tokenizer)]))
        known.update([(word, known[word[:-1]] + known[word[-1]]) for word in ended])

    @staticmethod
    def _encode(texts: list[str], tokenizer) -> list[np.ndarray]:
        return [np.array(coded.ids, "<u4") for coded in
                tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def spelled(words: list[str]) -> str:
    """Lower-case words in the vocabulary's letters, with spaces between them."""
    joined = " ".join(words).lower()
    if joined.isascii():
        return joined
    return joined.encode().decode("latin-1").translate(HIDDEN_BYTES | {0x20: 0x20})


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole documents, cut into pieces of at most ``capacity`` ids.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  One row for
    each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (packed little-endian unsigned 32-bit
    numbers).  A document's ids end with id 1.  A null or empty text has that
    id only; repeated rows give repeated pieces.  ``tokenizer_file`` must be
    readable on every executor.
    """
    ship_package(docs.sparkSession)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["doc_id", "piece", "start", "length", "ids"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        step = capacity * ID_BYTES
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py() or "") + end
                rows += [(doc_id, at // step, at // ID_BYTES, len(part) // ID_BYTES, part)
                         for at in range(0, len(ids), step)
                         for part in (ids[at:at + step],)]
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield made(rows)
                    rows, size = [], 0
            yield made(rows)
        tokenizer.forget()

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(pieces, PIECES))


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Place ``counts[length]`` items of each length, longest first.

    An item goes where the least room is left that still holds it, else to a
    new sequence.  Items of one length fill a run of equal sequences at once,
    so a row plans many items: ``(length, first_rank, ranks, first_sequence,
    per_sequence, offset)``.  The items ranked ``first_rank`` and on fill
    sequences from ``first_sequence``, ``per_sequence`` in each, side by side
    from ``offset``.
    """
    plan: list[tuple] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    sequences = 0

    def keep(room: int, first: int, number: int) -> None:
        if room and number:
            if not runs.setdefault(room, []):
                insort(rooms, room)
            runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            fits = room // length
            full = min(number, left // fits)
            for run, each in ((full, fits), (1 if number > full else 0, left - full * fits)):
                if run and 0 < each <= fits:
                    plan.append((length, rank, run * each, first, each, capacity - room))
                    keep(room - each * length, first, run)
                    rank, left = rank + run * each, left - run * each
                    first, number = first + run, number - run
            keep(room, first, number)
    return plan


def pack(items: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``items`` a ``sequence_id`` and an ``offset`` there.

    ``length`` (1 to ``capacity``) is the room a row takes; ``order`` names
    columns that tell rows apart (rows equal in all of them are interchangeable
    and each gets a place).  Other columns pass through, but those named as the
    new ones are replaced.  ``items`` is read twice, so pass a written table.  Ranks are counted within blocks
    of hashed rows and carried on from block to block: one frequent length
    never meets in one task.  Only the histogram, at most ``capacity`` rows,
    reaches the driver.
    """
    spark = items.sparkSession
    items = items.drop("sequence_id", "offset")
    blocks = 1 + items.count() // RANK_BLOCK_ROWS
    marked = items.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = marked.groupBy("length", "_block").agg(F.count("*").alias("_rows"))
    counts = {row["length"]: row["n"] for row in
              sizes.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    places = spark.createDataFrame(
        plan, "length bigint, _first_rank bigint, _ranks bigint, _first_sequence bigint,"
              " _each bigint, _offset bigint")
    if len(plan) <= BROADCAST_PLAN_ROWS:
        places = F.broadcast(places)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_block", F.coalesce(
        F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order)) - 1
    ranked = (marked.withColumn("_rank", rank).join(starts, ["length", "_block"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    nth: Column = F.col("_rank") - F.col("_first_rank")
    return (ranked.join(places, "length")
            .where((nth >= 0) & (nth < F.col("_ranks")))
            .select(*items.columns,
                    (F.col("_first_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset")))


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences, as pieces of documents with their places.

    The ``ids`` of the rows of one ``sequence_id``, joined by ``offset``, are
    that sequence.  The other columns are those of :func:`token_pieces`.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, capacity), "token-pieces")
    return pack(pieces, ["doc_id", "piece", "ids"], capacity)


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Pack the table ``documents`` into sequences of 4096 tokens; a checksum stands for the ids.

    ``tokenizer_file`` defaults to the vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = packed_pieces(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
