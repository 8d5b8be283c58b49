"""Benchmark passages in training documents, by a prefix-filtered set join.

A benchmark item is cut into windows.  A window lies whole in a document only
if all its shingles do, so its rarest shingle is a sufficient prefix: documents
are joined with windows on that one, bounds on position and length drop what
cannot fit, and the words themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import without_rows
from shopstream.llm.staging import staged
from shopstream.llm.words import alphanumeric_words, run_codes, word_codes
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

#: A document is contaminated if at least one word in so many is hit.
WORDS_PER_HIT = 20

#: Bits of the fixed-size filter that tells workers which shingles matter.
FILTER_BITS = 24

WINDOWS = "item_id string, window string, width int, shingle bigint, place int"
FOUND = ("doc_id bigint, text_key bigint, n_words bigint,"
         " found array<struct<shingle: bigint, at: int, before: int, context: string>>")


class ShingleFilter:
    """A bitmap of hashes; its size does not depend on how many there are."""

    def __init__(self, shingles: DataFrame):
        slots = shingles.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("slot")).distinct()
        marks = np.zeros(1 << FILTER_BITS, np.uint8)
        marks[[row["slot"] for row in slots.toLocalIterator()]] = 1
        self.packed = np.packbits(marks)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        slots = codes >> np.uint64(64 - FILTER_BITS)
        marks = self.packed[slots >> np.uint64(3)] << (slots & np.uint64(7)).astype(np.uint8)
        return (marks & np.uint8(0x80)) > 0


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each shingle (its hash and ``place``) of each window of each item.

    A window is ``window_words`` consecutive words.  An item of fewer words is
    one window, and one shingle if it is shorter than a shingle.  Items without
    words have none.
    """
    ship_package(items.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"]):
                words = alphanumeric_words(text.as_py())
                if not words:
                    continue
                width = min(window_words, len(words))
                codes = run_codes(word_codes(words), min(shingle_words, width)).view(np.int64)
                each = width - min(shingle_words, width) + 1
                starts = np.repeat(np.arange(len(words) - width + 1), each)
                places = np.tile(np.arange(each), len(words) - width + 1)
                windows = [b" ".join(words[at:at + width]).decode("utf-8", "replace")
                           for at in range(len(words) - width + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(starts), pa.string()),
                     pa.array(windows, pa.string()).take(pa.array(starts)),
                     pa.array(np.full(len(starts), width, np.int32)),
                     pa.array(codes[starts + places]), pa.array(places.astype(np.int32))],
                    ["item_id", "window", "width", "shingle", "place"])

    return (items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(cut, WINDOWS))


def shingle_counts(docs: DataFrame, wanted: ShingleFilter, widths: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text in batch["text"]:
                words = word_codes(alphanumeric_words(text.as_py()))
                for width in widths:
                    codes = run_codes(words, width)
                    kept.append(codes[sent.value.holds(codes)])
            codes, counts = np.unique(np.concatenate(kept or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)],
                                             ["shingle", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def prefix_occurrences(docs: DataFrame, prefixes: ShingleFilter, widths: list[int],
                       window_words: int, shingle_words: int) -> DataFrame:
    """Every document with its places of prefix shingles and the words around them."""
    sent = docs.sparkSession.sparkContext.broadcast(prefixes)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [], []
            for text in batch["text"]:
                words = alphanumeric_words(text.as_py())
                coded = word_codes(words)
                rows = []
                for width in widths:
                    codes = run_codes(coded, width)
                    # Only windows of full shingles reach beyond their shingle.
                    around = window_words - width if width == shingle_words else 0
                    for at in np.flatnonzero(sent.value.holds(codes)).tolist():
                        first = max(0, at - around)
                        context = b" ".join(words[first:at + width + around])
                        rows.append({"shingle": int(codes[at].view(np.int64)), "at": at,
                                     "before": at - first, "context": context.decode("utf-8", "replace")})
                n_words.append(len(words))
                found.append(rows)
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()),
                                       ("before", pa.int32()), ("context", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n_words, pa.int64()), pa.array(found, kind)],
                ["doc_id", "text_key", "n_words", "found"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string")).mapInArrow(located, FOUND))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Words of each document that lie in benchmark windows, and whose they are.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  One row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``items`` (the ids, as
    text, in order), ``contaminated`` (at least 5% of its words are hit) and
    ``text_key``, a hash of the text that tells rows with one id apart.
    Null texts have no words; items without an id hit words but are not listed.
    """
    ship_package(docs.sparkSession)
    shingles = staged(item_windows(items, window_words, shingle_words), "item-shingles")
    widths = [row[0] for row in shingles.select(F.least("width", F.lit(shingle_words)))
              .distinct().sort(F.least("width", F.lit(shingle_words))).collect()]
    counts = shingle_counts(docs, ShingleFilter(shingles), widths)
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")
    prefixes = staged(
        shingles.select("window", "width", "shingle", "place").distinct()
        .join(counts, "shingle", "left")
        .groupBy("window", "width").agg(F.min(rarity).alias("rarest"))
        .where("rarest.n > 0").select("window", "width", "rarest.shingle", "rarest.place"), "prefixes")
    rows = staged(prefix_occurrences(docs, ShingleFilter(prefixes), widths, window_words, shingle_words),
                  "prefix-occurrences")
    key = ["doc_id", "text_key"]
    start = F.col("at") - F.col("place")
    words = F.slice(F.split("context", " "), F.col("before") - F.col("place") + 1, F.col("width"))
    hits = (rows.select(*key, "n_words", F.inline("found")).join(prefixes, "shingle")
            .where((F.col("place") <= F.col("before")) & (start + F.col("width") <= F.col("n_words")))
            .where(F.array_join(words, " ") == F.col("window"))
            .select(*key, start.alias("start"), "width", "window").distinct())
    earlier = Window.partitionBy(*key).orderBy("start", "width").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("width")
    covered = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0)))
    n_hit = (hits.select(*key, F.greatest(covered, F.lit(0)).alias("new"))
             .groupBy(*key).agg(F.sum("new").alias("n_hit")))
    listed = (hits.select(*key, "window").distinct()
              .join(shingles.select("window", "item_id").distinct(), "window")
              .groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    per_doc = n_hit.join(listed, [n_hit[k].eqNullSafe(listed[k]) for k in key]).select(
        n_hit.doc_id.alias("hit_id"), n_hit.text_key.alias("hit_key"), "n_hit", "items")
    hit = F.coalesce("n_hit", F.lit(0))
    return (rows.join(per_doc, rows.doc_id.eqNullSafe(F.col("hit_id"))
                      & (rows.text_key == F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words", hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((hit > 0) & (WORDS_PER_HIT * hit >= F.col("n_words"))).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the table ``documents`` by ``benchmark``; ``items_sha256`` digests the item ids."""
    found = contamination(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    return without_rows(docs, contamination(docs, items).where("contaminated"))
