"""Group spelling variants: words that one insertion, deletion or replacement turns into another.

Such words have almost the same letters.  A word is taken as the set of its
letters, repeats told apart; one edit changes at most two members.  The
alphabet is cut into a few groups.  Whichever groups an edit touches, the
others stay equal, so a signature is made for every choice of groups to leave
out, and words that share one are compared.  As an edit also leaves one half of
a word alone, signatures hold that half too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.session import ship_package

LEAST_LETTERS = 7
LEAST_COUNT = 2

#: A word's form occurs so many times as often as the word itself.
DOMINANCE = 10

#: Groups of letters; the commonest letters are dealt out first.
GROUPS = 4
COMMON_LETTERS = "etaoinshrdlu"

#: Different words counted before they are passed on.
WORDS_AT_ONCE = 200_000

_HASH = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(1_000_003)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are longest runs of the letters A-Z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Shorter and rarer ones are left out; null texts have none.
    """
    ship_package(docs.sparkSession)
    run = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # In bytes, only A-Z change.
                lower = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                counts.update(run.findall(lower))
                if len(counts) >= WORDS_AT_ONCE:
                    yield made()
                    counts.clear()
        yield made()

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _halves(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first and the last half, as one edit of a word of ``sizes`` letters leaves them."""
    first, last = np.zeros((2, len(sizes)), np.uint64)
    for step in range(int(sizes.max(initial=0) + 1) // 2):
        inside = step < sizes // 2
        first[inside] = first[inside] * _BASE + letters[starts[inside] + step]
        inside = step < sizes - sizes // 2
        last[inside] = last[inside] * _BASE + letters[ends[inside] - 1 - step]
    sizes = sizes.astype(np.uint64)
    return [(first * _HASH ^ sizes) * _HASH, (last * _HASH ^ ~sizes) * _HASH]


def word_signatures(words: list[str], longer: bool) -> np.ndarray:
    """Signatures of each word, one row a word.

    Two words that differ by one edit share a signature if the longer one, or
    either of two equally long ones, is taken with ``longer`` and the other
    one without.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    group = letters % np.uint64(GROUPS)
    for number, letter in enumerate(COMMON_LETTERS):
        group[letters == ord(letter)] = number % GROUPS
    value = (letters + np.uint64(1)) * _HASH
    value = (value ^ value >> np.uint64(29)) * _HASH
    sums = [np.add.reduceat(np.where(group == one, value, np.uint64(0)), starts) for one in range(GROUPS)]
    everything = np.sum(sums, axis=0, dtype=np.uint64)
    found = []
    same = _halves(letters, starts, ends, sizes)
    # A replaced letter touches two groups at most, an inserted one a single group.
    for omitted, halves in ((2, same), (1, _halves(letters, starts, ends, sizes - 1) if longer else same)):
        for number, left_out in enumerate(combinations(sums, omitted)):
            rest = (everything - np.sum(left_out, axis=0, dtype=np.uint64) + np.uint64(8 * number + omitted)) * _HASH
            found += [rest ^ half for half in halves]
    return np.stack(found, 1)


def _signed(words: DataFrame, longer: bool, name: str) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = word_signatures(batch["word"].to_pylist(), longer)
                width = found.shape[1]
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, width, np.int32),
                                                 pa.array(found.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], lists], ["word", "n", "signatures"])

    return (words.select("word", "n").mapInArrow(signed, "word string, n bigint, signatures array<bigint>")
            .select(F.explode("signatures").alias("signature"), F.col("word").alias(name), F.col("n").alias(f"{name}_n")))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that one edit apart, once: ``one``, ``one_n``, ``other``, ``other_n``.

    ``words`` holds different words in ``word`` and their counts in ``n``.
    """
    ship_package(words.sparkSession)
    found = _signed(words, False, "one").join(_signed(words, True, "other"), "signature")
    ordered = (F.length("one") < F.length("other")) | (F.col("one") < F.col("other"))
    return (found.where(ordered & (F.levenshtein("one", "other", 1) == 1))
            .select("one", "one_n", "other", "other_n").distinct())


def spelling_forms(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them, the first in code point order among equals, if it occurs at least
    ``dominance`` times as often, else null.  ``root`` is where following the
    forms ends, the word itself if it has none.  ``words`` is read repeatedly,
    so pass a written table.
    """
    pairs = near_words(words)
    near = pairs.select(F.inline(F.array(
        F.struct(F.col("one").alias("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("one").alias("near"), F.col("one_n").alias("near_n")))))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    forms = staged(words.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")

    # Every step multiplies the count, so its digits bound the steps; each round doubles them.
    most = forms.agg(F.max("form_n")).first()[0] or 0
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(len(str(most)).bit_length() if most else 0):
        later = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        steps = staged(steps.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")),
                       "roots")
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual forms of all words in the texts of ``docs``; see :func:`spelling_forms`."""
    return spelling_forms(staged(word_counts(docs), "words"))
