"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most four bits agree in at
least four bytes at the same positions.  An inverted index over positional
bytes finds the candidates; the tally of shared bytes and then the bits
themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.rows import rows_of, without_rows
from shopstream.llm.staging import staged
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BYTES = 8
HASH_SEED = 42

#: Fingerprints of one index entry compared with each other at once.
GROUP_ROWS = 4096

#: Shingles whose bits are added up at once.
SHINGLE_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash; 0 for a text without words.

    Words are split at ASCII white space and A-Z lower-cased.  A text of fewer
    words than a shingle has one shingle of all its words.
    """
    import xxhash
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(8 * BYTES, np.int64)
    for at in range(0, len(hashes), SHINGLE_BLOCK):
        part = hashes[at:at + SHINGLE_BLOCK].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash) and ``fingerprint`` (64 bits as a BIGINT) of every row."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                            np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(bits.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string"))
            .mapInArrow(hashed, "doc_id bigint, text_key bigint, fingerprint bigint"))


def index_positions() -> list[tuple[int, int, int]]:
    """Sets of three byte positions, one of which lies in any four positions.

    Single bytes have 2048 index entries in all, which every document would
    share with many others; three bytes have 16 million for each set.
    """
    thirds = ((0, 1, 2), (3, 4, 5), (6, 7))
    inside = [three for part in thirds for three in combinations(part, 3)]
    across = [(*two, one) for part, other in zip(thirds, thirds[1:] + thirds[:1])
              for two in combinations(part, 2) for one in other]
    return inside + across


def _close(one: np.uint64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes, and then bits, with ``one``."""
    differing = one ^ others
    tally = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
    close = tally >= BYTES - max_distance
    close[close] = np.bitwise_count(differing[close]) <= max_distance
    return close


def spanning_links(group: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what the close pairs of ``group`` connect, without all pairs."""
    found: list[tuple[int, int]] = []
    left = group
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = _close(one, left, max_distance)
            found += [(one, other) for other in left[close]]
            reached += list(left[close])
            left = left[~close]
    return found


def similar_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` holds different values in ``fingerprint``.  Index entries with
    very many fingerprints are split into blocks that meet in pairs, so no task
    holds a whole entry.
    """
    if not 0 <= max_distance <= BYTES // 2:
        raise ValueError(f"max_distance must be from 0 to {BYTES // 2}")
    ship_package(distinct.sparkSession)
    bits = F.col("fingerprint")
    entries = []
    for number, positions in enumerate(index_positions()):
        mask = int(np.array(sum(0xFF << 8 * p for p in positions), np.uint64).view(np.int64))
        entries.append(F.struct(F.lit(number).alias("positions"), bits.bitwiseAND(F.lit(mask)).alias("shared")))
    entry = ["positions", "shared"]
    index = distinct.select("fingerprint", F.inline(F.array(*entries)))
    large = (index.groupBy(entry).agg(F.count("*").alias("_n")).where(F.col("_n") > GROUP_ROWS)
             .select(*entry, F.ceil(F.col("_n") / GROUP_ROWS).alias("_blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_blocks"))
    groups = (index.join(large, entry, "left").fillna(1, ["_blocks"])
              .select(*entry, "fingerprint", own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("other"))
              .groupBy(*entry, F.least("own", "other"), F.greatest("own", "other"))
              .agg(F.collect_list("fingerprint").alias("group"))
              .where(F.size("group") > 1).select("group"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["group"]
            values = lists.flatten().to_numpy().view(np.uint64)
            at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            two = np.diff(at) == 2
            one, other = values[at[:-1][two]], values[at[:-1][two] + 1]
            close = _close(one, other, max_distance)
            links = [np.stack([one[close], other[close]], 1)]
            for start, end in zip(at[:-1][~two], at[1:][~two]):
                found = spanning_links(values[start:end], max_distance)
                links.append(np.array(found, np.uint64).reshape(-1, 2))
            ends = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return groups.mapInArrow(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts without words have fingerprint 0 and are linked like any other.
    Rows that repeat a ``doc_id`` are answered each on its own.  ``text_key``
    and ``is_first`` mark the row that stands for its group: the one with the
    smallest ``doc_id``, then text hash; exact repeats of it are marked too.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    firsts = staged(rows.groupBy("fingerprint").agg(F.min(row).alias("first")), "first-copies")
    roots = connected_components(similar_fingerprints(firsts.select("fingerprint"), max_distance))
    linked = staged(roots.join(firsts, roots.node == firsts.fingerprint), "linked")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    labels = linked.join(least, "root").select("fingerprint", "least")
    named = firsts.join(labels, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("least"))
    return rows.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"), "text_key",
        (row == F.col("least")).alias("is_first"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``, fingerprints as hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 2 * BYTES, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group, once."""
    found = staged(near_duplicates(docs, shingle_words, max_distance)
                   .groupBy("doc_id", "text_key", "is_first").agg(F.count("*").alias("copies")), "groups")
    repeated = found.where("is_first and copies > 1")
    once = without_rows(docs, found.where("not is_first or copies > 1"))
    return once.union(rows_of(docs, repeated).dropDuplicates(["doc_id", "text"]))
