import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shopstream.llm import resampling
from tests.llm.texts import documents, odd_documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[at:at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)]


def plain_counts(rows, longest):
    counts = Counter(crc32(one.encode()) % 10_000 for _, text in rows for one in plain_features(text, longest)[1])
    return [counts[bucket] for bucket in range(10_000)]


def some_documents(rng):
    """Documents that share lines, with short, blank and repeated ones."""
    lines = [sentence(rng, rng.choice([1, 2, 3, 12])) for _ in range(40)] + ["", " ", "-"]
    return odd_documents(rng) + [(None, sentence(rng, 30))] + [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(50, 300)]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_counts_of_distinct_lines_are_those_of_whole_texts(spark, longest):
    rows = some_documents(random.Random(longest))
    docs = documents(spark, rows, "line string, times int, n bigint")
    assert resampling.bucket_counts(docs, longest).tolist() == plain_counts(rows, longest)


@pytest.mark.parametrize("longest", [1, 2])
def test_sample_equals_a_plain_one(spark, longest):
    rng = random.Random(9)
    rows, target = some_documents(rng), [(1, "benchmark words about the people"), (2, sentence(rng, 50))]
    raw, wanted = plain_counts(rows, longest), plain_counts(target, longest)
    gains = [math.floor(1000 * math.log((t + 1) * (sum(raw) + 10_000) / ((s + 1) * (sum(wanted) + 10_000))))
             for s, t in zip(raw, wanted)]
    assert resampling.bucket_gains(np.array(raw), np.array(wanted)).tolist() == gains
    want = []
    for doc_id, text in rows:
        words, features = plain_features(text, longest)
        weight = sum(gains[crc32(one.encode()) % 10_000] for one in features)
        h = int(hashlib.sha256(f"2024:{text if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([doc_id, len(words), len(features), weight, score, None])
    long = sorted((row for row in want if row[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(long[:len(long) // 10], 1):
        row[5] = rank
    docs = documents(spark, rows, "rank int, score string")
    found = resampling.drawn(resampling.scored(docs, np.array(gains), longest)).collect()
    assert sorted(map(str, map(list, found))) == sorted(map(str, want))
    assert sum(row[5] is not None for row in want) > 5


def test_no_documents(spark):
    docs = documents(spark, [])
    counts = resampling.bucket_counts(docs)
    assert counts.sum() == 0
    assert resampling.drawn(resampling.scored(docs, resampling.bucket_gains(counts, counts))).count() == 0
