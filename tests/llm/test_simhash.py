import random
from itertools import combinations

import numpy as np
import xxhash

from shopstream.llm.components import connected_components
from shopstream.llm.simhash import (fingerprint, index_positions, keep_one_of_each, near_duplicates,
                                    similar_fingerprints)
from tests.llm.texts import documents, odd_documents, sentence


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [word for word in words.split(" ") if word]
    shingles = [" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(one, 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, linked):
    """Smallest id reachable from each node, by following links one at a time."""
    least = {}
    for start in sorted(nodes):
        reached = [start] if start not in least else []
        while reached:
            one = reached.pop()
            if one not in least:
                least[one] = start
                reached += [other for other in nodes if other not in least and linked(nodes[one], nodes[other])]
    return least


def test_any_four_positions_hold_an_indexed_three():
    assert len(index_positions()) == 20
    for four in combinations(range(8), 4):
        assert any(set(three) <= set(four) for three in index_positions())


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [row for row in dict(odd_documents(rng)).items()]
    for start in range(100, 1000, 60):
        words = sentence(rng, 150).split()
        for n in range(start, start + rng.choice([1, 5, 25])):
            words[rng.randrange(150)] = rng.choice(["alpha", "beta"])
            rows.append((n, " ".join(words)))
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows)).collect()}
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    assert {n: r.fingerprint % 2**64 for n, r in found.items()} == prints
    want = least_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {n: r.component_id for n, r in found.items()} == want
    assert 40 < len(set(want.values())) < len(rows) or len(set(want.values())) > 5
    kept = keep_one_of_each(documents(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert kept.columns == ["doc_id", "text", "piece", "score", "n"]


def test_crowded_index_entries_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("shopstream.llm.simhash.GROUP_ROWS", 20)
    rng = random.Random(5)
    values = {0}
    while len(values) < 300:
        value = rng.choice(sorted(values)) if rng.random() < 0.9 else rng.getrandbits(64)
        for bit in rng.sample(range(64), 3):
            value ^= 1 << bit
        values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(similar_fingerprints(frame)).collect()}
    want = least_reachable({v: v % 2**64 for v in signed}, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {v: roots.get(v, v) for v in signed} == want


def test_components_of_chains_and_repeated_links(spark):
    links = [(n, n + 1) for n in range(200)] + [(500, 501), (501, 500), (501, 501), (7, None), (600, 600)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}
    assert len(found) == 203


def test_fingerprints_of_odd_texts():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n ") == 0
    for text in ("One", "a b c", "É É é e\x0bf", "\x1c a \xa0 b c d e"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_stays_where_ids_are_missing_or_repeat(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 60) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]),
            (None, texts[2]), (None, texts[3]), (1, texts[3])]
    kept = keep_one_of_each(documents(spark, rows)).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.text != texts[2]) == sorted(
        [(texts[0], 1), (texts[1], 2), (texts[3], 1)])
    assert [r.doc_id for r in kept if r.text == texts[2]] == [None]
