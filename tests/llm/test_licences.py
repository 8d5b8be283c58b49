import random
import re

import pytest

from shopstream.llm.licences import TEMPLATES, licence_passages, rare_pairs
from tests.llm.texts import documents, odd_documents, sentence

MIT = next(text for name, text in TEMPLATES if text.startswith("Permission is hereby granted, free"))


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def pairs_of(words):
    return [f"{one} {two}" for one, two in zip(words, words[1:])]


def plain(text):
    """Every template laid over the text at each of its rare pairs, in every length."""
    words = words_of(text)
    pairs = pairs_of(words)
    found = set()
    for licence, template in TEMPLATES:
        own = pairs_of(words_of(template))
        rare = set(rare_pairs(own, 0.8))
        longest = len(set(own)) * 3 // 2 + len(own) - len(set(own))

        def passage(start, length):
            first, end = max(start, 0), min(start + length, len(pairs))
            here = set(pairs[first:end])
            return 2 * len(here & set(own)) / (len(here) + len(set(own))), first - end, -first

        for at, pair in enumerate(pairs):
            for begin in [at - place for place, mine in enumerate(own) if mine == pair and pair in rare]:
                best = passage(begin, len(own))
                if best[0] < 1:
                    best = max(passage(start, length) for length in range(1, longest + 1)
                               for start in (begin, begin + len(own) - length))
                if best[0] >= 0.8:
                    found.add((best[0], 1 - best[1], best[2], licence))
    kept = []
    for one in sorted(found, reverse=True):
        if all(one[1] - one[2] <= -other[2] or other[1] - other[2] <= -one[2] for other in kept):
            kept.append(one)
    return {(-earlier, length, licence, dice) for dice, length, earlier, licence in kept}


def test_passages_are_those_that_any_template_is_like(spark):
    rng = random.Random(14)
    rows = [row for row in odd_documents(rng) if len(row[1] or "") < 50_000]
    for n in range(100, 220):
        words = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = ["changed"] * rng.randrange(2)
        stated = " ".join(words)
        rows.append((n, " ".join([sentence(rng, 12), stated.upper() if n % 2 else stated.replace(" ", "\n * "),
                                  sentence(rng, rng.randrange(9)), rng.choice(TEMPLATES)[1]])))
    rows.append((300, "Released under the MIT License.\n" * 50))
    found = {}
    for r in licence_passages(documents(spark, rows, "near int, licence int, words int")).collect():
        found.setdefault(r.doc_id, set()).add((r.first_word, r.n_words, r.licence, r.dice))
        assert r.passage.split() == words_of(dict(rows)[r.doc_id])[r.first_word:r.first_word + r.n_words]
    assert found == {n: want for n, text in rows if (want := plain(text))}
    assert len(found) == 121 and len(found[300]) == 50


@pytest.mark.parametrize("text, licence", [
    ("This project is released under the MIT License, see the file LICENSE.", "MIT"),
    ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
    ("/* SPDX-License-Identifier: GPL-3.0 */", "GPL-3.0"),
    (re.sub(r"(.{50,78}) ", "\\1\n", "Copyright (c) 2020 A. Person. " + MIT), "MIT"),
    ("We have no licence to do this, and the license is not ours.", None)])
def test_notices_inside_lines_and_over_lines(spark, text, licence):
    assert [r.licence for r in licence_passages(documents(spark, [(1, text)])).collect()] == [licence] * bool(licence)


def test_very_long_and_no_documents(spark):
    rng = random.Random(15)
    text = f"{sentence(rng, 200_000)} {MIT} {sentence(rng, 200_000)}"
    found = licence_passages(documents(spark, [(None, text), (None, text), (2, None)])).collect()
    assert [(r.doc_id, r.licence, r.dice) for r in found] == [(None, "MIT", 1.0)]
    assert licence_passages(documents(spark, [])).count() == 0
