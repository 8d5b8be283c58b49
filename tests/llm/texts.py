"""Documents made up for tests, with the odd rows every operator must bear."""

from __future__ import annotations

import random

WORDS = ("and the of in that it was for on are this with from they have one had word but not what all were we "
         "when your can said there use an each which she do how their if will up other about out many then them "
         "Straße über niño élève ça — 東京 naïve it's we'll 3.14 end. Stop, go! (yes)").split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_documents(rng: random.Random) -> list[tuple]:
    """``(doc_id, text)`` with null, empty, blank, repeated and very long texts."""
    long_text = sentence(rng, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long_text), (6, long_text), (7, "x" * 9_000),
            (8, "same text here for all"), (9, "same text here for all"), (9, "same text here for all"),
            (10, "tab\tand\r\nlines\n\nand   spaces too")]


def documents(spark, rows, more: str = "piece int, score string, n bigint"):
    """A table with columns that operators might use as names of their own."""
    extra = len(more.split(","))
    return spark.createDataFrame([(*row, *[None] * extra) for row in rows], f"doc_id bigint, text string, {more}")
