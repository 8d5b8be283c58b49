"""Words of texts as bytes and numbers, for hashing in Arrow batches."""

from __future__ import annotations

import zlib

import numpy as np

_WORD_BYTES = bytes(
    byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80
    else byte + 32 if 0x41 <= byte <= 0x5A else 0x20 for byte in range(256))

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint64)


def run_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive codes."""
    if len(codes) < width:
        return codes[:0]
    runs = np.full(len(codes) - width + 1, width, np.uint64)
    for at in range(width):
        runs = (runs ^ codes[at:len(codes) - width + 1 + at]) * MULTIPLIER
        runs ^= runs >> np.uint64(32)
    return runs
