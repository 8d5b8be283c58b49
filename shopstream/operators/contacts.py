"""Contacts of advertisement plays with visitors, from one site's sightings in one slice of time.

A visitor's first sighting during a play is the one whose previous sighting
lies before the play's start.  Sorted arrays are enough to count these, so the
work grows with the plays and the sightings, not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Advertisements are numbered, and those that a visitor met are the bits of whole numbers of 64 bits.
WORD_BITS = 64

#: Either a play's contacts, or a visitor and the advertisements ``ad`` to ``ad + 63`` met, one bit each.
MET = "seq bigint, visitorId bigint, ad bigint, contacts bigint, ads bigint"

BEFORE_ALL = np.iinfo(np.int64).min


def repeats_within(previous: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each play, the sightings before ``end`` whose visitor's ``previous`` one is not before ``start``.

    Sightings in order of time are cut into blocks of 1, 2, 4 and so on, each
    sorted by ``previous``; those before ``end`` are at most one block of each size.
    """
    found = np.zeros(len(start), np.int64)
    if not len(at):
        return found
    order = np.argsort(at)
    upto = np.searchsorted(at[order], end)
    least = min(previous.min(), start.min())
    width = max(previous.max(), start.max()) - least + 1
    previous, since = previous[order] - least, start - least
    place = np.arange(len(at))
    for level in range(len(at).bit_length()):
        blocks = np.sort((place >> level) * width + previous)
        used = np.flatnonzero((upto >> level) & 1)
        block = (upto[used] >> level) - 1
        found[used] += ((block + 1) << level) - np.searchsorted(blocks, block * width + since[used])
    return found


def advertisements_by_second(ad: np.ndarray, start: np.ndarray, end: np.ndarray, first: int, seconds: int) -> np.ndarray:
    """The advertisements that play in each of ``seconds`` from ``first``, one bit for each number modulo 64."""
    playing = np.zeros(seconds, np.uint64)
    begins, ends = (np.clip(at - first, 0, seconds) for at in (start, end))
    for one in np.unique(ad):
        mine = ad == one
        change = np.bincount(begins[mine], minlength=seconds + 1) - np.bincount(ends[mine], minlength=seconds + 1)
        playing[np.cumsum(change[:-1]) > 0] |= np.uint64(1 << int(one) % WORD_BITS)
    return playing


def met_in_slice(plays: pa.Table, seen: pa.Table) -> pa.Table:
    """Contacts of each play, and advertisements met by each visitor, as rows of ``MET``.

    ``plays`` has ``seq``, ``ad``, ``start`` and ``end``; rows with the same
    ``seq`` count once.  ``seen`` has a row for each visitor with the ``seconds``
    of the sightings in order, and in ``before`` the last second of an earlier
    slice.
    """
    names = [field.split()[0] for field in MET.split(", ")]
    if not plays.num_rows or not seen.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    seq, kept = np.unique(plays["seq"].to_numpy(), return_index=True)
    ad, start, end = (plays[name].to_numpy()[kept] for name in ("ad", "start", "end"))
    at = pc.list_flatten(seen["seconds"]).to_numpy()
    firsts = np.cumsum(pc.list_value_length(seen["seconds"]).to_numpy())
    firsts = np.concatenate([[0], firsts[:-1]])
    previous = np.roll(at, 1)
    previous[firsts] = pc.fill_null(seen["before"], int(BEFORE_ALL)).to_numpy()

    in_order = np.sort(at)
    sightings = np.searchsorted(in_order, end) - np.searchsorted(in_order, start)
    again = previous >= np.maximum(start.min(), at - (end - start).max())
    contacts = sightings - repeats_within(previous[again], at[again], start, end)
    hit = contacts > 0
    nothing = pa.nulls(int(hit.sum()), pa.int64())
    rows = [pa.table([pa.array(seq[hit]), nothing, pa.array(ad[hit].astype(np.int64)), pa.array(contacts[hit]), nothing],
                     names=names)]

    visitor = seen["visitorId"].to_numpy()
    for word in np.unique(ad // WORD_BITS):
        mine = ad // WORD_BITS == word
        playing = advertisements_by_second(ad[mine], start[mine], end[mine], in_order[0],
                                           int(in_order[-1] - in_order[0]) + 1)
        ads = np.bitwise_or.reduceat(playing[at - in_order[0]], firsts).view(np.int64)
        met = ads != 0
        nothing = pa.nulls(int(met.sum()), pa.int64())
        first_ad = np.full(len(nothing), word * WORD_BITS, np.int64)
        rows.append(pa.table([nothing, pa.array(visitor[met]), pa.array(first_ad), nothing, pa.array(ads[met])],
                             names=names))
    return pa.concat_tables(rows)
