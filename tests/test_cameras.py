"""Reports on cameras against plain counts over small rows made up for the tests, and over the tables."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shopstream.operators import cameras
from shopstream.operators.visits import sighting_blocks, visits_of_blocks

HOUR = 3_600_000
START = 1_772_409_600_000  # 2026-03-02


def test_occupancy_equals_counting_at_every_arrival(spark):
    rng = random.Random(1)
    # Few visitors close together, over midnights, with gaps around the limit of 30 minutes.
    rows = [(site, who, START + 20 * HOUR + rng.choice([0, 1, 30, 31, 60, 200, 239, 240, 250, 1679, 1680]) * 60_000
             + rng.choice([0, 0, 1, 59_999])) for site in ("a", "b") for who in range(12) for _ in range(14)]
    rows += [(None, 1, START), ("a", None, START), ("a", 1, None)]
    stays = []
    for site, who in {row[:2] for row in rows if None not in row}:
        times = sorted(at for s, w, at in rows if (s, w) == (site, who) and at is not None)
        for at in times:
            if stays and stays[-1][:2] == [site, who] and at - stays[-1][3] <= 30 * 60_000:
                stays[-1][3] = at
            else:
                stays.append([site, who, at, at])
    want = {}
    for site in ("a", "b"):
        for day in range(START, START + 4 * 24 * HOUR, 24 * HOUR):
            there = [(max(a, day), min(b, day + 24 * HOUR - 1)) for s, _, a, b in stays
                     if s == site and a < day + 24 * HOUR and b >= day]
            if there:
                peak, at = max((sum(a <= at <= b for a, b in there), -at) for at, _ in there)
                want[site, day] = peak, -at
    frame = spark.createDataFrame(rows, "projectName string, visitorId bigint, enterTime bigint")
    found = {}
    for r in cameras.site_peak_occupancy(frame).collect():
        day = int(dt.datetime.combine(r.day, dt.time(), dt.timezone.utc).timestamp() * 1000)
        found[r.projectName, day] = r.peak, round(r.peak_at.timestamp() * 1000)
    assert found == want and len(want) > 3


def test_planted_outage_is_found_and_quiet_nights_are_not(spark):
    rows = []
    for hour in range(4 * 168):
        day_time = 9 <= hour % 24 < 20
        out = 200 <= hour < 212
        rows += [(1, START + hour * HOUR + n) for n in range(0 if out else 12 if day_time else 0)]
        rows += [(2, START + hour * HOUR + n) for n in range(6 if hour >= 300 and day_time else 0)]
    rows += [(1, None), (None, START), (3, START + 5 * HOUR), (1, START - HOUR), (1, START + 4 * 168 * HOUR)]
    frame = spark.createDataFrame(rows, "cameraId bigint, enterTime bigint")
    found = cameras.camera_outages(frame, "2026-03-02").collect()
    assert [(r.cameraId, r.sightings) for r in found] == [(1, 0)]
    gone = [hour for hour in range(200, 212) if 9 <= hour % 24 < 20]
    assert found[0].expected == 12 * len(gone)
    first, last = (round(t.timestamp() * 1000 - START) // HOUR for t in (found[0].outage_start, found[0].outage_end))
    # Hours without anyone expected are silent too and join the outage.
    assert first <= 200 and last >= 212 and last - first < 48


def plain_paths(rows, min_visits):
    routes = []
    by_visitor = defaultdict(list)
    for seq, camera, who, at in rows:
        if who is not None and at is not None:
            by_visitor[who].append((at, seq, camera))
    for seen in by_visitor.values():
        last = None
        for at, _, camera in sorted(seen):
            if last is None or at - last > 30 * 60_000:
                routes.append([])
            last = at
            if camera not in routes[-1]:
                routes[-1].append(camera)
    counts = Counter(path for route in routes for size in range(2, len(route) + 1) for path in combinations(route, size))
    return {path: n for path, n in counts.items() if n >= min_visits}


def test_paths_equal_enumeration(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice([1, 1, 2, 3, 4, 5, 6]), rng.randrange(40), START + rng.randrange(60) * 20 * 60_000)
            for n in range(3000)] + [(3000, 1, None, START), (3001, 1, 1, None)]
    frame = spark.createDataFrame(rows, "seq bigint, cameraId bigint, visitorId bigint, enterTime bigint")
    found = {tuple(r.path): r.visits for r in cameras.common_paths(cameras.visitor_routes(frame), 12).collect()}
    assert found == plain_paths(rows, 12)
    assert max(map(len, found)) > 2
    assert cameras.common_paths(cameras.visitor_routes(frame.limit(0))).count() == 0
