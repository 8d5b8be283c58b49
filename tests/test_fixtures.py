"""Hand-made golden cases for every operator family, plus the laws between them."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopstream.functions.text import delimited_text, has_visible_text
from shopstream.operators import ads, changelog, orders, render, visits, windows

FACE_DDL = ("seq bigint, arrived_at timestamp, ageRange string, enterTime bigint, "
            "dateTime string, gender string, id bigint, visitorId bigint")
BASE = dt.datetime(2019, 11, 4, 9, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def face(spark):
    # Made-up sightings for the test: t is seconds after a five-minute boundary.
    rows = [(1, 0, "18-25", "F", 1, 100, "2019110409"),
            (2, 60, "18-25", "F", 2, 100, "2019110409"),
            (3, 120, "18-25", "M", 3, 101, "2019110410"),
            (4, 299, "18-25", " ", 4, None, "2019110410"),
            (5, 300, "26-35", "M", None, 102, "2019110409"),
            (6, 310, "26-35", "M", 6, 102, "2019110509"),
            (7, 320, "36-45", None, 7, None, "2019110411"),
            (8, 330, "18-25", "F", None, 100, "2019110409")]
    data = [(s, BASE + dt.timedelta(seconds=t), a, None, d, g, i, v)
            for s, t, a, g, i, v, d in rows]
    return spark.createDataFrame(data, FACE_DDL)


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_visit_counts(face):
    assert visits.record_count(face).first().records == 8
    assert by_key(visits.visits_by_age(face), "ageRange", "visits") == {
        "18-25": 5, "26-35": 2, "36-45": 1}
    vv = {r.ageRange: (r.visits, r.unique_visitors)
          for r in visits.visits_and_visitors_by_age(face).collect()}
    assert vv == {"18-25": (5, 3), "26-35": (2, 1), "36-45": (1, 1)}
    assert by_key(visits.unique_visitors_by_age(face), "ageRange", "total") == {
        "18-25": 2, "26-35": 1, "36-45": 0}
    assert by_key(visits.identified_visits_by_age(face), "ageRange", "total") == {
        "18-25": 4, "26-35": 1, "36-45": 1}
    pairs = visits.age_visitor_pairs(face).groupBy("ageRange").count()
    assert by_key(pairs, "ageRange", "count") == {"18-25": 3, "26-35": 1, "36-45": 1}


def test_gender_and_hour_counts(face):
    got = sorted(tuple(r) for r in visits.visits_by_age_gender(face).collect())
    assert got == [("18-25", "F", 3), ("18-25", "M", 1), ("26-35", "M", 2)]
    hours = sorted(tuple(r) for r in visits.visits_by_age_hour_gender(face).collect())
    assert hours == [("18-25", "09", "F", 3), ("18-25", "10", "M", 1),
                     ("26-35", "09", "M", 1), ("26-35", "09", "M", 1)]


def test_changelog_golden(face):
    rows = changelog.age_count_changelog(face, bucket_rows=3).orderBy("seq", F.col("is_insert"))
    got = {}
    for r in rows.collect():
        got.setdefault(r.ageRange, []).append(("+" if r.is_insert else "-") + str(r.total))
    assert got == {"18-25": ["+1", "-1", "+2", "-2", "+3", "-3", "+4"],
                   "26-35": ["+0", "-0", "+1"], "36-45": ["+1"]}


def test_changelog_buckets_do_not_change_result(spark, face):
    many = face.unionByName(face.withColumn("seq", F.col("seq") + 100))
    one = sorted(tuple(r) for r in changelog.age_count_changelog(many, 1 << 20).collect())
    tiny = sorted(tuple(r) for r in changelog.age_count_changelog(many, 2).collect())
    assert one == tiny


def test_window_id_sum(face):
    got = sorted((r.window_start.minute, r.ageRange, r.gender, r.id)
                 for r in windows.window_face_id_sum(face).collect())
    assert got == [(0, "18-25", " ", 10), (5, "36-45", None, 13)]
    keyed = windows.window_face_id_sum_by_age_gender(face)
    per_window = keyed.groupBy("window_start").agg(F.sum("id").alias("id"))
    assert sorted(r.id for r in per_window.collect()) == [10, 13]


def test_nonblank_gender_rules(spark):
    # Made-up values: white space of several kinds and visible values.
    vals = [None, "", " ", "\t", "　", "　\t ", "F", " F", "f", "男"]
    df = spark.createDataFrame([(v,) for v in vals], "g string")
    got = [r.ok for r in df.select(has_visible_text("g").alias("ok")).collect()]
    assert got == [False] * 6 + [True] * 4


def test_sighting_hour_rules(spark):
    # Made-up time texts for the test.
    df = spark.createDataFrame([(1, "20260302101112"), (2, "2026030210"),
                                (3, "2026-03-02 10:11:12"), (4, "2026031"), (5, None),
                                (6, "")], "seq bigint, dateTime string")
    got = [r.hour for r in visits.sighting_hour(df).orderBy("seq").collect()]
    assert got == ["10", "10", "02", None, None, None]


ORDER_DDL = "seq bigint, feed string, ts timestamp, user bigint, product string, amount int"


def test_order_union_golden(spark):
    # Made-up orders for the test.
    t = BASE
    a = [(1, "A", t, 21, "lamp", 5), (2, "A", t, 21, "kettle", 7), (3, "A", t, 23, "mug", 2)]
    b = [(4, "B", t, 22, "chair", 6), (5, "B", t, 22, "mug", 2), (6, "B", t, 24, "lamp", 0)]
    df = spark.createDataFrame(a + b, ORDER_DDL)
    got = sorted((r.user, r.product, r.amount) for r in orders.order_union(df).collect())
    assert got == [(21, "kettle", 7), (21, "lamp", 5), (24, "lamp", 0)]
    keep_a, keep_b = orders.large_a_small_b()
    two = orders.filtered_union(df.where("feed = 'A'"), df.where("feed = 'B'"), keep_a, keep_b)
    assert sorted(tuple(r) for r in two.collect()) == sorted(
        tuple(r) for r in orders.order_union(df).collect())
    docs = render.order_documents(orders.order_union(df)).orderBy("seq").collect()
    assert docs[0].data == "21 | lamp | 5" and docs[0].doc == '{"data":"21 | lamp | 5"}'


def test_delimited_text_writes_null(spark):
    # A made-up order for the test.
    df = spark.createDataFrame([(None, "oat soda", 3)], "user bigint, product string, amount int")
    assert df.select(delimited_text(["user", "product", "amount"])).first()[0] == \
        "null | oat soda | 3"


def test_tumbling_max_keeps_first_user(spark):
    # Made-up orders for the test, all in one five-minute window.
    rows = [(41, "lamp", 5), (43, "kettle", 2), (44, "mug", 7), (45, "lamp", 1), (46, "kettle", 6),
            (47, "lamp", 8)]
    data = [(i, "A", BASE + dt.timedelta(seconds=i), u, p, a)
            for i, (u, p, a) in enumerate(rows)]
    got = {r.product: (r.user, r.amount)
           for r in windows.tumbling_product_max(spark.createDataFrame(data, ORDER_DDL)).collect()}
    assert got == {"lamp": (41, 8), "kettle": (43, 6), "mug": (44, 7)}
    docs = render.product_window_documents(
        windows.tumbling_product_max(spark.createDataFrame(data, ORDER_DDL)))
    assert dict(docs.dtypes)["amount"] == "string"


AD_DDL = ", ".join(["seq bigint"] + [f"{n} {t}" for n, t in
                                     __import__("shopstream.schemas", fromlist=["x"]).AD_FIELDS])


def test_ad_totals_golden(spark):
    # Made-up advertisement plays for the test.
    def ad(seq, sex, dur, exp, touch, watch, play):
        return (seq, "tea", None, None, sex, watch, "d1", dur, touch, play,
                None, None, None, None, exp, None)
    df = spark.createDataFrame([ad(1, 1, 1.5, 2.0, 1, 3, 15), ad(2, 1, 2.25, 0.5, 0, 4, 30),
                                ad(3, 0, 4.0, 1.0, 2, 1, 20)], AD_DDL)
    got = {r.sex: (r.duration, r.exposuresNumber, r.touchNumber, r.watchNumber, r.playDuration)
           for r in ads.ad_totals(df).collect()}
    assert got == {1: (3.75, 2.5, 1, 7, 15), 0: (4.0, 1.0, 2, 1, 20)}


def test_ad_record_line_format(spark):
    # A made-up play for the test.
    df = spark.createDataFrame([(1, "tea", 2, "2026-03-02", None, 3, "SN1", 6.0, 0, 15, "AD1",
                                 1, "00:01:02", "Mall", 16.86, None)], AD_DDL)
    line = render.ad_record_lines(df).first().line
    assert line == ("AdvertisementMonitorData{advertisementName='tea', deviceType=2, "
                    "dateTime='2026-03-02', sex=null, watchNumber=3, deviceNumber='SN1', "
                    "duration=6.0, touchNumber=0, playDuration=15, advertisementCode='AD1', "
                    "screenType=1, playTime='00:01:02', projectName='Mall', "
                    "exposuresNumber=16.86, age='null'}")


def test_face_and_total_lines(face):
    line = render.face_record_lines(face.where("seq = 7")).first().line
    assert line == ("FaceData{ageRange='36-45', enterTime=null, dateTime='2019110411', "
                    "gender='null', id=7, visitorId=null}")
    totals = render.age_total_lines(visits.unique_visitors_by_age(face))
    assert by_key(totals, "ageRange", "line")["36-45"] == "FaceDataDTO{ageRange='36-45', total=0}"


def test_sliding_window_boundaries(spark):
    # Made-up ticks for the test: one key at 0, 400 and 2,500 ms.
    t0 = dt.datetime(2026, 3, 9, 10, 0, 1, tzinfo=dt.timezone.utc)
    data = [(i, 0, t0 + dt.timedelta(milliseconds=ms), 1, 1)
            for i, ms in enumerate([0, 400, 2500])]
    df = spark.createDataFrame(data, "seq bigint, instance int, ts timestamp, key bigint, value bigint")
    got = {round((r.window_start.timestamp() - t0.timestamp()) * 1000): r.value
           for r in windows.sliding_key_sum(df).collect()}
    assert got == {-2000: 2, -1500: 2, -1000: 2, -500: 2, 0: 2,
                   500: 1, 1000: 1, 1500: 1, 2000: 1, 2500: 1}


def test_laws_on_sample(spark, sf001):
    from shopstream.sources.tables import read_table
    f = read_table(spark, sf001, "face_sightings")
    total = visits.record_count(f).first().records
    assert visits.visits_by_age(f).agg(F.sum("visits")).first()[0] == total
    a3 = visits.visits_and_visitors_by_age(f).alias("a")
    a5 = visits.unique_visitors_by_age(f).alias("b")
    diffs = a3.join(a5, F.col("a.ageRange").eqNullSafe(F.col("b.ageRange"))).select(
        (F.col("unique_visitors") - F.col("total")).alias("d")).collect()
    assert {r.d for r in diffs} <= {0, 1}
    ticks = read_table(spark, sf001, "keyed_ticks")
    sums = windows.sliding_key_sum(ticks).agg(F.sum("value")).first()[0]
    assert sums == 5 * ticks.agg(F.sum("value")).first()[0]
    last = (changelog.age_count_changelog(f).where("is_insert")
            .groupBy("ageRange").agg(F.max_by("total", "seq").alias("total")))
    want = {r.ageRange: r.total for r in visits.identified_visits_by_age(f).collect()}
    assert {r.ageRange: r.total for r in last.collect()} == want


def test_approx_within_tolerance(spark, sf001):
    from shopstream.operators import approx
    from shopstream.sources.tables import read_table
    f = read_table(spark, sf001, "face_sightings")
    exact = {r.ageRange: r.total for r in visits.unique_visitors_by_age(f).collect()}
    for r in approx.approx_unique_visitors_by_age(f).collect():
        e = exact[r.ageRange]
        assert abs(r.unique_visitors - e) <= (2 if e < 40 else 0.05 * e)
    known = f.where("enterTime IS NOT NULL AND visitorId IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.col("enterTime") / 86400000).cast("int"))
    exact_daily = {(r.day, r.ageRange): r.n for r in known.groupBy(day.alias("day"), "ageRange")
                   .agg(F.count_distinct("visitorId").alias("n")).collect()}
    for r in approx.approx_daily_unique_visitors(f).collect():
        e = exact_daily[(r.day, r.ageRange)]
        assert abs(r.unique_visitors - e) <= (2 if e < 40 else 0.05 * e)


def test_idle_gaps_do_not_depend_on_bucket_width(spark, sf001):
    from shopstream.sources.tables import read_table
    plays = read_table(spark, sf001, "ad_plays")
    results = [sorted(map(tuple, ads.screen_idle_gaps(plays, width).collect()), key=str)
               for width in (1, 60, 86_400)]
    assert results[0] == results[1] == results[2]


def test_age_bands(spark):
    # Made-up age texts for the test.
    df = spark.createDataFrame([(a,) for a in ["0", "17", "18", "60", "61", "unknown", None,
                                               " 30", "30"]], "age string")
    got = [r.b for r in df.select(ads.age_band(F.col("age")).alias("b")).collect()]
    assert got == ["0-17", "0-17", "18-25", "46-60", "60+", "unknown", "unknown", "unknown",
                   "26-35"]


def test_window_id_sum_per_age_and_gender_keys(face):
    keyed = windows.window_face_id_sum(face, keys=("ageRange", "gender"))
    got = sorted((r.window_start.minute, r.ageRange, r.gender, r.id) for r in keyed.collect())
    assert got == [(0, "18-25", " ", 4), (0, "18-25", "F", 3), (0, "18-25", "M", 3),
                   (5, "26-35", "M", 6), (5, "36-45", None, 7)]


def test_a_visitor_of_two_age_ranges_comes_and_goes_once(spark):
    # Made-up sightings: one visitor, whose estimated age changes during the day.
    minute = 60_000
    day = 1772409600000
    rows = [(7, "18-25", day + 60 * minute), (7, "26-35", day + 90 * minute), (7, "26-35", day + 200 * minute)]
    face = spark.createDataFrame(rows, "visitorId bigint, ageRange string, enterTime bigint")
    flow = {r.ageRange: (r.hour_start.hour, r.arrivals, r.departures) for r in visits.visitor_flow_by_hour(face).collect()}
    assert flow == {"18-25": (1, 1, 0), "26-35": (3, 0, 1)}
    stay, = visits.visitor_dwell_by_age(face).collect()
    assert (stay.ageRange, stay.visitors, stay.mean_dwell_minutes) == ("18-25", 1, 140)


def test_double_sums_keep_every_value(spark):
    from shopstream.operators.ads import exact_double_sum
    rows = [("tiny", 1e-12), ("tiny", 2e-12), ("huge", 1e19), ("huge", 1.0), ("inf", float("inf")),
            ("nan", float("nan")), ("plain", 237.5), ("plain", 0.37), ("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.s for r in frame.groupBy("k").agg(exact_double_sum("v").alias("s")).collect()}
    assert got.pop("nan") != got.get("nan")
    assert got == {"tiny": 3e-12, "huge": 1e19, "inf": float("inf"), "plain": 237.87, "none": None}


def test_visitor_dwell_against_exact_values(spark, sf001):
    import duckdb
    from tests.compare import duck
    from shopstream.sources.tables import read_table
    got = {(r.day, r.ageRange): r for r in
           visits.visitor_dwell_by_age(read_table(spark, sf001, "face_sightings")).collect()}
    con = duck(sf001)
    rows = con.execute("""
        WITH s AS (SELECT ageRange, enterTime, max(enterTime) OVER v AS last,
                          row_number() OVER (v ORDER BY enterTime, ageRange NULLS FIRST) AS nth,
                          CAST(make_timestamp(enterTime * 1000) AS DATE) AS day
                   FROM face_sightings WHERE enterTime IS NOT NULL AND visitorId IS NOT NULL
                   WINDOW v AS (PARTITION BY CAST(make_timestamp(enterTime * 1000) AS DATE), visitorId)),
             v AS (SELECT day, ageRange, (last - enterTime) / 60000.0 AS dwell FROM s WHERE nth = 1)
        SELECT day, ageRange, count(*), avg(dwell), list(dwell ORDER BY dwell)
        FROM v GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for day, age, n, mean, values in rows:
        r = got[(day, age)]
        assert r.visitors == n and abs(r.mean_dwell_minutes - mean) < 1e-9
        for q, value in ((0.5, r.median_dwell_minutes), (0.9, r.p90_dwell_minutes)):
            # The sketch returns a member of the group whose rank is within
            # 1/accuracy of the wanted rank; at these sizes, the exact one.
            rank = max(0, math.ceil(q * n) - 1)
            assert value == values[rank]


def _plain(x):
    """Shortest round-trip decimal of a double, in plain notation."""
    from decimal import Decimal
    text = format(Decimal(repr(x)), "f")
    if "." not in text:
        text += ".0"
    return text


def test_plain_double_text_never_uses_exponents(spark):
    from shopstream.functions.text import plain_double_text
    values = [0.0, 6.0, 16.86, 1e7, 12345678.5, 1.5e22, 9.999999e6, 1e-3, 5e-4, 1.2345e-9,
              -2.5e8, -3e-5, 123456789012.25, 0.1 + 0.2, 237.87000000000003]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r.t for r in df.select(plain_double_text("x").alias("t")).collect()]
    assert got[:-1] == [_plain(v) for v in values]
    assert got[-1] is None
