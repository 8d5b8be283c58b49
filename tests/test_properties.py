"""Property tests: distributed operators equal plain sequential replays."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators import changelog, windows

AGES = st.sampled_from(["18-25", "26-35", None, "18-25 ", "unknown"])
ROW = st.tuples(st.integers(0, 40), AGES, st.one_of(st.none(), st.integers(1, 99)))


def replay(rows):
    """Sequential changelog: rows taken one by one in seq order."""
    totals, seen, out = {}, set(), []
    for seq, age, ident in sorted(rows, key=lambda r: r[0]):
        old = totals.get(age, 0)
        new = old + (ident is not None)
        totals[age] = new
        if age not in seen:
            seen.add(age)
            out.append((seq, True, age, new))
        elif new != old:
            out += [(seq, False, age, old), (seq, True, age, new)]
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=40), bucket=st.integers(1, 50))
def test_changelog_equals_replay(spark, rows, bucket):
    # Rows sharing a seq are copies of one record, as in the source tables.
    first = {}
    for seq, age, ident in rows:
        first.setdefault(seq, (seq, age, ident))
    rows = [first[seq] for seq, _, _ in rows]
    df = spark.createDataFrame(rows, "seq bigint, ageRange string, id bigint")
    got = sorted((tuple(r) for r in changelog.age_count_changelog(df, bucket).collect()),
                 key=str)
    assert got == replay(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ms=st.lists(st.integers(0, 20_000), min_size=1, max_size=30),
       parts=st.integers(1, 5))
def test_sliding_sum_is_five_times_input_and_partition_free(spark, ms, parts):
    t0 = dt.datetime(2026, 3, 9, 10, 0, tzinfo=dt.timezone.utc)
    data = [(i, 0, t0 + dt.timedelta(milliseconds=m), i % 3, 1 + i % 4)
            for i, m in enumerate(ms)]
    df = spark.createDataFrame(
        data, "seq bigint, instance int, ts timestamp, key bigint, value bigint")
    sums = windows.sliding_key_sum(df)
    assert sum(r.value for r in sums.collect()) == 5 * sum(d[4] for d in data)
    again = windows.sliding_key_sum(df.repartition(parts))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, again.collect()))


# Made-up log lines for the test: objects over the face fields with values
# of every JSON kind, key-case variants, unknown keys, padding and breakage.
_FACE_KEYS = ["ageRange", "enterTime", "dateTime", "gender", "id", "visitorId"]
_INT_VALUES = st.one_of(st.none(), st.booleans(), st.integers(-2 ** 70, 2 ** 70),
                        st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
                        st.from_regex(r"-?[0-9]{1,22}", fullmatch=True),
                        st.sampled_from(["n/a", "", " 12", "1.5", "+3"]))
_TEXT_VALUES = st.one_of(st.none(), st.integers(-10 ** 6, 10 ** 6), st.booleans(),
                         st.text(max_size=8))


@st.composite
def _face_line(draw):
    obj = {}
    for key in draw(st.lists(st.sampled_from(_FACE_KEYS + ["ID", "camera", "AGERANGE"]),
                             max_size=8)):
        is_int = key in ("enterTime", "id", "visitorId", "ID")
        obj[key] = draw(_INT_VALUES if is_int else _TEXT_VALUES)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    kind = draw(st.sampled_from(["plain", "padded", "cut", "array", "null", "blank"]))
    if kind == "padded":
        text = draw(st.sampled_from([" ", "\t", ""])) + text + draw(st.sampled_from(["\r", " ", ""]))
    elif kind == "cut" and len(text) > 2:
        text = text[:draw(st.integers(1, len(text) - 1))]
    elif kind == "array":
        text = "[" + text + "]"
    elif kind == "null":
        text = "null"
    elif kind == "blank":
        text = draw(st.sampled_from(["", "  ", "\t\r"]))
    return text


_AD_INT_VALUES = st.one_of(st.none(), st.integers(-2 ** 33, 2 ** 33),
                           st.from_regex(r"[0-9]{1,11}", fullmatch=True),
                           st.sampled_from(["n/a", "-1", "1.0"]))
_AD_DOUBLE_VALUES = st.one_of(st.none(), st.integers(-10 ** 9, 10 ** 9),
                              st.floats(-1e9, 1e9, allow_nan=False, allow_infinity=False),
                              st.from_regex(r"-?[0-9]{1,5}(\.[0-9]{0,4})?([eE][-+]?[0-9])?",
                                            fullmatch=True),
                              st.sampled_from(["abc", " 1", ".5", "1.", "NaN", "+2"]))


@st.composite
def _ad_line(draw):
    from shopstream.schemas import AD_FIELDS
    obj = {}
    for name, kind in draw(st.lists(st.sampled_from(AD_FIELDS), max_size=10)):
        strategy = {"int": _AD_INT_VALUES, "double": _AD_DOUBLE_VALUES}.get(kind, _TEXT_VALUES)
        obj[name] = draw(strategy)
    return json.dumps(obj)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=2, max_size=40), cut=st.integers(0, 40))
def test_changelog_continues_from_prior_totals(spark, rows, cut):
    first = {}
    for seq, age, ident in rows:
        first.setdefault(seq, (seq, age, ident))
    rows = sorted(first.values())
    df = spark.createDataFrame(rows, "seq bigint, ageRange string, id bigint")
    early, late = df.where(f"seq < {cut}"), df.where(f"seq >= {cut}")
    prior = changelog.next_totals(early, "ageRange", "id", None)
    parts = changelog.count_changelog(early, "ageRange", "id", ["seq"]).unionByName(
        changelog.count_changelog(late, "ageRange", "id", ["seq"], prior=prior))
    whole = changelog.count_changelog(df, "ageRange", "id", ["seq"])
    assert sorted(map(tuple, parts.collect()), key=str) == \
        sorted(map(tuple, whole.collect()), key=str)
