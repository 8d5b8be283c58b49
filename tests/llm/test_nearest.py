import numpy as np
from pyspark.sql import functions as F

from shopstream.llm.nearest import nearest
from shopstream.sources.tables import read_table


def brute_force(rows, k, asks):
    """Every usable query against every other vector."""
    held = {n: np.array(v, float) for n, v in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    found = {}
    for query in filter(asks, held):
        near = sorted((float(np.sqrt(((held[query] - v) ** 2).sum())), n) for n, v in held.items() if n != query)
        found[query] = near[:k]
    return found


def check(found, want, least):
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(got[row.query_id])
    assert got.keys() == {query for query, near in want.items() if near}
    assert all(len(got[query]) == len(want[query]) and got[query] == sorted(got[query]) for query in got)
    assert np.mean([near in got[query] for query in got for near in want[query]]) >= least


def test_given_vectors(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    check(nearest(table, F.col("vec_id") % 10 == 0).collect(), brute_force(rows, 10, lambda n: n % 10 == 0), 0.99)


def test_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr("shopstream.llm.nearest.QUERY_BLOCK", 20)
    rng = np.random.default_rng(13)
    rows = [(n, rng.standard_normal(24).round(3).tolist()) for n in range(700)]
    rows += [(n, rows[5][1]) for n in range(700, 900)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, []),
             (905, [float("inf")] * 24)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id bigint, embedding array<double>, norm string")
    check(nearest(frame, F.col("vec_id") % 5 == 0, 7).collect(), brute_force(rows, 7, lambda n: n % 5 == 0), 0.999)


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (100, [1.0, 3.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    every = F.lit(True)
    assert sorted((r.query_id, r.vec_id, r.score) for r in nearest(frame, every).collect()) == [(0, 100, 1), (100, 0, 1)]
    assert nearest(frame.limit(1), every).count() == 0
    assert nearest(frame.limit(0), every).count() == 0
