import math
import random
from collections import Counter

import numpy as np
import pytest

from shopstream.llm.quality import BUCKETS, importance_ratios, kth_largest, log_weights, ngram_buckets, resample
from shopstream.sources.tables import read_table
from tests.llm.texts import documents, odd_documents, sentence


def test_good_documents_weigh_more(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    ratios = importance_ratios(docs, labels.where("quality = 1 and doc_id % 5 != 0"))
    rows = log_weights(docs, ratios).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    good = np.array([r.log_weight for r in rows if r.quality == 1])
    poor = np.array([r.log_weight for r in rows if r.quality == 0])
    assert len(poor) > 5 and (good[:, None] > poor).mean() > 0.8


def test_weights_are_the_ratio_of_both_models(spark):
    rng = random.Random(13)
    rows = odd_documents(rng) + [(n, sentence(rng, rng.randrange(1, 60))) for n in range(20, 60)]
    docs = documents(spark, rows)
    target = {n for n, _ in rows if n % 3 == 0}
    raw, good = Counter(), Counter()
    for n, text in rows:
        raw.update(ngram_buckets(text).tolist())
        if n in target:
            good.update(ngram_buckets(text).tolist())

    def log_likelihood(text, model):
        return sum(math.log((model[one] + 1) / (model.total() + BUCKETS)) for one in ngram_buckets(text).tolist())

    ids = spark.createDataFrame([(n,) for n in target], "doc_id bigint")
    found = sorted((r.doc_id, r.log_weight) for r in log_weights(docs, importance_ratios(docs, ids)).collect())
    want = sorted((n, log_likelihood(text, good) - log_likelihood(text, raw)) for n, text in rows)
    assert [n for n, _ in found] == [n for n, _ in want]
    assert [weight for _, weight in found] == pytest.approx([weight for _, weight in want], abs=1e-6)


def test_documents_without_ids_are_drawn_apart(spark):
    weights = spark.range(2000).selectExpr("cast(null as bigint) as doc_id", "id * 1e-9D as log_weight")
    assert resample(weights, 0.25).where("selected").count() == 500


def test_a_share_is_selected_and_likeness_matters(spark):
    rng = random.Random(11)
    rows = odd_documents(rng) + [(None, "x")]
    rows += [(n, sentence(rng, 40) if n % 2 else " ".join(rng.choice(("zig", "zag", "zug")) for _ in range(40)))
             for n in range(100, 500)]
    docs = documents(spark, rows, "target int, log_weight int")
    good = spark.createDataFrame([(n,) for n in range(101, 300, 2)] + [(None,), (101,)], "doc_id bigint")
    found = resample(log_weights(docs, importance_ratios(docs, good)), 0.4).collect()
    assert len(found) == len(rows)
    picked = [r.doc_id for r in found if r.selected]
    assert abs(len(picked) - 0.4 * len(rows)) <= 2
    assert sum(n % 2 for n in picked if n and n >= 100) > 0.9 * len([n for n in picked if n and n >= 100])


def test_gumbel_noise_samples_by_weight(spark):
    weights = spark.range(30_000).selectExpr("id as doc_id", "if(id % 2 = 0, ln(3.0D), 0.0D) as log_weight")
    picked = [r.doc_id for r in resample(weights, 0.01).where("selected").collect()]
    assert len(picked) == 300
    assert 0.66 < np.mean([n % 2 == 0 for n in picked]) < 0.84


def test_kth_largest_by_histograms(spark, monkeypatch):
    monkeypatch.setattr("shopstream.llm.quality.FEW_KEYS", 5)
    rng = random.Random(12)
    keys = [rng.gauss(0, 1) ** 5 for _ in range(3000)] + [0.5] * 500
    frame = spark.createDataFrame([(k,) for k in keys], "key double").cache()
    for k in (1, 77, 1200, 3500):
        assert kth_largest(frame, "key", k) == sorted(keys, reverse=True)[k - 1]


def test_no_documents(spark):
    docs = documents(spark, [])
    assert resample(log_weights(docs, importance_ratios(docs, docs))).count() == 0
