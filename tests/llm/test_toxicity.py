import random

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm.toxicity import fit_toxicity, held_out, ngram_blocks, toxicity_scores, without_toxic
from shopstream.sources.tables import read_table
from tests.llm.texts import documents, odd_documents, sentence


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    rows = (toxicity_scores(docs, model).join(labels, "doc_id").where(held_out())
            .select((F.col("score") >= 0.5).alias("said"), "toxic").collect())
    assert len(rows) > 50
    assert np.mean([r.said == bool(r.toxic) for r in rows]) > 0.93


def test_odd_texts_and_labels(spark):
    rng = random.Random(9)
    rows = odd_documents(rng)
    rows += [(n, sentence(rng, 30) + (" you grobnick" if n % 3 == 0 else "")) for n in range(100, 400)]
    docs = documents(spark, rows, "toxic int, score double")
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(100, 400)] + [(1, 0), (2, None), (999, 1), (None, 1)],
                                   "doc_id bigint, toxic int")
    found = [tuple(r) for r in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()]
    assert len(found) == len(rows) and all(0 <= score <= 1 for _, score in found)
    assert all((score >= 0.5) == (n % 3 == 0) for n, score in found if n >= 100)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, score in found if score < 0.5 or n < 100}


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = documents(spark, [(1, "text"), (2, None)])
    assert {r.score for r in toxicity_scores(docs, fit_toxicity(docs, none)).collect()} == {0.5}
    empty = documents(spark, [])
    assert toxicity_scores(empty, fit_toxicity(empty, none)).count() == 0


def test_blocks_of_a_long_text_hold_the_same_ngrams(monkeypatch):
    text = sentence(random.Random(10), 3000)
    whole = np.unique(np.concatenate(list(ngram_blocks(text))))
    monkeypatch.setattr("shopstream.llm.toxicity.BLOCK_CHARS", 100)
    assert np.array_equal(whole, np.unique(np.concatenate(list(ngram_blocks(text)))))
