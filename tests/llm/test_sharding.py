import random
from collections import Counter

from pyspark.sql import functions as F

from shopstream.llm.sharding import bucket_size, shard_of, shuffle_to_shards, with_slots
from tests.llm.texts import documents, odd_documents, sentence


def test_shards_hold_every_record_once_in_a_repeatable_random_order(spark, scratch):
    rng = random.Random(3)
    rows = odd_documents(rng) + [(None, "no id"), (None, None)] + [(n, sentence(rng, 9)) for n in range(100, 900)]
    docs = documents(spark, rows, "shard string, record int")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    runs = [with_slots(shuffle_to_shards(docs.repartition(parts), f"{scratch}/{parts}", "doc_id", size, 5, 20_000))
            .select("shard", "slot", "doc_id", "text").collect() for parts in (2, 3)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)
    assert Counter((r.doc_id, r.text) for r in runs[0]) == Counter(rows)
    for shard in range(5):
        placed = sorted((r for r in runs[0] if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in placed] == list(range(len(placed)))
        ids = [r.doc_id for r in placed if r.doc_id]
        rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
        assert 0.35 < rising < 0.65


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of(F.col("id"), 16).alias("a"), shard_of(F.col("id"), 17).alias("b")).collect()
    assert all(r.a == r.b or r.b == 16 for r in rows)
    assert all(1000 < n < 1500 for n in Counter(r.a for r in rows).values())


def test_buckets_suit_the_memory_of_executors():
    assert bucket_size("16g", 4) == 256 << 20
    assert bucket_size("1800m", 1) == bucket_size("1800", 1) == bucket_size("1800MB", 1) == (1800 << 20) // 16


def test_no_records(spark, scratch):
    found = shuffle_to_shards(documents(spark, []), f"{scratch}/none", "doc_id", F.lit(1), 4)
    assert with_slots(found).count() == 0
