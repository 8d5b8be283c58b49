"""Two-pass external shuffle of a corpus into shards.

The first pass scatters records by seeded hashes into buckets that fit in
memory; the second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and writes it.  Together that is a random order of the whole corpus,
read and written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import new_run_dir
from shopstream.sources.tables import read_table

SEED = 17

#: A bucket takes this part of a task's memory; its rows are held several times while they are shuffled.
MEMORY_SHARE = 16

_UNITS = {"k": 10, "m": 20, "g": 30, "t": 40}


def bucket_size(executor_memory: str, cores: int) -> int:
    """Bytes of a bucket, for executors whose memory is written as in Spark's settings."""
    amount = executor_memory.strip().lower().removesuffix("b")
    if amount.isdigit():
        amount += "m"
    return (int(amount[:-1]) << _UNITS[amount[-1]]) // (MEMORY_SHARE * cores)


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose hash with the key is largest.

    Only the key and the number of shards decide.  With one more shard, a row
    stays or moves to the new one.
    """
    bids = [F.struct(F.xxhash64(F.lit(seed), F.lit(n), key).alias("bid"), F.lit(n).alias("shard"))
            for n in range(shards)]
    return F.greatest(*bids)["shard"] if shards > 1 else F.lit(0)


def shuffle_to_shards(records: DataFrame, path: str, key: str, size: Column, shards: int,
                      bucket_bytes: int | None = None, seed: int = SEED) -> DataFrame:
    """Write ``records`` in random order to ``path``, a folder for each shard.

    Returns the written rows: all columns of ``records``, then ``shard``,
    ``bucket`` (its order in the shard) and ``place`` (from 0 in the bucket).
    Columns of ``records`` with these names are replaced.  ``size`` is a
    record's bytes; buckets hold about ``bucket_bytes`` (by default what suits an
    executor's memory), more only if a single record, or copies of one record,
    are larger.  A null key counts as a key.  Repeated rows each keep a place.
    A run that repeats a task after a lost executor gives the same order.
    """
    spark = records.sparkSession
    bucket_bytes = bucket_bytes or bucket_size(spark.conf.get("spark.executor.memory", "1g"),
                                               int(spark.conf.get("spark.executor.cores", "1")))
    records = records.drop("shard", "bucket", "place")
    total = records.agg(F.sum(size)).first()[0] or 0
    each = 1 + int(total // (shards * bucket_bytes))
    within = F.pmod(F.xxhash64(F.lit(~seed), *records.columns), F.lit(each))
    scattered = (records.select(F.struct("*").alias("record"),
                                (shard_of(F.col(key), shards, seed) * each + within).cast("int").alias("_task"))
                 .repartitionById(shards * each, "_task"))
    # Grouped by the column it is partitioned by, so that records move once.
    order = F.shuffle(F.array_sort(F.collect_list("record")), seed)
    (scattered.groupBy("_task").agg(order.alias("records"))
     .select("_task", F.posexplode("records").alias("place", "record"))
     .select("record.*", F.floor(F.col("_task") / each).cast("int").alias("shard"),
             (F.col("_task") % each).alias("bucket"), "place")
     .write.partitionBy("shard").parquet(path))
    schema = records.limit(0).withColumns(
        {name: F.lit(0) for name in ("bucket", "place", "shard")}).schema
    return spark.read.schema(schema).parquet(path)


def with_slots(shuffled: DataFrame) -> DataFrame:
    """Add ``slot``: a row's place in its shard, gapless from 0."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shuffled.groupBy("shard", "bucket").agg(F.count("*").alias("_rows"))
              .select("shard", "bucket",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (shuffled.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("_before") + F.col("place")).drop("_before"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle the table ``documents`` into shards and list where each row went.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum
    (null text: none).  ``grown_shard`` is the shard with one shard more.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    written = shuffle_to_shards(docs, new_run_dir(spark, "shards"), "doc_id", size, shards)
    rows = written.select("doc_id", size.alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          "shard", "bucket", "place")
    return with_slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
