"""Streaming jobs over landed tables and log folders.

Each job takes ``(spark, tables_dir)`` and keyword options:

* ``run_dir`` -- folder holding the job's ``checkpoint`` and ``output``; run
  the job again with the same ``run_dir`` to resume after a stop;
* ``max_files_per_trigger`` -- bounds the size of one micro-batch;
* ``log_folder`` (log jobs) -- read landed raw log files instead of the
  line-record table.

Each job runs until the available input is processed and returns its result
read back from the sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.documents import text_fields
from shopstream.functions.text import delimited_text
from shopstream.functions.time import report_day, with_processing_time
from shopstream.operators import ads, changelog, orders, visits, windows
from shopstream.plans.logs import ingested_lines, read_ingested_records
from shopstream.schemas import (
    AD_PLAY_FIELDS,
    AD_TOTAL_KEYS,
    FACE_SIGHTING_FIELDS,
    KEYED_TICK_FIELDS,
    LOG_LINE_FIELDS,
    SHOP_ORDER_FIELDS,
)
from shopstream.session import new_run_dir
from shopstream.sinks.index import FolderTransport, IndexSettings, index_documents, read_folder_index
from shopstream.sinks.tables import make_folder, written_for_now
from shopstream.sources.logs import FACE_LOG, log_records, read_log_files, read_log_folder, stream_log_files
from shopstream.sources.tables import stream_table
from shopstream.streaming.sinks import (
    BATCH_COL,
    SNAPSHOT_EVERY,
    batch_ids,
    merged_table,
    merging_writer,
    newest_per_key,
    print_from_workers,
    run_available,
    write_batch_version,
)


# Lines of one file whose changes one task puts in order.
BUCKET_LINES = 100_000


class RunDirs:
    """``checkpoint``, ``output`` and ``index`` folders of one streaming job."""

    def __init__(self, spark: SparkSession, label: str, run_dir: str | None):
        self.root = run_dir or new_run_dir(spark, label)
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"
        self.index = f"{self.root}/index"


def _face_lines(spark, tables_dir, log_folder, mft) -> DataFrame:
    if log_folder:
        return read_log_folder(spark, log_folder, stream=True, max_files_per_trigger=mft)
    return stream_table(spark, tables_dir, "face_log_lines", LOG_LINE_FIELDS, mft)


def _line_source(spark: SparkSession, tables_dir: str, log_folder: str | None, mft: int | None
                 ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """A stream for ``foreachBatch``, and what turns its micro-batches into log lines.

    From a log folder only file names are streamed, so each micro-batch reads
    its files in splits, a large one in many tasks.
    """
    if not log_folder:
        return stream_table(spark, tables_dir, "face_log_lines", LOG_LINE_FIELDS, mft), lambda lines: lines
    return (stream_log_files(spark, log_folder, mft),
            lambda files: read_log_files(spark, log_folder, [row.path for row in files.collect()]))


def _start(df: DataFrame, dirs: RunDirs, name: str, mode: str = "update"):
    # The run folder's name keeps concurrent runs of one job apart.
    run_name = f"{name}_{dirs.root.rstrip('/').rsplit('/', 1)[-1]}".replace("-", "_")
    return (df.writeStream.queryName(run_name).outputMode(mode)
            .option("checkpointLocation", dirs.checkpoint)
            .trigger(availableNow=True))


def _upsert(df: DataFrame, dirs: RunDirs, name: str, keys: list[str]) -> DataFrame:
    """Run the aggregate ``df`` over the available input; its current row per key."""
    newest = newest_per_key(keys, df.columns)
    run_available(_start(df, dirs, name).foreachBatch(merging_writer(dirs.output, newest)).start())
    return merged_table(df.sparkSession, dirs.output, newest)


# -- ingestion ---------------------------------------------------------------

def face_log_stream_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           log_folder: str | None = None) -> DataFrame:
    """Append typed face records of newly landed files exactly once.

    Each micro-batch becomes one folder, renamed into place when complete; a
    replayed one finds its folder there.  So a restart from the checkpoint
    neither loses nor repeats records.  Bad lines land in the same table.
    """
    dirs = RunDirs(spark, "face_log_stream_ingest", run_dir)
    source, lines_of = _line_source(spark, tables_dir, log_folder, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(ingested_lines(lines_of(batch), FACE_LOG), batch_id, dirs.output)

    run_available(_start(source, dirs, "face_log_stream_ingest", "append").foreachBatch(write).start())
    make_folder(spark, dirs.output)
    return read_ingested_records(spark, dirs.output, FACE_LOG)


# -- running aggregates ------------------------------------------------------

def stream_running_count_by_age(spark: SparkSession, tables_dir: str,
                                run_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of identified sightings per age range (no window, no expiry)."""
    dirs = RunDirs(spark, "stream_running_count_by_age", run_dir)
    face = stream_table(spark, tables_dir, "face_sightings", FACE_SIGHTING_FIELDS,
                        max_files_per_trigger)
    counts = spark.sql(RUNNING_COUNT_QUERY, face=face)
    return _upsert(counts, dirs, "running_count_by_age", ["ageRange"])


# SQL over a streaming table: Catalyst plans it as an incremental aggregate.
RUNNING_COUNT_QUERY = "SELECT ageRange, COUNT(id) AS total FROM {face} GROUP BY ageRange"
ORDER_UNION_QUERY = """
SELECT * FROM {feed_a} WHERE amount > 2
UNION ALL
SELECT * FROM {feed_b} WHERE amount < 2
"""


def stream_ad_totals(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Engagement totals per screen, advertisement and sex, kept current."""
    dirs = RunDirs(spark, "stream_ad_totals", run_dir)
    plays = stream_table(spark, tables_dir, "ad_plays", AD_PLAY_FIELDS, max_files_per_trigger)
    totals = ads.ad_totals(plays)
    return _upsert(totals, dirs, "ad_totals", AD_TOTAL_KEYS)


def stream_visits_by_age_window(spark: SparkSession, tables_dir: str,
                                run_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                size: str = "5 minutes",
                                watermark: str | None = None) -> DataFrame:
    """Visits per age range in event-time windows; late rows still count.

    Without ``watermark`` nothing is dropped: a row six hours late updates
    its window's state, and every window's latest counts are written as they
    change; state then grows with the covered time span.  An endless stream
    passes a delay (e.g. ``"12 hours"``) so windows older than it are
    finalised and their state freed.
    """
    dirs = RunDirs(spark, "stream_visits_by_age_window", run_dir)
    face = stream_table(spark, tables_dir, "face_sightings", FACE_SIGHTING_FIELDS,
                        max_files_per_trigger)
    if watermark:
        face = windows.with_sighting_time(face).withWatermark("sighted_at", watermark)
    counts = windows.tumbling_visits_by_age(face, size)
    return _upsert(counts, dirs, "visits_by_age_window", ["window_start", "ageRange"])


def stream_hourly_unique_visitors(spark: SparkSession, tables_dir: str,
                                  run_dir: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  sketch_bits: int = 14,
                                  watermark: str | None = None) -> DataFrame:
    """Estimated unique known visitors per sighting hour and age range.

    The HyperLogLog sketch (``2 ** sketch_bits`` counters at most) keeps each
    window's state small however many visitors it sees.  ``watermark`` (off by default, so no row is
    dropped) bounds how long an hour's state is kept on an endless stream.
    """
    dirs = RunDirs(spark, "stream_hourly_unique_visitors", run_dir)
    face = stream_table(spark, tables_dir, "face_sightings", FACE_SIGHTING_FIELDS,
                        max_files_per_trigger)
    rows = windows.with_sighting_time(
        face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull()))
    if watermark:
        rows = rows.withWatermark("sighted_at", watermark)
    counts = (rows.groupBy(F.window("sighted_at", "1 hour"), "ageRange")
              .agg(F.count(F.lit(1)).alias("visits"),
                   F.hll_sketch_estimate(F.hll_sketch_agg("visitorId", sketch_bits)).alias("unique_visitors"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      "ageRange", "visits", "unique_visitors"))
    return _upsert(counts, dirs, "hourly_unique_visitors", ["window_start", "ageRange"])


# -- visits ------------------------------------------------------------------

def stream_visit_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None, gap_minutes: int = 30,
                          snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Visits of known visitors: sightings at most ``gap_minutes`` apart are one stay.

    Each micro-batch adds its new sightings, joined into blocks shorter than
    the gap; visits are formed when the table is read.  So a sighting that
    arrives late, by whatever time, still extends a visit or joins two.
    Redelivered records count once: Spark's state remembers every ``seq``, on
    disk, for as long as the checkpoint is used.
    """
    dirs = RunDirs(spark, "stream_visit_sessions", run_dir)
    gap_ms = gap_minutes * 60_000
    face = stream_table(spark, tables_dir, "face_sightings", FACE_SIGHTING_FIELDS, max_files_per_trigger)
    sightings = (face.where(F.col("visitorId").isNotNull() & F.col("enterTime").isNotNull())
                 .select("seq", "visitorId", "enterTime").dropDuplicates(["seq"]))
    add = merging_writer(dirs.output, visits.merged_blocks, snapshot_every)
    run_available(_start(sightings, dirs, "visit_sessions", "append")
                  .foreachBatch(lambda batch, n: add(visits.sighting_blocks(batch, gap_ms), n)).start())
    return visits.visits_of_blocks(merged_table(spark, dirs.output, visits.merged_blocks), gap_ms)


# -- changelog ---------------------------------------------------------------

def stream_age_changelog(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         log_folder: str | None = None, print_changes: bool = True) -> DataFrame:
    """Changelog of identified face records per age range, with retractions.

    Records are taken in (modified_at, file_name, line_no) order.

    Each micro-batch runs the distributed changelog of
    :mod:`shopstream.operators.changelog`, continuing from a per-key totals
    table written after every batch.  No key is ever gathered into one task,
    however hot.

    Each batch's changes are written to the output (replay-safe) and all of
    them printed with their flags, each by the worker that holds it.  Besides
    the changes, only the totals are kept: a batch's parsed rows are removed
    once it is done, and a replay reads its files again.
    """
    dirs = RunDirs(spark, "stream_age_changelog", run_dir)
    source, lines_of = _line_source(spark, tables_dir, log_folder, max_files_per_trigger)
    order = ["modified_at", "file_name", "line_no"]
    state_path = f"{dirs.root}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three plans (row windows, bucket offsets and
        # totals); its parsed rows are written once for all of them.
        with written_for_now(log_records(lines_of(batch), FACE_LOG, keep=tuple(order)), dirs.root) as records:
            prior = _totals_before(spark, state_path, batch_id)
            changes = changelog.count_changelog(
                records, "ageRange", "id", order,
                bucket=[F.col("modified_at"), F.col("file_name"), F.floor(F.col("line_no") / BUCKET_LINES)],
                prior=prior)
            write_batch_version(changes, batch_id, dirs.output)
            totals = changelog.next_totals(records, "ageRange", "id", prior)
            write_batch_version(totals, batch_id, state_path)
        if print_changes:
            written = spark.read.parquet(f"{dirs.output}/{BATCH_COL}={batch_id}")
            print_from_workers(written.select("is_insert", "ageRange", "total"))

    run_available(_start(source, dirs, "age_changelog", "append").foreachBatch(write).start())
    return (spark.read.parquet(dirs.output)
            .select("file_name", "line_no", "is_insert", "ageRange", "total"))


def _totals_before(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Totals written by the newest batch before ``batch_id``, if any."""
    earlier = [i for i in batch_ids(spark, state_path) if i < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{state_path}/{BATCH_COL}={max(earlier)}")


# -- order feeds -------------------------------------------------------------

def _order_feeds(spark, tables_dir, mft) -> tuple[DataFrame, DataFrame]:
    feed_a = stream_table(spark, tables_dir, "shop_orders", SHOP_ORDER_FIELDS, mft)
    feed_b = stream_table(spark, tables_dir, "shop_orders", SHOP_ORDER_FIELDS, mft)
    return feed_a.where(F.col("feed") == "A"), feed_b.where(F.col("feed") == "B")


def stream_order_union(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Large feed-A and small feed-B orders, insert-only, each emitted once."""
    dirs = RunDirs(spark, "stream_order_union", run_dir)
    feed_a, feed_b = _order_feeds(spark, tables_dir, max_files_per_trigger)
    merged = spark.sql(ORDER_UNION_QUERY, feed_a=feed_a, feed_b=feed_b)
    run_available(_start(merged, dirs, "order_union", "append").format("parquet")
                  .start(dirs.output))
    return spark.read.parquet(dirs.output).select(*[n for n, _ in SHOP_ORDER_FIELDS])


def _index_writer(settings: IndexSettings, doc_cols: list[str], index: str | None = None,
                  index_col: str | None = None, id_col: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        index_documents(batch, settings, doc_cols, index=index, index_col=index_col,
                        id_col=id_col, version=batch_id + 1)
    return write


def stream_order_union_index(spark: SparkSession, tables_dir: str, index: str = "orders",
                             run_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             settings: IndexSettings | None = None) -> DataFrame:
    """Index each merged order as a one-field text document, id = its seq.

    Flushes after every document by default.  With a
    :class:`~shopstream.sinks.index.FolderTransport` the index is read back.
    """
    dirs = RunDirs(spark, "stream_order_union_index", run_dir)
    settings = settings or IndexSettings(FolderTransport(dirs.index), flush_size=1)
    feed_a, feed_b = _order_feeds(spark, tables_dir, max_files_per_trigger)
    keep_a, keep_b = orders.large_a_small_b()
    merged = orders.filtered_union(feed_a, feed_b, keep_a, keep_b)
    docs = merged.select(F.col("seq").cast("string").alias("doc_id"),
                         delimited_text(["user", "product", "amount"]).alias("data"))
    run_available(_start(docs, dirs, "order_union_index", "append")
                  .foreachBatch(_index_writer(settings, ["data"], index=index,
                                              id_col="doc_id")).start())
    return read_folder_index(spark, settings.transport.root, index, "data STRING")


def _window_id(*cols: str):
    """A document id naming its window (and key): JSON of the bounds."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def _bounds_from_id(docs: DataFrame, id_schema: str) -> DataFrame:
    parsed = F.from_json("doc_id", id_schema)
    return docs.withColumn("_key", parsed).select("*", "_key.*").drop("_key")


def stream_product_max_index(spark: SparkSession, tables_dir: str, index: str = "product_max",
                             run_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             settings: IndexSettings | None = None) -> DataFrame:
    """Five-minute product maxima indexed as per-field text documents.

    Each (window, product) document has a stable id, so every update of a
    window overwrites its document; all windows, the last included, are in
    the index when input ends.
    """
    dirs = RunDirs(spark, "stream_product_max_index", run_dir)
    settings = settings or IndexSettings(FolderTransport(dirs.index), flush_size=500)
    stream = stream_table(spark, tables_dir, "shop_orders", SHOP_ORDER_FIELDS,
                          max_files_per_trigger)
    maxima = windows.tumbling_product_max(stream)
    docs = maxima.select(_window_id("window_start", "window_end", "product").alias("doc_id"),
                         *text_fields({"user": "user", "product": "product", "amount": "amount"}))
    run_available(_start(docs, dirs, "product_max_index")
                  .foreachBatch(_index_writer(settings, ["user", "product", "amount"],
                                              index=index, id_col="doc_id")).start())
    held = read_folder_index(spark, settings.transport.root, index,
                             "user STRING, product STRING, amount STRING")
    return (_bounds_from_id(held.withColumnRenamed("product", "_product"),
                            "window_start TIMESTAMP, window_end TIMESTAMP, product STRING")
            .select("window_start", "window_end", "user", F.col("_product").alias("product"),
                    "amount"))


def stream_face_window_index(spark: SparkSession, tables_dir: str, prefix: str = "face-",
                             as_of: dt.datetime | str | None = None,
                             run_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             log_folder: str | None = None,
                             settings: IndexSettings | None = None,
                             clock: str = "modified_at") -> DataFrame:
    """Sum of sighting ids per five-minute window of file arrival, indexed.

    Windows are on the file's ``modified_at`` (arrival time), or with
    ``clock="processing"`` on the moment each micro-batch is processed;
    ``ageRange``/``gender`` come from the window's last record.  Documents go
    to ``prefix`` + as_of's day (``yyyy-MM-dd``), fixed for the whole run.
    """
    dirs = RunDirs(spark, "stream_face_window_index", run_dir)
    settings = settings or IndexSettings(FolderTransport(dirs.index), flush_size=500)
    index = prefix + report_day(as_of, 0, "yyyy-MM-dd")
    lines = _face_lines(spark, tables_dir, log_folder, max_files_per_trigger)
    records = log_records(lines, FACE_LOG, keep=("modified_at", "file_name", "line_no"))
    order = F.struct("modified_at", "file_name", "line_no")
    if clock == "processing":
        records = with_processing_time(records, "modified_at")
    sums = windows.window_face_id_sum(records.withColumn("_order", order),
                                      time_col="modified_at", order_by="_order")
    docs = sums.select(_window_id("window_start", "window_end").alias("doc_id"),
                       *text_fields({"ageRange": "ageRange", "gender": "gender", "id": "id"}))
    run_available(_start(docs, dirs, "face_window_index")
                  .foreachBatch(_index_writer(settings, ["ageRange", "gender", "id"],
                                              index=index, id_col="doc_id")).start())
    held = read_folder_index(spark, settings.transport.root, index,
                             "ageRange STRING, gender STRING, id STRING")
    return (_bounds_from_id(held, "window_start TIMESTAMP, window_end TIMESTAMP")
            .select(F.lit(index).alias("index"), "window_start", "window_end",
                    "ageRange", "gender", "id"))


def stream_sliding_sum_index(spark: SparkSession, tables_dir: str, prefix: str = "ticks-",
                             as_of: dt.datetime | str | None = None,
                             run_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             settings: IndexSettings | None = None) -> DataFrame:
    """Per-key 2.5 s sums sliding every 0.5 s, indexed into ``prefix + yyyyMMdd``."""
    dirs = RunDirs(spark, "stream_sliding_sum_index", run_dir)
    settings = settings or IndexSettings(FolderTransport(dirs.index), flush_size=1000)
    index = prefix + report_day(as_of, 0, "yyyyMMdd")
    ticks = stream_table(spark, tables_dir, "keyed_ticks", KEYED_TICK_FIELDS,
                         max_files_per_trigger)
    sums = windows.sliding_key_sum(ticks)
    docs = sums.select(_window_id("window_start", "window_end", "key").alias("doc_id"),
                       *text_fields({"key": "key", "value": "value"}))
    run_available(_start(docs, dirs, "sliding_sum_index")
                  .foreachBatch(_index_writer(settings, ["key", "value"], index=index,
                                              id_col="doc_id")).start())
    held = read_folder_index(spark, settings.transport.root, index,
                             "key STRING, value STRING")
    return (_bounds_from_id(held, "window_start TIMESTAMP, window_end TIMESTAMP")
            .select(F.lit(index).alias("index"), "window_start", "window_end", "key", "value"))


def sliding_sum_with_late_drop(spark: SparkSession, tables_dir: str, delay: str = "10 seconds",
                               run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding per-key sums on event time, closed by a watermark.

    A window is emitted once, when the watermark (largest ``ts`` seen minus
    ``delay``) passes its end, and its state is then dropped; rows arriving
    later than that are discarded.  State therefore stays bounded on an
    endless stream.  Windows still open when the input pauses wait for more
    input.
    """
    dirs = RunDirs(spark, "sliding_sum_with_late_drop", run_dir)
    ticks = stream_table(spark, tables_dir, "keyed_ticks", KEYED_TICK_FIELDS,
                         max_files_per_trigger)
    sums = windows.sliding_key_sum(ticks.withWatermark("ts", delay))
    run_available(_start(sums, dirs, "sliding_sum_late_drop", "append").format("parquet")
                  .start(dirs.output))
    return spark.read.parquet(dirs.output).select(*sums.columns)


def late_tick_corrections(spark: SparkSession, tables_dir: str, delay_seconds: float = 5,
                          run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Correct sliding window sums already sent out when ticks arrive after their window has closed.

    A window closes once a tick's time is ``delay_seconds`` past its end.  Its
    sums are then written below ``sent``, once.  Every later tick goes below
    ``corrections`` with the sums as they are since.  All sums are kept, so no
    late tick is lost, however late.  Returns the windows that late ticks
    reached: ``on_time``, ``late`` and both together.
    """
    dirs = RunDirs(spark, "late_tick_corrections", run_dir)
    delay_ms = int(delay_seconds * 1000)
    sums_path, clock_path = f"{dirs.root}/sums", f"{dirs.root}/clock"
    ticks = stream_table(spark, tables_dir, "keyed_ticks", KEYED_TICK_FIELDS, max_files_per_trigger)

    def added_up(sums: DataFrame) -> DataFrame:
        return sums.groupBy("window_start", "window_end", "key").agg(
            *[F.sum(name).alias(name) for name in ("on_time", "late", "late_ticks")])

    add = merging_writer(sums_path, added_up)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _totals_before(spark, clock_path, batch_id)
        before = earlier.first().clock if earlier else None
        add(windows.on_time_and_late_sums(windows.with_clock(batch, before), delay_ms), batch_id)
        clock = F.greatest(F.max("ts"), F.lit(before).cast("timestamp")).alias("clock")
        write_batch_version(batch.agg(clock), batch_id, clock_path)
        now = spark.read.parquet(f"{clock_path}/{BATCH_COL}={batch_id}").first().clock
        if now is None:
            return
        # Sums of later batches are left out, so a replay sends the same.
        known = merged_table(spark, sums_path, added_up, batch_id)
        closes = F.col("window_end") + F.make_dt_interval(secs=F.lit(delay_ms / 1000))
        closing = known.where(closes <= F.lit(now))
        if before is not None:
            closing = closing.where(closes > F.lit(before))
        write_batch_version(closing.where("on_time > 0").select("window_start", "window_end", "key", "on_time"),
                            batch_id, f"{dirs.root}/sent")
        changed = (spark.read.parquet(f"{sums_path}/{BATCH_COL}={batch_id}").where("late_ticks > 0")
                   .select("window_start", "key"))
        write_batch_version(_corrected(known.join(changed, ["window_start", "key"], "left_semi")), batch_id,
                            f"{dirs.root}/corrections")

    run_available(_start(ticks, dirs, "late_tick_corrections", "append").foreachBatch(write).start())
    return _corrected(merged_table(spark, sums_path, added_up))


def _corrected(sums: DataFrame) -> DataFrame:
    return sums.where("late_ticks > 0").select("window_start", "window_end", "key", "on_time", "late",
                                               (F.col("on_time") + F.col("late")).alias("value"))


# Expected result of one run over input that arrives in a single micro-batch
# with the default 10 s delay: nothing is late within the batch, and the
# windows that end at or before the watermark (latest ts - 10 s) are emitted.
SLIDING_SUM_WITH_LATE_DROP_SQL = """
WITH p AS (SELECT epoch_us(ts) // 500000 AS pane, key, value FROM keyed_ticks),
w AS (SELECT (pane - i) * 500000 AS s, key, value FROM p CROSS JOIN range(5) r(i)),
m AS (SELECT max(epoch_us(ts)) - 10000000 AS mark FROM keyed_ticks)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2500000) AS window_end, key,
       CAST(sum(value) AS BIGINT) AS value
FROM w, m WHERE s + 2500000 <= mark GROUP BY s, key
"""
