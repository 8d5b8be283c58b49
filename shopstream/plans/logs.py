"""Jobs over raw JSON log lines: ingestion, quarantine, audits and exports.

Log lines arrive as line rows ``(file_name, line_no, line, modified_at)`` --
the ``*_log_lines`` tables, or :func:`shopstream.sources.read_log_folder`
over a folder of landed files.  Each job parses every line once.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import ads, render, reports, visits
from shopstream.session import new_run_dir
from shopstream.sinks import jdbc, text
from shopstream.sinks.tables import write_table
from shopstream.sources.logs import (
    AD_LINES_CLASSIFIED_SQL,
    AD_LOG,
    BAD,
    EMPTY,
    FACE_LINES_CLASSIFIED_SQL,
    FACE_LOG,
    RECORD,
    STATUS,
    LogSpec,
    classify_log_lines,
    log_records,
    read_log_folder,
)
from shopstream.sources.tables import read_table

FACE_LINES = "face_log_lines"
AD_LINES = "ad_log_lines"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def local_report_database() -> str:
    """An in-memory Derby database URL, visible only inside this JVM.

    Suits local-mode runs and tests; on a cluster pass the URL of a real
    database that every executor can reach.
    """
    session = SparkSession.getActiveSession()
    if session and not re.match(r"local(\[|$)", session.sparkContext.master):
        raise RuntimeError("give the url of a database that every executor can reach")
    return f"jdbc:derby:memory:shopstream_{uuid.uuid4().hex[:10]};create=true"


# -- ingestion ---------------------------------------------------------------

def ingested_lines(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Typed records and their status; ``line`` holds the text of bad lines only."""
    return classify_log_lines(lines, spec).select(
        "file_name", "line_no", *spec.field_names,
        F.when(F.col(STATUS) == BAD, F.col("line")).alias("line"), STATUS)


def ingest_log_lines(lines: DataFrame, spec: LogSpec, out_path: str) -> None:
    """Parse every line once and write one table partitioned by line status.

    ``line_status=record`` holds the typed records, ``line_status=bad`` the
    quarantined raw lines (the raw text is kept only for bad lines) and
    ``line_status=empty`` the positions of blank lines.
    """
    write_table(ingested_lines(lines, spec), out_path, partition_by=[STATUS])


def _ingested_schema(spec: LogSpec) -> str:
    """Given when reading back, so that a run without lines reads as an empty table."""
    fields = [("file_name", "string"), ("line_no", "bigint"), *spec.fields,
              ("line", "string"), (STATUS, "string")]
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def read_ingested_records(spark: SparkSession, out_path: str, spec: LogSpec) -> DataFrame:
    return (spark.read.schema(_ingested_schema(spec)).parquet(out_path).where(F.col(STATUS) == RECORD)
            .select("file_name", "line_no", *spec.field_names))


def read_quarantine(spark: SparkSession, out_path: str, spec: LogSpec) -> DataFrame:
    return (spark.read.schema(_ingested_schema(spec)).parquet(out_path).where(F.col(STATUS) == BAD)
            .select(F.lit(spec.name).alias("log"), "file_name", "line_no", "line"))


def _lines(spark: SparkSession, tables_dir: str, table: str, log_folder: str | None) -> DataFrame:
    """Lines of the landed files below ``log_folder`` if given, else of the table."""
    if log_folder:
        return read_log_folder(spark, log_folder)
    return read_table(spark, tables_dir, table)


def _ingest(spark: SparkSession, tables_dir: str, table: str, spec: LogSpec,
            out_path: str | None, log_folder: str | None) -> str:
    out_path = out_path or new_run_dir(spark, f"{spec.name}_log_ingest")
    ingest_log_lines(_lines(spark, tables_dir, table, log_folder), spec, out_path)
    return out_path


def face_log_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                    log_folder: str | None = None) -> DataFrame:
    """Typed face records written to a table (bad lines quarantined beside them)."""
    path = _ingest(spark, tables_dir, FACE_LINES, FACE_LOG, out_path, log_folder)
    return read_ingested_records(spark, path, FACE_LOG)


def ad_log_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  log_folder: str | None = None) -> DataFrame:
    """Typed advertisement records written to a table (bad lines quarantined)."""
    path = _ingest(spark, tables_dir, AD_LINES, AD_LOG, out_path, log_folder)
    return read_ingested_records(spark, path, AD_LOG)


def log_line_rejects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Bad lines of both logs, written to a quarantine table and read back."""
    out_path = out_path or new_run_dir(spark, "log_line_rejects")
    rejects = []
    for table, spec in ((FACE_LINES, FACE_LOG), (AD_LINES, AD_LOG)):
        classified = classify_log_lines(read_table(spark, tables_dir, table), spec)
        rejects.append(classified.where(F.col(STATUS) == BAD).select(
            F.lit(spec.name).alias("log"), "file_name", "line_no", "line"))
    write_table(rejects[0].unionByName(rejects[1]), out_path)
    return spark.read.parquet(out_path)


def log_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines read, records, empty and bad lines."""
    per_log = []
    for table, spec in ((FACE_LINES, FACE_LOG), (AD_LINES, AD_LOG)):
        classified = classify_log_lines(read_table(spark, tables_dir, table), spec)
        per_log.append(classified.groupBy("file_name").agg(
            F.max("modified_at").alias("modified_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col(STATUS) == RECORD).alias("records"),
            F.count_if(F.col(STATUS) == EMPTY).alias("empty"),
            F.count_if(F.col(STATUS) == BAD).alias("bad"))
            .select(F.lit(spec.name).alias("log"), "file_name", "modified_at",
                    "lines", "records", "empty", "bad"))
    return per_log[0].unionByName(per_log[1])


# -- exports -----------------------------------------------------------------

def export_ad_totals(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Engagement totals from advertisement log lines, written as record lines.

    The group's first record is the one with the smallest (file_name,
    line_no).  The totals are materialised once under ``out_path/rows``
    (cutting lineage) and the text folder ``out_path/lines`` is written from
    that table.
    """
    records = log_records(lines, AD_LOG)
    totals = ads.ad_totals(records, order_by=F.struct("file_name", "line_no"))
    rows_path, lines_path = f"{out_path}/rows", f"{out_path}/lines"
    write_table(totals.withColumn("line", render.ad_line()), rows_path)
    written = spark.read.parquet(rows_path)
    text.write_lines(written, "line", lines_path)
    return written


def ad_totals_export(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     log_folder: str | None = None) -> DataFrame:
    out_path = out_path or new_run_dir(spark, "ad_totals_export")
    return export_ad_totals(spark, _lines(spark, tables_dir, AD_LINES, log_folder), out_path)


def export_visits_by_age(spark: SparkSession, lines: DataFrame, out_path: str
                         ) -> tuple[int, DataFrame]:
    """Visits per age range from face log lines, written as ``(age,visits)`` lines.

    Returns the total number of parsed records -- observed during the same
    pass that builds the counts, not by a second scan -- and the written rows.
    """
    records = log_records(lines, FACE_LOG)
    seen = Observation("face_records")
    counted = records.observe(seen, F.count(F.lit(1)).alias("records"))
    per_age = render.count_tuple_lines(visits.visits_by_age(counted), "ageRange", "visits")
    rows_path = f"{out_path}/rows"
    write_table(per_age, rows_path)
    total = int(seen.get["records"])
    written = spark.read.parquet(rows_path)
    text.write_lines(written, "line", f"{out_path}/lines")
    return total, written


def visits_by_age_export(spark: SparkSession, tables_dir: str,
                         out_path: str | None = None, log_folder: str | None = None) -> DataFrame:
    out_path = out_path or new_run_dir(spark, "visits_by_age_export")
    total, written = export_visits_by_age(
        spark, _lines(spark, tables_dir, FACE_LINES, log_folder), out_path)
    print(f"face records parsed: {total}")
    return written


# -- database reports --------------------------------------------------------

def age_report_jdbc(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | str | None = None, url: str | None = None,
                    table: str = "age_report", batch_size: int = 5000,
                    user: str | None = None, password: str | None = None,
                    driver: str | None = None, log_folder: str | None = None) -> DataFrame:
    """Daily age report from face log lines, appended to a database table.

    A rerun appends its rows again (use the report upsert to replace a day).
    Returns the table's rows read back.
    """
    if url is None:
        url, driver = local_report_database(), DERBY_DRIVER
    records = log_records(_lines(spark, tables_dir, FACE_LINES, log_folder), FACE_LOG)
    rows = reports.age_report_rows(visits.visits_and_visitors_by_age(records), as_of)
    jdbc.append_rows(rows, url, table, batch_size, user, password, driver)
    return jdbc.read_rows(spark, url, table, user, password, driver)


def age_report_backfill(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | str | None = None, url: str | None = None,
                        table: str = "age_report", batch_size: int = 5000,
                        user: str | None = None, password: str | None = None,
                        driver: str | None = None, log_folder: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Rebuild the age report of every day found in face logs and replace those days.

    The logs are parsed into a table at ``out_path``, bad lines beside the
    records with file name and line number.  All days change in one database
    transaction; other days keep their rows.  Without ``url`` the report table
    starts as a copy of ``age_report``.  Returns the whole table.
    """
    if url is None:
        url, driver = local_report_database(), DERBY_DRIVER
        existing = read_table(spark, tables_dir, "age_report").to(reports.AGE_REPORT_SCHEMA)
        jdbc.append_rows(existing, url, table, batch_size, driver=driver)
    records = face_log_ingest(spark, tables_dir, out_path, log_folder)
    jdbc.replace_day(spark, reports.age_report_days(records, as_of), url, table, "date",
                     batch_size=batch_size, user=user, password=password, driver=driver)
    return jdbc.read_rows(spark, url, table, user, password, driver).to(reports.AGE_REPORT_SCHEMA)


def visitor_report_jdbc(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | str | None = None, url: str | None = None,
                        table: str = "people_report", batch_size: int = 1000,
                        user: str | None = None, password: str | None = None,
                        driver: str | None = None, log_folder: str | None = None) -> DataFrame:
    """Today's unique-visitor report from face log lines, appended to a table."""
    if url is None:
        url, driver = local_report_database(), DERBY_DRIVER
    records = log_records(_lines(spark, tables_dir, FACE_LINES, log_folder), FACE_LOG)
    rows = reports.visitor_report_rows(visits.unique_visitors_by_age(records), as_of)
    jdbc.append_rows(rows, url, table, batch_size, user, password, driver)
    return jdbc.read_rows(spark, url, table, user, password, driver)


UNIQUE_VISITORS_QUERY = "SELECT ageRange, COUNT(DISTINCT visitorId) AS total FROM {view} GROUP BY ageRange"


def unique_visitors_sql(spark: SparkSession, tables_dir: str, view: str = "face",
                        show: bool = True, log_folder: str | None = None) -> DataFrame:
    """Unique visitors per age range, as a SQL query over a registered view.

    The result is written once and printed from there.
    """
    records = log_records(_lines(spark, tables_dir, FACE_LINES, log_folder), FACE_LOG)
    records.createOrReplaceTempView(view)
    query = spark.sql(UNIQUE_VISITORS_QUERY.format(view=view))
    path = new_run_dir(spark, "unique_visitors_sql")
    write_table(query, path)
    result = spark.read.schema(query.schema).parquet(path)
    if show:
        print_rows(result)
    return result


def print_rows(df: DataFrame) -> int:
    """Print every row of a result, one line each, and return the count.

    Rows reach the driver one partition at a time (``toLocalIterator``), so
    printing a long result never holds all of it in driver memory.
    """
    print(" | ".join(df.columns))
    count = 0
    for row in df.toLocalIterator():
        print(" | ".join("null" if v is None else str(v) for v in row))
        count += 1
    return count


# -- expected results in DuckDB SQL, over the line classification ----------

_FACE_RECORDS = f"(SELECT * FROM ({FACE_LINES_CLASSIFIED_SQL}) WHERE status = 'record')"
_AD_RECORDS = f"(SELECT * FROM ({AD_LINES_CLASSIFIED_SQL}) WHERE status = 'record')"

UNIQUE_VISITORS_SQL_RESULT = f"""
SELECT ageRange, count(DISTINCT visitorId) AS total FROM {_FACE_RECORDS} GROUP BY ageRange
"""

VISITS_BY_AGE_EXPORT_SQL = f"""
SELECT ageRange, count(*) AS visits,
       '(' || coalesce(ageRange, 'null') || ',' || count(*) || ')' AS line
FROM {_FACE_RECORDS} GROUP BY ageRange
"""

_AD_EXPORT_TOTALS = f"""
SELECT deviceNumber, advertisementName, sex,
       CAST(sum(CAST(duration AS DECIMAL(28, 10))) AS DOUBLE) AS duration,
       CAST(sum(CAST(exposuresNumber AS DECIMAL(28, 10))) AS DOUBLE) AS exposuresNumber,
       CAST(sum(touchNumber) AS BIGINT) AS touchNumber,
       CAST(sum(watchNumber) AS BIGINT) AS watchNumber,
       {", ".join(f"arg_min_null({n}, (file_name, line_no)) AS {n}" for n in ads.AD_CARRIED)}
FROM {_AD_RECORDS} GROUP BY deviceNumber, advertisementName, sex
"""

AD_TOTALS_EXPORT_SQL = (
    f"SELECT *, {render.sql_record('AdvertisementMonitorData', render.AD_LINE_FIELDS)} "
    f"AS line FROM ({_AD_EXPORT_TOTALS})")

STREAM_AGE_CHANGELOG_SQL = f"""
WITH o AS (
  SELECT file_name, line_no, ageRange, (id IS NOT NULL)::INT AS c,
         row_number() OVER w AS pos,
         sum((id IS NOT NULL)::INT) OVER (w ROWS UNBOUNDED PRECEDING) AS total
  FROM {_FACE_RECORDS}
  WINDOW w AS (PARTITION BY ageRange ORDER BY modified_at, file_name, line_no))
SELECT file_name, line_no, true AS is_insert, ageRange, CAST(total AS BIGINT) AS total
FROM o WHERE pos = 1
UNION ALL
SELECT file_name, line_no, false, ageRange, CAST(total - 1 AS BIGINT) FROM o WHERE pos > 1 AND c = 1
UNION ALL
SELECT file_name, line_no, true, ageRange, CAST(total AS BIGINT) FROM o WHERE pos > 1 AND c = 1
"""

STREAM_FACE_WINDOW_INDEX_SQL = f"""
SELECT 'face-' || strftime(current_date, '%Y-%m-%d') AS index,
       make_timestamp(epoch_us(modified_at) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(modified_at) // 300000000 * 300000000 + 300000000) AS window_end,
       arg_max_null(ageRange, (modified_at, file_name, line_no)) AS ageRange,
       arg_max_null(gender, (modified_at, file_name, line_no)) AS gender,
       CAST(sum(id) AS VARCHAR) AS id
FROM {_FACE_RECORDS} WHERE id IS NOT NULL GROUP BY 2, 3
"""
