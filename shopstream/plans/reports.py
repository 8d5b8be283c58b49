"""Report rows and the report tables they are loaded into."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopstream.functions.time import report_day
from shopstream.operators import reports, visits
from shopstream.session import new_run_dir
from shopstream.sinks.tables import append_load, newest_loads, read_latest_loads
from shopstream.sources.tables import read_table

FACE = "face_sightings"


def age_report_rows(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime | str | None = None) -> DataFrame:
    face = read_table(spark, tables_dir, FACE)
    return reports.age_report_rows(visits.visits_and_visitors_by_age(face), as_of)


def visitor_report_rows(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | str | None = None) -> DataFrame:
    face = read_table(spark, tables_dir, FACE)
    return reports.visitor_report_rows(visits.unique_visitors_by_age(face), as_of)


def _load_day(spark: SparkSession, existing: DataFrame, new_rows: DataFrame, day_col: str, day: str,
              table_path: str | None, label: str) -> DataFrame:
    """Load ``new_rows`` as the newest load of their day into a report table.

    The report table keeps one folder per day and one sub-folder per load;
    a load of a day replaces the day for readers in one rename, and a rerun
    simply adds a newer load.  A report without rows empties its day.  Without ``table_path`` the table is started
    from ``existing`` (as its first load) in a fresh folder.
    """
    path = table_path or new_run_dir(spark, label)
    if not newest_loads(spark, path):
        append_load(spark, existing, path, day_col)
    append_load(spark, new_rows.select(*existing.columns), path, day_col, days=(day,))
    return read_latest_loads(spark, path, existing.schema)


def age_report_upsert(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime | str | None = None,
                      table_path: str | None = None) -> DataFrame:
    """The age report table after loading as_of's report (day before as_of)."""
    existing = read_table(spark, tables_dir, "age_report").to(reports.AGE_REPORT_SCHEMA)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    new_rows = age_report_rows(spark, tables_dir, as_of)
    return _load_day(spark, existing, new_rows, "date", report_day(as_of, 1), table_path, "age_report")


def visitor_report_upsert(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime | str | None = None,
                          table_path: str | None = None) -> DataFrame:
    """The visitor report table after loading as_of's report."""
    existing = read_table(spark, tables_dir, "people_report").to(reports.PEOPLE_REPORT_SCHEMA)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    new_rows = visitor_report_rows(spark, tables_dir, as_of)
    return _load_day(spark, existing, new_rows, "year_month_day", report_day(as_of, 0), table_path, "people_report")


def people_report_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.people_report_latest(read_table(spark, tables_dir, "people_report"))


def report_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_rerun_duplicates(read_table(spark, tables_dir, "age_report"),
                                           read_table(spark, tables_dir, "people_report"))
