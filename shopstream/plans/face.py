"""Face-sighting reports over the ``face_sightings`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import approx, changelog, render, visits, windows
from shopstream.session import new_run_dir
from shopstream.sinks.tables import write_table
from shopstream.sources.tables import read_table

FACE = "face_sightings"


def _face(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FACE)


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.record_count(_face(spark, tables_dir))


def visits_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits_by_age(_face(spark, tables_dir))


def visits_and_visitors_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits_and_visitors_by_age(_face(spark, tables_dir))


def age_visitor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.age_visitor_pairs(_face(spark, tables_dir))


def unique_visitors_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.unique_visitors_by_age(_face(spark, tables_dir))


def identified_visits_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.identified_visits_by_age(_face(spark, tables_dir))


def visits_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits_by_age_gender(_face(spark, tables_dir))


def visits_by_age_hour_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits_by_age_hour_gender(_face(spark, tables_dir))


def hourly_visits_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.hourly_visits_by_age_gender(_face(spark, tables_dir))


def daily_visitors_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.daily_visitors_by_age(_face(spark, tables_dir))


def visitor_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visitor_first_last_seen(_face(spark, tables_dir))


def nonblank_gender_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.nonblank_gender(_face(spark, tables_dir))


def sighting_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.sighting_hour(_face(spark, tables_dir))


def late_sighting_counts(spark: SparkSession, tables_dir: str,
                         delay: str = "5 minutes") -> DataFrame:
    return visits.late_sighting_counts(_face(spark, tables_dir), delay)


def face_sightings_dedup(spark: SparkSession, tables_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Write one row per ``seq`` to a new table and read it back."""
    out_path = out_path or new_run_dir(spark, "face_sightings_dedup")
    face = _face(spark, tables_dir)
    write_table(visits.dedup_by_seq(face), out_path)
    return spark.read.parquet(out_path).select(*face.columns)


def approx_unique_visitors_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_visitors_by_age(_face(spark, tables_dir))


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_unique_visitors(_face(spark, tables_dir))


def face_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.face_record_lines(_face(spark, tables_dir))


def age_total_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.age_total_lines(visits.unique_visitors_by_age(_face(spark, tables_dir)))


def window_face_id_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_face_id_sum(_face(spark, tables_dir))


def window_face_id_sum_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.window_face_id_sum_by_age_gender(_face(spark, tables_dir))


def tumbling_visits_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.tumbling_visits_by_age(_face(spark, tables_dir))


def face_window_documents(spark: SparkSession, tables_dir: str, prefix: str = "face-",
                          as_of: dt.datetime | str | None = None) -> DataFrame:
    sums = windows.window_face_id_sum(_face(spark, tables_dir))
    return render.face_window_documents(sums, prefix, as_of)


def age_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.age_count_changelog(_face(spark, tables_dir))


def returning_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.returning_visitors_by_day(_face(spark, tables_dir))


def visitor_dwell_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visitor_dwell_by_age(_face(spark, tables_dir))


def visitor_flow_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visitor_flow_by_hour(_face(spark, tables_dir))


def visitor_crossover_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visitor_crossover_by_day(_face(spark, tables_dir))
