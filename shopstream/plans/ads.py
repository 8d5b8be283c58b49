"""Advertisement reports over the ``ad_plays`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import ads, render
from shopstream.sources.tables import read_table

ADS = "ad_plays"


def ad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_totals(read_table(spark, tables_dir, ADS))


def ad_totals_by_project_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_totals_by_project_day(read_table(spark, tables_dir, ADS))


def ad_totals_by_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_totals_by_device_day(read_table(spark, tables_dir, ADS))


def ad_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.ad_record_lines(read_table(spark, tables_dir, ADS))


def ad_engagement_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_engagement_by_age_band(read_table(spark, tables_dir, ADS))


def screen_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.screen_idle_gaps(read_table(spark, tables_dir, ADS))


def ad_play_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_play_completion(read_table(spark, tables_dir, ADS))


def device_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.device_health_by_day(read_table(spark, tables_dir, ADS))


def ad_plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_plays_by_hour(read_table(spark, tables_dir, ADS))
