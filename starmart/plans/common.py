"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import prepare
from starmart.tables import read_stored_order, read_table


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_series")


def series_one_per_uuid(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per uuid, with all columns or only uuid and those named."""
    rows = series(spark, data_dir)
    return prepare.one_per_uuid(rows.select("uuid", *columns) if columns else rows)


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup with its primary key enforced: first stored row per country."""
    stored = read_stored_order(spark, data_dir, "country_facts")
    return prepare.first_stored_row_per_key(stored, "country")


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.conform(series_one_per_uuid(spark, data_dir), lookup(spark, data_dir))


def conformed_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows without removing copies, which saves a shuffle where only distinct values or maxima count."""
    return prepare.conform(series(spark, data_dir), lookup(spark, data_dir))


def most_frequent_country(series_df: DataFrame) -> DataFrame:
    """One-row frame with the most frequent non-null country, ties to the smallest."""
    counts = series_df.where(F.col("country").isNotNull()).groupBy("country").count()
    return counts.orderBy(F.desc("count"), F.asc("country")).limit(1).select("country")


def rows_of_most_frequent_country(series_df: DataFrame) -> DataFrame:
    """The series rows of the most frequent country, matched exactly."""
    return series_df.join(most_frequent_country(series_df), "country", "left_semi")
