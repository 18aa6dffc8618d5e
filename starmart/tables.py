"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("case_series", "series_updates", "report_files", "country_facts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its storage position: ``_file`` and ``_row`` (row index in file)."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(table_path(data_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
