"""Numbered releases of the five warehouse tables.

A release's tables are written first and appear together, in one step. Readers of an earlier release keep it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import config
from starmart.operators import changes, prepare, star
from starmart.plans import common
from starmart.schemas import STAR_TABLES
from starmart.sources import lake, warehouse
from starmart.tables import read_table


def publish_release(conformed: DataFrame, root: str) -> int:
    """Publish the warehouse built from conformed rows; returns the release's number.

    The rows are worked out once and kept beside the checkpoints, where all five tables read their columns.
    If the run stops before the end, the last release stays the newest, complete and readable.
    """
    spark = conformed.sparkSession
    rows = lake.read_folder(spark, lake.write_folder(conformed, config.checkpoint_root(spark), "conformed"))
    return lake.publish(spark, root, warehouse.write_set(star.build_star(rows), root))


def read_release(spark: SparkSession, root: str, release: int | None = None) -> dict[str, DataFrame]:
    """All five tables of one release, by default the newest."""
    tables = lake.tables_of(spark, root, release)
    return {name: lake.read_folder(spark, tables[name]) for name in STAR_TABLES}


def warehouse_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse of the series, then that of the changed series; counts the rows of both releases."""
    root = lake.new_version(config.lake_path(spark, "releases"))
    series, lookup = common.series_one_per_uuid(spark, data_dir), common.lookup(spark, data_dir)
    changed = changes.apply_changes(series, changes.winning_changes(read_table(spark, data_dir, "series_updates")))
    for rows in (series, changed):
        publish_release(prepare.conform(rows, lookup), root)
    return reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("row_count")).select(F.lit(release).alias("release"), F.lit(name).alias("name"), "row_count")
        for release in lake.versions(spark, root) for name, table in read_release(spark, root, release).items()])
