"""Streaming jobs over the source tables, each run until its input is consumed.

Progress folders and outputs live under the storage root, one set per job and input
path. A rerun resumes where the last one stopped and reads only files that have come
since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import config
from starmart.operators import prepare
from starmart.schemas import CASE_SERIES, REPORT_FILES, SERIES_COLUMNS, SERIES_UPDATES
from starmart.sources import lake
from starmart.streaming import jobs, tables
from starmart.tables import read_table, table_path


# Bumped whenever a job's state or output layout changes, so that progress
# folders written by an older layout are never resumed by a newer one.
STATE_LAYOUT = "4"
# Input files that one micro-batch reads at most.
FILES_PER_BATCH = 100


def _place(spark: SparkSession, name: str, *inputs: str) -> tuple[str, str]:
    tag = tables.source_tag(STATE_LAYOUT, *inputs)
    out = f"{config.storage_root(spark)}/streams/{name}-{tag}"
    return out, config.stream_checkpoint(spark, f"{name}-{tag}")


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving report-line files into typed rows and a quarantine."""
    src = table_path(data_dir, "report_files")
    out, cp = _place(spark, "ingest_reports", src)
    lines = tables.table_file_stream(spark, src, REPORT_FILES, files_per_batch=FILES_PER_BATCH)
    jobs.run(jobs.ingest_reports_stream(lines, f"{out}/rows", f"{out}/rejected"), cp)
    return jobs.ingested_rows(spark, f"{out}/rows")


def stream_latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every location's current state as observations stream in."""
    src = table_path(data_dir, "case_series")
    out, cp = _place(spark, "latest_per_location", src)
    state = jobs.latest_state(tables.table_file_stream(spark, src, CASE_SERIES, FILES_PER_BATCH))
    jobs.run(jobs.append_stream(state, out), cp)
    return tables.read_newest(spark, out, "_loc", state.schema).drop("_loc")


def stream_daily_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation day, the rows and locations reported so far."""
    src = table_path(data_dir, "case_series")
    out, cp = _place(spark, "daily_report_counts", src)
    counts = jobs.daily_counts_state(tables.table_file_stream(spark, src, CASE_SERIES, FILES_PER_BATCH))
    jobs.run(jobs.append_stream(counts, out), cp)
    return tables.read_newest(spark, out, "day", counts.schema)


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed continuously to the landed series; returns the merged table of the lake."""
    src, series = table_path(data_dir, "series_updates"), table_path(data_dir, "case_series")
    root, cp = _place(spark, "apply_updates", src, series)
    if "merged" not in lake.tables_of(spark, root):
        landed = lake.write_folder(prepare.one_per_uuid(read_table(spark, data_dir, "case_series")), root, "landed")
        lake.publish(spark, root, {"landed": landed, "merged": landed})
    winners = jobs.winner_state(tables.table_file_stream(spark, src, SERIES_UPDATES, FILES_PER_BATCH))
    jobs.run(jobs.merge_stream(winners, root), cp)
    return lake.read_lake(spark, root, "merged").select(*SERIES_COLUMNS)
