"""Streaming jobs over arriving files, run until the available input is consumed.

``run`` starts a query with ``availableNow``: it processes everything that has
arrived, in micro-batches, and stops.  Started again with the same progress
folder it resumes where it stopped; a scheduler can equally run it with a
processing-time trigger to keep it up continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import hashed_key, keys
from starmart.operators import changes, reports
from starmart.schemas import CHANGEABLE, LOCATION, MEASURES, REPORT_ROW
from starmart.sources import lake
from starmart.streaming import tables


# What a stream has seen so far grows with its input. RocksDB keeps it on disk, with one bounded cache for each executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a prepared ``DataStreamWriter`` with its progress folder and wait for it.

    A query takes its settings when it starts, so the session gets its own back right after.
    """
    w = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    spark = SparkSession.active()
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        q = w.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        q.awaitTermination()
    return q


# ---- report ingest ---------------------------------------------------------

REJECTED_SCHEMA = "file_path string, line_no int, line string, reason string"


def ingest_reports_stream(lines: DataFrame, rows_dir: str, rejected_dir: str):
    """Writer that parses each batch of report lines into typed rows and a quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = reports.classify(batch).persist()
        try:
            tables.append_batch(reports.accepted(classified), rows_dir, batch_id)
            tables.append_batch(reports.rejected(classified), rejected_dir, batch_id)
        finally:
            classified.unpersist()
    return lines.writeStream.foreachBatch(write)


def ingested_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return tables.read_batches(spark, rows_dir, REPORT_ROW)


# ---- latest state per location ---------------------------------------------

def latest_state(stream: DataFrame) -> DataFrame:
    """Running state per location: the max over (day, reported_at, uuid) of its rows.

    The max is order-independent, so late and repeated rows give the same end state.
    """
    rows = (stream.where(F.col("country").isNotNull() & F.col("date").isNotNull())
            .withColumn("day", keys.calendar_day("date")))
    best = rows.groupBy(*LOCATION).agg(
        F.max(F.struct("day", "reported_at", "uuid", *MEASURES)).alias("_w"))
    return best.select(hashed_key(*LOCATION).alias("_loc"), *LOCATION,
                       *[F.col(f"_w.{c}").alias(c) for c in
                         ["day", "uuid"] + MEASURES + ["reported_at"]])


def append_stream(state: DataFrame, target: str):
    """Writer that appends each batch of changed state rows; ``tables.read_newest`` reads the current ones.

    A batch that is run again after a stop replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, target, batch_id)
    return state.writeStream.outputMode("update").foreachBatch(write)


# ---- per-day counts ---------------------------------------------------------

def daily_counts_state(stream: DataFrame) -> DataFrame:
    """Per calendar day: distinct uuids and distinct locations seen so far.

    Both counts are distinct counts, which streaming aggregation cannot do
    directly; each stream is first deduplicated (state holds the keys seen),
    then counted per day.
    """
    dated = (stream.where(F.col("date").isNotNull())
             .withColumn("day", keys.calendar_day("date")))
    ids = dated.select("day", F.lit("row").alias("kind"),
                       F.col("uuid").cast("string").cast("binary").alias("key"))
    places = dated.where(F.col("country").isNotNull()).select(
        "day", F.lit("location").alias("kind"), F.unhex(hashed_key(*LOCATION)).alias("key"))
    distinct = ids.unionByName(places).dropDuplicates(["day", "kind", "key"])
    return distinct.groupBy("day").agg(
        F.count_if(F.col("kind") == "row").alias("rows"),
        F.count_if(F.col("kind") == "location").alias("locations"))


# ---- change feed ------------------------------------------------------------

def winner_state(stream: DataFrame) -> DataFrame:
    """Running winning change per uuid: max over (changed_at, change_id)."""
    w = ["changed_at", "change_id", "change"] + CHANGEABLE
    best = stream.groupBy("uuid").agg(F.max(F.struct(*w)).alias("_w"))
    return best.select("uuid", *[F.col(f"_w.{c}").alias(c) for c in w])


def merge_stream(winners: DataFrame, root: str):
    """Writer that merges each batch of winning changes into the lake's ``merged`` table.

    The lake also holds ``landed``, the series before any change, one row for each uuid: a row that was deleted and
    comes back has its arrival time from there. Merging the same batch again changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        winners = lake.read_folder(spark, lake.write_folder(batch, root, "changes"))
        uuids = winners.select("uuid")
        before = lake.read_lake(spark, root, "landed").join(uuids, "uuid", "left_semi")
        kept = lake.read_lake(spark, root, "merged").join(uuids, "uuid", "left_anti")
        lake.write_lake(kept.unionByName(changes.apply_changes(before, winners)), root, "merged")
    return winners.writeStream.outputMode("update").foreachBatch(write)
