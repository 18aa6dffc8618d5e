"""Gapless positions 1..N in an explicit total order, computed in parallel.

``row_number()`` over an unpartitioned window runs in a single task.  Here the
rows are range-partitioned on the ordering, sorted inside each partition, and
numbered locally; a small table of per-partition counts (one row per
partition) becomes offsets that are broadcast back.  Ties between whole-row
copies are split by a scan-time id, so even a hot group of copies spreads
over several partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpoint_root


#: Rows that one task gathers, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 250_000


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in the same partition; a large table makes more partitions than the session's usual number.

    The rows are counted for it, so ``df`` should be cheap to count, as stored tables are.
    """
    needed = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(int(conf), 1)


def number_rows(df: DataFrame, order: list[Column], out: str = "row_id",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the row's 1-based position in ``order`` (ties in any order)."""
    n = _partitions(df, num_partitions)
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    full = list(order) + [F.col("_tie").asc()]
    ranged = (tagged.repartitionByRange(n, *full).sortWithinPartitions(*full)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), 33)))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(out, F.col("_off") + F.col("_local") + 1)
            .drop("_tie", "_part", "_local", "_off"))


def stored_positions(stored: DataFrame, out: str = "position") -> DataFrame:
    """0-based position in storage order of a frame read with ``read_stored_order``.

    Files are ordered by path; the per-file row counts (one row per file)
    become offsets, so no row is moved.
    """
    counts = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (stored.join(F.broadcast(offsets), "_file")
            .withColumn(out, F.col("_off") + F.col("_row")).drop("_off"))
