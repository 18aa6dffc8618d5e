"""Profiling: summary statistics, exact and approximate quartiles, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpoint_root

_QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value double) for every non-null value; floats widen exactly."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in cols]))
    return df.select(stacked.alias("_v")).select("_v.*").where(F.col("value").isNotNull())


def exact_quartiles(df: DataFrame, cols: list[str], probs=_QUARTILES,
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Values are first counted per distinct value (map-side), then the distinct
    values are range-partitioned; running counts inside each partition plus
    per-partition offsets give every value's rank interval.  The handful of
    wanted ranks is broadcast and matched against those intervals, so no
    task ever holds a whole column.  The range-partitioned counts are
    checkpointed so every later step sees the same partitions.
    """
    spark = df.sparkSession
    n_parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    values = _long_values(df, cols)
    counted = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_root(spark)
    ranged = (counted.repartitionByRange(n_parts, "column", "value")
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("_part").orderBy("column", "value").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    part_sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sizes.select("_part",
                                F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    starts = ranged.groupBy("column").agg(F.sum("_n").alias("_total"))
    col_before = Window.orderBy("column").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_start", F.coalesce(F.sum("_total").over(col_before), F.lit(0)))
    ranks = (local.join(F.broadcast(offsets), "_part")
             .join(F.broadcast(starts), "column")
             .select("column", "value",
                     (F.col("_off") + F.col("_local") - F.col("_start")).alias("_lo"),
                     (F.col("_off") + F.col("_local") - F.col("_start") + F.col("_n")).alias("_hi")))
    targets = starts.select(
        F.col("column").alias("_column"),
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"),
                                     (F.lit(p) * (F.col("_total") - 1)).alias("h"))
                            for p in probs])).alias("_t")).select("_column", "_t.*")
    targets = targets.withColumns({"k_lo": F.floor("h").cast("long"),
                                   "k_hi": F.ceil("h").cast("long")})
    picks = targets.withColumn("k", F.explode(F.array("k_lo", "k_hi")))
    hit = ranks.join(F.broadcast(picks), (F.col("column") == F.col("_column"))
                     & (F.col("k") >= F.col("_lo")) & (F.col("k") < F.col("_hi")))
    q = (hit.groupBy("_column", "p", "h", "k_lo")
         .agg(F.max(F.when(F.col("k") == F.col("k_lo"), F.col("value"))).alias("v_lo"),
              F.max(F.when(F.col("k") == F.col("k_hi"), F.col("value"))).alias("v_hi"))
         .select(F.col("_column").alias("column"), "p",
                 (F.col("v_lo") + (F.col("h") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo")))
                 .alias("q")))
    return q.groupBy("column").pivot("p", list(probs)).agg(F.first("q"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per column, in one scan plus quartiles."""
    values = _long_values(df, cols)
    stats = (values.groupBy("column")
             .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                  F.max("value").alias("max")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    q = exact_quartiles(df, cols)
    q = q.select("column", *[F.col(f"`{p}`").alias(name)
                             for p, name in zip(_QUARTILES, ("q25", "q50", "q75"))])
    out = names.join(stats, "column", "left").join(q, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy) and exact non-null counts, one scan."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(c, list(_QUARTILES), accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("non_null"),
                 F.col(f"{c}__q").alias("_q")) for c in cols]))
    long = row.select(rows.alias("_r")).select("_r.*")
    return long.select("column", "non_null",
                       *[F.get("_q", i).alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's name, type and non-null count, and the row count, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(c).alias(c) for c in df.columns]
    row = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"`{f.name}`").alias("non_null")) for f in df.schema.fields]))
    return row.select(rows.alias("_r"), "__rows").select("_r.*", F.col("__rows").alias("rows"))
