"""Small profiles of each day's arrivals that can be merged, so that any period's profile needs no rows.

A day's profile of a column holds exact counts and extremes, a sketch of the different values and one of their ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.schemas import MEASURES

#: Size of the rank sketch: quartiles are off by about 0.3% of the rows, and at most 1% in practice.
RANK_SIZE = 1024
#: Registers of the sketch of different values, as a power of two: an error of about 0.7%.
DISTINCT_BITS = 14
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def daily_profiles(series: DataFrame) -> DataFrame:
    """One row for each day of arrival and column; the rows are read once, and all columns profiled together."""
    def profile(name: str) -> Column:
        value = F.col(name).cast("bigint")
        return F.struct(F.lit(name).alias("column"), F.count(value).alias("non_null"), F.min(name).alias("least"), F.max(name).alias("greatest"),
                        F.hll_sketch_agg(value, F.lit(DISTINCT_BITS)).alias("values"), F.kll_sketch_agg_bigint(value, F.lit(RANK_SIZE)).alias("ranks"))

    days = series.groupBy(keys.calendar_day("reported_at").alias("day")).agg(*[profile(m).alias(m) for m in MEASURES])
    return days.select("day", F.inline(F.array(*MEASURES)))


def merged_profile(daily: DataFrame, *period: Column | str) -> DataFrame:
    """Profiles of longer periods from stored daily ones; without ``period``, of all days together."""
    merged = daily.groupBy(*period, "column").agg(
        F.sum("non_null").alias("non_null"), F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("values")).cast("double"), F.lit(0.0)).alias("distinct_approx"),
        F.kll_merge_agg_bigint(F.when(F.col("non_null") > 0, F.col("ranks")), F.lit(RANK_SIZE)).alias("_ranks"))
    quartiles = {q: F.when(F.col("non_null") > 0, F.kll_sketch_get_quantile_bigint("_ranks", F.lit(at))).cast("int") for q, at in QUARTILES.items()}
    return merged.withColumns(quartiles).drop("_ranks")
