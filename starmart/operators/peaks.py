"""Peaks of running totals and the country rankings built from them.

Measures are running totals: a place's size is its largest reported value,
and places add up only across locations, never over dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.schemas import PLACE


def peak_per_location(series: DataFrame, measure: str = "confirmed",
                      place=PLACE, out: str | None = None) -> DataFrame:
    """Largest non-null measure per place; rows with a null place column are ignored."""
    cond = None
    for c in place:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return (series.where(cond).groupBy(*place)
            .agg(F.max(measure).alias(out or f"peak_{measure}")))


def total_per_country(peaks: DataFrame, peak_col: str = "peak_confirmed",
                      by=("country",), out: str = "total_confirmed") -> DataFrame:
    """Sum of place peaks per country as bigint; 0 when no place has a peak."""
    return (peaks.groupBy(*by)
            .agg(F.coalesce(F.sum(peak_col), F.lit(0)).cast("bigint").alias(out)))


def country_totals(series: DataFrame, measure: str = "confirmed") -> DataFrame:
    """``country, total_<measure>`` from the raw series."""
    peaks = peak_per_location(series, measure)
    return total_per_country(peaks, f"peak_{measure}", out=f"total_{measure}")


def top_k(df: DataFrame, k: int, value: str, key: str, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties to the smallest ``key``, ranked 1..k.

    ``orderBy`` next to ``limit`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps only k rows.
    """
    top = df.orderBy(F.desc(value), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def period_totals(series: DataFrame, period: str, measure: str = "confirmed") -> DataFrame:
    """Country total per period: sum over places of the largest measure dated in it."""
    cond = F.col("date").isNotNull()
    for c in PLACE:
        cond = cond & F.col(c).isNotNull()
    peaks = (series.where(cond).withColumn("_period", period_expr(period))
             .groupBy("country", "lat_", "long_", "_period")
             .agg(F.max(measure).alias("_peak")))
    return (peaks.groupBy("country", "_period")
            .agg(F.coalesce(F.sum("_peak"), F.lit(0)).cast("bigint").alias("total")))


def period_expr(period: str):
    """The period of the ``date`` column: 'month' gives yyyy-MM text, 'week' its Monday."""
    if period == "month":
        return keys.period_label("date")
    if period == "week":
        return keys.week_start("date")
    raise ValueError(f"unknown period {period!r}")
