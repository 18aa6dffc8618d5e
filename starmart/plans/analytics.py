"""Ranking, trend, correlation and regional comparison jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_count_text
from starmart.operators import country as country_ops
from starmart.operators import curves, peaks, spread, tiles
from starmart.plans import common
from starmart.schemas import PLACE


def peak_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest confirmed count per (country, lat_, long_)."""
    return peaks.peak_per_location(common.series(spark, data_dir))


def total_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the sum of its locations' peak confirmed counts."""
    return peaks.country_totals(common.series(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries with the largest summed peaks, from the raw series."""
    totals = peaks.country_totals(common.series(spark, data_dir))
    return peaks.top_k(totals, 5, "total_confirmed", "country")


def monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month label, the highest confirmed, deaths and recovered."""
    return country_ops.monthly_peaks(common.series(spark, data_dir))


def country_monthly_trend_for(series_df: DataFrame, country, by_year: bool = False) -> DataFrame:
    """One country's monthly peaks in month order; ``country`` is a name or a one-row frame.

    ``by_year`` keeps the months of different years apart. One row a month remains, so
    ordering them for the chart's axis is free.
    """
    if isinstance(country, str):
        rows = series_df.where(F.col("country") == country)
    else:
        rows = series_df.join(country, "country", "left_semi")
    return country_ops.monthly_peaks(rows, by_year).drop("country").orderBy("month")


def country_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly peaks of the most frequent country, the data of a three-line chart."""
    s = common.series(spark, data_dir)
    return country_monthly_trend_for(s, common.most_frequent_country(s))


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Pearson correlation over countries of 2020 population and confirmed total.

    Uses matched, conformed rows.  Null when fewer than two countries or a
    side is constant (``try_divide`` keeps ANSI mode from raising).
    """
    conformed = common.conformed_with_copies(spark, data_dir)
    y = (peaks.peak_per_location(conformed).groupBy("country")
         .agg(F.sum("peak_confirmed").cast("double").alias("y")))
    x = common.lookup(spark, data_dir).select(
        "country", parse_count_text("population_2020").cast("double").alias("x"))
    xy = y.join(x, "country").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    n = F.count(F.lit(1))
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return xy.agg(n.alias("countries"), F.when(n >= 2, r).alias("pearson_r"))


def cases_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per million inhabitants for each lookup country."""
    totals = peaks.country_totals(common.series(spark, data_dir))
    lk = common.lookup(spark, data_dir).select(
        "country", parse_count_text("population_2020").alias("population"))
    j = lk.join(totals, "country", "left")
    total = F.coalesce(F.col("total_confirmed"), F.lit(0)).cast("bigint")
    per_million = F.when(F.col("population") > 0,
                         total.cast("double") / F.col("population").cast("double") * 1e6)
    return j.select("country", "population", total.alias("total_confirmed"),
                    per_million.alias("per_million"))


def case_fatality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed peak deaths over summed peak confirmed, per country."""
    s = common.series(spark, data_dir)
    cond = F.col("country").isNotNull() & F.col("lat_").isNotNull() & F.col("long_").isNotNull()
    pk = (s.where(cond).groupBy(*PLACE)
          .agg(F.max("confirmed").alias("pc"), F.max("deaths").alias("pd")))
    t = (pk.groupBy("country")
         .agg(F.coalesce(F.sum("pc"), F.lit(0)).cast("bigint").alias("total_confirmed"),
              F.coalesce(F.sum("pd"), F.lit(0)).cast("bigint").alias("total_deaths")))
    ratio = F.when(F.col("total_confirmed") != 0,
                   F.col("total_deaths").cast("double") / F.col("total_confirmed").cast("double"))
    return t.withColumn("fatality_ratio", ratio)


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country totals of matched countries summed by the lookup's continent."""
    totals = peaks.country_totals(common.series(spark, data_dir))
    j = totals.join(common.lookup(spark, data_dir).select("country", "continent"), "country")
    return (j.groupBy("continent")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.sum("total_confirmed").cast("bigint").alias("total_confirmed")))


def continent_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per continent from the lookup, each country counted once."""
    lk = common.lookup(spark, data_dir).withColumn("_p", parse_count_text("population_2020"))
    return (lk.groupBy("continent")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.sum("_p").cast("bigint").alias("population_2020"),
                 F.count_if(F.col("_p").isNull()).cast("bigint").alias("unknown_population")))


def who_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health region: its locations and the sum of their peak confirmed counts."""
    s = common.series(spark, data_dir).where(F.col("who_region").isNotNull())
    regions = s.select("who_region").distinct()
    pk = peaks.peak_per_location(s, place=["who_region"] + PLACE)
    t = (pk.groupBy("who_region")
         .agg(F.count(F.lit(1)).alias("locations"),
              F.coalesce(F.sum("peak_confirmed"), F.lit(0)).cast("bigint").alias("total_confirmed")))
    out = regions.join(t, "who_region", "left")
    return out.select("who_region",
                      F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"),
                      F.coalesce("total_confirmed", F.lit(0)).cast("bigint").alias("total_confirmed"))


def monthly_country_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked within each calendar month by that month's total."""
    return country_ops.monthly_ranks(common.series(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week growth of each country's confirmed total."""
    return country_ops.weekly_growth(common.series(spark, data_dir))


# The months of the report period, columns of the wide monthly table.
REPORT_MONTHS = [f"2020-{m:02d}" for m in range(1, 13)] + [f"2021-{m:02d}" for m in range(1, 4)]


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and one column per month of the report period."""
    return country_ops.monthly_pivot(common.series(spark, data_dir), REPORT_MONTHS)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (province, lat_, long_) per country, by HyperLogLog++.

    A relative standard deviation of 1% keeps the estimate well within 5%.
    """
    s = common.series(spark, data_dir).where(F.col("country").isNotNull())
    return (s.groupBy("country")
            .agg(F.approx_count_distinct(F.struct("province", "lat_", "long_"), rsd=0.01)
                 .cast("double").alias("locations_approx")))


def region_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of its health region's confirmed total."""
    return country_ops.region_shares(common.series(spark, data_dir))


def spread_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place on the map, the nearest place that had cases before its own first case."""
    return spread.spread_sources(spread.first_cases(common.series(spark, data_dir)))


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of steady growth of each country's epidemic."""
    return curves.turning_points(common.series(spark, data_dir))


def leading_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country the one whose epidemic ran most like its own but earlier."""
    return curves.leading_countries(common.series(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per map tile, from the whole world down to zoom level 8."""
    return tiles.map_tiles(common.series(spark, data_dir))
