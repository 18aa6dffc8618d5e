"""Per-location and per-country daily series jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.functions import keys
from starmart.operators import country as country_ops
from starmart.operators import forecast, isotonic, shapes
from starmart.operators import series as series_ops
from starmart.plans import common
from starmart.schemas import LOCATION, MEASURES


def _counting(spark, data_dir):
    return series_ops.counting_rows(common.series(spark, data_dir))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location and day; the latest-arriving report wins."""
    c = _counting(spark, data_dir)
    return c.select(*LOCATION, "day", "uuid", *MEASURES, "reported_at")


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting row of every location on its latest day."""
    return series_ops.latest_per_location(common.series(spark, data_dir))


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new confirmed cases and deaths per location."""
    d = series_ops.daily_new(_counting(spark, data_dir))
    return d.select(*LOCATION, "day", "confirmed", "new_confirmed", "new_deaths")


def rolling_new_cases_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving average of daily new confirmed cases per location."""
    d = series_ops.rolling_mean_new(_counting(spark, data_dir), 7)
    return d.select(*LOCATION, "day", "new_confirmed", "avg_new_7d")


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days a location's running confirmed total fell below its previous report."""
    return series_ops.downward_revisions(_counting(spark, data_dir))


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each location failed to report between its first and last day."""
    return series_ops.missing_days(series_ops.location_days(common.series(spark, data_dir)))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete daily series per location, missing days carried forward."""
    return series_ops.gap_filled(_counting(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive days with new confirmed cases, per location."""
    return series_ops.waves(_counting(spark, data_dir))


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of log confirmed over each location's last fourteen days."""
    return series_ops.growth_fit(_counting(spark, data_dir), 14)


def monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's confirmed series repaired into its closest non-decreasing fit."""
    return isotonic.monotone_repair(_counting(spark, data_dir))


def resent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days reported under more than one uuid."""
    return series_ops.resent_observations(common.series_one_per_uuid(
        spark, data_dir, "country", "province", "lat_", "long_", "date", "confirmed", "reported_at"))


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by whole days between observation day and arrival day."""
    s = common.series_one_per_uuid(spark, data_dir, "date", "reported_at").where(F.col("date").isNotNull())
    delay = F.datediff(keys.calendar_day("reported_at"), keys.calendar_day("date"))
    return s.groupBy(delay.cast("int").alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))


def first_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day each country reported a confirmed case."""
    return country_ops.first_case_dates(common.series(spark, data_dir))


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country running totals per day over the locations reporting that day."""
    return country_ops.daily_totals(_counting(spark, data_dir))


def active_peak_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day each country's summed active cases peaked."""
    return country_ops.peak_day(country_ops.daily_totals(_counting(spark, data_dir)), "active")


def doubling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each country's confirmed total took to double up to its latest day."""
    return country_ops.doubling_times(country_ops.daily_totals(_counting(spark, data_dir)))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's confirmed total for the next fourteen days, from its weighted past pace."""
    return forecast.forecast(_counting(spark, data_dir), horizon=14)


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations clustered by the shape of their normalised cumulative curves."""
    return shapes.cluster_curves(shapes.curve_features(_counting(spark, data_dir)), k=4)


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each location reports: reported days over the days of its span."""
    return series_ops.coverage(_counting(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much downward revisions inflate each country's summed location peaks."""
    return isotonic.revision_impact(isotonic.monotone_repair(_counting(spark, data_dir)))


def first_wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, start, end, peak day and size of its first outbreak wave."""
    return country_ops.first_waves(series_ops.daily_new(_counting(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of each location's last fourteen days beside what was reported; logs both mean absolute errors."""
    checkpoint_root(spark)
    tested = forecast.backtest(_counting(spark, data_dir)).checkpoint()  # for the errors and the result
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c)
    errors = tested.agg(error("forecast"), error("naive")).first()
    logging.getLogger(__name__).warning("mean absolute error: forecast %s, naive %s", errors.forecast, errors.naive)
    return tested
