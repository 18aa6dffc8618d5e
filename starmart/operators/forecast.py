"""Short-term forecasts of running totals from each location's pace.

A running total cannot fall, and exponential fits of it explode quickly, so
the forecast extends the daily pace: the mean daily rise over the whole
history, in which every week counts half as much as the one after it, never
below zero.  Everything is one window pass and one aggregation per location,
then a bounded fan-out to ``horizon`` days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import hashed_key
from starmart.operators.series import by_location
from starmart.schemas import LOCATION


def recent_pace(counting: DataFrame) -> DataFrame:
    """Per location: last day, last confirmed and the daily pace (>= 0)."""
    place = by_location(counting)
    by_day = place.orderBy("day")
    rises = counting.where(F.col("confirmed").isNotNull()).select(
        *LOCATION, "day", "confirmed", F.max("day").over(place).alias("last_day"),
        F.datediff("day", F.lag("day").over(by_day)).alias("_days"),
        (F.col("confirmed").cast("double") - F.lag("confirmed").over(by_day)).alias("_rise"))
    weight = F.pow(F.lit(0.5), F.floor(F.datediff("last_day", "day") / 7))
    pace = F.try_divide(F.sum(weight * F.col("_rise")), F.sum(weight * F.col("_days")))
    return rises.groupBy(*LOCATION, "last_day").agg(
        F.max_by("confirmed", "day").alias("last_confirmed"),
        F.greatest(F.coalesce(pace, F.lit(0.0)), F.lit(0.0)).alias("daily_pace"))


def forecast(counting: DataFrame, horizon: int = 14) -> DataFrame:
    """One row per location and forecast day 1..``horizon`` after its last report."""
    p = recent_pace(counting)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = p.select("*", h)
    return out.select(*LOCATION, "last_day", "last_confirmed", "daily_pace", "horizon",
                      F.date_add("last_day", F.col("horizon")).alias("forecast_day"),
                      (F.col("last_confirmed") + F.col("daily_pace") * F.col("horizon"))
                      .alias("forecast_confirmed"))


def backtest(counting: DataFrame, days: int = 14) -> DataFrame:
    """Each location's last ``days`` days, forecast from its earlier history alone.

    Returns the place, day, actual count, naive (the history's last count) and forecast;
    locations without history are left out.
    """
    rows = counting.where(F.col("confirmed").isNotNull()).withColumns({
        "_loc": hashed_key(*LOCATION), "_end": F.max("day").over(by_location(counting))})
    held_out = F.col("day") > F.date_sub("_end", days)
    pace = recent_pace(rows.where(~held_out)).select(hashed_key(*LOCATION).alias("_loc"), "last_day", "last_confirmed", "daily_pace")
    ahead = F.datediff("day", "last_day")
    return rows.where(held_out).join(pace, "_loc").select(
        *LOCATION, "day", F.col("confirmed").alias("actual"), F.col("last_confirmed").alias("naive"),
        (F.col("last_confirmed") + F.col("daily_pace") * ahead).alias("forecast"))
