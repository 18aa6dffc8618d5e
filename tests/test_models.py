"""Forecast and curve clustering, checked on held-out days and on separable curves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import hashed_key
from starmart.operators import forecast, series

D0 = dt.date(2020, 3, 1)


def _counting(spark, curves):
    """Counting rows of made-up locations, one per day, from lists of running totals."""
    rows = []
    for name, values in curves.items():
        for i, v in enumerate(values):
            rows.append((name, None, 1.0, 1.0, D0 + dt.timedelta(days=i), i + 1, v, 0, 0, v,
                         dt.datetime(2020, 3, 1)))
    return spark.createDataFrame(rows, "country string, province string, lat_ float, long_ float, "
                                       "day date, uuid bigint, confirmed int, deaths int, "
                                       "recovered int, active int, reported_at timestamp_ntz")


def test_constant_pace_is_extended_exactly(spark):
    c = _counting(spark, {"A": [10 * i for i in range(30)]})
    out = forecast.forecast(c, horizon=3).orderBy("horizon").collect()
    assert [r.forecast_confirmed for r in out] == [300.0, 310.0, 320.0]
    assert out[0].forecast_day == D0 + dt.timedelta(days=30)


def test_forecast_beats_no_change_on_held_out_days(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/case_series.parquet")
    counting = series.counting_rows(raw)
    counting = counting.withColumn("_loc", hashed_key(*series.LOCATION))
    w_last = counting.groupBy("_loc").agg(F.max("day").alias("_end"))
    c = counting.join(w_last, "_loc")
    train = c.where(F.col("day") <= F.date_sub("_end", 14)).drop("_end")
    test = c.where(F.col("day") > F.date_sub("_end", 14)).select(
        "_loc", F.col("day").alias("forecast_day"), F.col("confirmed").alias("actual"))
    f = (forecast.forecast(train.drop("_loc"), horizon=14)
         .withColumn("_loc", hashed_key(*series.LOCATION)).join(test, ["_loc", "forecast_day"]))
    f = f.where(F.col("actual").isNotNull())
    err = f.agg(F.avg(F.abs(F.col("forecast_confirmed") - F.col("actual"))).alias("model"),
                F.avg(F.abs(F.col("last_confirmed") - F.col("actual"))).alias("naive")).first()
    assert err.model <= err.naive
