"""Daily epidemic curves of whole countries: their turning points, and which countries run ahead of others."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart._udf import ship_by_value
from starmart.functions import keys
from starmart.schemas import PLACE

ship_by_value(__name__)

#: Days in the shortest stretch, and what another stretch must gain in squared distance.
SHORTEST, PENALTY = 7, 1.0
#: Countries that one task compares with as many others.
BLOCK = 256
EPOCH_DAY = "unix_date(day)"


def daily_rises(series: DataFrame) -> DataFrame:
    """By how much each country's total rises, on every day with a row: country, day (since 1970) and rise.

    A total sums, over the country's locations, the largest confirmed so far. Rows without a place, date or count don't count.
    """
    used = series.where(" and ".join(f"{c} is not null" for c in [*PLACE, "date", "confirmed"])).select(*PLACE, keys.calendar_day("date").alias("day"), "confirmed")
    days = used.groupBy(*PLACE, "day").agg(F.max("confirmed").cast("bigint").alias("high"))
    so_far = Window.partitionBy(*PLACE).orderBy("day")
    before = F.max("high").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    rise = F.when(before.isNull(), F.col("high")).otherwise(F.greatest(F.col("high") - before, F.lit(0)))
    return days.withColumn("rise", rise).groupBy("country", F.expr(EPOCH_DAY).cast("int").alias("day")).agg(F.sum("rise").alias("rise"))


def stretches(curve: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Divide a curve into stretches (from, up to) with the least squared distance from their own lines, plus ``penalty`` each.

    Exact dynamic programming over the last stretch's start. A start is dropped for good once ending there and
    starting anew is no worse, which holds for all later days too.
    """
    n = len(curve)
    if n < 2 * shortest:
        return [(0, n)]
    x, y = np.arange(n) - (n - 1) / 2, curve - curve.mean()
    sx, sy, sxx, sxy, syy = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y))
    best, start_of = np.full(n + 1, math.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0.0
    starts, dropped_at = np.array([0]), {}
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            starts = np.append(starts, end - shortest)
        gone = dropped_at.pop(end, None)
        if gone is not None:
            starts = np.setdiff1d(starts, gone, assume_unique=True)
        m = end - starts
        dx, dy = sx[end] - sx[starts], sy[end] - sy[starts]
        vx = sxx[end] - sxx[starts] - dx * dx / m
        vxy = sxy[end] - sxy[starts] - dx * dy / m
        cost = best[starts] + np.maximum(syy[end] - syy[starts] - dy * dy / m - vxy * vxy / vx, 0.0)
        least = int(np.argmin(cost))
        best[end], start_of[end] = cost[least] + penalty, starts[least]
        # A new stretch from here needs its shortest length first, so worse starts stay until then.
        dropped_at[end + shortest] = starts[cost > best[end] + 1e-9]
    found, end = [], n
    while end:
        found.append((int(start_of[end]), end))
        end = int(start_of[end])
    return found[::-1]


def slope(curve: np.ndarray) -> float | None:
    """Rise per day of the least-squares line; None for a single day."""
    if len(curve) < 2:
        return None
    x = np.arange(len(curve)) - (len(curve) - 1) / 2
    return round(float(x @ (curve - curve.mean()) / (x @ x)), 9) + 0.0


def _turning_points(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    days, rises = table.column("day").to_numpy(), table.column("rise").to_numpy()
    daily = np.zeros(days[-1] - days[0] + 1, dtype=np.int64)
    daily[days - days[0]] = rises
    totals = np.cumsum(daily)
    above = np.flatnonzero(totals > 0)
    found = []
    if len(above):
        curve, first = np.log(totals[above[0]:].astype(float)), int(days[0] + above[0])
        found = [(first + a, first + b - 1, slope(curve[a:b])) for a, b in stretches(curve)]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"country": pa.array([table.column("country")[0].as_py()] * len(found), pa.string()),
                     "stretch_start": pa.array(columns[0], pa.int32()).cast(pa.date32()), "stretch_end": pa.array(columns[1], pa.int32()).cast(pa.date32()),
                     "growth": pa.array(columns[2], pa.float64())})


def turning_points(series: DataFrame) -> DataFrame:
    """Each country's stretches of steady growth, of the logarithm of its total; a country is bounded by its days."""
    return daily_rises(series).groupBy("country").applyInArrow(_turning_points, "country string, stretch_start date, stretch_end date, growth double")


def _leaders_within(first: int, days: int):
    size = 1 << (2 * days - 1).bit_length()

    def centred(row: dict) -> np.ndarray:
        curve = np.zeros(days)
        curve[np.array(row["days"], dtype=int) - first] = row["rises"]
        curve -= curve.mean()
        return curve / math.sqrt(curve @ curve)

    def compare(table: pa.Table) -> pa.Table:
        """The best leader, among one block of countries, of each country of another block."""
        rows = table.to_pylist()
        ahead = sorted((r for r in rows if r["ahead"]), key=lambda r: r["country"])
        found = []
        if ahead:
            spectra = np.conj(np.fft.rfft(np.stack([centred(r) for r in ahead]), size))
            for row in rows:
                others = [i for i, r in enumerate(ahead) if r["country"] != row["country"]]
                if row["ahead"] or not others or days < 2:
                    continue
                lags = np.round(np.fft.irfft(spectra * np.fft.rfft(centred(row), size), size)[others, 1:days], 6) + 0.0
                high = lags.max()
                lag = int(np.argmax((lags == high).any(axis=0)))
                found.append((row["country"], ahead[others[int(np.argmax(lags[:, lag] == high))]]["country"], lag + 1, float(high)))
        columns = list(zip(*found)) or [(), (), (), ()]
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(("country", "leader", "lead_days", "correlation"), columns,
                                                                          (pa.string(), pa.string(), pa.int32(), pa.float64()))})
    return compare


def leading_countries(series: DataFrame) -> DataFrame:
    """For each country the one whose daily rises ran most like its own, some days earlier.

    All lags of two countries are compared at once through their Fourier transforms. Countries meet in blocks, and each
    block keeps one leader for a country. Countries whose curve never changes take no part.
    """
    rises = daily_rises(series).persist()
    try:
        first, last, countries = rises.agg(F.min("day"), F.max("day"), F.countDistinct("country")).first()
        schema = "country string, leader string, lead_days int, correlation double"
        if first is None:
            return series.sparkSession.createDataFrame([], schema)
        days, blocks = last - first + 1, -(-countries // BLOCK)
        curves = rises.groupBy("country").agg(F.collect_list("day").alias("days"), F.collect_list("rise").alias("rises"),
                                              F.min("rise").alias("_low"), F.max("rise").alias("_high"), F.count("*").alias("_n"))
        level = (F.col("_low") == F.col("_high")) & ((F.col("_n") == days) | (F.col("_high") == 0))
        own = F.pmod(F.xxhash64("country"), F.lit(blocks)).cast("int")
        curves = curves.where(~level).select("country", "days", "rises", own.alias("_own")).checkpoint()
    finally:
        rises.unpersist()
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    ahead = curves.select("country", "days", "rises", F.lit(True).alias("ahead"), F.col("_own").alias("_a"), other.alias("_b"))
    behind = curves.select("country", "days", "rises", F.lit(False).alias("ahead"), other.alias("_a"), F.col("_own").alias("_b"))
    best = ahead.unionByName(behind).groupBy("_a", "_b").applyInArrow(_leaders_within(first, days), schema)
    order = F.struct((-F.col("correlation")).alias("c"), "lead_days", "leader")
    return best.groupBy("country").agg(F.min(order).alias("_best")).select("country", "_best.leader", "_best.lead_days", (-F.col("_best.c") + 0.0).alias("correlation"))
