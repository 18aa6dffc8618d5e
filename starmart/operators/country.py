"""Country-level views of the series: daily sums, peaks, firsts, doubling and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators.peaks import peak_per_location, period_totals, total_per_country
from starmart.operators.series import located_rows
from starmart.schemas import MEASURES, PLACE


def daily_totals(counting: DataFrame) -> DataFrame:
    """Per country and day: reporting locations and the sums of their counting rows.

    Sums skip nulls and are null when every value is null; nothing is carried forward.
    """
    return (counting.groupBy("country", "day")
            .agg(F.count(F.lit(1)).alias("locations"),
                 *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]))


def peak_day(daily: DataFrame, measure: str = "active") -> DataFrame:
    """The day of each country's largest daily ``measure``, ties to the earliest day."""
    ranked = F.struct(F.col(measure), (-F.unix_date("day")).alias("_later"))
    return (daily.where(F.col(measure).isNotNull()).groupBy("country")
            .agg(F.max_by("day", ranked).alias("peak_day"),
                 F.max(measure).alias(f"peak_{measure}")))


def doubling_times(daily: DataFrame, measure: str = "confirmed") -> DataFrame:
    """Days the country total took to double up to its latest day.

    ``half_day`` is the latest earlier day whose total is at most half of the
    last total.  The last-day totals join back on country; the hot country
    contributes one row per day, so the join is bounded by the period length.
    """
    last = (daily.groupBy("country")
            .agg(F.max("day").alias("last_day"),
                 F.max_by(measure, "day").alias("last_total")))
    cand = (daily.select("country", F.col("day").alias("_d"), F.col(measure).alias("_t"))
            .join(last.where(F.col("last_total") > 0), "country")
            .where((F.col("_d") < F.col("last_day")) & F.col("_t").isNotNull()
                   & (F.col("_t") * 2 <= F.col("last_total")))
            .groupBy("country").agg(F.max("_d").alias("half_day")))
    out = last.join(cand, "country", "left")
    return out.select("country", "last_day", F.col("last_total").cast("bigint").alias("last_total"),
                      "half_day",
                      F.datediff("last_day", "half_day").cast("int").alias("doubling_days"))


def first_case_dates(series: DataFrame) -> DataFrame:
    """Each country's first day with a confirmed case and the largest count that day."""
    rows = located_rows(series).where(F.col("confirmed") > 0)
    first = F.min(F.struct("day", (-F.col("confirmed").cast("bigint")).alias("_neg")))
    g = rows.groupBy("country").agg(first.alias("_f"))
    return g.select("country", F.col("_f.day").alias("first_case_day"),
                    (-F.col("_f._neg")).cast("int").alias("first_confirmed"))


def monthly_peaks(series: DataFrame, by_year: bool = False) -> DataFrame:
    """Per country and month, each measure's largest value on its own; months are ``MM``, or ``yyyy-MM`` with ``by_year``."""
    label = keys.period_label if by_year else keys.month_label
    rows = series.where(F.col("country").isNotNull() & F.col("date").isNotNull())
    return (rows.groupBy("country", label("date").alias("month"))
            .agg(*[F.max(m).alias(f"max_{m}") for m in ("confirmed", "deaths", "recovered")]))


def monthly_ranks(series: DataFrame) -> DataFrame:
    """Countries ranked within each yyyy-MM month by that month's total (1, 2, 2, 4).

    The window is partitioned by month and holds one row per country.
    """
    t = period_totals(series, "month").withColumnRenamed("_period", "month")
    w = Window.partitionBy("month").orderBy(F.desc("total"))
    return t.select("month", "country", F.col("total").alias("month_total"),
                    F.rank().over(w).cast("int").alias("rank"))


def weekly_growth(series: DataFrame) -> DataFrame:
    """Week-over-week growth of each country's total (weeks start on Monday)."""
    t = period_totals(series, "week").withColumnRenamed("_period", "week_start")
    w = Window.partitionBy("country").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_total = F.lag("total").over(w)
    with_prev = t.withColumns({"_pw": prev_week, "_pt": prev_total})
    previous = F.when(F.datediff("week_start", "_pw") == 7, F.col("_pt"))
    growth = F.try_divide((F.col("total") - previous).cast("double"), previous.cast("double"))
    return with_prev.select("country", "week_start", F.col("total").alias("week_total"),
                            F.when(previous != 0, growth).alias("growth"))


def monthly_pivot(series: DataFrame, months: list[str]) -> DataFrame:
    """One row per country, one column ``mYYYY_MM`` per month with that month's total.

    The month list is given, so the pivot needs no extra pass to find its values.
    """
    first = F.to_date(F.lit(months[0] + "-01"))
    end = F.add_months(F.to_date(F.lit(months[-1] + "-01")), 1)
    day = keys.calendar_day("date")
    inside = series.where((day >= first) & (day < end))
    t = period_totals(inside, "month")
    wide = t.groupBy("country").pivot("_period", months).agg(F.first("total"))
    return wide.select("country", *[F.col(m).alias("m" + m.replace("-", "_")) for m in months])


def region_shares(series: DataFrame) -> DataFrame:
    """Each country's share of its health region's summed location peaks; regions compare without case and edge spaces."""
    region = F.lower(F.trim("who_region"))
    peaks = peak_per_location(series.withColumn("who_region", region), place=["who_region"] + PLACE)
    totals = total_per_country(peaks, by=("who_region", "country"))
    # One row per country remains, so a region's window is small.
    whole = F.sum("total_confirmed").over(Window.partitionBy("who_region"))
    return totals.withColumn("region_total", whole).withColumn(
        "share", F.when(F.col("region_total") != 0, F.col("total_confirmed") / F.col("region_total")))


def first_waves(new_cases: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Each country's first outbreak wave, from its locations' ``new_confirmed``.

    A case day is one with a positive sum. The wave ends on the first case day that no
    other follows within ``quiet_days``. Windows hold one row per day of a country.
    """
    daily = new_cases.groupBy("country", "day").agg(F.sum("new_confirmed").alias("_new"))
    case_day = F.when(F.col("_new") > 0, F.col("day"))
    whole = Window.partitionBy("country")
    after = whole.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    ends = F.coalesce(F.datediff(F.col("_next"), "day") > quiet_days, F.lit(True))
    wave = (daily.withColumns({"_next": F.min(case_day).over(after), "wave_start": F.min(case_day).over(whole)})
            .withColumn("wave_end", F.min(F.when(ends, case_day)).over(whole))
            .where(F.col("day").between(F.col("wave_start"), F.col("wave_end"))))
    largest = F.max(F.struct(F.col("_new"), (-F.unix_date("day")).alias("_earlier"), F.col("day"))).alias("_peak")
    return (wave.groupBy("country", "wave_start", "wave_end").agg(largest, F.sum("_new").alias("new_cases"))
            .select("country", "wave_start", "wave_end", F.col("_peak.day").alias("peak_day"),
                    F.col("_peak._new").alias("peak_new_cases"), "new_cases"))
