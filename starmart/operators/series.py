"""Per-location daily series derived from running totals.

A location is the exact (country, province, lat_, long_), nulls comparing
equal; rows with a null country or date are ignored.  Each location reports
at most one *counting row* per calendar day: the latest-arriving one (greatest
``reported_at``, then greatest uuid).

Windows here are partitioned by location and ordered by day.  After the
one-row-per-day reduction a location holds at most one row per calendar day,
so a window partition is bounded by the length of the reporting period, not
by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators import ordering
from starmart.schemas import LOCATION, MEASURES

_RANKED = ["reported_at", "uuid"] + MEASURES
#: A location with integers in place of its coordinates: for keys with fractions, Spark would shuffle and sort at every step.
LOCATION_KEY = ["_lat", "_long", "country", "province"]


def located_rows(series: DataFrame) -> DataFrame:
    """Rows with a country and a date, with their calendar ``day``."""
    return (series.where(F.col("country").isNotNull() & F.col("date").isNotNull())
            .withColumn("day", keys.calendar_day("date")))


def counting_rows(series: DataFrame) -> DataFrame:
    """One row per location and day: the latest-arriving report wins.

    Few days are reported twice, so the rows first meet by location: they are then
    sorted once, in shares that don't grow with the files, and windows by ``LOCATION_KEY``
    and day need neither another shuffle nor another sort.
    """
    # The hash of a single number can be reversed, so different coordinates have different ones. Adding 0 turns -0.0 into 0.0.
    rows = located_rows(series).select(
        "country", "province", *[(F.col(c) + F.lit(0).cast("float")).alias(c) for c in ("lat_", "long_")],
        *[F.when(F.col(c).isNotNull(), F.hash(c)).alias(key) for c, key in (("lat_", "_lat"), ("long_", "_long"))], "day", *_RANKED)
    in_order = Window.partitionBy(*LOCATION_KEY).orderBy("day", *_RANKED)
    last = ordering.gathered(rows, *LOCATION_KEY).withColumn("_next", F.lead("day").over(in_order))
    return last.where(F.col("_next").isNull() | (F.col("_next") != F.col("day"))).select(
        *LOCATION, "_lat", "_long", "day", "uuid", *MEASURES, "reported_at")


def latest_per_location(series: DataFrame) -> DataFrame:
    """Each location's counting row on its latest day, in one aggregation."""
    best = (located_rows(series).groupBy(*LOCATION)
            .agg(F.max(F.struct("day", *_RANKED)).alias("_w")))
    return best.select(*LOCATION, F.col("_w.day").alias("day"), F.col("_w.uuid").alias("uuid"),
                       *[F.col(f"_w.{c}").alias(c) for c in MEASURES],
                       F.col("_w.reported_at").alias("reported_at"))


def by_location(counting: DataFrame):
    """A window over each location's rows, by the keys that ``counting_rows`` adds where the table has them."""
    return Window.partitionBy(*(LOCATION_KEY if "_lat" in counting.columns else LOCATION))


def _by_location(counting: DataFrame):
    return by_location(counting).orderBy("day")


def with_previous(counting: DataFrame, cols=("confirmed",)) -> DataFrame:
    """Add ``previous_day`` and ``previous_<col>`` from the location's previous counting row."""
    w = _by_location(counting)
    return counting.withColumns({
        "previous_day": F.lag("day").over(w),
        **{f"previous_{c}": F.lag(c).over(w) for c in cols},
    })


def _delta(c: str) -> F.Column:
    first = F.col("previous_day").isNull()
    return F.when(first, F.col(c).cast("bigint")).otherwise(
        F.col(c).cast("bigint") - F.col(f"previous_{c}").cast("bigint"))


def daily_new(counting: DataFrame) -> DataFrame:
    """Daily new confirmed cases and deaths: difference to the previous counting row.

    On a location's first day the value itself; null if either side is null.
    """
    prev = with_previous(counting, ("confirmed", "deaths"))
    return prev.withColumns({"new_confirmed": _delta("confirmed"),
                             "new_deaths": _delta("deaths")})


def rolling_mean_new(counting: DataFrame, days: int = 7) -> DataFrame:
    """Mean of non-null ``new_confirmed`` over the location's rows in the last ``days`` days."""
    new = daily_new(counting).withColumn("_dn", F.unix_date("day"))
    w = by_location(new).orderBy("_dn").rangeBetween(-(days - 1), 0)
    return new.withColumn("avg_new_7d", F.avg("new_confirmed").over(w)).drop("_dn")


def downward_revisions(counting: DataFrame) -> DataFrame:
    """Counting rows whose confirmed fell below the previous counting row's."""
    prev = with_previous(counting)
    rev = prev.where(F.col("confirmed") < F.col("previous_confirmed"))
    return rev.select(*LOCATION, "day", "previous_day", "previous_confirmed", "confirmed",
                      (F.col("previous_confirmed").cast("bigint")
                       - F.col("confirmed").cast("bigint")).alias("drop"))


def location_days(series: DataFrame) -> DataFrame:
    """Distinct (location, day) pairs with a report."""
    return located_rows(series).select(*LOCATION, "day").distinct()


def missing_days(days: DataFrame) -> DataFrame:
    """Days strictly between a location's first and last day with no report.

    Each reported day looks back to the previous one; a gap expands into its
    missing days right there, with no join against a calendar.
    """
    w = Window.partitionBy(*LOCATION).orderBy("day")
    prev = days.withColumn("_prev", F.lag("day").over(w))
    gaps = prev.where(F.datediff("day", "_prev") > 1)
    return gaps.select(*LOCATION, F.explode(F.sequence(F.date_add("_prev", 1),
                                                       F.date_sub("day", 1))).alias("day"))


def gap_filled(counting: DataFrame) -> DataFrame:
    """Every calendar day from a location's first to its last day.

    A day without a counting row carries the measures of the nearest earlier
    one and is marked ``filled``.
    """
    w = _by_location(counting)
    nxt = counting.withColumn("_next", F.lead("day").over(w))
    last = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    spread = nxt.select(*LOCATION, F.col("day").alias("_reported"), *MEASURES,
                        F.explode(F.sequence(F.col("day"), last)).alias("day"))
    return spread.select(*LOCATION, "day", *MEASURES,
                         (F.col("day") != F.col("_reported")).alias("filled"))


def waves(counting: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with positive new confirmed cases.

    Gaps and islands: among the positive rows, day number minus row number is
    constant along a run of consecutive days.
    """
    new = daily_new(counting).where(F.col("new_confirmed") > 0)
    w = _by_location(new)
    island = new.withColumn("_island", F.unix_date("day") - F.row_number().over(w))
    return (island.groupBy(*LOCATION, "_island")
            .agg(F.min("day").alias("wave_start"), F.max("day").alias("wave_end"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.sum("new_confirmed").cast("bigint").alias("new_cases"))
            .drop("_island"))


def growth_fit(counting: DataFrame, days: int = 14) -> DataFrame:
    """Least-squares slope of ln(confirmed) per day over each location's last ``days`` days.

    Only rows with confirmed above 0 are points; the slope is null below two points.
    """
    w = by_location(counting)
    with_last = counting.withColumn("last_day", F.max("day").over(w))
    inside = (F.col("day") >= F.date_sub("last_day", days - 1)) & (F.col("confirmed") > 0)
    x = F.when(inside, F.unix_date("day").cast("double"))
    y = F.when(inside, F.ln(F.col("confirmed").cast("double")))
    return (with_last.groupBy(*LOCATION, "last_day")
            .agg(F.count(x).cast("int").alias("points"), F.regr_slope(y, x).alias("slope")))


def resent_observations(one_per_uuid: DataFrame) -> DataFrame:
    """Location-days carrying more than one uuid, with the spread of their values."""
    g = (located_rows(one_per_uuid).groupBy(*LOCATION, "day")
         .agg(F.count(F.lit(1)).alias("versions"),
              F.min("confirmed").alias("min_confirmed"),
              F.max("confirmed").alias("max_confirmed"),
              F.min("reported_at").alias("first_reported"),
              F.max("reported_at").alias("last_reported")))
    return g.where(F.col("versions") > 1)


def coverage(counting: DataFrame) -> DataFrame:
    """Per location: first and last reported day, days in that span, days reported, and their share."""
    g = counting.groupBy(*LOCATION).agg(F.min("day").alias("first_day"),
                                        F.max("day").alias("last_day"),
                                        F.count(F.lit(1)).alias("reported_days"))
    span = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    return g.select(*LOCATION, "first_day", "last_day", span.alias("span_days"), "reported_days",
                    (F.col("reported_days") / span).alias("coverage"))
