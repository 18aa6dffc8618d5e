"""Previews, profiles and key checks of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import normalised_name, parse_count_text
from starmart.operators import arrivals, ordering, prepare, profile, quality
from starmart.plans import common
from starmart.schemas import LOOKUP_COLUMNS, MEASURES, POPULATION_YEARS, SERIES_COLUMNS
from starmart.sources import lake
from starmart.tables import read_stored_order, read_table


def _first_by_uuid(rows: DataFrame, n: int, descending: bool) -> DataFrame:
    order = F.desc("uuid") if descending else F.asc("uuid")
    top = rows.orderBy(order).limit(n)
    w = Window.orderBy(F.asc("uuid"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *SERIES_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series rows with the smallest uuid, positions 1..5."""
    return _first_by_uuid(common.series(spark, data_dir), 5, descending=False)


def _rows_of(series: DataFrame, country: str | None) -> DataFrame:
    if country is None:
        return common.rows_of_most_frequent_country(series)
    return series.where(F.col("country") == country)


def country_rows(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Every row of one country, matched exactly; by default the most frequent one."""
    return _rows_of(common.series(spark, data_dir), country).select(*SERIES_COLUMNS)


def country_tail_rows(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """The last five rows by uuid of one country (by default the most frequent), in ascending order."""
    rows = _rows_of(common.series(spark, data_dir), country)
    return _first_by_uuid(rows, 5, descending=True)


def lookup_slice(spark: SparkSession, data_dir: str, start: int = 50, end: int = 100) -> DataFrame:
    """Lookup rows at zero-based stored positions ``start`` up to, but without, ``end``."""
    pos = ordering.stored_positions(read_stored_order(spark, data_dir, "country_facts"))
    return (pos.where((F.col("position") >= start) & (F.col("position") < end))
            .select(F.col("position").cast("int").alias("position"), *LOOKUP_COLUMNS))


NUMERIC_COLUMNS = ["uuid", "lat_", "long_"] + MEASURES


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    return profile.describe(common.series(spark, data_dir), NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the four measures with a bounded rank error."""
    return profile.approx_quartiles(common.series(spark, data_dir), MEASURES)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and each column's type and non-null count."""
    return profile.profile_columns(common.series(spark, data_dir))


NUMBERING_ORDER = ["date", "country", "province", "lat_", "long_", "reported_at", "uuid"]


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless row numbers 1..N in (date, country, province, lat_, long_, reported_at, uuid)."""
    s = common.series(spark, data_dir).select(*NUMBERING_ORDER)
    order = [F.col(c).asc_nulls_first() for c in NUMBERING_ORDER]
    return ordering.number_rows(s, order).select("row_id", "uuid")


def validate_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored rows break each rule of the source schema and the load."""
    return quality.series_rule_violations(common.series(spark, data_dir),
                                          read_table(spark, data_dir, "country_facts"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary-key values of both sources."""
    s = quality.key_violations(common.series(spark, data_dir), "uuid", "case_series")
    lk = quality.key_violations(read_table(spark, data_dir, "country_facts"), "country",
                                "country_facts")
    return s.unionByName(lk)


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with its primary key enforced: first stored row per country."""
    return common.lookup(spark, data_dir).select(*LOOKUP_COLUMNS)


def population_for_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Country, continent and one census year's population text, every stored row."""
    return prepare.population_for_year(read_table(spark, data_dir, "country_facts"), year)


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per country and census year."""
    lk = common.lookup(spark, data_dir)
    years = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"population_{y}").alias("population_text"))
        for y in POPULATION_YEARS]))
    long = lk.select("country", years.alias("_y")).select("country", "_y.*")
    return long.withColumn("population", parse_count_text("population_text"))


def country_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup suggestions for series country names that fail the exact join.

    Only distinct names reach the Python normaliser: the unmatched series
    names and the lookup names.
    """
    s = common.series(spark, data_dir).where(F.col("country").isNotNull())
    lk = read_table(spark, data_dir, "country_facts").select("country").distinct()
    unmatched = (s.join(lk, "country", "left_anti").groupBy("country")
                 .agg(F.count(F.lit(1)).alias("rows")))
    norm_lk = (lk.withColumn("_norm", normalised_name("country")).groupBy("_norm")
               .agg(F.count(F.lit(1)).alias("_k"), F.min("country").alias("_match")))
    named = unmatched.withColumn("_norm", normalised_name("country"))
    j = named.join(norm_lk, "_norm", "left")
    return j.select(F.col("country").alias("series_country"), "rows",
                    F.when(F.col("_k") == 1, F.col("_match")).alias("matched_country"))


def arrival_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of each day's arrivals, then derive those of the months and of all time (null month) from them."""
    stored = lake.write_lake(arrivals.daily_profiles(common.series(spark, data_dir)), config.lake_path(spark, "profiles"), "arrivals")
    daily = lake.read_folder(spark, stored)
    months = arrivals.merged_profile(daily.where("day is not null"), F.trunc("day", "month").alias("month"))
    return months.unionByName(arrivals.merged_profile(daily).withColumn("month", F.lit(None).cast("date")))
