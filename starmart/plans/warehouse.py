"""Conforming, the star schema and the queries analysts run over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators import graph, peaks, prepare, star
from starmart.plans import common
from starmart.schemas import MEASURES, SERIES_COLUMNS


def nonzero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load filter alone: rows with non-zero confirmed, deaths or active."""
    return prepare.filter_nonzero(common.series(spark, data_dir)).select(*SERIES_COLUMNS)


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text date key and integer date parts of each uuid's observation time."""
    s = common.series_one_per_uuid(spark, data_dir, "date")
    return prepare.with_date_keys(s).select("uuid", "date_id", "year", "month", "day")


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region key and location key of each uuid, collisions included."""
    s = common.series_one_per_uuid(spark, data_dir, "who_region", "country", "lat_", "long_")
    return prepare.with_location_keys(s).select("uuid", "who_id", "pop_loc_id")


def enrich_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continent and 2020 population text of each uuid whose country matches exactly."""
    s = common.series_one_per_uuid(spark, data_dir, "country")
    return (prepare.enrich_population(s, common.lookup(spark, data_dir))
            .select("uuid", "country", "continent", "population_2020"))


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values of filtered rows that the exact lookup join loses, with row counts."""
    kept = prepare.filter_nonzero(common.series(spark, data_dir)).select("uuid", "country").distinct()
    lost = prepare.unmatched_rows(kept, common.lookup(spark, data_dir))
    return lost.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered, keyed and enriched series rows, one per surviving uuid."""
    return common.conformed(spark, data_dir)


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star tables; only the fact needs one row per uuid."""
    tables = star.build_star(common.conformed_with_copies(spark, data_dir))
    return tables | {"fact_covid": star.fact_table(common.conformed(spark, data_dir))}


def fact_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: keys and the four cumulative measures of each conformed row."""
    return _star(spark, data_dir)["fact_covid"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed days of the conformed rows."""
    return _star(spark, data_dir)["dim_date"]


def dim_who_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (who_id, who_region) pairs of the conformed rows."""
    return _star(spark, data_dir)["dim_who_region"]


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pop_loc_id, country, continent, lat_, long_) rows."""
    return _star(spark, data_dir)["dim_location"]


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pop_loc_id, population_2020) rows."""
    return _star(spark, data_dir)["dim_population"]


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to all four dimensions with the warehouse's key semantics."""
    return star.star_join(_star(spark, data_dir))


def _location_peaks(spark: SparkSession, data_dir: str, measures: list[str], *keys: str) -> DataFrame:
    return star.location_peaks(star.build_star(common.conformed_with_copies(spark, data_dir)), measures, *keys)


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, summed location peaks through the fact-to-location join."""
    return peaks.total_per_country(peaks.peak_per_location(_location_peaks(spark, data_dir, ["confirmed"])))


def spread_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and location of the fact-to-location join, the four largest measures."""
    return (_location_peaks(spark, data_dir, MEASURES, "date_id").groupBy("date_id", "country", "lat_", "long_")
            .agg(*[F.max(m).alias(m) for m in MEASURES]))


def location_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that stand for more than one row in their dimension."""
    return star.key_collisions(_star(spark, data_dir))


def hashed_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A collision-free key per distinct (country, lat_, long_) of the conformed rows."""
    places = common.conformed_with_copies(spark, data_dir).select("country", "lat_", "long_").distinct()
    return places.withColumn("loc_key", keys.hashed_key("country", "lat_", "long_"))


def collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries the location key mixes together, as connected components."""
    c = common.conformed_with_copies(spark, data_dir).select("country", "pop_loc_id").distinct()
    edges = c.where(F.col("pop_loc_id").isNotNull())
    return graph.components(c, edges, node="country", link="pop_loc_id")
