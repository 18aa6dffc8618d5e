"""Filtering, key enforcement, enrichment and conforming of the raw series.

The conforming step follows the load of the warehouse: keep rows with a
non-zero case, death or active count, join the country lookup on the exact
country text, and derive the date, region and location keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.operators import ordering
from starmart.schemas import POPULATION_YEARS


def one_per_uuid(series: DataFrame) -> DataFrame:
    """One row per uuid.  Rows sharing a uuid are whole copies, so removing
    duplicate whole rows keeps exactly one of them.

    Copies are rare, so the rows first meet by uuid: a task then compares only its own
    share of them, instead of keeping all rows of a file in memory to find none equal.
    Filters on any column (such as the load filter) are still pushed into the scan, and
    later steps by uuid need no further shuffle.
    """
    return ordering.gathered(series, "uuid").distinct()


def nonzero_condition(cols=("confirmed", "deaths", "active")):
    """True when any of the columns is non-zero; a null comparison is not true."""
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in cols])


def filter_nonzero(series: DataFrame, cols=("confirmed", "deaths", "active")) -> DataFrame:
    """Keep rows where confirmed, deaths or active is non-zero; recovered is ignored.

    (0, 0, null) is dropped, (null, 1, 0) is kept, negative values count as non-zero:
    ``where`` keeps only rows whose predicate is true, and the plain OR of
    comparisons is pushed into the Parquet scan.
    """
    return series.where(nonzero_condition(cols))


def first_row_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """For each non-null key value, the row that comes first in ``order_cols``.

    Implemented as a min over a struct whose leading fields are the ordering
    columns: it aggregates map-side and needs no window over the whole table.
    """
    data_cols = [c for c in df.columns if c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in data_cols])
    first = (df.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.min(packed).alias("_first")))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in data_cols])


def first_stored_row_per_key(stored: DataFrame, key: str) -> DataFrame:
    """First stored row per key of a table read with ``tables.read_stored_order``."""
    return first_row_per_key(stored, key, ["_file", "_row"])


def population_for_year(lookup: DataFrame, year: int = 2020) -> DataFrame:
    """Country, continent and the population text of one census year, unchanged."""
    if year not in POPULATION_YEARS:
        raise ValueError(f"no population column for year {year}; "
                         f"choose one of {POPULATION_YEARS}")
    return lookup.select("country", "continent",
                         F.col(f"population_{year}").alias("population"))


def enrich_population(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on the exact country text; unmatched and null countries drop.

    ``lookup`` must hold one row per country (see ``first_row_per_key``).  It
    is small, so Spark broadcasts it when its size estimate allows; otherwise
    the join falls back to a shuffle join and adaptive execution splits skew.
    """
    pop = lookup.select("country", "continent", "population_2020")
    return series.join(pop, "country", "inner")


def unmatched_rows(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows whose country is null or has no exact match in the lookup."""
    return series.join(lookup.select("country"), "country", "left_anti")


def with_date_keys(df: DataFrame, ts: str = "date") -> DataFrame:
    """Add ``date_id`` (yyyyMMdd text) and integer year, month and day."""
    return df.withColumns({"date_id": keys.date_key(ts), **keys.date_parts(ts)})


def with_location_keys(df: DataFrame) -> DataFrame:
    """Add ``who_id`` and ``pop_loc_id`` as the warehouse defines them."""
    return df.withColumns({
        "who_id": keys.region_key("who_region"),
        "pop_loc_id": keys.location_key("country", "lat_", "long_"),
    })


CONFORMED_COLUMNS = ["country", "lat_", "long_", "confirmed", "deaths", "recovered",
                     "active", "who_region", "uuid", "date_id", "year", "month", "day",
                     "who_id", "continent", "population_2020", "pop_loc_id"]


def conform(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter, derive keys and enrich: the rows the star schema is built from.

    ``series`` should hold one row per uuid and ``lookup`` one row per country.
    """
    return derive_keys(enrich_population(filter_nonzero(series), lookup))


def derive_keys(enriched: DataFrame) -> DataFrame:
    """Date, region and location keys of filtered rows that carry continent and population."""
    keyed = with_date_keys(enriched).withColumns({
        "who_id": keys.region_key("who_region"),
        "pop_loc_id": keys.location_key("country", "lat_", "long_"),
    })
    return keyed.select(*CONFORMED_COLUMNS)
