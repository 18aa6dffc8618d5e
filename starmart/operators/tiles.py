"""Totals for an interactive map: square tiles at every zoom level, as web maps number them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import keys
from starmart.schemas import PLACE

DEEPEST = 8
#: Where the square world map ends, in degrees north and south.
EDGE = 85.0511


def _tile(share: Column, zoom: int) -> Column:
    """Number of the tile at a share of the map's width or height; shares outside it take the nearer end."""
    return F.least(F.greatest(F.floor(share), F.lit(0)), F.lit(2 ** zoom - 1)).cast("int")


def map_tiles(series: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Locations, their summed peaks and their first day with cases, for each tile that holds a location.

    Places are counted once, in the smallest tiles. A tile's numbers then follow from those of the four it splits into,
    so every level adds up to the one above.
    """
    n = 2 ** deepest
    day = F.min(F.when(F.col("confirmed") > 0, keys.calendar_day("date")))
    places = series.where(" and ".join(f"{c} is not null" for c in PLACE)).groupBy(*PLACE).agg(F.max("confirmed").cast("bigint").alias("peak"), day.alias("first"))
    lat = F.radians(F.least(F.greatest(F.col("lat_").cast("double"), F.lit(-EDGE)), F.lit(EDGE)))
    x = _tile(n * (F.col("long_").cast("double") + 180) / 360, deepest)
    y = _tile(n * (1 - F.asinh(F.tan(lat)) / F.pi()) / 2, deepest)
    smallest = places.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("locations"), F.sum(F.coalesce("peak", F.lit(0))).alias("total_confirmed"), F.min("first").alias("first_case_day"))
    up = F.lit(deepest) - F.col("zoom")
    levels = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    return (levels.groupBy("zoom", F.floor(F.col("x") / F.pow(F.lit(2), up)).cast("int").alias("x"), F.floor(F.col("y") / F.pow(F.lit(2), up)).cast("int").alias("y"))
            .agg(F.sum("locations").alias("locations"), F.sum("total_confirmed").alias("total_confirmed"), F.min("first_case_day").alias("first_case_day")))
