"""Trace how an outbreak travels: the nearest place that had cases before each place's own first case.

Places are points on a sphere in a grid of cubes. A place looks among the earlier ones in its
own cube and those around it, which hold everything within one side length. Places that find
none that near look again in cubes four times as wide, so only the first ones of a region
search far, and nobody is compared with all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.functions import keys

EARTH_RADIUS_KM = 6371.0
#: Sides of the cubes, in radii of the sphere: from about 100 metres to more than its diameter.
SIDES = [4.0 ** k for k in range(-8, 2)]


def first_cases(series: DataFrame) -> DataFrame:
    """Each place (lat_, long_) that reported cases: its first day with any, and a country text reported there."""
    rows = series.where("lat_ is not null and long_ is not null and date is not null")
    day = F.min(F.when(F.col("confirmed") > 0, keys.calendar_day("date")))
    return rows.groupBy("lat_", "long_").agg(F.max("country").alias("country"), day.alias("first_case_day")).where("first_case_day is not null")


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance on a sphere with the earth's mean radius."""
    a, b, c, d = (F.radians(x.cast("double")) for x in (lat1, long1, lat2, long2))
    h = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _cube(point: list[str], side: float, steps: tuple | None = None) -> Column:
    """The number of a point's cube, or of one some steps away."""
    places = [F.floor((F.col(c) + 1) / side).cast("bigint") + (steps[i] if steps else 0) + 1 for i, c in enumerate(point)]
    return reduce(lambda number, place: number * (1 << 20) + place, places)


def spread_sources(places: DataFrame) -> DataFrame:
    """For each place its source: the nearest place with an earlier ``first_case_day``, in any country.

    places: from ``first_cases``. Adds source_country, source_lat, source_long, source_day and distance_km, all null for
    places that none is earlier than. Coordinates that aren't numbers have no source and are none.
    """
    spark = places.sparkSession
    checkpoint_root(spark)
    lat, long = (F.radians(F.col(c).cast("double")) for c in ("lat_", "long_"))
    points = places.withColumns({"_x": F.cos(lat) * F.cos(long), "_y": F.cos(lat) * F.sin(long), "_z": F.sin(lat)}).checkpoint()
    point, kept = ["_x", "_y", "_z"], places.columns
    real = ~F.isnan("_x") & ~F.isnan("_y")
    first_day = points.where(real).agg(F.min("first_case_day")).first()[0]
    alone = ~real | (F.col("first_case_day") == F.lit(first_day))
    searching, found = points.where(~alone), []
    every = F.array(*[F.struct(*[F.lit(s) for s in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    for side in SIDES:
        latest = searching.agg(F.max("first_case_day")).first()[0]
        if latest is None:
            break
        earlier = points.where(real & (F.col("first_case_day") < F.lit(latest))).select(
            _cube(point, side).alias("_cube"), F.col("first_case_day").alias("source_day"), F.col("country").alias("source_country"),
            F.col("lat_").alias("source_lat"), F.col("long_").alias("source_long"), *[F.col(c).alias(f"_source{c}") for c in point])
        around = searching.withColumn("_step", F.explode(every))
        around = around.withColumn("_cube", _cube(point, side, tuple(F.col(f"_step.col{i}") for i in (1, 2, 3))))
        apart = F.sqrt(sum(F.pow(F.col(c) - F.col(f"_source{c}"), 2) for c in point))
        near = (around.join(earlier, "_cube").where((F.col("source_day") < F.col("first_case_day")) & (apart <= side))
                .groupBy("lat_", "long_").agg(F.min(F.struct(apart.alias("apart"), "source_lat", "source_long", "source_day", "source_country")).alias("_source")))
        looked = searching.join(near, ["lat_", "long_"], "left").select(*points.columns, "_source").checkpoint()
        found.append(looked.where("_source is not null"))
        searching = looked.where("_source is null").drop("_source")
    sources = ["source_country", "source_lat", "source_long", "source_day"]
    distance = great_circle_km(F.col("lat_"), F.col("long_"), F.col("source_lat"), F.col("source_long"))
    none = points.where(alone).select(*kept, F.lit(None).cast("string").alias("source_country"), F.lit(None).cast("float").alias("source_lat"),
                                      F.lit(None).cast("float").alias("source_long"), F.lit(None).cast("date").alias("source_day"))
    parts = [none, *[f.select(*kept, *[f"_source.{c}" for c in sources]) for f in found]]
    return reduce(DataFrame.unionByName, parts).withColumn("distance_km", distance)
