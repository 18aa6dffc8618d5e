"""Schemas of the source tables and of the warehouse outputs."""

from pyspark.sql import types as T

# Daily running totals per location, as submitted.
CASE_SERIES = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat_", T.FloatType()),
    T.StructField("long_", T.FloatType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("recovered", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("who_region", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

SERIES_COLUMNS = [f.name for f in CASE_SERIES.fields]
MEASURES = ["confirmed", "deaths", "recovered", "active"]
# A location is the exact place a running total belongs to; nulls compare equal.
LOCATION = ["country", "province", "lat_", "long_"]
# The coarser place used by the country rankings (the province is ignored).
PLACE = ["country", "lat_", "long_"]
# Columns a change record may set on a series row.
CHANGEABLE = ["province", "country", "lat_", "long_", "date",
              "confirmed", "deaths", "recovered", "active", "who_region"]

SERIES_UPDATES = T.StructType(
    [T.StructField("change_id", T.LongType()),
     T.StructField("uuid", T.LongType()),
     T.StructField("change", T.StringType()),
     T.StructField("changed_at", T.TimestampNTZType())]
    + [f for f in CASE_SERIES.fields if f.name in CHANGEABLE]
)

REPORT_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

POPULATION_YEARS = [2022, 2020, 2015, 2010, 2000, 1990, 1980, 1970]

COUNTRY_FACTS = T.StructType(
    [T.StructField("rank", T.IntegerType()),
     T.StructField("cca3", T.StringType()),
     T.StructField("country", T.StringType()),
     T.StructField("capital", T.StringType()),
     T.StructField("continent", T.StringType())]
    + [T.StructField(f"population_{y}", T.StringType()) for y in POPULATION_YEARS]
    + [T.StructField("area", T.FloatType()),
       T.StructField("density", T.FloatType()),
       T.StructField("growth_rate", T.FloatType()),
       T.StructField("world_population_percentage", T.FloatType())]
)
LOOKUP_COLUMNS = [f.name for f in COUNTRY_FACTS.fields]

# The series as the cleaning step writes it: no province, no arrival time, and
# uuid renumbered 1..N.  This is also the column order of the typed source table.
CLEAN_SERIES = T.StructType(
    [f for f in CASE_SERIES.fields if f.name not in ("uuid", "province", "reported_at")]
    + [T.StructField("uuid", T.LongType())]
)

# One typed observation parsed from a raw report line.
REPORT_ROW = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat_", T.FloatType()),
    T.StructField("long_", T.FloatType()),
    T.StructField("date", T.DateType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("recovered", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("who_region", T.StringType()),
])

# The header line of a raw daily report file.
REPORT_HEADER = ("Province/State,Country/Region,Lat,Long,Date,Confirmed,Deaths,"
                 "Recovered,Active,WHO Region")
REPORT_FIELDS = ["province", "country", "lat_", "long_", "date",
                 "confirmed", "deaths", "recovered", "active", "who_region"]

FACT_COLUMNS = ["uuid", "date_id", "who_id", "pop_loc_id"] + MEASURES
DIMENSIONS = {
    "dim_date": ["date_id", "year", "month", "day"],
    "dim_who_region": ["who_id", "who_region"],
    "dim_location": ["pop_loc_id", "country", "continent", "lat_", "long_"],
    "dim_population": ["pop_loc_id", "population_2020"],
}
STAR_TABLES = ["fact_covid"] + list(DIMENSIONS)
