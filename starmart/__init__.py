"""starmart: a Spark-native warehouse for cumulative, per-location time series.

The library ingests daily running totals (cases, deaths, recoveries, active
cases) per location, conforms them against a country lookup, models them as a
star schema and answers ranking, trend, correlation, quality and map queries.
Every operator takes and returns Spark DataFrames, so the work is planned by
Catalyst and runs wherever the caller's session runs.
"""

__all__ = ["config", "schemas", "tables"]
