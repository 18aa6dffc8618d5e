"""Conforming and the star schema on a small hand-built table.

The places and numbers below are made up for the test; each row triggers one
rule (filter, downward revision, key collision, missing lookup, null keys).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import peaks, prepare
from starmart.plans.analytics import country_monthly_trend_for
from starmart.schemas import CASE_SERIES, COUNTRY_FACTS


def _d(s):
    return dt.datetime.fromisoformat(s)


ROWS = [
    # uuid, country, lat, long, date, confirmed, deaths, recovered, active, region
    (1, "Borvia", 1.5, 23.9, "2020-01-30", 0, 0, 0, 0, "Europe"),
    (2, "Borvia", 1.5, 23.9, "2020-01-31", 10, 1, 2, 7, "Europe"),
    (3, "Borvia", 1.5, 23.9, "2020-02-01", 8, 1, 3, 4, "Europe"),
    (4, "Borvia", -0.9, -33.9, "2020-02-01", 5, 0, 0, 5, "Europe"),
    (5, "Bolan", 12.2, 3.7, "2020-02-01", 15, 0, 0, 15, "Eurasia"),
    (6, "Cardia", 40.0, 50.0, "2020-02-01", 0, 0, 4, 0, "Africa"),
    (7, "Cardia", 40.0, 50.0, "2020-02-02", None, 0, 0, 0, "Africa"),
    (8, "Cardia", 40.0, 50.0, "2020-02-03", None, 2, 0, 0, "Africa"),
    (9, "Cardia", None, 50.0, "2020-02-03", 3, 0, 0, 3, None),
    (10, "Dunmar", 7.0, 8.0, "2020-02-01", 99, 0, 0, 99, "Americas"),
    (11, "Borvia", 1.5, 23.9, "2021-01-15", 9, 2, 7, 0, "Europe"),
]
LOOKUP = [("Borvia", "Europe", "900"), ("Bolan", "Asia", "1000"),
          ("Cardia", "Africa", "50"), ("Elsin", "Oceania", "7")]


@pytest.fixture(scope="module")
def series(spark):
    data = [(u, None, c, la, lo, _d(d), cf, de, rc, ac, r, _d(d) + dt.timedelta(hours=5))
            for u, c, la, lo, d, cf, de, rc, ac, r in ROWS]
    return spark.createDataFrame(data, CASE_SERIES)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = []
    for i, (c, cont, pop) in enumerate(LOOKUP):
        rows.append((i + 1, c[:3].upper(), c, "Capital", cont, pop, pop, pop, pop, pop, pop, pop,
                     pop, 1.0, 1.0, 1.0, 0.1))
    return spark.createDataFrame(rows, COUNTRY_FACTS)


def _ids(df):
    return sorted(r.uuid for r in df.select("uuid").collect())


def test_filter_ignores_recovered_and_null_tests(series):
    assert _ids(prepare.filter_nonzero(series)) == [2, 3, 4, 5, 8, 9, 10, 11]


def test_conform_keeps_matched_rows_and_derives_keys(series, lookup):
    c = prepare.conform(series, lookup)
    assert _ids(c) == [2, 3, 4, 5, 8, 9, 11]
    keys = {r.uuid: (r.pop_loc_id, r.who_id, r.date_id) for r in c.collect()}
    assert keys[2] == ("bo123", "eur", "20200131")
    assert keys[4] == ("bo0-33", "eur", "20200201")
    assert keys[5] == ("bo123", "eur", "20200201")
    assert keys[9] == (None, None, "20200203")


def test_country_ranking_from_the_source_table(series):
    totals = {r.country: r.total_confirmed for r in peaks.country_totals(series).collect()}
    assert totals == {"Dunmar": 99, "Bolan": 15, "Borvia": 15, "Cardia": 0}
    top = peaks.top_k(peaks.country_totals(series), 2, "total_confirmed", "country").collect()
    assert [(r["rank"], r.country) for r in top] == [(1, "Dunmar"), (2, "Bolan")]


def test_monthly_trend_merges_years(series):
    rows = country_monthly_trend_for(series, "Borvia").orderBy("month").collect()
    assert [(r.month, r.max_confirmed, r.max_deaths, r.max_recovered) for r in rows] == [
        ("01", 10, 2, 7), ("02", 8, 1, 3)]


def test_first_row_per_key_keeps_stored_order(spark):
    df = spark.createDataFrame([("a", 1, "f", 0), ("a", 2, "f", 1), ("b", 3, "f", 2),
                                (None, 4, "f", 3)], "country string, v int, _file string, _row long")
    out = {r.country: r.v for r in prepare.first_stored_row_per_key(df, "country").collect()}
    assert out == {"a": 1, "b": 3}


def test_location_key_truncates_toward_zero(spark):
    from starmart.functions import keys
    df = spark.createDataFrame([("Bo", 1.5, 23.9), ("Bo", 12.2, 3.7), ("Xy", -0.9, -33.9),
                                (" q", 12.9999999, 0.0), ("Bo", None, 1.0)],
                               "country string, lat_ float, long_ float")
    got = [r[0] for r in df.select(keys.location_key("country", "lat_", "long_")).collect()]
    assert got == ["bo123", "bo123", "xy0-33", " q130", None]


def test_population_text_parsing(spark):
    from starmart.functions import parse_count_text
    df = spark.createDataFrame([(" 12 ",), ("1,234",), ("N/A",), ("",), (None,), ("007",)], "p string")
    got = [r[0] for r in df.select(parse_count_text("p")).collect()]
    assert got == [12, None, None, None, None, 7]


def test_unmatched_rows_include_null_country(series, lookup):
    kept = prepare.filter_nonzero(series.withColumn(
        "country", F.when(F.col("uuid") == 2, None).otherwise(F.col("country"))))
    lost = prepare.unmatched_rows(kept, lookup)
    assert _ids(lost) == [2, 10]


def test_monthly_trend_can_keep_years_apart(series):
    rows = country_monthly_trend_for(series, "Borvia", by_year=True).collect()
    assert [(r.month, r.max_confirmed) for r in rows] == [("2020-01", 10), ("2020-02", 8), ("2021-01", 9)]
