"""Jobs whose memory, disk and time must not outgrow their input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import forecast, ordering, prepare, series
from starmart.plans import releases
from starmart.plans import series as series_jobs
from starmart.schemas import CASE_SERIES, LOCATION
from starmart.streaming import jobs, tables


def _series(spark, days=20, places=("A", None)):
    """Made-up reports of a few places: totals that rise by one a day."""
    start = dt.datetime(2020, 3, 1)
    rows = [(100 * p + d, place, "Land", 1.5, float(p), start + dt.timedelta(d), d, 0, 0, d, "North", start + dt.timedelta(d + 1))
            for p, place in enumerate(places) for d in range(days)]
    order = ["uuid", "province", "country", "lat_", "long_", "date", "confirmed", "deaths", "recovered", "active", "who_region", "reported_at"]
    return spark.createDataFrame([dict(zip(order, r)) for r in rows], CASE_SERIES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_first_shuffle(df) -> str:
    return _plan(df).rsplit("Exchange", 1)[1]


def test_streams_keep_their_state_on_disk(spark, tmp_path):
    _series(spark).write.parquet(str(tmp_path / "in"))
    before = {key: spark.conf.get(key, None) for key in jobs.STATE_ON_DISK}
    counts = jobs.daily_counts_state(tables.arriving_files(spark, str(tmp_path / "in"), CASE_SERIES))
    jobs.run(jobs.append_stream(counts, str(tmp_path / "out")), str(tmp_path / "progress"))
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert {key: spark.conf.get(key, None) for key in jobs.STATE_ON_DISK} == before
    rows = tables.read_newest(spark, str(tmp_path / "out"), "day", counts.schema).collect()
    assert len(rows) == 20 and {(r["rows"], r["locations"]) for r in rows} == {(2, 2)}


def test_a_release_works_out_its_rows_once(spark, storage):
    lookup = spark.createDataFrame([("Land", "C", "5")], "country string, continent string, population_2020 string")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    conformed = prepare.conform(_series(spark), lookup)
    releases.publish_release(conformed.mapInArrow(counted, conformed.schema), str(storage / "releases"))
    assert seen.value == 38
    assert releases.read_release(spark, str(storage / "releases"))["fact_covid"].count() == 38


def test_reports_of_a_day_are_compared_after_rows_meet_by_location(spark):
    rows = _series(spark)
    assert "Aggregate" not in _before_first_shuffle(series.counting_rows(rows))
    assert series.counting_rows(rows.union(rows)).count() == 40


def test_backtest_is_worked_out_once(spark, storage, tmp_path):
    _series(spark).write.parquet(str(tmp_path / "case_series.parquet"))
    tested = series_jobs.forecast_backtest(spark, str(tmp_path))
    assert "Window" not in _plan(tested) and tested.count() == 28


def test_copies_are_compared_after_rows_meet_by_uuid(spark):
    rows = _series(spark)
    assert "Aggregate" not in _before_first_shuffle(prepare.one_per_uuid(rows))
    assert prepare.one_per_uuid(rows.union(rows)).count() == 40


def _most_rows_in_a_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_tables_are_gathered_in_more_partitions(spark, monkeypatch):
    rows = _series(spark, 40, places=range(40))
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    for gathered in (series.counting_rows(rows), prepare.one_per_uuid(rows)):
        assert gathered.rdd.getNumPartitions() == 160
    assert _most_rows_in_a_partition(prepare.one_per_uuid(rows)) < 40


def test_reports_of_a_location_are_shuffled_and_sorted_once(spark):
    filled = series.gap_filled(series.counting_rows(_series(spark).where("confirmed <> 3")))
    assert _plan(filled).count("Exchange") == _plan(filled).count("Sort [") == 1
    assert filled.count() == 40 and filled.where("filled").count() == 2


def test_coordinates_of_a_location_compare_as_numbers(spark):
    rows = _series(spark, 3, places=("A",)).select(*[c for c in CASE_SERIES.names if c not in ("lat_", "long_")])
    places = spark.createDataFrame([(0.0, None), (-0.0, None), (None, 0.0), (1.5, 2.5), (2.5, 1.5)], "lat_ float, long_ float")
    counting = series.counting_rows(rows.crossJoin(places).select(*CASE_SERIES.names))
    assert counting.count() == 12 and counting.select(*LOCATION).distinct().count() == 4


def test_forecast_sorts_the_reports_once(spark):
    ahead = forecast.forecast(series.counting_rows(_series(spark)))
    assert _plan(ahead).count("Sort [") == 1
    assert {r.forecast_confirmed - r.horizon for r in ahead.collect()} == {19.0}
