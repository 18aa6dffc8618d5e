"""The full refresh and the streaming jobs, including restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.plans import  series, streams
from starmart.schemas import CASE_SERIES
from starmart.sources import files
from starmart.streaming import jobs, tables
from tests.compare import rows_of


def _split_into_files(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``folder``, in arrival order, one per write."""
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/part-{p:03d}"))
    return [f"{folder}/part-{p:03d}" for p in range(1, parts + 1)]


def _inbox(spark, tmp_path, df, parts, order_col):
    staged = _split_into_files(spark, df, str(tmp_path / "staged"), parts, order_col)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return staged, inbox


def _deliver(staged_dir, inbox, name):
    import glob
    import shutil
    for f in glob.glob(f"{staged_dir}/*.parquet"):
        shutil.copy(f, inbox / f"{name}-{f.rsplit('/', 1)[1]}")


def test_latest_per_location_stream_resumes_and_matches_batch(spark, storage, data_root, tmp_path):
    d = f"{data_root}/odd"
    src = spark.read.parquet(f"{d}/case_series.parquet")
    staged, inbox = _inbox(spark, tmp_path, src, 3, "reported_at")
    out, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    # Deliver the newest rows first, so late rows arrive after newer ones.
    for k, part in enumerate(reversed(staged)):
        _deliver(part, inbox, f"b{k}")
        stream = tables.arriving_files(spark, str(inbox), CASE_SERIES, files_per_batch=1)
        state = jobs.latest_state(stream)
        jobs.run(jobs.append_stream(state, out), cp)
    # A restart with nothing new changes nothing.
    stream = tables.arriving_files(spark, str(inbox), CASE_SERIES, files_per_batch=1)
    state = jobs.latest_state(stream)
    jobs.run(jobs.append_stream(state, out), cp)
    got = tables.read_newest(spark, out, "_loc", state.schema)
    expected = series.latest_per_location(spark, d)
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_daily_counts_stream_counts_each_row_once(spark, storage, data_root, tmp_path):
    d = f"{data_root}/odd"
    src = spark.read.parquet(f"{d}/case_series.parquet")
    staged, inbox = _inbox(spark, tmp_path, src, 2, "uuid")
    out, cp = str(tmp_path / "counts"), str(tmp_path / "cp")
    for k, part in enumerate(staged + staged[:1]):  # the first file arrives twice
        _deliver(part, inbox, f"b{k}")
        stream = tables.arriving_files(spark, str(inbox), CASE_SERIES, files_per_batch=1)
        state = jobs.daily_counts_state(stream)
        jobs.run(jobs.append_stream(state, out), cp)
    got = {r.day: (r.rows, r.locations) for r in tables.read_newest(spark, out, "day", state.schema).collect()}
    dated = src.where(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
    exp_rows = {r.day: r.n for r in dated.groupBy("day").agg(F.countDistinct("uuid").alias("n")).collect()}
    loc = dated.where(F.col("country").isNotNull()).select(
        "day", "country", "province", "lat_", "long_").distinct().groupBy("day").count()
    exp_locs = {r.day: r["count"] for r in loc.collect()}
    assert {k: v[0] for k, v in got.items()} == exp_rows
    assert {k: v[1] for k, v in got.items()} == {k: exp_locs.get(k, 0) for k in exp_rows}


def test_a_table_in_a_folder_streams_only_its_new_files(spark, storage, data_root, tmp_path, monkeypatch):
    folder, seen = tmp_path / "tables", []
    src = spark.read.parquet(f"{data_root}/odd/case_series.parquet")
    append = tables.append_batch
    first = src.where("uuid % 2 = 0")
    first.repartition(3).write.parquet(f"{folder}/case_series.parquet")
    before = streams.stream_latest_per_location(spark, str(folder))
    assert before.count() == first.where("country is not null and date is not null").select("country", "province", "lat_", "long_").distinct().count()
    src.where("uuid % 2 = 1").coalesce(1).write.mode("append").parquet(f"{folder}/case_series.parquet")
    monkeypatch.setattr(jobs.tables, "append_batch", lambda df, target, number: (seen.append(number), append(df, target, number)))
    got = streams.stream_latest_per_location(spark, str(folder))
    assert seen == [1]  # the first run was batch 0
    expected = series.latest_per_location(spark, str(folder))
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_file_lines_keep_crs_and_blank_lines(spark):
    files = spark.createDataFrame([("file:/in/a/x.csv", "H1\nL2\r\n\nL4\n"), ("file:/in/b.csv", "only")],
                                  "path string, value string")
    got = [tuple(r) for r in tables.file_lines(files, root="file:/in").orderBy("file_path", "line_no").collect()]
    assert got == [("a/x.csv", 1, "H1"), ("a/x.csv", 2, "L2\r"), ("a/x.csv", 3, ""), ("a/x.csv", 4, "L4"),
                   ("b.csv", 1, "only")]
