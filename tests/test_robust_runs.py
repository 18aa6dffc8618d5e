"""Jobs that run beside each other, hostile report lines, and callers' own arguments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions import csvline
from starmart.operators.graph import connected
from starmart.plans import inspect


def test_quote_heavy_line_is_split(spark):
    line = ",".join(['"a""b"'] * 20_000)
    fields = spark.createDataFrame([(line,)], "line string").select(csvline.split_fields(F.col("line"))).first()[0]
    assert fields == ['a"b'] * 20_000


def test_carriage_return_makes_no_date_or_number(spark):
    row = spark.createDataFrame([("2020-03-14\r", "12\r", "1.5\r")], "d string, i string, f string").select(
        csvline.iso_day(F.col("d")), csvline.int_value(F.col("i")), csvline.decimal_value(F.col("f"))).first()
    assert tuple(row) == (None, None, None)


def test_long_chain_is_one_component(spark):
    labels = connected(spark.range(200).select("id", (F.col("id") + 1).alias("next"))).collect()
    assert len(labels) == 201 and {r.label for r in labels} == {0}


@pytest.mark.parametrize("start,end", [(0, 3), (10, 12)])
def test_arguments_choose_rows(spark, data_root, start, end):
    folder = f"{data_root}/sf0.001"
    assert [r.position for r in inspect.lookup_slice(spark, folder, start, end).orderBy("position").collect()] == list(range(start, end))
    country = spark.read.parquet(f"{folder}/case_series.parquet").where("country is not null").agg(F.min("country")).first()[0]
    assert {r.country for r in inspect.country_rows(spark, folder, country).collect()} == {country}
    assert {r.country for r in inspect.country_tail_rows(spark, folder, country).collect()} == {country}
