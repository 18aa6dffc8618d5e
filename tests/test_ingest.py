"""Report-line parsing, CSV and JDBC round trips, landing and the change merge."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from starmart.functions.csvline import split_fields
from starmart.operators import reports
from starmart.schemas import  REPORT_HEADER

# Made-up report lines covering the feed's irregularities.
LINES = [
    "﻿" + REPORT_HEADER + "\r",
    'Alpha,"Bay, North",1.5,-2.25,2020-03-01,10,1,2,7,Region A\r',
    ',"Say ""Hi""",0,0,2020-03-02,NA,-1,12.0,,Region B',
    "",
    REPORT_HEADER,
    "Gamma,Delta,x,1e3,2020-02-30,1,1,1,1,R",
    "Gamma,Delta,1,1,2020/03/01,1,1,1,1,R",
    "too,few,fields",
    "a,b,1,2,2020-03-03,1,2,3,4,R,extra",
    '" edge ",Zeta,3,4,2020-03-04,99999999999,5,6,7,R',
    "\r",
]


def _python_fields(line):
    return next(csv.reader(io.StringIO(line)))


def test_split_matches_python_csv(spark):
    df = spark.createDataFrame([("f", i + 1, ln) for i, ln in enumerate(LINES)],
                               "file_path string, line_no int, line string")
    got = {r.line_no: r for r in reports.classify(df).collect()}
    for i, ln in enumerate(LINES):
        cleaned = ln.removeprefix("﻿").removesuffix("\r")
        if cleaned:
            assert list(got[i + 1]._fields) == _python_fields(cleaned)
    kinds = [got[i + 1].kind for i in range(len(LINES))]
    assert kinds == ["header", "accepted", "accepted", "blank", "header", "bad_date", "bad_date",
                     "field_count", "field_count", "accepted", "blank"]


def test_typed_values_become_null_not_zero(spark):
    df = spark.createDataFrame([("f", i + 1, ln) for i, ln in enumerate(LINES)],
                               "file_path string, line_no int, line string")
    rows = {r.line_no: r for r in reports.typed(reports.classify(df)).collect()}
    r2 = rows[2]
    assert (r2.province, r2.country, r2.lat_, r2.long_, r2.date) == (
        "Alpha", "Bay, North", 1.5, -2.25, dt.date(2020, 3, 1))
    r3 = rows[3]
    assert (r3.province, r3.country, r3.confirmed, r3.deaths, r3.recovered, r3.active) == (
        None, 'Say "Hi"', None, -1, None, None)
    assert rows[6].lat_ is None and rows[6].date is None
    assert rows[8].country == "few" and rows[8].lat_ is None
    assert rows[10].province == " edge " and rows[10].confirmed is None
    assert set(rows) == {2, 3, 6, 7, 8, 9, 10}


def test_rejected_and_accepted_cover_every_line(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/report_files.parquet")
    c = reports.classify(lines)
    inv = reports.inventory(c).agg(*[F.sum(x).alias(x) for x in
                                     ("lines", "accepted_lines", "rejected_lines",
                                      "blank_lines", "header_lines")]).first()
    assert inv.lines == lines.count()
    assert inv.lines == inv.accepted_lines + inv.rejected_lines + inv.blank_lines + inv.header_lines
    assert reports.accepted(c).count() == inv.accepted_lines
    assert reports.rejected(c).count() == inv.rejected_lines


def _python_typed(line):
    """A plain-Python reading of one report line: (kind, typed values or None)."""
    import re
    c = line.removeprefix("﻿").removesuffix("\r")
    if c == "":
        return "blank", None
    if c == REPORT_HEADER:
        return "header", None
    f = next(csv.reader(io.StringIO(c)))

    def day(s):
        if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    def num(s):
        return float(s) if s and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None

    def count(s):
        if s and re.fullmatch(r"-?[0-9]+", s) and -2**31 <= int(s) < 2**31:
            return int(s)
        return None
    g = [f[i] if i < len(f) else None for i in range(10)]
    text = [None if v in (None, "") else v for v in g]
    values = (text[0], text[1], num(g[2]), num(g[3]), day(g[4]),
              count(g[5]), count(g[6]), count(g[7]), count(g[8]), text[9])
    if len(f) != 10:
        return "field_count", values
    if day(g[4]) is None:
        return "bad_date", values
    return "accepted", values


def test_typed_rows_match_python_reading(spark, data_root):
    import numpy as np
    lines = spark.read.parquet(f"{data_root}/odd/report_files.parquet")
    c = reports.classify(lines)
    got = {(r.file_path, r.line_no): r for r in reports.typed(c).collect()}
    kinds = {(r.file_path, r.line_no): r.kind for r in c.select("file_path", "line_no", "kind").collect()}
    for r in lines.collect():
        kind, values = _python_typed(r.line)
        key = (r.file_path, r.line_no)
        assert kinds[key] == kind, (r.line, kinds[key], kind)
        if values is None:
            assert key not in got
            continue
        row = got[key]
        spark_values = (row.province, row.country, row.lat_, row.long_, row.date, row.confirmed,
                        row.deaths, row.recovered, row.active, row.who_region)
        for a, b in zip(spark_values, values):
            if isinstance(b, float):
                assert a is not None and np.float32(b) == np.float32(a), (r.line, a, b)
            else:
                assert a == b, (r.line, spark_values, values)


def test_split_round_trips_random_csv_lines(spark):
    import random
    rnd = random.Random(2024)
    alphabet = ['a', 'b', 'Z', ' ', ',', '"', "'", 'é', '1', '.', '-']
    originals = []
    for _ in range(500):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                  for _ in range(rnd.randint(1, 12))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        originals.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(originals)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, (line, fields) in enumerate(originals):
        assert got[i] == fields, line
