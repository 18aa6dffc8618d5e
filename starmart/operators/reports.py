"""Parsing raw daily report lines into typed observations.

Each row of the input is one physical line of a report file.  Lines are
cleaned (byte-order mark and trailing carriage return removed), classified as
blank, header, rejected or accepted, and split into fields by position.  All
of it is built-in expressions over one scan, so the ingest is a map-only job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import csvline
from starmart.schemas import REPORT_FIELDS

REJECT_REASONS = ("field_count", "bad_date")


def _once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` evaluated once per row.

    Catalyst inlines a projected column into every later reference; the
    split fields are read a dozen times, so they are produced by a generator
    (exploding a one-element array), which later projections cannot inline.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def classify(lines: DataFrame) -> DataFrame:
    """Add ``_clean``, ``_fields`` and ``kind`` to report lines."""
    cleaned = _once(lines, "_clean", csvline.clean_line("line"))
    split = _once(cleaned, "_fields", csvline.split_fields(F.col("_clean")))
    return split.withColumn("kind", csvline.line_kind(F.col("_clean"), F.col("_fields")))


def typed(classified: DataFrame) -> DataFrame:
    """Every data line (not blank, not a header) bound by position; bad values are null."""
    data = classified.where(~F.col("kind").isin("blank", "header"))
    cols = csvline.typed_fields(F.col("_fields"))
    return data.select("file_path", "line_no", *[cols[c].alias(c) for c in REPORT_FIELDS])


def accepted(classified: DataFrame) -> DataFrame:
    """Typed observations of the lines with ten fields and a real date."""
    return typed(classified.where(F.col("kind") == "accepted"))


def rejected(classified: DataFrame) -> DataFrame:
    """The quarantine: malformed data lines with file, line number, text and reason."""
    bad = classified.where(F.col("kind").isin(*REJECT_REASONS))
    return bad.select("file_path", "line_no", "line", F.col("kind").alias("reason"))


def inventory(classified: DataFrame) -> DataFrame:
    """One summary row per file: line counts by kind, header check, line-ending style."""
    kind = F.col("kind")
    return (classified.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(kind == "accepted").alias("accepted_lines"),
                 F.count_if(kind.isin(*REJECT_REASONS)).alias("rejected_lines"),
                 F.count_if(kind == "blank").alias("blank_lines"),
                 F.count_if(kind == "header").alias("header_lines"),
                 F.coalesce(F.max(F.when(F.col("line_no") == 1, kind == "header")),
                            F.lit(False)).alias("header_first"),
                 F.bool_and(F.col("line").endswith("\r")).alias("crlf")))
