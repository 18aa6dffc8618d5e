"""Stream sources and idempotent micro-batch sinks over Parquet folders."""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import files


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType,
                   pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they appear in ``folder``."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def arriving_text_files(spark: SparkSession, folder: str, pattern: str = "*.csv",
                        files_per_batch: int | None = None) -> DataFrame:
    """A stream of whole text files (``path``, ``value``) as they appear under ``folder``."""
    r = spark.readStream.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                                 "value")


def file_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Split whole files into (file_path, line_no, line); line ends stay out, CRs stay in.

    A final line feed ends the last line rather than starting an empty one.
    ``root``, when given, is cut from the front of each path.
    """
    value = F.col("value")
    body = F.when(value.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(value)
    path = F.col("path")
    if root:
        path = F.regexp_replace(path, "^" + re.escape(root.rstrip("/")) + "/", "")
    exploded = files.select(path.alias("file_path"), F.posexplode(F.split(body, "\n", -1)))
    return exploded.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"),
                           F.col("col").alias("line"))


def table_file_stream(spark: SparkSession, table_file: str, schema: T.StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """A stream over a table: the files of its folder as they appear, or its one file."""
    if files.is_folder(spark, table_file):
        return arriving_files(spark, table_file, schema, files_per_batch=files_per_batch)
    folder, name = posixpath.split(table_file.rstrip("/"))
    return arriving_files(spark, folder, schema, name, files_per_batch)


def source_tag(*parts: str) -> str:
    """A short stable tag of the inputs, so each input gets its own progress folder."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def append_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch=<id>``, replacing it on replay."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))


def _batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not files.exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``append_batch``; an empty frame before the first one."""
    return _batches(spark, target, schema).drop("batch")


def read_newest(spark: SparkSession, target: str, key: str, schema: T.StructType) -> DataFrame:
    """Of every ``key``, the row of the latest batch that ``append_batch`` wrote."""
    rest = [f.name for f in schema.fields if f.name != key]
    newest = F.max_by(F.struct(*rest), "batch").alias("_newest")
    return _batches(spark, target, schema).groupBy(key).agg(newest).select(key, "_newest.*")
