"""Small files on the storage that Spark uses, through Hadoop's file systems."""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: A local disk checks for the file and renames in two steps; HDFS does both at once.
_RENAMING = threading.Lock()


def _open(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _open(spark, path)
    return bool(system.exists(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    system, found = _open(spark, path)
    return bool(system.exists(found) and system.getFileStatus(found).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if there is no such folder."""
    system, found = _open(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(found)) if system.exists(found) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, found = _open(spark, path)
    stream = system.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a file that appears whole or not at all; False if it already exists."""
    folder, _, name = path.rpartition("/")
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target, draft = hadoop.Path(path), hadoop.Path(f"{folder}/.{name}.{uuid.uuid4().hex}")
    context = hadoop.FileContext.getFileContext(target.getFileSystem(conf).makeQualified(target).toUri(), conf)
    # An own instance, so that the setting holds for this file only: a separate file of checksums would appear later.
    system = hadoop.FileSystem.newInstance(target.getFileSystem(conf).getUri(), conf)
    try:
        system.setWriteChecksum(False)
        stream = system.create(draft)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _RENAMING:
            context.rename(draft, target, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as error:
        system.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        system.close()
    return True
