"""Where the library keeps its lake, warehouse and checkpoints.

All locations come from the caller's Spark session so that, on a cluster,
they point at shared storage:

* ``starmart.storage.root`` - root of the lake (Parquet folders) and stream
  outputs; defaults to ``<spark.sql.warehouse.dir>/starmart``.
* ``spark.checkpoint.dir`` - reliable checkpoint folder used to cut long
  lineages and to hold streaming progress; when it is unset, a folder under
  the storage root is used.
* ``starmart.warehouse.database`` - catalog database of the star schema;
  defaults to ``starmart``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROOT_KEY = "starmart.storage.root"
DATABASE_KEY = "starmart.warehouse.database"
DEFAULT_DATABASE = "starmart"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def storage_root(spark: SparkSession) -> str:
    """Root folder of the lake and of stream outputs."""
    root = spark.conf.get(ROOT_KEY, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "starmart")


def lake_path(spark: SparkSession, *parts: str) -> str:
    """A folder in the lake, e.g. ``lake_path(spark, "raw", "case_series")``."""
    return _join(storage_root(spark), "lake", *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the storage root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = _join(storage_root(spark), "checkpoints")
        sc.setCheckpointDir(current)
    return current


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Progress folder of one named streaming query."""
    return _join(storage_root(spark), "stream_checkpoints", name)


def warehouse_database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_KEY, None) or DEFAULT_DATABASE
