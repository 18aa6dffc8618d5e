"""Ready-made jobs over a folder of source tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
source tables it needs from ``data_dir`` (``<name>.parquet``) and returns its
result lazily; jobs that write (lake, warehouse, CSV, streams) do so into the
locations named by ``starmart.config`` and return what they wrote, read back.
"""
