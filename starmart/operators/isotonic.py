"""Least-squares isotonic repair of running totals, per location.

Pool-adjacent-violators is sequential within a series, so each location is
handed to a Python worker once with ``applyInArrow``.  A location holds one counting
row per calendar day, so a group is bounded by the reporting period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import LOCATION
from starmart._udf import ship_by_value

ship_by_value(__name__)


def pava(values: np.ndarray) -> np.ndarray:
    """Non-decreasing least-squares fit of ``values`` with equal weights."""
    means: list[float] = []
    sizes: list[int] = []
    for v in values.astype(float):
        means.append(v)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, s2 = means.pop(), sizes.pop()
            m1, s1 = means.pop(), sizes.pop()
            means.append((m1 * s1 + m2 * s2) / (s1 + s2))
            sizes.append(s1 + s2)
    return np.repeat(np.array(means), np.array(sizes, dtype=int))


def _repair_group(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    repaired = pava(table.column("confirmed").to_numpy())
    return table.append_column("repaired", pa.array(repaired, pa.float64()))


def monotone_repair(counting: DataFrame) -> DataFrame:
    """Counting rows with non-null confirmed and their isotonic ``repaired`` value.

    Groups travel as Arrow tables (``applyInArrow``), skipping the pandas
    conversion of every location.
    """
    rows = counting.where(F.col("confirmed").isNotNull()).select(*LOCATION, "day", "confirmed")
    schema = ("country string, province string, lat_ float, long_ float, day date, "
              "confirmed int, repaired double")
    return rows.groupBy(*LOCATION).applyInArrow(_repair_group, schema)


def revision_impact(repaired: DataFrame) -> DataFrame:
    """Per country: summed location peaks of the reports and of the repaired series.

    Repairing can only lower a peak that a later downward revision contradicts,
    so ``inflation`` (reported minus repaired, per country) is never negative.
    """
    peaks = repaired.groupBy(*LOCATION).agg(F.max("confirmed").alias("_raw"),
                                            F.max("repaired").alias("_fit"))
    t = peaks.groupBy("country").agg(F.sum("_raw").cast("bigint").alias("reported_total"),
                                     F.sum("_fit").alias("repaired_total"))
    return t.withColumn("inflation", F.col("reported_total") - F.col("repaired_total"))
