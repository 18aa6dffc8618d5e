"""Keep the star schema current from a change feed, without building it again.

Every change adds fact rows, removes them, or both. Beside each dimension row stands the
number of facts behind it; signed changes are added to it, and a row without facts goes.
The newest change of each uuid is remembered, deletes included, so that a change that comes
again, or late, has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import changes, prepare, star
from starmart.schemas import CHANGEABLE, DIMENSIONS

APPLIED = "uuid bigint, changed_at timestamp_ntz, change_id bigint"


def counted_dimension(conformed: DataFrame, name: str) -> DataFrame:
    """A dimension's rows, each with the number of ``facts`` behind it."""
    return conformed.groupBy(*DIMENSIONS[name]).agg(F.count(F.lit(1)).alias("facts"))


def new_changes(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """The winning change of each uuid, where it is newer than the one applied before."""
    before = applied.select("uuid", F.struct("changed_at", "change_id").alias("_before"))
    newer = F.col("_before").isNull() | (F.struct("changed_at", "change_id") > F.col("_before"))
    return changes.winning_changes(updates).join(before, "uuid", "left").where(newer).drop("_before", "changes")


def changed_facts(conformed: DataFrame, winners: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed rows that the changes remove, and those that they add."""
    rows = winners.where("change != 'delete'").select("uuid", *CHANGEABLE)
    return conformed.join(winners.select("uuid"), "uuid", "left_semi"), prepare.conform(rows, lookup)


def changed_dimension(counted: DataFrame, name: str, removed: DataFrame, added: DataFrame) -> DataFrame:
    """A counted dimension after the changes, without rows that no fact is left for."""
    signed = counted.unionByName(counted_dimension(added, name)).unionByName(
        counted_dimension(removed, name).withColumn("facts", -F.col("facts")))
    return signed.groupBy(*DIMENSIONS[name]).agg(F.sum("facts").alias("facts")).where("facts > 0")


def star_tables(conformed: DataFrame, counted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five warehouse tables from the conformed rows and the counted dimensions."""
    return {"fact_covid": star.fact_table(conformed)} | {name: rows.drop("facts") for name, rows in counted.items()}
