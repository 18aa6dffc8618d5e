"""The warehouse kept current from the change feed.

Beside the five warehouse tables, its lake holds ``conformed`` (the rows behind the facts),
``applied_changes`` (the newest change of each uuid) and one ``counted_...`` table for each
dimension. All of them change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import config
from starmart.operators import upkeep
from starmart.plans import common
from starmart.schemas import DIMENSIONS, FACT_COLUMNS, STAR_TABLES
from starmart.sources import lake, warehouse
from starmart.tables import read_table


def _publish(spark: SparkSession, database: str, root: str, conformed: lake.Table, applied: lake.Table, counted: dict[str, DataFrame]) -> None:
    written = warehouse.write_set({f"counted_{name}": rows for name, rows in counted.items()}, root)
    counted = {name: lake.read_folder(spark, written[f"counted_{name}"]) for name in counted}
    written |= warehouse.write_set(upkeep.star_tables(lake.read_folder(spark, conformed), counted), root)
    warehouse.publish_set(spark, database, root, written | {"conformed": conformed, "applied_changes": applied}, STAR_TABLES)


def start(conformed: DataFrame, database: str, root: str) -> None:
    """Build the warehouse from conformed rows, one for each uuid, ready for updates."""
    spark = conformed.sparkSession
    rows = lake.write_folder(conformed, root, "conformed")
    applied = lake.write_folder(spark.createDataFrame([], upkeep.APPLIED), root, "applied_changes")
    stored = lake.read_folder(spark, rows)
    _publish(spark, database, root, rows, applied, {name: upkeep.counted_dimension(stored, name) for name in DIMENSIONS})


def update(updates: DataFrame, lookup: DataFrame, database: str, root: str) -> bool:
    """Apply a change feed to a warehouse that ``start`` built; False if it brings nothing new.

    Only changed rows are conformed and counted again. The tables afterwards equal those built from
    the changed series. If the run stops, the earlier tables stay, and running it again completes it.
    """
    spark = updates.sparkSession
    tables = lake.tables_of(spark, root)
    if "conformed" not in tables:
        raise LookupError(f"the warehouse in {root} wasn't built for updates")
    current = {name: lake.read_folder(spark, table) for name, table in tables.items()}
    winners = lake.write_folder(upkeep.new_changes(updates, current["applied_changes"]), root, "new_changes")
    newest = lake.read_folder(spark, winners)
    if newest.isEmpty():
        warehouse.point_catalog(spark, database, root, STAR_TABLES)
        return False
    removed, added = upkeep.changed_facts(current["conformed"], newest, lookup)
    removed, added = (lake.read_folder(spark, lake.write_folder(rows, root, name)) for rows, name in ((removed, "removed_facts"), (added, "added_facts")))
    uuids = newest.select("uuid")
    conformed = lake.write_folder(current["conformed"].join(uuids, "uuid", "left_anti").unionByName(added), root, "conformed")
    kept = current["applied_changes"].join(uuids, "uuid", "left_anti")
    applied = lake.write_folder(kept.unionByName(newest.select(*kept.columns)), root, "applied_changes")
    _publish(spark, database, root, conformed, applied,
             {name: upkeep.changed_dimension(current[f"counted_{name}"], name, removed, added) for name in DIMENSIONS})
    return True


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the series, then bring it up to date from the change feed; returns the facts."""
    database = config.warehouse_database(spark)
    root = f"{config.lake_path(spark, 'warehouse')}/{database}"
    start(common.conformed(spark, data_dir), database, root)
    update(read_table(spark, data_dir, "series_updates"), common.lookup(spark, data_dir), database, root)
    return lake.read_lake(spark, root, "fact_covid").select(*FACT_COLUMNS)
