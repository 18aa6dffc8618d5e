"""Updating the warehouse from the change feed against building it again from the changed series."""

from __future__ import annotations

import pytest

from starmart import config
from starmart.operators import upkeep as counting
from starmart.operators.prepare import conform
from starmart.plans import upkeep
from starmart.tables import read_table


def test_a_dimension_row_goes_with_its_last_fact(spark):
    row = lambda uuid, country: (uuid, "20200301", 2020, 3, 1, country)  # made-up facts
    schema = "uuid long, date_id string, year int, month int, day int, country string"
    facts = spark.createDataFrame([row(1, "A"), row(2, "A")], schema)
    counted = counting.counted_dimension(facts, "dim_date")
    one, none = facts.where("uuid = 1"), facts.where("false")
    assert counting.changed_dimension(counted, "dim_date", one, none).first().facts == 1
    assert counting.changed_dimension(counted, "dim_date", facts, none).isEmpty()
    assert counting.changed_dimension(counted, "dim_date", facts, one).first().facts == 1


def test_updates_need_a_warehouse_built_for_them(spark, storage, data_root):
    feed = read_table(spark, f"{data_root}/odd", "series_updates")
    with pytest.raises(LookupError, match="built for updates"):
        upkeep.update(feed, feed, "none", str(storage / "nothing"))
