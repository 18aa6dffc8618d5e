"""Data-quality reports: load-rule violations and primary-key violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.prepare import nonzero_condition
from starmart.schemas import MEASURES

TEXT_LIMIT = 50


def series_rule_violations(series: DataFrame, lookup_countries: DataFrame) -> DataFrame:
    """Rows breaking each rule of the source schema and the load, eight rules always present.

    Seven rules are flags counted in one scan; ``repeated_uuid`` (rows beyond
    the first per uuid) needs one aggregation by uuid.
    """
    flagged = series.join(lookup_countries.select("country").distinct()
                          .withColumn("_matched", F.lit(True)), "country", "left")
    longest = F.greatest(*[F.coalesce(F.length(c), F.lit(0))
                           for c in ("country", "province", "who_region")])
    negative = F.coalesce(F.greatest(*[F.col(m) < 0 for m in MEASURES]), F.lit(False))
    all_known = F.col("confirmed").isNotNull()
    for m in MEASURES[1:]:
        all_known = all_known & F.col(m).isNotNull()
    mismatch = all_known & (F.col("active").cast("bigint") != (
        F.col("confirmed").cast("bigint") - F.col("deaths").cast("bigint")
        - F.col("recovered").cast("bigint")))
    rules = {
        "null_date": F.col("date").isNull(),
        "null_country": F.col("country").isNull(),
        "text_over_50": longest > TEXT_LIMIT,
        "negative_measure": negative,
        "active_mismatch": mismatch,
        "dropped_by_filter": ~F.coalesce(nonzero_condition(), F.lit(False)),
        "unmatched_country": F.col("_matched").isNull(),
    }
    counts = flagged.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("violating_rows")) for n in rules
    ])).alias("_r")).select("_r.*")
    repeated = (series.groupBy("uuid").agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violating_rows"))
                .select(F.lit("repeated_uuid").alias("rule"), "violating_rows"))
    return repeated.unionByName(stacked)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key groups that are null or hold more than one stored row.

    Whole rows are counted first (copies collapse map-side), then grouped by key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = (whole.groupBy(key)
              .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")))
    bad = groups.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("string").alias("key_value"),
                      F.col("row_count").cast("bigint").alias("row_count"),
                      F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
