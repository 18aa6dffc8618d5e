"""Jobs without reference SQL, checked against exact versions and their stated laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import analytics, inspect, warehouse
from tests.test_algorithms import _components_brute


def test_approx_distinct_locations_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.country: r.locations_approx for r in analytics.approx_distinct_locations(spark, d).collect()}
    s = spark.read.parquet(f"{d}/case_series.parquet").where(F.col("country").isNotNull())
    exact = {r.country: r.n for r in s.select("country", "province", "lat_", "long_").distinct()
             .groupBy("country").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_approx_quartiles_rank_error_on_the_series(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = {r.column: r for r in inspect.approx_quartiles(spark, d).collect()}
    s = spark.read.parquet(f"{d}/case_series.parquet")
    for col in ("confirmed", "deaths", "recovered", "active"):
        values = sorted(r[0] for r in s.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        assert rows[col].non_null == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = rows[col][name]
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, name, q)


def test_hashed_location_key_laws(spark, data_root):
    d = f"{data_root}/odd"
    a = warehouse.hashed_location_key(spark, d).collect()
    b = {(r.country, r.lat_, r.long_): r.loc_key for r in warehouse.hashed_location_key(spark, d).collect()}
    assert {(r.country, r.lat_, r.long_): r.loc_key for r in a} == b
    assert len(set(b.values())) == len(b)


def test_collision_groups_match_union_find(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.country: (r.group_id, r.group_size) for r in warehouse.collision_groups(spark, d).collect()}
    conformed = warehouse.conform(spark, d).select("country", "pop_loc_id").distinct().collect()
    nodes = sorted({r.country for r in conformed})
    edges = [(r.pop_loc_id, r.country) for r in conformed if r.pop_loc_id is not None]
    assert got == _components_brute(nodes, edges)


def test_revision_impact_never_negative_and_zero_for_monotone(spark, data_root):
    from starmart.plans import series
    rows = series.revision_impact(spark, f"{data_root}/odd").collect()
    assert rows and all(r.inflation >= -1e-6 for r in rows)
    from starmart.operators import series as series_ops
    counting = series_ops.counting_rows(spark.read.parquet(f"{data_root}/odd/case_series.parquet"))
    known = counting.where(F.col("confirmed").isNotNull())
    rev = series_ops.downward_revisions(known).select("country").distinct()
    clean = {r.country for r in counting.select("country").distinct().join(rev, "country", "left_anti").collect()}
    for r in rows:
        if r.country in clean:
            assert abs(r.inflation) < 1e-6


def test_country_name_matches_against_python(spark, data_root):
    import unicodedata
    d = f"{data_root}/odd"
    got = {r.series_country: (r.rows, r.matched_country)
           for r in inspect.country_name_matches(spark, d).collect()}
    series = [r.country for r in spark.read.parquet(f"{d}/case_series.parquet").select("country").collect()]
    lookup = {r.country for r in spark.read.parquet(f"{d}/country_facts.parquet").select("country").collect()}

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()
    by_norm = {}
    for c in lookup:
        by_norm.setdefault(norm(c), set()).add(c)
    want = {}
    for c in series:
        if c is None or c in lookup:
            continue
        rows = want.get(c, (0, None))[0] + 1
        cands = by_norm.get(norm(c), set())
        want[c] = (rows, next(iter(cands)) if len(cands) == 1 else None)
    assert got == want


def test_monotone_repair_on_the_series(spark, data_root):
    import numpy as np
    from starmart.plans import series
    from tests.test_algorithms import _isotonic_brute
    out = series.monotone_repair(spark, f"{data_root}/odd").toPandas()
    out["province"] = out["province"].fillna("\0")
    for key, g in out.groupby(["country", "province", "lat_", "long_"], dropna=False):
        g = g.sort_values("day")
        y = g["confirmed"].to_numpy(dtype=float)
        fit = g["repaired"].to_numpy()
        assert (np.diff(fit) >= -1e-6).all(), key
        assert abs(fit.sum() - y.sum()) <= 1e-6 * max(1.0, abs(y.sum())), key
        if len(y) <= 30:
            assert np.allclose(fit, _isotonic_brute(y)), key
        if (np.diff(y) >= 0).all():
            assert np.allclose(fit, y), key
