"""Distributed algorithms checked against brute-force versions on small inputs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starmart.operators import graph, isotonic, ordering, profile


def test_row_numbers_are_gapless_and_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.choice(["a", "b", None]), i % 13) for i in range(400)]
    rows += [(1, "a", 99)] * 50  # a block of whole-row copies
    df = spark.createDataFrame(rows, "k int, s string, u int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("u").asc()]
    out = ordering.number_rows(df, order, num_partitions=5).collect()
    assert sorted(r.row_id for r in out) == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r.row_id)
    keyed = [(r.k, r.s is not None, r.s or "", r.u) for r in by_id]
    assert keyed == sorted(keyed)


def test_row_numbers_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(300)], "k int, u int")
    order = [F.col("k"), F.col("u")]
    a = {r.u: r.row_id for r in ordering.number_rows(df.repartition(3), order, num_partitions=4).collect()}
    b = {r.u: r.row_id for r in ordering.number_rows(df.repartition(9), order, num_partitions=2).collect()}
    assert a == b


def _isotonic_brute(y):
    """min over later k of max over earlier j of mean(y[j..k]) (the min-max formula)."""
    n = len(y)
    out = []
    for i in range(n):
        best = min(max(np.mean(y[j:k + 1]) for j in range(0, i + 1)) for k in range(i, n))
        out.append(best)
    return np.array(out)


def test_pava_matches_the_min_max_formula():
    rnd = random.Random(3)
    for _ in range(50):
        y = np.array([rnd.randint(-5, 20) for _ in range(rnd.randint(1, 12))], dtype=float)
        assert np.allclose(isotonic.pava(y), _isotonic_brute(y))


def test_monotone_repair_keeps_sums_and_order(spark):
    import datetime as dt
    rows = []
    for loc in range(3):
        for d, v in enumerate([1, 5, 3, 4, 10, 8, 12]):
            rows.append(("C", f"p{loc}", 1.0, 2.0, dt.date(2020, 1, 1) + dt.timedelta(days=d), v * (loc + 1)))
    df = spark.createDataFrame(rows, "country string, province string, lat_ float, long_ float, "
                                     "day date, confirmed int")
    out = isotonic.monotone_repair(df).toPandas()
    for _, g in out.groupby("province"):
        g = g.sort_values("day")
        assert (np.diff(g["repaired"].to_numpy()) >= -1e-9).all()
        assert abs(g["repaired"].sum() - g["confirmed"].sum()) < 1e-6


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_link = {}
    for link, node in edges:
        by_link.setdefault(link, []).append(node)
    for group in by_link.values():
        for a, b in itertools.pairwise(group):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(f"k{rnd.randint(0, 25)}", rnd.choice(nodes)) for _ in range(25)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "country string")
    edf = spark.createDataFrame(edges, "pop_loc_id string, country string")
    got = {r.country: (r.group_id, r.group_size)
           for r in graph.components(ndf, edf, "country", "pop_loc_id").collect()}
    assert got == _components_brute(nodes, edges)


def test_exact_quartiles_match_pandas(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, rnd.randint(-50, 50)]) for _ in range(500)] + [1, 2, 3, 4]
    df = spark.createDataFrame([(v, float(v) / 3 if v is not None else None) for v in vals],
                               "a int, b float")
    got = {r.column: r for r in profile.describe(df, ["a", "b"]).collect()}
    pdf = pd.DataFrame({"a": pd.Series(vals, dtype="float64")})
    pdf["b"] = df.select(F.col("b").cast("double")).toPandas()["b"]
    for c in ("a", "b"):
        s = pdf[c].dropna()
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert abs(got[c][name] - s.quantile(q)) < 1e-9
        assert got[c]["count"] == len(s)
        assert abs(got[c]["std"] - s.std()) < 1e-9


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    r = profile.describe(df, ["x"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)


def test_approx_quartiles_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    r = profile.approx_quartiles(df, ["x"]).first()
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert abs(r[name] - q * 10000) <= 100
