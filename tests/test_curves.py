"""Turning points and leading countries against plain versions that try everything. All counts are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import cache

import numpy as np
import pytest

from starmart.operators import curves

SCHEMA = "country string, lat_ float, long_ float, date timestamp_ntz, confirmed int"
START = dt.datetime(2020, 3, 1)


def cost(curve):
    x = np.arange(len(curve))
    return float(np.sum((curve - np.polyval(np.polyfit(x, curve, 1), x)) ** 2)) + 1


@pytest.mark.parametrize("seed", range(12))
def test_stretches_cost_no_more_than_any_division(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(7, 60))
    curve = np.cumsum(np.repeat(rng.normal(0, 1, n), rng.integers(1, 12, n))[:n]) + rng.normal(0, 0.1 * (seed % 3), n)

    @cache
    def least(end):
        return min((least(s) + cost(curve[s:end]) for s in range(end - 6) if s == 0 or s >= 7), default=math.inf) if end else 0.0

    found = curves.stretches(curve)
    assert found[0][0] == 0 and found[-1][1] == n and all(a[1] == b[0] for a, b in zip(found, found[1:])) and all(b - a >= 7 for a, b in found)
    assert sum(cost(curve[a:b]) for a, b in found) == pytest.approx(least(n), abs=1e-6)


def table(spark, reports):
    return spark.createDataFrame([(c, 1.0, float(place), START + dt.timedelta(days=d), n) for c, place, d, n in reports], SCHEMA)


def test_turning_points_of_countries(spark):
    # 12 days of doubling, then nothing more; a country of one day; one that never had a case.
    reports = [("A", 0, d, 2 ** min(d, 12)) for d in range(30)] + [("A", 0, 3, None), ("A", 1, 5, 0), ("B", 0, 2, 9), ("C", 0, 0, 0), (None, 0, 0, 5)]
    for factor in (1, 2):
        got = sorted(curves.turning_points(table(spark, [(c, p, d, n and n * factor) for c, p, d, n in reports])).collect())
        day = START.date()
        assert [(r.country, (r.stretch_start - day).days, (r.stretch_end - day).days) for r in got] in (
            [("A", 0, 11), ("A", 12, 29), ("B", 2, 2)], [("A", 0, 12), ("A", 13, 29), ("B", 2, 2)])
        assert [r.growth for r in got] == [pytest.approx(math.log(2), abs=1e-9), pytest.approx(0, abs=1e-9), None]


def plain_leaders(reports):
    places, days = {}, range(min(r[2] for r in reports), max(r[2] for r in reports) + 1)
    for c, p, d, n in reports:
        places.setdefault(c, {}).setdefault(p, []).append((d, n))
    rises = {}
    for c, of in places.items():
        totals = [sum(max((n for e, n in seen if e <= d), default=0) for seen in of.values()) for d in days]
        curve = np.diff([0, *totals]).astype(float)
        if curve.min() < curve.max():
            rises[c] = curve - curve.mean()
    best = {}
    for b, y in rises.items():
        for a, x in rises.items():
            for lag in range(1, len(y)) if a != b else ():
                r = round(float(x[:-lag] @ y[lag:] / math.sqrt((x @ x) * (y @ y))), 6)
                best[b] = min(best.get(b, (9, 0, "")), (-r, lag, a))
    return {b: (a, lag, pytest.approx(-r, abs=2e-6)) for b, (r, lag, a) in best.items()}


@pytest.mark.parametrize("block", [256, 3])
def test_leaders_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(curves, "BLOCK", block)
    rng = random.Random(1)
    reports = [(f"Land {c}", p, d, rng.randrange(50) + d * d % (17 + c)) for c in range(9) for p in range(2) for d in rng.sample(range(40), 30)]
    wave = [round(1000 / (1 + math.exp((20 - d) / 2))) for d in range(40)]
    reports += [("Early", 0, d, n) for d, n in enumerate(wave)] + [("Late", 0, d + 6, n) for d, n in enumerate(wave[:34])] + [("Still", 0, 4, 0)]
    got = {r.country: (r.leader, r.lead_days, r.correlation) for r in curves.leading_countries(table(spark, reports)).collect()}
    assert got == plain_leaders(reports) and got["Late"][:2] == ("Early", 6)


def test_no_rows(spark):
    none = table(spark, [(None, 0, 0, 1)])
    assert curves.leading_countries(none).isEmpty() and curves.turning_points(none).isEmpty()
