"""Sources of the spread against a comparison of all pairs. Places and days are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from starmart.operators import spread
from starmart.plans import analytics


def distance(a, b):
    """Great-circle distance in km between (lat, long) pairs, from the angle between their vectors."""
    (x, y), (u, v) = ((math.radians(float(c)) for c in p) for p in (a, b))
    p, q = ((math.cos(s) * math.cos(t), math.cos(s) * math.sin(t), math.sin(s)) for s, t in ((x, y), (u, v)))
    cross = math.dist((0, 0, 0), (p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0]))
    return 6371 * math.atan2(cross, sum(i * j for i, j in zip(p, q)))


def check(got):
    days = {(r.lat_, r.long_): r.first_case_day for r in got}
    assert len(days) == len(got)
    for r in got:
        place = r.lat_, r.long_
        near = min((distance(place, p) for p, day in days.items() if day < r.first_case_day), default=None)
        if near is None:
            assert (r.source_country, r.source_lat, r.source_long, r.source_day, r.distance_km) == (None,) * 5
        else:
            source = r.source_lat, r.source_long
            assert days[source] == r.source_day < r.first_case_day
            assert math.isclose(r.distance_km, near, rel_tol=1e-6, abs_tol=1e-6) and math.isclose(distance(place, source), near, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("kind", ["world", "town", "corners"])
def test_sources_are_the_nearest_earlier_places(spark, kind):
    rng = random.Random(kind)
    spot = {"world": lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)), "town": lambda: (48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)),
            "corners": lambda: (rng.choice([-90, -89.999, 0, 90]) + 0.0, rng.choice([-180, 180, 179.999, 0]) + 0.0)}[kind]
    rows = [(*spot(), dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(40)), f"c{i}") for i in range(16 if kind == "corners" else 250)]
    rows = list({r[:2]: r for r in rows}.values())
    check(spread.spread_sources(spark.createDataFrame(rows, "lat_ float, long_ float, first_case_day date, country string")).collect())


def test_odd_series_rows(spark, data_root):
    got = analytics.spread_sources(spark, f"{data_root}/odd").collect()
    assert got
    check(got)


def test_no_places_and_one_place(spark):
    one = spark.createDataFrame([(1.0, 2.0, dt.date(2020, 1, 1), None)], "lat_ float, long_ float, first_case_day date, country string")
    assert spread.spread_sources(one.where("false")).count() == 0
    assert spread.spread_sources(one).first().distance_km is None
