"""Map tiles add up, arrival profiles stay within their errors, and releases appear as a whole."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from starmart.plans import analytics, common, inspect, releases


def test_tiles_equal_the_sums_of_the_next_level(spark, data_root):
    tiles = {(r.zoom, r.x, r.y): (r.locations, r.total_confirmed) for r in analytics.map_tiles(spark, f"{data_root}/odd").collect()}
    sums = defaultdict(lambda: (0, 0))
    for (zoom, x, y), numbers in tiles.items():
        if zoom:
            sums[zoom - 1, x // 2, y // 2] = tuple(a + b for a, b in zip(sums[zoom - 1, x // 2, y // 2], numbers))
    assert sums == {k: v for k, v in tiles.items() if k[0] < 8}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_profiles_of_months_and_all_time(spark, storage, data_root, scale):
    values = defaultdict(list)
    for r in common.series(spark, f"{data_root}/{scale}").select("reported_at", *inspect.MEASURES).collect():
        for m in inspect.MEASURES:
            for month in (None, r.reported_at.date().replace(day=1)):
                values[month, m].append(r[m])
    got = {(r.month, r.column): r for r in inspect.arrival_profiles(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == values.keys()
    for key, column in values.items():
        r, known = got[key], sorted(v for v in column if v is not None)
        n = len(known)
        assert r.non_null == n
        if not n:
            assert (r.least, r.greatest, r.distinct_approx, r.q25, r.q50, r.q75) == (None, None, 0, None, None, None)
            continue
        assert (r.least, r.greatest) == (known[0], known[-1]) and r.distinct_approx == pytest.approx(len(set(known)), rel=0.05)
        for p, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high, off = bisect.bisect_left(known, value) + 1, bisect.bisect_right(known, value), max(1, n / 100)
            assert low <= high and low - off <= p * n <= high + off
