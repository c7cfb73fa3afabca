"""Lasting shifts of the late share: planted ones are found, noise is left alone, and the cuts are the cheapest."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cargolens import jobs
from cargolens.plans import shifts
from cargolens.sources.readers import read_order_lines


def cost(orders, late, cuts):
    total = 3 * np.log(len(orders)) * (len(cuts) - 1)
    for start, end in zip(cuts, [*cuts[1:], len(orders)]):
        n, k = orders[start:end].sum(), late[start:end].sum()
        total -= 2 * sum(x * np.log(x / n) for x in (k, n - k) if x)
    return total


def test_no_other_cuts_are_cheaper():
    rng = np.random.default_rng(4)
    for _ in range(20):
        orders = rng.integers(1, 30, 9)
        late = rng.binomial(orders, np.where(np.arange(9) < 4, 0.1, 0.9))
        ways = [(0, *c) for n in range(9) for c in combinations(range(1, 9), n)]
        assert cost(orders, late, shifts.best_cuts(orders, late)) == pytest.approx(min(cost(orders, late, way) for way in ways))


def test_planted_shifts_are_found_and_none_in_noise(spark):
    # Made-up orders: region A turns later for good on day 60, region B never changes, a region without name has one day.
    rng = np.random.default_rng(6)
    rows = []
    for day in range(120):
        for region, rate in (("A", 0.2 if day < 60 else 0.7), ("B", 0.4)):
            for _ in range(30):
                rows.append((len(rows), region, dt.datetime(2018, 1, 1, 9) + dt.timedelta(days=day), int(rng.random() < rate)))
    rows += [(len(rows), None, dt.datetime(2018, 1, 5), None), (len(rows) + 1, "B", None, 1)]
    lines = spark.createDataFrame(rows, "order_id long, order_region string, order_date timestamp_ntz, late_delivery_risk int")
    got = defaultdict(list)
    for r in shifts.late_rate_change_points(lines.unionByName(lines)).orderBy("from_day").collect():
        got[r.order_region].append(r)
    assert [len(got[region]) for region in ("A", "B", None)] == [2, 1, 1]
    before, after = got["A"]
    assert abs((after.from_day - dt.date(2018, 3, 2)).days) <= 2 and before.orders + after.orders == 3600
    assert before.rate_change is None and after.rate_change == pytest.approx(after.late_rate - before.late_rate)


def test_stretches_cover_all_orders(spark, odd):
    orders = defaultdict(set)
    for r in read_order_lines(spark, odd).collect():
        if r.order_date is not None:
            orders[r.order_region].add(r.order_id)
    found = defaultdict(int)
    for r in jobs.late_rate_change_points(spark, odd).collect():
        found[r.order_region] += r.orders
    assert found == {region: len(ids) for region, ids in orders.items()}
