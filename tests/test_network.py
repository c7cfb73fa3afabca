"""Facility importance against the solution of the same equations by matrix."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cargolens import jobs
from cargolens.plans import network

SCHEMA = "order_id long, event_time timestamp_ntz, details struct<facility: string, note: string>"


def solved(rows) -> dict:
    """Orders and importance per facility, from (order, time, facility) rows."""
    stops = defaultdict(set)
    for order, at, facility in rows:
        if at is not None and facility is not None:
            stops[order].add((at, facility))
    flow, orders = Counter(), Counter()
    for found in stops.values():
        way = [facility for _, facility in sorted(found)]
        flow.update((a, b) for a, b in zip(way, way[1:]) if a != b)
        orders.update(set(way))
    names = sorted(orders)
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for (a, b), n in flow.items():
        passed[place[b], place[a]] = n
    leaving = passed.sum(axis=0)
    passed = np.where(leaving > 0, passed / np.where(leaving > 0, leaving, 1), 1 / len(names))
    importance = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return {name: (orders[name], importance[i]) for name, i in place.items()}


def check(got, rows):
    expected = solved(rows)
    assert {r.facility: r.orders for r in got} == {name: n for name, (n, _) in expected.items()}
    assert {r.facility: r.importance for r in got} == pytest.approx({name: x for name, (_, x) in expected.items()}, rel=1e-6)


def test_hubs_ends_and_lone_facilities(spark):
    t0 = dt.datetime(2018, 3, 1)
    ways = {1: "ahhb", 2: "chb", 3: "dhc", 4: "e", 5: "ab", 6: "baba"}
    rows = [(order, t0 + dt.timedelta(minutes=40 * i), f) for order, way in ways.items() for i, f in enumerate(way)]
    rows += rows[:3] + [(7, None, "a"), (7, t0, None), (8, t0, "b"), (8, t0, "a")]
    events = [(order, at, (facility, None)) for order, at, facility in rows] + [(9, t0, None)]
    check(network.facility_importance(spark.createDataFrame(events, SCHEMA)).collect(), rows)
    assert network.facility_importance(spark.createDataFrame([], SCHEMA)).count() == 0


def test_facilities_of_the_feed(spark, odd):
    table = pq.read_table(f"{odd}/shipment_events.parquet", columns=["order_id", "event_time", "details"]).to_pylist()
    rows = [(r["order_id"], r["event_time"], (r["details"] or {}).get("facility")) for r in table]
    check(jobs.facility_importance(spark, odd).collect(), rows)
