"""Parcels under way, on a handful of carrier events made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from cargolens import jobs
from cargolens.plans import transit
from cargolens.sources.readers import read_shipment_events
from cargolens.sources.schema import SHIPMENT_EVENT_SCHEMA

T0 = dt.datetime(2018, 3, 1)
PATH = ["LABEL_CREATED", "PICKED_UP", "IN_TRANSIT", "OUT_FOR_DELIVERY", "DELIVERED"]


def _at(day: float) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def _events(spark, rows):
    names = SHIPMENT_EVENT_SCHEMA.fieldNames()
    full = []
    for n, (order_id, kind, day) in enumerate(rows):
        given = {"event_id": f"e{n}", "order_id": order_id, "event_type": kind, "received_at": _at(99), "carrier": "QKX", "location_country": "Avalon"}
        given["event_time"] = None if day is None else _at(day)
        full.append(tuple(given.get(name) for name in names))
    return spark.createDataFrame(full, SHIPMENT_EVENT_SCHEMA)


def test_open_parcels_shift_the_curve(spark):
    rows = [(i, "PICKED_UP", 0) for i in range(1, 6)]
    rows += [(1, "DELIVERED", 1), (2, "delivered", 2), (3, "RETURNED", 2), (4, "DELIVERED", 4)]
    rows += [(5, "IN_TRANSIT", 5), (6, "DELIVERED", 3), (1, "DELIVERED", -1), (7, "PICKED_UP", None)]
    got = {r.days: r for r in transit.delivery_time_survival(_events(spark, rows)).collect()}
    assert {d: (r.at_risk, r.delivered, r.not_delivered) for d, r in got.items()} == {
        1: (5, 1, 0),
        2: (4, 1, 1),
        4: (2, 1, 0),
        5: (1, 0, 1),
    }
    expected = {1: 4 / 5, 2: 4 / 5 * 3 / 4, 4: 4 / 5 * 3 / 4 / 2, 5: 4 / 5 * 3 / 4 / 2}
    assert {d: r.undelivered_share for d, r in got.items()} == pytest.approx(expected)


def test_peak_counts_starts_but_not_ends(spark):
    rows = [(1, "PICKED_UP", 0), (1, "DELIVERED", 2), (2, "PICKED_UP", 2), (3, "PICKED_UP", 3), (3, "PICKED_UP", 4)]
    rows += [(2, "CANCELLED", 5), (4, "PICKED_UP", 3), (4, "DELIVERED", 3), (3, "DELIVERED", 9), (5, "DELIVERED", 3)]
    [got] = transit.peak_orders_in_transit(_events(spark, rows)).collect()
    assert tuple(got) == ("QKX", 2, _at(3), _at(5))
    [still_open] = transit.peak_orders_in_transit(_events(spark, rows[:1])).collect()
    assert tuple(still_open) == ("QKX", 1, _at(0), None)
    assert transit.peak_orders_in_transit(_events(spark, [(1, "PICKED_UP", 0), (1, "DELIVERED", 0)])).count() == 0


def test_missing_extra_and_swapped_steps_are_told_apart(spark):
    rows = [(1, kind, day) for day, kind in enumerate(PATH)] + [(1, "in_transit", 2.5)]
    rows += [(2, "LABEL_CREATED", 0), (2, "PICKED_UP", 1)]
    rows += [(3, "PICKED_UP", 4), (3, "DELIVERED", 2), (3, "DELIVERED", 3), (3, "exception", None)]
    got = {r.order_id: tuple(r)[1:] for r in transit.tracking_path_deviations(_events(spark, rows)).collect()}
    assert got == {
        1: ([], [], [], 0),
        2: ([], [], [], 0),
        3: (["LABEL_CREATED", "OUT_FOR_DELIVERY"], ["DELIVERED", "EXCEPTION"], ["DELIVERED before PICKED_UP"], 5),
    }


def test_deviations_equal_a_plain_comparison(spark, odd):
    ids, times = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(list))
    for r in read_shipment_events(spark, odd).collect():
        kind = r.event_type.upper()
        ids[r.order_id][kind].add(r.event_id)
        times[r.order_id][kind] += [r.event_time] if r.event_time else []
    expected = {}
    for order, found in ids.items():
        once = [s for s in PATH if s != "IN_TRANSIT"]
        missing = sorted(s for s in once if s not in found and any(later in found for later in PATH[PATH.index(s) + 1 :]))
        extra = sorted([k for k in found if k not in PATH] + [s for s in once if len(found.get(s, ())) > 1])
        first = {k: min(t) for k, t in times[order].items() if t}
        swapped = sorted(f"{b} before {a}" for a, b in combinations(PATH, 2) if a in first and b in first and first[b] < first[a])
        expected[order] = (missing, extra, swapped, len(missing) + len(extra) + len(swapped))
    assert {r.order_id: tuple(r)[1:] for r in jobs.tracking_path_deviations(spark, odd).collect()} == expected
