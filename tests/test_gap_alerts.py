"""Quiet-gap alerts on a handful of carrier events made up for the test."""

from __future__ import annotations

import datetime as dt

from cargolens.plans import shipments
from cargolens.sources.schema import SHIPMENT_EVENT_SCHEMA

T0 = dt.datetime(2018, 3, 1, 8, 0)


def _h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _events(spark, rows):
    names = SHIPMENT_EVENT_SCHEMA.fieldNames()
    full = []
    for event_id, order_id, kind, hours, received in rows:
        given = {
            "event_id": event_id,
            "order_id": order_id,
            "event_type": kind,
            "event_time": None if hours is None else _h(hours),
            "received_at": _h(received),
            "carrier": "QKX",
            "location_country": "Avalon",
        }
        full.append(tuple(given.get(n) for n in names))
    return spark.createDataFrame(full, SHIPMENT_EVENT_SCHEMA)


def test_gap_alerts(spark):
    rows = [
        # order 1: 100 quiet hours in transit, then delivered; a late copy of the first event is ignored
        ("a1", 1, "PICKED_UP", 0, 1),
        ("a1", 1, "PICKED_UP", 0, 500),
        ("a2", 1, "in_transit", 100, 101),
        ("a3", 1, "DELIVERED", 110, 111),
        # order 2: delivered quickly; a return scan 200 hours later is after the final status
        ("b1", 2, "PICKED_UP", 0, 1),
        ("b2", 2, "DELIVERED", 10, 11),
        ("b3", 2, "RETURNED", 210, 211),
        # order 3: no final status, nothing since hour 20, feed ends at hour 210: may be lost
        ("c1", 3, "LABEL_CREATED", 5, 6),
        ("c2", 3, "PICKED_UP", 20, 21),
        ("c3", 3, "IN_TRANSIT", None, 22),
        # order 4: exactly 72 quiet hours is not more than the limit
        ("d1", 4, "PICKED_UP", 0, 1),
        ("d2", 4, "DELIVERED", 72, 73),
    ]
    got = sorted(shipments.carrier_event_gap_alerts(_events(spark, rows)).collect(), key=lambda r: r.order_id)
    assert [(r.order_id, r.last_event_type, r.next_event_type, r.gap_hours, r.still_open) for r in got] == [
        (1, "PICKED_UP", "IN_TRANSIT", 100.0, 0),
        (3, "PICKED_UP", None, 190.0, 1),
    ]
    assert got[0].last_event_time == _h(0) and got[0].next_event_time == _h(100)
