"""The hourly exception report against a plain count over all events that arrived on time."""

import collections
import datetime as dt

from cargolens.sources.readers import read_shipment_events
from cargolens.streaming import events


def test_newest_windows_are_complete(spark, odd):
    expected = collections.defaultdict(lambda: [0, 0])
    seen = set()
    for r in read_shipment_events(spark, odd).orderBy("received_at").collect():
        if r.event_id in seen or r.event_time is None:
            continue
        seen.add(r.event_id)
        kind = (r.event_type or "").upper()
        if kind not in ("EXCEPTION", "RETURNED") or (r.received_at and r.received_at > r.event_time + dt.timedelta(hours=24)):
            continue
        hour = r.event_time.replace(minute=0, second=0, microsecond=0)
        expected[r.location_country, hour][kind == "RETURNED"] += 1
    got = events.stream_hourly_exceptions_by_country_job(spark, odd).collect()
    assert len(got) == len(expected)
    assert {(r.location_country, r.window_start): [r.exceptions, r.returns] for r in got} == dict(expected)
