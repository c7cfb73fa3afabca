"""Streaming jobs that stop, get more files and resume end in the state of the batch jobs."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.plans.shipments import first_copies
from cargolens.sources.merged import merge_batch, read_merged
from cargolens.sources.readers import read_order_lines, read_shipment_events
from cargolens.streaming import events, lines, pickups

from helpers import assert_same, same_rows

PARTS = 3


class Feed:
    """A source folder whose streamed table arrives in parts, events by the time they were received."""

    def __init__(self, source: str, table: str, *whole: str):
        self.folder = tempfile.mkdtemp(prefix="cargolens-feed-")
        self._rows, self._path, self._sent = pq.read_table(f"{source}/{table}.parquet"), f"{self.folder}/{table}.parquet", 0
        if table == "shipment_events":
            self._rows = self._rows.sort_by("received_at")
        for name in whole:
            pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{self.folder}/{name}.parquet")

    def send(self) -> None:
        size = -(-self._rows.num_rows // PARTS)
        pq.write_to_dataset(
            self._rows.slice(self._sent * size, size), self._path, basename_template=f"part-{self._sent}-{{i}}.parquet"
        )
        self._sent += 1


def _run_in_parts(spark, feed: Feed, job):
    """The job's result after the last part; every part meets the folders of the run before."""
    out = tempfile.mkdtemp(prefix="cargolens-stream-")
    for _ in range(PARTS):
        feed.send()
        result = job(spark, feed.folder, out)
    return result


def test_latest_status_resumes(spark, odd):
    feed = Feed(odd, "shipment_events")
    got = _run_in_parts(spark, feed, events.stream_latest_shipment_status_job)
    same_rows(got, jobs.shipment_latest_status(spark, odd))


def test_landed_events_hold_every_id_once(spark, odd):
    got = _run_in_parts(spark, Feed(odd, "shipment_events"), events.stream_shipment_events_ingest_job)
    ids = [r.event_id for r in got.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.event_id for r in read_shipment_events(spark, odd).select("event_id").collect()}


def test_sessions_resume_and_equal_a_plain_scan(spark, odd):
    got = _run_in_parts(spark, Feed(odd, "shipment_events"), events.stream_tracking_sessions_job)
    by_order = defaultdict(list)
    for e in first_copies(read_shipment_events(spark, odd)).where("event_time IS NOT NULL").collect():
        by_order[e.order_id].append((e.event_time, e.event_id, e.event_type))
    expected = []
    for order_id, found in by_order.items():
        found.sort()
        session = [found[0]]
        for event in [*found[1:], None]:
            if event is None or event[0] - session[-1][0] > timedelta(hours=72):
                expected.append((order_id, session[0][0], session[-1][0], len(session), session[-1][2]))
                session = []
            session.append(event)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_late_event_report_resumes(spark, odd):
    got = _run_in_parts(spark, Feed(odd, "shipment_events"), events.stream_late_event_report_job)
    same_rows(got, events.late_event_report(first_copies(read_shipment_events(spark, odd))))


@pytest.mark.parametrize("arriving,whole", [("shipment_events", "order_lines"), ("order_lines", "shipment_events")])
def test_overdue_pickups_resume(spark, odd, arriving, whole):
    got = _run_in_parts(spark, Feed(odd, arriving, whole), pickups.stream_overdue_pickups_job)
    assert_same(got, pickups.OVERDUE_PICKUPS_SQL, odd)


def test_a_late_event_withdraws_its_alert(spark):
    def orders(*rows):
        """Partial rows made up for the test: order, due date, pick-up, cancellation, arrival."""
        due, picked, cancelled, received = ([date and datetime.fromisoformat(date) for date in c] for c in list(zip(*rows))[1:])
        known = [(r[0], d and d.date(), p, c, e is not None, e) for r, d, p, c, e in zip(rows, due, picked, cancelled, received)]
        return spark.createDataFrame(known, pickups.ORDER_SCHEMA)

    first = orders(
        (1, "2020-01-05", None, None, "2020-01-04"),
        (2, "2020-01-05", "2020-01-07T10:00", None, "2020-01-08"),
        (3, "2020-01-05", None, None, "2020-01-04"),
        (4, "2020-01-05", None, None, None),
        (5, "2020-01-08", None, None, "2020-01-04"),
    )
    late = orders((1, None, "2020-01-05T23:00", None, "2020-01-08"), (3, None, "2020-01-06T01:00", "2020-01-09", "2020-01-08"))

    def alerts_of(rows):
        found = pickups.overdue_pickups(pickups.merge_orders(rows)).orderBy("order_id").collect()
        return [(r.order_id, r.days_overdue) for r in found]

    assert [order for order, _ in alerts_of(first)] == [1, 2, 3]
    assert alerts_of(first.unionByName(late)) == [(2, 2), (3, 1)]


def test_corrections_resume(spark, odd):
    feed = Feed(odd, "line_changes", "order_lines")
    same_rows(_run_in_parts(spark, feed, lines.stream_line_changes_apply_job), jobs.upsert_line_changes(spark, odd))


@pytest.mark.parametrize(
    "job,batch",
    [
        (lines.incremental_line_load_job, jobs.ingest_order_lines),
        (lines.stream_daily_late_rate_job, lambda spark, odd: lines.daily_late_rate(read_order_lines(spark, odd))),
    ],
)
def test_line_feeds_resume(spark, odd, job, batch):
    same_rows(_run_in_parts(spark, Feed(odd, "order_lines"), job), batch(spark, odd))


def test_a_replayed_batch_is_merged_once(spark, scratch_dir):
    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    first, second = (spark.createDataFrame(rows, "k long, n long") for rows in ([(1, 1), (2, 5)], [(1, 10), (3, 7)]))
    for batch_id, rows in [(0, first), (0, first), (1, second), (1, second), (0, first)]:
        merge_batch(rows, scratch_dir, batch_id, total)
    assert sorted(map(tuple, read_merged(spark, scratch_dir, first.schema, total).collect())) == [(1, 11), (2, 5), (3, 7)]


def test_a_batch_writes_its_own_size_and_parts_are_merged_as_they_gather(spark, scratch_dir):
    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    history = spark.range(5000).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
    merge_batch(history, scratch_dir, 0, total)
    for batch_id in range(1, 20):
        before = set(Path(scratch_dir).glob("batches=*"))
        merge_batch(history.where(F.col("k") % 1000 == batch_id), scratch_dir, batch_id, total)
        new = sorted(spark.read.parquet(str(part)).count() for part in set(Path(scratch_dir).glob("batches=*")) - before)
        assert new == ([5, 5000] if batch_id == 7 else [5, 40] if batch_id == 15 else [5])
    got = dict(map(tuple, read_merged(spark, scratch_dir, history.schema, total).collect()))
    assert got == {k: 2 if 1 <= k % 1000 < 20 else 1 for k in range(5000)}


@pytest.mark.parametrize("job", [jobs.ingest_order_lines, jobs.upsert_line_changes, jobs.report_star_schema])
def test_a_rerun_replaces_the_table(spark, odd, scratch_dir, job):
    rows = job(spark, odd, scratch_dir).count()
    assert job(spark, odd, scratch_dir).count() == rows
