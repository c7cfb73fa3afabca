"""Streaming jobs over carrier tracking events.

:func:`land_events` is the entry of the event pipeline: it turns the raw,
redelivered event feed into a table with one row per ``event_id`` (the copy
received first), exactly once across restarts.  The other jobs read that
landed table as a stream of its committed files:

* :func:`stream_latest_status` adds what each micro-batch says to the status
  table, which is merged on read.
* :func:`stream_hourly_exceptions` counts exceptions and returns per
  facility country and hour with a 24-hour watermark; a window is written
  once, when it is final, and late events are written aside.
* :func:`stream_late_event_report` counts late events per carrier and day
  in complete mode (a calendar-bounded table).
* :func:`stream_tracking_sessions` merges each micro-batch into the sessions
  known so far, in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.dates import as_instant, as_wall_clock
from cargolens.plans.shipments import first_copies, merge_status, status_columns, status_parts
from cargolens.sources.merged import merge_batch, read_merged
from cargolens.sources.readers import SHIPMENT_EVENTS, stream_table, table_path
from cargolens.sources.tables import new_run_dir, publish, read_current

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("location_country", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LATE_AFTER = "24 hours"
SESSION_GAP_HOURS = 72


def land_events(
    spark: SparkSession,
    source: str,
    events_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> None:
    """Land carrier events with one row per ``event_id``, the copy received first, exactly once.

    Event types are upper-cased and the ``details`` struct is flattened to
    ``facility`` and ``note``.  Each micro-batch keeps the earliest-received
    copy of each id (:func:`cargolens.plans.shipments.first_copies`, a
    partial aggregation), drops ids already in the landed table, and appends
    the rest.  A micro-batch replayed after a failure finds its ids already
    landed, so no event is written twice; redelivered copies arriving later
    find their id landed too.  The landed table is first cut to the batch's own
    ids, reading one column; Spark broadcasts these ids while the batch is
    small, so the landed history is scanned but not shuffled.
    """
    raw = stream_table(spark, source, SHIPMENT_EVENTS, max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch).select(*LANDED_SCHEMA.fieldNames())
        if _has_files(spark, events_dir):
            landed = spark.read.schema(LANDED_SCHEMA).parquet(events_dir).select("event_id")
            again = landed.join(batch.select("event_id"), "event_id", "left_semi")
            firsts = firsts.join(again, "event_id", "left_anti")
        firsts.write.mode("append").parquet(events_dir)

    writer = raw.writeStream.foreachBatch(land).option("checkpointLocation", f"{checkpoint_dir}/land")
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and any(
        not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(jpath)
    )


def _landed_stream(spark: SparkSession, events_dir: str) -> DataFrame:
    return spark.readStream.schema(LANDED_SCHEMA).parquet(events_dir)


def stream_latest_status(
    spark: SparkSession, events_dir: str, status_dir: str, checkpoint_dir: str, available_now: bool = True
) -> None:
    """Keep the latest status of every order up to date from the landed events.

    Each micro-batch is merged into the status table at ``status_dir``: latest
    event by time, then arrival, then id; number of events; first delivery;
    any exception.  None of these depends on arrival order, so out-of-order
    events give the same final status.  :func:`current_status` reads the table.
    """
    events = _landed_stream(spark, events_dir).where(F.col("event_time").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(merge_status(status_parts(batch)), status_dir, batch_id, merge_status)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_dir}/status")
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()


def current_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """The current status table, one row per order."""
    schema = merge_status(status_parts(spark.createDataFrame([], LANDED_SCHEMA))).schema
    return status_columns(read_merged(spark, status_dir, schema, merge_status))


def _is_late() -> Column:
    return F.col("event_time").isNotNull() & (
        F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")
    )


def stream_hourly_exceptions(
    spark: SparkSession,
    events_dir: str,
    out_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> None:
    """Hourly exceptions and returns per facility country, each window written once when final.

    Events received more than 24 hours after they happened, or without a
    time, are too late: they are written aside to ``late_dir`` by a second
    query instead of being counted.  The window aggregation uses a 24-hour
    watermark on the event time and append mode, so a window is emitted
    once no on-time event can still reach it; windows of the last 24 hours
    stay open until newer events arrive.
    """
    events = _landed_stream(spark, events_dir)
    on_time = events.where(F.col("event_time").isNotNull() & ~_is_late())
    trouble = on_time.where(F.col("event_type").isin("EXCEPTION", "RETURNED"))
    windows = (
        trouble.withColumn("_event_instant", as_instant("event_time"))
        .withWatermark("_event_instant", LATE_AFTER)
        .groupBy("location_country", F.window("_event_instant", "1 hour"))
        .agg(
            F.count_if(F.col("event_type") == "EXCEPTION").alias("exceptions"),
            F.count_if(F.col("event_type") == "RETURNED").alias("returns"),
        )
        .select(
            "location_country",
            as_wall_clock("window.start").alias("window_start"),
            as_wall_clock("window.end").alias("window_end"),
            "exceptions",
            "returns",
        )
    )
    late = events.where(F.col("event_time").isNull() | _is_late())
    queries = []
    for df, path, name in [(windows, out_dir, "windows"), (late, late_dir, "late")]:
        writer = df.writeStream.format("parquet").outputMode("append")
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start(path))
    if available_now:
        for q in queries:
            q.awaitTermination()


def hourly_exceptions(events: DataFrame) -> DataFrame:
    """Batch form of the hourly exception counts over landed events (all windows, final or not)."""
    on_time = events.where(F.col("event_time").isNotNull() & ~_is_late())
    trouble = on_time.where(F.col("event_type").isin("EXCEPTION", "RETURNED"))
    start = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    return (
        trouble.groupBy("location_country", start.alias("window_start"))
        .agg(
            F.count_if(F.col("event_type") == "EXCEPTION").alias("exceptions"),
            F.count_if(F.col("event_type") == "RETURNED").alias("returns"),
        )
        .select(
            "location_country",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "exceptions",
            "returns",
        )
    )


def with_open_windows(final: DataFrame, events: DataFrame) -> DataFrame:
    """The windows a stream has written, and those it still holds open, counted from its landed events.

    Completes the report at the end of the present input: the newest windows
    are written only once later events close them.
    """
    windows = hourly_exceptions(events)
    written = final.select(F.col("location_country").alias("_country"), F.col("window_start").alias("_start"))
    same = windows["location_country"].eqNullSafe(written["_country"]) & (windows["window_start"] == written["_start"])
    return final.unionByName(windows.join(written, same, "left_anti"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per carrier and arrival day: late events and the longest delay in hours."""
    late = events.where(_is_late())
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / F.lit(3_600_000_000.0)
    return late.groupBy("carrier", F.col("received_at").cast("date").alias("day")).agg(
        F.count("*").alias("late_events"), F.max(delay).alias("max_delay_hours")
    )


def stream_late_event_report(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> None:
    """Daily late-event counts per carrier; every micro-batch publishes the whole (calendar-bounded) table."""
    report = late_event_report(_landed_stream(spark, events_dir))

    def publish_report(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_dir)

    writer = report.writeStream.outputMode("complete").foreachBatch(publish_report)
    writer = writer.option("checkpointLocation", f"{checkpoint_dir}/late_report")
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()


def _single_event_sessions(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_time").isNotNull()).select(
        "order_id",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("long").alias("events"),
        F.struct("event_time", "event_id", "event_type").alias("last"),
    )


def merge_sessions(sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Join sessions of one order that no quiet gap of more than ``gap_hours`` separates.

    New events only ever bring sessions closer, so sessions can be merged again
    with later ones.  The window per order sees one order's sessions, a small
    bounded set.
    """
    w = Window.partitionBy("order_id").orderBy("session_start", "session_end")
    quiet_since = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", quiet_since, F.col("session_start"))
    starts = sessions.withColumn("_new", F.when(gap.isNull() | (gap > gap_hours * 3_600_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("order_id", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.max("last").alias("last"),
        )
        .drop("_session")
    )


def _session_columns(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "order_id", "session_start", "session_end", "events", F.col("last.event_type").alias("last_event_type")
    )


def tracking_sessions(events: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Split each order's timed events into sessions separated by quiet gaps of more than ``gap_hours``.

    One row per (order, session start): last event time, event count, and
    the type of the latest event (ties to the largest event id).
    """
    return _session_columns(merge_sessions(_single_event_sessions(events), gap_hours))


def stream_tracking_sessions(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> None:
    """Keep each order's tracking sessions current as events arrive.

    Each micro-batch is merged with the sessions that ``out_dir`` holds for its
    orders; :func:`current_sessions` reads them.
    """
    stream = _landed_stream(spark, events_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(merge_sessions(_single_event_sessions(batch)), out_dir, batch_id, merge_sessions)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_dir}/sessions")
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions of every order so far."""
    schema = merge_sessions(_single_event_sessions(spark.createDataFrame([], LANDED_SCHEMA))).schema
    return _session_columns(read_merged(spark, out_dir, schema, merge_sessions))


# Jobs of (spark, source folder), run to the end of the present input.  With an
# output folder of an earlier run they resume there and read only what is new; jobs
# that are given the same folder share its landed events.

def _land(spark: SparkSession, source_dir: str, job: str, out_dir: str | None) -> str:
    out = out_dir or new_run_dir(spark, job)
    land_events(spark, table_path(source_dir, SHIPMENT_EVENTS), f"{out}/events", f"{out}/checkpoints")
    return out


def stream_shipment_events_ingest_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _land(spark, source_dir, "stream_shipment_events_ingest", out_dir)
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/events")


def stream_latest_shipment_status_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _land(spark, source_dir, "stream_latest_shipment_status", out_dir)
    stream_latest_status(spark, f"{out}/events", f"{out}/status", f"{out}/checkpoints")
    return current_status(spark, f"{out}/status")


def stream_hourly_exceptions_by_country_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    out = _land(spark, source_dir, "stream_hourly_exceptions_by_country", out_dir)
    stream_hourly_exceptions(spark, f"{out}/events", f"{out}/hourly", f"{out}/late_events", f"{out}/checkpoints")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/events")
    return with_open_windows(spark.read.parquet(f"{out}/hourly"), landed)


def stream_late_event_report_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _land(spark, source_dir, "stream_late_event_report", out_dir)
    stream_late_event_report(spark, f"{out}/events", f"{out}/late_report", f"{out}/checkpoints")
    return read_current(spark, f"{out}/late_report")


def stream_tracking_sessions_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _land(spark, source_dir, "stream_tracking_sessions", out_dir)
    stream_tracking_sessions(spark, f"{out}/events", f"{out}/sessions", f"{out}/checkpoints")
    return current_sessions(spark, f"{out}/sessions")
