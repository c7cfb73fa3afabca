"""Streaming jobs over the order-line export and the correction feed.

Every job reads arriving Parquet files with Structured Streaming, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point: the file sink's commit log and the checkpointed state make each
line land exactly once.

Repeated ``order_item_id`` rows are removed with streaming deduplication,
whose state (one key per line) lives in the checkpointed state store; on a
large cluster use the RocksDB state store provider so that state spills to
local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.plans.curation import (
    apply_latest,
    change_parts,
    curate_order_lines,
    latest_changes,
    reject_reason,
    unmatched_changes,
)
from cargolens.sources.merged import merge_batch, read_merged
from cargolens.sources.readers import LINE_CHANGES, ORDER_LINES, read_order_lines, stream_table, table_path
from cargolens.sources.schema import LINE_CHANGE_SCHEMA, ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA
from cargolens.sources.tables import new_run_dir, publish, publish_by_key, read_current


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def incremental_line_load(
    spark: SparkSession,
    source: str,
    curated_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> None:
    """Load arriving export files into the curated table and the quarantine, each line exactly once.

    Same rules as the batch curation: bad rows go to the quarantine with a
    reason, repeated line ids are kept once across all batches.  Two
    streaming queries (curated, quarantine) each append to a Parquet file
    sink with their own checkpoint under ``checkpoint_dir``.  With
    ``available_now`` the call returns once all present files are loaded;
    calling it again later picks up only new files.
    """
    raw = stream_table(spark, source, ORDER_LINES, max_files_per_trigger)
    checked = raw.select(*ORDER_LINE_COLUMNS).withColumn("reject_reason", reject_reason())
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason").dropDuplicates(["order_item_id"])
    bad = checked.where(F.col("reject_reason").isNotNull()).dropDuplicates(["order_item_id"])
    queries = [
        _trigger(
            good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/curated"),
            available_now,
        ).start(curated_dir),
        _trigger(
            bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
            available_now,
        ).start(quarantine_dir),
    ]
    if available_now:
        for q in queries:
            q.awaitTermination()


def stream_line_changes_apply(
    spark: SparkSession,
    curated: DataFrame,
    changes_source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> None:
    """Apply the correction feed to the curated lines as change files arrive.

    Each micro-batch updates, for the lines it names, one row with their latest
    changes (``out_dir/latest_changes``), and the changes that match no line
    (``out_dir/unmatched_line_changes``); :func:`changed_lines` applies them to the
    curated lines.  Latest changes are maxima by change time, so replayed and
    late-arriving, earlier-dated changes give exactly the batch merge.
    """
    changes = stream_table(spark, changes_source, LINE_CHANGES, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = latest_changes(change_parts(batch))
        merge_batch(latest, f"{out_dir}/latest_changes", batch_id, latest_changes)
        unmatched = unmatched_changes(curated, batch)
        merge_batch(unmatched, f"{out_dir}/unmatched_line_changes", batch_id, DataFrame.distinct)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint_dir}/changes")
    q = _trigger(writer, available_now).start()
    if available_now:
        q.awaitTermination()


def changed_lines(curated: DataFrame, out_dir: str) -> DataFrame:
    """The curated lines with all changes that :func:`stream_line_changes_apply` has read so far."""
    spark = curated.sparkSession
    schema = latest_changes(change_parts(spark.createDataFrame([], LINE_CHANGE_SCHEMA))).schema
    return apply_latest(curated, read_merged(spark, f"{out_dir}/latest_changes", schema, latest_changes))


_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("late_rate", T.DoubleType()),
    ]
)


def stream_daily_late_rate(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> None:
    """Daily lines and late share from the order-line feed, each line counted once across the stream.

    The daily table is bounded by the calendar, so the aggregation runs in
    complete mode and every micro-batch publishes the whole table as a new
    snapshot of ``out_dir``.
    """
    raw = stream_table(spark, source, ORDER_LINES, max_files_per_trigger)
    lines = raw.select("order_item_id", "order_date", "late_delivery_risk").dropDuplicates(["order_item_id"])
    daily = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(F.count("*").alias("lines"), F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"))
    )

    def publish_days(batch: DataFrame, batch_id: int) -> None:
        publish(
            batch.select(
                "day", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_rate")
            ),
            out_dir,
        )

    writer = daily.writeStream.outputMode("complete").foreachBatch(publish_days)
    q = _trigger(writer.option("checkpointLocation", f"{checkpoint_dir}/daily"), available_now).start()
    if available_now:
        q.awaitTermination()


def daily_late_rate(lines: DataFrame) -> DataFrame:
    """The batch form of :func:`stream_daily_late_rate`, for checking and backfills."""
    d = lines.select("order_item_id", "order_date", "late_delivery_risk").distinct()
    return (
        d.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(F.count("*").alias("lines"), F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"))
        .withColumn("late_rate", F.col("late_lines") / F.col("lines"))
    )


# Jobs of (spark, source folder), run to the end of the present input.  With an
# output folder of an earlier run they resume there and read only what is new.

def incremental_line_load_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "incremental_line_load")
    incremental_line_load(
        spark, table_path(source_dir, ORDER_LINES), f"{out}/curated", f"{out}/quarantine", f"{out}/checkpoints"
    )
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(f"{out}/curated")


def stream_line_changes_apply_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "stream_line_changes_apply")
    curated, _ = curate_order_lines(read_order_lines(spark, source_dir))
    curated = publish_by_key(curated, f"{out}/curated_order_lines", "order_item_id")
    stream_line_changes_apply(spark, curated, table_path(source_dir, LINE_CHANGES), out, f"{out}/checkpoints")
    publish(changed_lines(curated, out), f"{out}/merged_order_lines")
    return read_current(spark, f"{out}/merged_order_lines", ORDER_LINE_SCHEMA)


def stream_daily_late_rate_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "stream_daily_late_rate")
    stream_daily_late_rate(spark, table_path(source_dir, ORDER_LINES), f"{out}/daily", f"{out}/checkpoints")
    return read_current(spark, f"{out}/daily", _DAILY_SCHEMA)
