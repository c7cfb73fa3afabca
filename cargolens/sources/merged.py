"""Tables that a stream keeps current by adding what each micro-batch says, and merging on read.

A micro-batch writes one small part, however large the table is.  A row is what the
batch says about a key, and ``combine`` joins any number of such rows, in whatever order
they came, to what the table holds for it.

Parts are merged into larger ones as they gather: eight into one, eight of those into the
next, and so on.  So a row is rewritten as often as the logarithm of the number of batches,
and a reader meets few parts.  A part is a folder ``<table>/batches=<first>-<last>-<id>``,
which stands for all parts whose batches it covers.  Nothing is overwritten, so readers are
never disturbed, and a part counts only once Spark has marked it complete.  Parts that a
larger one covers are not read any more and may be removed.

A batch replayed after a stop is skipped if a part covers it, so counts are never added
twice.  A table therefore belongs to one checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cargolens.sources.tables import is_complete, subfolders

GATHER = 8
_PART = "batches="


def _parts(spark: SparkSession, table_dir: str) -> list[tuple[int, int, str]]:
    """First batch, last batch and path of the parts that together hold the table."""
    spans = []
    for name in subfolders(spark, table_dir, _PART):
        first, last, _ = name.removeprefix(_PART).split("-")
        spans.append((int(first), int(last), f"{table_dir.rstrip('/')}/{name}"))
    found: list[tuple[int, int, str]] = []
    for first, last, path in sorted(spans, key=lambda part: (part[0] - part[1], part)):
        covered = any(start <= first and last <= end for start, end, _ in found)
        if not covered and is_complete(spark, path):
            found.append((first, last, path))
    return found


def _write(rows: DataFrame, table_dir: str, first: int, last: int) -> None:
    rows.write.parquet(f"{table_dir.rstrip('/')}/{_PART}{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}")


def merge_batch(rows: DataFrame, table_dir: str, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Add a micro-batch to the table at ``table_dir``, and merge its parts where enough have gathered.

    ``combine`` must keep the columns.
    """
    spark = rows.sparkSession
    if any(first <= batch_id <= last for first, last, _ in _parts(spark, table_dir)):
        return
    _write(rows, table_dir, batch_id, batch_id)
    size = 1
    while (batch_id + 1) % (size * GATHER) == 0:
        size *= GATHER
    if size > 1:
        first = batch_id + 1 - size
        gathered = [path for start, end, path in _parts(spark, table_dir) if first <= start and end <= batch_id]
        _write(combine(spark.read.schema(rows.schema).parquet(*gathered)), table_dir, first, batch_id)


def read_merged(
    spark: SparkSession, table_dir: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The current rows of a table kept by :func:`merge_batch`; none before its first batch."""
    paths = [path for _, _, path in _parts(spark, table_dir)]
    return combine(spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)
