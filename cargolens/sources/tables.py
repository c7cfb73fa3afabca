"""Writing result tables as immutable snapshots.

A result table lives in a folder; every write adds a new snapshot folder
``<table>/snapshot=<id>`` and never touches earlier ones, so a job can be
re-run or fail half-way without damaging what readers see.  The current
state of a table is its newest complete snapshot.  A re-run therefore
*replaces* the table's content rather than appending to it, and no job ever
deletes a folder it was handed.

Snapshot ids sort by write time (UTC, microseconds) with a random suffix, so
two writers never collide.  Spark's own ``_SUCCESS`` marker tells a complete
snapshot from one whose job died.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh private folder
    is created and registered as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would be lost with
    its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="cargolens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run={_new_id()}"


def _new_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the new current snapshot of the table at ``table_dir``."""
    path = f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{_new_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_by_key(df: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Write ``df`` like :func:`publish`, in buckets by ``key``, and read it back.

    Joins and groups by ``key`` on the returned table need no shuffle of its rows.  The
    session's catalog knows the buckets; other readers see plain Parquet files.
    """
    spark = df.sparkSession
    run = _new_id()
    path, name = f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{run}", f"snapshot_{run.replace('-', '_')}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, key)
    dealt.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the folders in ``folder`` that start with ``prefix``; none if it does not exist."""
    jpath, fs = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return [name for name in names if name.startswith(prefix)]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jpath, fs = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing the folder."""
    return exists(spark, f"{path}/_SUCCESS")


def complete_folders(spark: SparkSession, table_dir: str, prefix: str) -> Iterator[str]:
    """Paths of the folders with ``prefix`` that Spark has finished writing, the last by name first."""
    for name in sorted(subfolders(spark, table_dir, prefix), reverse=True):
        path = f"{table_dir.rstrip('/')}/{name}"
        if is_complete(spark, path):
            yield path


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot of a table, or None if it has none."""
    return next(complete_folders(spark, table_dir, SNAPSHOT_PREFIX), None)


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The current state of a table written with :func:`publish`."""
    path = current_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Cuts the lineage: later passes read the table instead of computing it
    again, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
