"""Readers for the shop's tables.

Each table is a Parquet dataset; a *source folder* holds one dataset per
table, named ``<table>.parquet``.  Readers always apply the declared schema,
so Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.sources.schema import (
    COUNTRY_REGION_SCHEMA,
    LINE_CHANGE_SCHEMA,
    ORDER_LINE_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    SHIPMENT_EVENT_SCHEMA,
)

ORDER_LINES = "order_lines"
LINE_CHANGES = "line_changes"
SHIPMENT_EVENTS = "shipment_events"
PRODUCT_CATALOG = "product_catalog"
COUNTRY_REGIONS = "country_regions"

_SCHEMAS = {
    ORDER_LINES: ORDER_LINE_SCHEMA,
    LINE_CHANGES: LINE_CHANGE_SCHEMA,
    SHIPMENT_EVENTS: SHIPMENT_EVENT_SCHEMA,
    PRODUCT_CATALOG: PRODUCT_CATALOG_SCHEMA,
    COUNTRY_REGIONS: COUNTRY_REGION_SCHEMA,
}


def table_path(source_dir: str, table: str) -> str:
    """Location of ``table`` inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the shop's tables at ``path`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(path)


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw 53-column order-line export, repeats and all."""
    return read_table(spark, table_path(source_dir, ORDER_LINES), ORDER_LINES)


def read_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correction feed for order lines."""
    return read_table(spark, table_path(source_dir, LINE_CHANGES), LINE_CHANGES)


def read_shipment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier tracking events, copies and late arrivals included."""
    return read_table(spark, table_path(source_dir, SHIPMENT_EVENTS), SHIPMENT_EVENTS)


def read_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed product reference table."""
    return read_table(spark, table_path(source_dir, PRODUCT_CATALOG), PRODUCT_CATALOG)


def read_country_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed ship-to country reference table."""
    return read_table(spark, table_path(source_dir, COUNTRY_REGIONS), COUNTRY_REGIONS)


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the shop's tables as a stream of arriving Parquet files, with its declared schema.

    ``path`` is a folder that receives files, or a single file (then its
    folder is watched for that file name only).
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        reader = reader.option("pathGlobFilter", jpath.getName())
        return reader.parquet(jpath.getParent().toString())
    return reader.parquet(path)
