"""Comparing a Spark result with a DuckDB reference query on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ["order_lines", "line_changes", "shipment_events", "product_catalog", "country_regions"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (2, float(v))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


DUCK_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}


def assert_sorted(rows: list, ordered_by: str) -> None:
    """Rows come in the order of the named columns, ``-`` for descending; NULL is the smallest value."""
    columns = ordered_by.split()
    expected = list(rows)
    for c in reversed(columns):
        known = [r for r in expected if r[c.lstrip("-")] is not None]
        known.sort(key=lambda r: r[c.lstrip("-")], reverse=c.startswith("-"))
        unknown = [r for r in expected if r[c.lstrip("-")] is None]
        expected = known + unknown if c.startswith("-") else unknown + known
    keys = [c.lstrip("-") for c in columns]
    assert [[r[k] for k in keys] for r in rows] == [[r[k] for k in keys] for r in expected]


def assert_same(df: DataFrame, sql: str, source_dir: str, ordered_by: str = "") -> None:
    """Same columns and types, the same rows, and the order that the report promises."""
    con = duck(source_dir)
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = df.collect()
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    types = [f.dataType.simpleString() for f in df.schema]
    assert [DUCK_TYPES.get(t, t.upper()) for t in types] == [str(t) for t in rel.types]
    assert len(got) == len(expected), (len(got), len(expected))
    assert_sorted(got, ordered_by)
    g, e = _rows(got), _rows(expected)
    for a, b in zip(g, e):
        assert a == b, (a, b)


def same_rows(got: DataFrame, expected: DataFrame) -> None:
    """Same column names, types and rows, in any order."""
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert _rows(got.collect()) == _rows(expected.collect())
