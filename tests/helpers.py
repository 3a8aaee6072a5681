"""Helpers for comparing Spark results with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ("cust_info", "cust_dim", "loc_dim", "prd_info", "parts_category", "sales_details", "loc_loads")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    if isinstance(v, dict):  # a struct, as DuckDB returns it
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the expected-result SQL give the same rows (as a multiset unless ``ordered``)."""
    cols, expected = duckdb_rows(sql, root)
    actual = spark_rows(df)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first differing row: spark {x} vs expected {y}"
