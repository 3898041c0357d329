"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "map_entities", "map_history", "map_changesets", "county_shapes", "state_shapes",
    "digit_samples", "labeled_rows", "readings",
)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, digits: int = 9):
    """A hashable, order-free form of a value: maps and structs become sorted items."""
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((str(k), canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(canon(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    cur = con.execute(sql)
    return Counter(tuple(canon(v, digits) for v in row) for row in cur.fetchall())


def assert_same(df: DataFrame, root: str, sql: str, digits: int = 9) -> int:
    got = spark_rows(df, digits)
    want = duck_rows(duck(root), sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
