"""Run reference SQL in DuckDB over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``table_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{table_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def assert_matches_sql(df: DataFrame, table_dir: str, sql: str, digits: int = 6) -> None:
    """``df`` has the SQL's column names and exactly its rows, repeats included."""
    names, expected = sql_rows(duck(table_dir), sql, digits)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
