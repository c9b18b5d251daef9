"""Run a query on Spark and its reference SQL on DuckDB, and compare.

Rows are compared as multisets after normalising types: timestamps become
UTC microseconds, doubles are rounded to 6 decimals, arrays become tuples.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("tune_log", "watch_log", "purchase_log", "channel_list", "log_lines", "currency_rates")


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return int(v.tz_convert("UTC").value // 1000) if v.tzinfo else int(v.value // 1000)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
                vals.append(int(round(v.timestamp() * 1_000_000)))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return names, out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df: DataFrame, sql: str, tables_dir: str) -> str | None:
    """None if equal, else a short description of the first difference."""
    names, expected = duckdb_rows(sql, tables_dir)
    if [n.lower() for n in names] != [n.lower() for n in df.columns]:
        return f"columns differ: {df.columns} vs {names}"
    got = _spark_rows(df)
    if len(got) != len(expected):
        return f"row count {len(got)} vs {len(expected)}"
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        if a != b:
            return f"first difference: spark={a} duckdb={b}"
    return None
