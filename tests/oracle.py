"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["upload_files", "accelerometer", "gyroscope", "rr_intervals", "write_stats", "runtime_stats",
          "ingest_lines", "containers", "container_logs", "container_metrics"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit=5):
    a, b = set(spark_rows), set(duck_rows)
    return {"n_spark": len(spark_rows), "n_duck": len(duck_rows),
            "only_spark": sorted(a - b, key=repr)[:limit], "only_duck": sorted(b - a, key=repr)[:limit]}


def assert_same(df, con, sql, places=6):
    s = rows_of_spark(df, places)
    d = rows_of_duck(con, sql, places)
    if s != d:
        raise AssertionError(f"results differ: {diff(s, d)}")
    return len(s)
