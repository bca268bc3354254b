"""Compare a Spark result with the reference SQL of its query, run on DuckDB.

Both results are turned into bags of plain Python tuples: timestamps become
UTC microseconds, decimals stay exact, floats are rounded to 9 significant
digits, lists and structs become tuples and NaN becomes a marker string.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from importlib import resources

import duckdb

TABLES = [
    "user_actions", "delivery_batches", "batch_manifests", "account_versions", "account_snapshot", "device_status",
    "counter_blocks", "sites", "events", "lineitem", "orders", "documents", "customer",
    "posts", "post_ratings",
]


def reference_sql(name: str) -> str | None:
    f = resources.files("dedupkit.plans").joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def bag(rows, cols: list[str], keep: list[str] | None = None) -> Counter:
    idx = [cols.index(c) for c in (keep or cols)]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def compare(spark_df, sql: str, folder: str, keep: list[str] | None = None) -> tuple[bool, str]:
    """Bag-compare the Spark result with DuckDB's; returns (equal, explanation)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, folder)
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark {s_cols} vs reference {d_cols}"
    a, b = bag(s_rows, s_cols, keep), bag(d_rows, s_cols, keep)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s, only_d = a - b, b - a
    return False, (
        f"spark {sum(a.values())} rows, reference {sum(b.values())}; "
        f"only in spark {sum(only_s.values())} e.g. {list(only_s)[:2]}; "
        f"only in reference {sum(only_d.values())} e.g. {list(only_d)[:2]}"
    )
