"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

TABLES = (
    "workspaces deleted_workspaces folders artifacts role_assignments shortcuts item_definitions repo_files run_history "
    "status_events model_metadata listing_pages catalog_changes"
).split()


def canon(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=True))
    if isinstance(value, dict):
        return {str(k): canon(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canon(v) for v in value]
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def row_key(row) -> str:
    return json.dumps(row, sort_keys=True, default=str, ensure_ascii=False)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(cols, rows):
    out = sorted(row_key([canon(v) for v in r]) for r in rows)
    return out


def assert_same(spark_df, root: str, sql: str):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = as_multiset(s_cols, s_rows)
    b = as_multiset(d_cols, d_rows)
    if a != b:
        only_s = sorted(set(a) - set(b))[:5]
        only_d = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"rows differ: spark={len(a)} duckdb={len(b)}\nonly spark: {only_s}\nonly duckdb: {only_d}")
