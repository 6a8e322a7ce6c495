"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None or type(v).__name__ == "NaTType":
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return f"{v:f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if hasattr(v, "to_pydatetime"):
        return canon(v.to_pydatetime())
    return str(v)


def spark_rows(df):
    pdf = df.toPandas()
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if hasattr(v, "to_pydatetime"):
                try:
                    v = v.to_pydatetime()
                except Exception:
                    v = None
            elif v is not None and not isinstance(v, (str, list, dict)) and _is_nat_or_nan(v):
                v = None
            row.append(v)
        out.append(tuple(row))
    return cols, out


def _is_nat_or_nan(v):
    try:
        import pandas as pd

        return bool(pd.isna(v)) if not hasattr(v, "__len__") else False
    except Exception:
        return False


def assert_same(df, sql: str, tables_dir: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted(tuple(canon(v) for v in r) for r in s_rows)
    d = sorted(tuple(canon(v) for v in r) for r in d_rows)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    diffs = [(a, b) for a, b in zip(s, d) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
