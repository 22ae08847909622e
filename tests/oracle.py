"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ("assortment", "item_barcode", "item_dim", "item_master", "group_owner",
          "listing", "stock_daily", "funnel_daily", "manager_map", "card_pages",
          "id_requests", "sales_ledger", "settlement_ops", "sales_detail", "cost_extracts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same(spark_df, con, sql: str, columns=None, rel=1e-9):
    """Same columns, same multiset of rows (floats within ``rel``)."""
    got = spark_df.collect()
    cols = columns or spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert list(cols) == want_cols[:len(cols)] or set(cols) == set(want_cols), (cols, want_cols)
    idx = [want_cols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want]
    got = [tuple(r[c] for c in cols) for r in got]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
