"""Compare a Spark result with the same question answered by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["retail_lines", "subscribers", "shop_purchases", "part_orders", "shipments", "ap_invoices", "sites",
          "site_log", "temperatures", "campaign_targets", "home_sales", "soda_panel", "customer", "supplier",
          "part", "orders", "lineitem", "events", "documents", "embeddings", "pages", "labels", "conversations",
          "nation", "region", "benchmark"]


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, base: str, sql: str, digits: int = 9):
    """Row multisets agree, floats to ``digits`` significant digits, columns in order."""
    con = duck(base)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert list(df.columns) == names, (df.columns, names)
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, digits) for a, b in zip(g, w)), (g, w)


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** (1 - digits), abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b
