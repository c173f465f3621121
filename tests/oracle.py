"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
from pathlib import Path

import duckdb

BANK_TABLES = ["users", "cards", "card_transactions", "scheduled_payments",
               "fraud_detection", "blocked_users", "vip_users", "logs",
               "operation_requests", "service_requests", "cashback_requests",
               "card_changes"]


def duck(base: str):
    con = duckdb.connect()
    for name in BANK_TABLES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()),
                  key=_key)


def assert_same(df, con, sql, columns=None):
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"


def plan_of(df) -> str:
    """The physical plan of a DataFrame, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
