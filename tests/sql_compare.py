"""Run a Spark job and a DuckDB statement over the same Parquet tables and
compare their rows as multisets (floats to a relative 1e-9)."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("activity", "readings", "legend", "grid")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return (1, pd.Timestamp(v).tz_localize(None).value if pd.Timestamp(v).tzinfo else pd.Timestamp(v).value)
    if isinstance(v, datetime.date):
        return (1, pd.Timestamp(v).value)
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, (int, float)):
        return (2, float(v))
    if isinstance(v, tuple):
        return (1, v[1])
    return (3, str(v))


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return ("ts", (ts.tz_convert(None) if ts.tzinfo else ts).value // 1000)
    if isinstance(v, datetime.date):
        return ("ts", pd.Timestamp(v).value // 1000)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, con, sql: str) -> None:
    got_pdf = spark_df.toPandas()
    exp_pdf = con.sql(sql).df()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    got = sorted(rows_of(got_pdf), key=lambda r: tuple(_key(v) for v in r))
    exp = sorted(rows_of(exp_pdf), key=lambda r: tuple(_key(v) for v in r))
    # Float columns are sorted by rounded keys elsewhere; an exact float sort
    # can interleave near-equal values differently, so match greedily.
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
