"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["chamber_readings", "chambers", "ebullition_labels", "logger_lines"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (bool,)):
        return ("3bool", bool(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return ("4ts", v.to_pydatetime().replace(tzinfo=None))
    if v is pd.NaT:
        return ("0null",)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, datetime.datetime):
        return ("4ts", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("4ts", datetime.datetime(v.year, v.month, v.day))
    return ("5", v)


def _rows(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            try:
                if pd.isna(v) and not isinstance(v, float):
                    v = None
            except (TypeError, ValueError):
                pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((k[0], str(k[1:])) for k in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, keys=None):
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    if keys:
        a = _rows(actual.sort_values(keys, kind="mergesort"), cols)
        e = _rows(expected.sort_values(keys, kind="mergesort"), cols)
    else:
        a = _rows(actual, cols)
        e = _rows(expected, cols)
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, cols):
            if ca[0] == "2num" and ce[0] == "2num":
                assert math.isclose(ca[1], ce[1], rel_tol=rel, abs_tol=abs_tol), (name, ra, re_)
            else:
                assert ca == ce, (name, ra, re_)
