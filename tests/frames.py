"""Test tables, and comparing a Spark result with expected rows as unordered row sets."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("listings_raw", "venues_raw", "neighbourhoods", "category_rules")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def normalised(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same_rows(actual, expected, digits=9, show=5):
    a, e = normalised(actual, digits), normalised(expected, digits)
    if a == e:
        return
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:show]
    only_e = [r for r in e if r not in sa][:show]
    raise AssertionError(
        f"row sets differ: {len(a)} actual vs {len(e)} expected\n"
        f"only in actual: {only_a}\nonly in expected: {only_e}"
    )
