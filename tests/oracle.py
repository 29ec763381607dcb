"""Helpers to compare a Spark result with an equivalent DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "icu_stay_detail",
    "icustays",
    "admissions",
    "procedureevents",
    "d_items",
    "chartevents",
    "cxr_metadata",
    "cxr_chexpert",
    "cxr_images",
    "chartevents_later",
)


def duck_connection(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return ",".join(str(_norm(x)) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.sql(sql).fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _raw(v):
    """Like ``_norm`` but keeps floats unrounded, for tolerant pairing."""
    if isinstance(v, float) and not math.isnan(v):
        return v
    return _norm(v)


def _surplus(rows, counts: Counter) -> list:
    """The rows behind a Counter difference, as many of each key as the difference holds."""
    left = Counter(counts)
    out = []
    for r in rows:
        key = tuple(_norm(x) for x in r)
        if left[key] > 0:
            left[key] -= 1
            out.append(tuple(_raw(x) for x in r))
    return out


def assert_same(df, con, sql: str):
    """Same multiset of rows; floats equal after rounding to 6 places or within 1e-9 relative."""
    got_rows, want_rows = spark_rows(df), duck_rows(con, sql)
    got, want = normalized(got_rows), normalized(want_rows)
    missing, extra = want - got, got - want
    if missing or extra:
        # Rounding can split two nearly equal sums; pair the leftovers by tolerance instead.
        left, right = _surplus(want_rows, missing), _surplus(got_rows, extra)
        for row in list(left):
            match = next((r for r in right if len(r) == len(row) and all(_close(a, b) for a, b in zip(row, r))), None)
            if match is not None:
                left.remove(row)
                right.remove(match)
        missing, extra = left, right
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]} (got {len(got_rows)}, want {len(want_rows)})"
