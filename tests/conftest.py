"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import pytest

from escrutinio.session import build_session

TABLES = ["station_results", "sheet_cells", "municipal_counts", "api_responses", "seat_sheets",
          "file_manifest", "election_calendar", "party_catalogue", "party_colours", "constituency_map"]


def data_root(name: str) -> str:
    """Folder of one sample (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="escrutinio-tests", shuffle_partitions=8)
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        vals = []
        for v in r:
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return cols, out


def assert_same_rows(spark_df, root: str, sql: str):
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    cols, expected = rows_of_duckdb(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        only_got = list((cg - ce).elements())[:5]
        only_exp = list((ce - cg).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"only in Spark: {only_got}; only in SQL: {only_exp}")
