"""Each query with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from tradewind.plans import jobs
from tradewind.plans.oracle import oracle_queries
from tradewind.sources.raw import RAW_COLUMNS

QUERIES = oracle_queries()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    ours = getattr(jobs, name)(spark, folder)
    expected = duck.execute(QUERIES[name]).fetchall()
    got = [tuple(r) for r in ours.collect()]
    assert len(got) == len(expected)
    assert _canon(got) == _canon(expected)
    assert ours.columns == [d[0] for d in duck.execute(QUERIES[name]).description]
