"""Each relation with a DuckDB re-statement equals it at sf0.01."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from seamline import jobs
from seamline.oracle import oracle_queries
from seamline.plans.workspace import RAW_TABLES

QUERIES = oracle_queries()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{data_dir}/sf0.01/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_equals_sql(spark, data_dir, duck, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    res = duck.execute(QUERIES[name])
    names = [d[0] for d in res.description]
    assert names == cols
    want = Counter(tuple(norm(v) for v in row) for row in res.fetchall())
    assert got == want
