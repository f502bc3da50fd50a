"""Incremental restatement of the order-line fact on the sample tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from seamline.functions.columns import instant
from seamline.plans import checks
from seamline.plans.incremental import FactStore, refresh_order_line_fact
from seamline.plans.workspace import LOOKUPS, RAW_TABLES, Workspace

KEY = ["order_id", "line_index"]
COLS = ["line_status", "units_delivered", "loss_reason", "revenue", "fee_total", "cogs", "contribution_margin",
        "unit_cost"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*KEY, *COLS).collect())


def batch(spark, sf_dir, upto, after=None):
    tables = {}
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        tables[name] = df if upto is None else df.filter(instant("_LOADED_AT") <= F.lit(upto).cast("timestamp"))
    for name in ("orders_stats", "business_orders"):
        if after is not None:
            tables[name] = tables[name].filter(instant("_LOADED_AT") > F.lit(after).cast("timestamp"))
    for name in LOOKUPS:
        tables[name] = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return Workspace(spark, sf_dir, tables=tables)


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_empty_target_is_a_full_build(spark, sample):
    store = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-"))
    ws = batch(spark, sample, None)
    refresh_order_line_fact(ws, store, dt.datetime(2025, 10, 2))
    assert rows(store.read()) == rows(ws.order_line_fact_fresh())
    assert store.last_run_time() == dt.datetime(2025, 10, 2)


def test_uncommitted_run_is_invisible_and_rerun_is_clean(spark, sample):
    store = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-"))
    ws = batch(spark, sample, None)
    refresh_order_line_fact(ws, store, dt.datetime(2025, 10, 2))
    before = rows(store.read())
    # a run that wrote data but stopped before its commit leaves an unreferenced folder only
    ws.order_line_fact_fresh().write.parquet(f"{store.root}/data/run=stopped")
    assert rows(store.read()) == before
    refresh_order_line_fact(ws, store, dt.datetime(2025, 10, 3))
    assert rows(store.read()) == before


def test_cost_reload_restates_every_order(spark, sample):
    store = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-"))
    cogs_loads = sorted(r[0] for r in spark.read.parquet(f"{sample}/cogs_by_sku.parquet")
                        .select(instant("_LOADED_AT")).distinct().collect())
    before_reload = cogs_loads[-1] - dt.timedelta(seconds=1)
    refresh_order_line_fact(batch(spark, sample, before_reload), store, before_reload)
    full = batch(spark, sample, None)
    refresh_order_line_fact(full, store, dt.datetime(2025, 10, 2))
    diagnosis = {r["diagnosis"] for r in checks.fact_is_current(store.read(), full.order_line_fact_fresh()).collect()}
    assert "stale_cost" not in diagnosis and "missing_in_fact" not in diagnosis


def test_replayed_loads_equal_a_full_rebuild(spark, data_dir):
    """Orders exported again under an old status time are restated too."""
    sample = f"{data_dir}/sf0.01"
    loads = sorted(r[0] for r in spark.read.parquet(f"{sample}/orders_stats.parquet").select(instant("_LOADED_AT")).distinct().collect())
    store = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-"))
    for cut in (loads[len(loads) // 2], loads[-2]):
        refresh_order_line_fact(batch(spark, sample, cut), store, cut)
    full = batch(spark, sample, None)
    refresh_order_line_fact(full, store, dt.datetime(2025, 10, 2))
    assert checks.fact_is_current(store.read(), full.order_line_fact_fresh()).collect() == []
    assert rows(store.read()) == rows(full.order_line_fact_fresh())


def test_a_refresh_needs_the_new_loads_only(spark, data_dir):
    """Without the older order files, the fact still equals a full rebuild, and untouched months stay closed."""
    sample = f"{data_dir}/sf0.01"
    loads = sorted(r[0] for r in spark.read.parquet(f"{sample}/business_orders.parquet").select(instant("_LOADED_AT")).distinct().collect())
    store, last = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-")), None
    cuts = (loads[len(loads) // 3], loads[-3], loads[-2], dt.datetime(2025, 10, 2))
    for cut in cuts:
        summary = refresh_order_line_fact(batch(spark, sample, cut, after=last), store, cut)
        last = cut
        if cut == loads[-2]:
            assert len(summary["months_rewritten"]) < summary["partitions"]
    assert rows(store.read()) == rows(batch(spark, sample, None).order_line_fact_fresh())


def test_restated_lines_are_stored_once(spark, sample, monkeypatch):
    stored, persist = [], Workspace.persist
    monkeypatch.setattr(Workspace, "persist", lambda ws, name, *rest: stored.append(name) or persist(ws, name, *rest))
    store = FactStore(spark, tempfile.mkdtemp(prefix="seamline-fact-"))
    ws = batch(spark, sample, None)
    refresh_order_line_fact(ws, store, dt.datetime(2025, 10, 2))
    assert "order_lines_staged" in stored and "order_line_fact" not in stored
    assert rows(store.read()) == rows(ws.order_line_fact_fresh())
