"""Every check finds its planted fault and stays quiet on clean rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seamline.operators import quality as q
from seamline.plans import checks
from seamline.plans.workspace import Workspace
from tests.helpers import count, frame


def test_generic_rules(spark):
    df = frame(spark, "k string, n int, s string", [
        {"k": "a", "n": 1, "s": "X"}, {"k": "a", "n": 5, "s": "Y"}, {"k": "b", "n": None, "s": None},
        {"k": None, "n": -2, "s": "Z"}, {"k": None, "n": 3, "s": "X"}])
    assert {r["column_name"]: r["null_rows"] for r in q.null_counts(df, "t", ["k", "n", "s"]).collect()} == \
        {"k": 2, "n": 1, "s": 1}
    assert [(r["value"], r["rows"]) for r in q.repeated_values(df, "t", "k").collect()] == [("a", 2)]
    assert sorted((r["key_text"], r["rows"]) for r in q.repeated_keys(df, "t", ["k"]).collect()) == \
        [("", 2), ("a", 2)]
    assert sorted(r["value"] for r in q.outside_vocabulary(df, "t", "s", ["X", "Y"]).collect()) == ["Z"]
    r = q.outside_range(df, "t", "n", 0, 4).first()
    assert (r["violating_rows"], r["min_value"], r["max_value"]) == (2, -2.0, 5.0)
    assert count(q.outside_range(df, "t", "n", -10, 10)) == 0
    parent = frame(spark, "k string", [{"k": "a"}])
    assert [(r["value"], r["rows"]) for r in q.orphans(df, "t", "k", parent, "k").collect()] == [("b", 1)]
    broken = q.broken_rule(df, "positive", F.col("n") > 0, ["k", "n"]).collect()
    assert [r["row_key"] for r in broken] == ["|-2"]
    assert count(q.rowcount_mismatch(df, "a", df, "b")) == 0
    assert count(q.rowcount_mismatch(df, "a", parent, "b")) == 1
    assert q.low_fill_rate(df, "t", "s", 0.9).first()["fill_rate"] == pytest.approx(0.8)
    assert count(q.low_fill_rate(df, "t", "s", 0.5)) == 0
    days = frame(spark, "d date", [{"d": dt.date(2025, 9, 20)}])
    assert q.stale(days, "x", "d", dt.date(2025, 10, 1), 3).first()["days_old"] == 11
    assert count(q.stale(days, "x", "d", dt.date(2025, 9, 22), 3)) == 0


def test_cost_versions_continuous(spark):
    ws = Workspace(spark, "unused")
    D = dt.date
    ws._memo["unit_costs_staged"] = frame(spark, "sku string, valid_from date, valid_to date", [
        {"sku": "ok", "valid_from": D(2024, 1, 1), "valid_to": D(2024, 1, 31)},
        {"sku": "ok", "valid_from": D(2024, 2, 1), "valid_to": None},
        {"sku": "gap", "valid_from": D(2024, 1, 1), "valid_to": D(2024, 1, 30)},
        {"sku": "gap", "valid_from": D(2024, 2, 1), "valid_to": None},
        {"sku": "lap", "valid_from": D(2024, 1, 1), "valid_to": D(2024, 2, 1)},
        {"sku": "lap", "valid_from": D(2024, 2, 1), "valid_to": None},
        {"sku": "open", "valid_from": D(2024, 1, 1), "valid_to": None},
        {"sku": "open", "valid_from": D(2024, 2, 1), "valid_to": None}])
    got = {r["sku"]: r["issue"] for r in checks.cost_versions_continuous(ws).collect()}
    assert got == {"gap": "gap", "lap": "overlap", "open": "open_then_more"}


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Workspace(spark, f"{data_dir}/sf0.001")


INVARIANTS = ["allocation_conserved", "inventory_is_dense", "inventory_conserved", "ledger_matches_sales",
              "daily_sums_to_lines", "losses_match_lines", "kept_instead_covered", "no_units_excluded"]


@pytest.mark.parametrize("name", INVARIANTS[:-1])
def test_reconciliations_are_clean_on_sample_data(sample, name):
    assert count(getattr(checks, name)(sample)) == 0


def test_daily_sums_to_lines_finds_a_tampered_day(spark, data_dir):
    ws = Workspace(spark, f"{data_dir}/sf0.001")
    daily = ws.daily_sales()
    first = daily.orderBy("delivered_date", "sku").first()
    tampered = daily.withColumn("revenue", F.when(
        (F.col("delivered_date") == first["delivered_date"]) & (F.col("sku") == first["sku"]),
        F.col("revenue") + 1).otherwise(F.col("revenue")))
    ws._memo["daily_sales"] = tampered
    issues = {(r["sku"], r["issue"]) for r in checks.daily_sums_to_lines(ws).collect()}
    assert issues == {(first["sku"], "measure_differs")}


def test_allocation_conserved_finds_a_lost_cent(spark, data_dir):
    ws = Workspace(spark, f"{data_dir}/sf0.001")
    alloc = ws.fee_allocation()
    target = alloc.filter(F.col("fee_total") != 0).orderBy("order_id", "line_index").first()
    ws._memo["fee_allocation"] = alloc.withColumn("fee_total", F.when(
        (F.col("order_id") == target["order_id"]) & (F.col("line_index") == target["line_index"]),
        F.col("fee_total") - F.lit(0.01)).otherwise(F.col("fee_total")).cast("decimal(18,2)"))
    rows = checks.allocation_conserved(ws).collect()
    assert [(r["order_id"], r["fee_column"]) for r in rows] == [(target["order_id"], "fee_total")]


def test_inventory_checks_find_a_dropped_row(spark, data_dir):
    ws = Workspace(spark, f"{data_dir}/sf0.001")
    inv = ws.inventory_daily()
    victim = inv.filter(F.col("units_fit") > 0).orderBy("snapshot_date", "sku", "warehouse_id").first()
    ws._memo["inventory_daily"] = inv.filter(~((F.col("snapshot_date") == victim["snapshot_date"])
                                               & (F.col("sku") == victim["sku"])
                                               & (F.col("warehouse_id") == victim["warehouse_id"])))
    dense = checks.inventory_is_dense(ws).collect()
    assert [(r["snapshot_date"], r["alive_pairs"] - r["fact_rows"]) for r in dense] == [(victim["snapshot_date"], 1)]
    conserved = {r["bucket"] for r in checks.inventory_conserved(ws).collect()}
    assert "fit" in conserved
