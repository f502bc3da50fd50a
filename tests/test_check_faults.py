"""Each check reports exactly the fault planted in small tables made up for the test."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.plans import checks, economics
from tests.helpers import by_key, count, frame

D = dt.date
NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
MONEY = ("revenue", "fee_total", "fee_boost", "cogs", "contribution_margin")
FACT = ("order_id string, line_index int, sku string, is_test_order boolean, is_order_partly_kept boolean, "
        "delivered_date date, rejected_date date, returned_date date, status_updated_at timestamp, loss_reason string, "
        "units_ordered int, units_delivered bigint, units_rejected bigint, units_returned bigint, "
        "units_rejected_defect bigint, units_returned_defect bigint, price_total decimal(18,2), "
        + ", ".join(f"{m} decimal(18,2)" for m in MONEY))
LEDGER = ("event_date date, sku string, outcome string, kept_instead string, orders bigint, units_delivered bigint, "
          "units_lost bigint, units_lost_defect bigint, " + ", ".join(f"{m} decimal(28,2)" for m in MONEY))
LINE = {"line_index": 0, "is_test_order": False, "is_order_partly_kept": True, "status_updated_at": NOON, "units_ordered": 1,
        "units_delivered": 0, "units_rejected": 0, "units_returned": 0, "units_rejected_defect": 0, "units_returned_defect": 0,
        **dict.fromkeys(MONEY, 0)}


def tables(**relations):
    return SimpleNamespace(params=Params(), **{name: lambda df=df: df for name, df in relations.items()})


def test_order_feeds_agree(spark):
    row = {"ordered_date": D(2025, 3, 1), "payment_type": "PREPAID", "is_test_order": False}
    ours = frame(spark, "order_id string, ordered_date date, payment_type string, is_test_order boolean",
                 [{"order_id": o, **row} for o in ("same", "missing", "date", "payment", "flag")])
    other = {"ordered_at": NOON, "payment_type": "PREPAID", "is_test_order": False}
    theirs = frame(spark, "order_id string, ordered_at timestamp, payment_type string, is_test_order boolean", [
        {"order_id": "same", **other}, {"order_id": "date", **other, "ordered_at": NOON + dt.timedelta(days=1)},
        {"order_id": "payment", **other, "payment_type": "POSTPAID"}, {"order_id": "flag", **other, "is_test_order": None}])
    found = checks.order_feeds_agree(tables(orders_latest=ours, business_orders_staged=theirs))
    assert {(r["order_id"], r["issue"]) for r in found.collect()} == {
        ("missing", "missing_in_business_orders"), ("date", "ordered_date"), ("payment", "payment_type"), ("flag", "test_flag")}


def test_substatuses_known(spark):
    reasons = frame(spark, "reason_rule string, order_substatus string", [
        {"reason_rule": "within_storage_window", "order_substatus": "USER_CHANGED_MIND"},
        {"reason_rule": "within_storage_window", "order_substatus": "NEW"},
        {"reason_rule": "arrival_is_handover", "order_substatus": "NEW"},
        {"reason_rule": "within_storage_window"}, {"reason_rule": "stated", "order_substatus": "OTHER"}])
    found = by_key(checks.substatuses_known(tables(cancellation_reasons=reasons)), "order_substatus")
    assert {k: (r["orders"], r["reason_rules"]) for k, r in found.items()} == {
        "NEW": (2, "arrival_is_handover,within_storage_window"), None: (1, "within_storage_window")}


def test_catalogue_checks(spark):
    as_of = D.fromisoformat(str(Params().as_of))
    seen = frame(spark, "sku string, is_in_catalogue boolean, last_snapshot_date date, category string", [
        {"sku": "listed", "is_in_catalogue": True, "last_snapshot_date": as_of},
        {"sku": "gone", "is_in_catalogue": False, "last_snapshot_date": as_of - dt.timedelta(days=7)},
        {"sku": "long gone", "is_in_catalogue": False, "last_snapshot_date": as_of - dt.timedelta(days=8)}])
    assert [r["sku"] for r in checks.recent_catalogue_deletions(tables(catalogue_last_seen=seen)).collect()] == ["gone"]
    offers = lambda newest: frame(spark, "snapshot_date date, sku string", [
        {"snapshot_date": D(2025, 3, day), "sku": f"s{i}"} for day, n in ((1, 5), (8, newest)) for i in range(n)])
    assert count(checks.catalogue_not_shrunk(tables(offers_staged=offers(4)))) == 0
    assert checks.catalogue_not_shrunk(tables(offers_staged=offers(3))).first().asDict() == {
        "snapshot_date": D(2025, 3, 8), "skus": 3, "prior_max": 5}


def test_product_checks(spark):
    products = frame(spark, "sku string, warehouse_sku string, product_type_code string, is_in_catalogue boolean", [
        {"sku": s, "warehouse_sku": f"w-{s}", "product_type_code": t, "is_in_catalogue": listed}
        for s, t, listed in (("a", "TS", True), ("b", "TS", True), ("c", "CP", True), ("d", "CP", True), ("e", "TS", False))])
    seen = frame(spark, "sku string, category string, is_in_catalogue boolean", [
        {"sku": s, "category": c, "is_in_catalogue": s != "e"} for s, c in zip("abcde", ("Shirts", "Shirts", "Caps", "Hats", "Caps"), strict=True)])
    found = checks.type_matches_category(tables(product_dim=products, catalogue_last_seen=seen)).collect()
    assert {(r["product_type_code"], r["category"]) for r in found} == {("CP", "Caps"), ("CP", "Hats")}
    parsed = frame(spark, "sku string, model_code string, product_type string, product_type_code string", [
        {"sku": s, "model_code": None if s in "de" else "TS-001", "product_type": "Cap", "product_type_code": "CP"} for s in "abcde"])
    assert [r["sku"] for r in checks.sku_codes_parse(tables(catalogue_last_seen=seen, sku_parse=parsed)).collect()] == ["d"]
    settled = frame(spark, "sku string, warehouse_sku string", [
        {"sku": "a", "warehouse_sku": "w-a"}, {"sku": "a", "warehouse_sku": "w-b"}, {"sku": "b"}])
    found = checks.warehouse_labels_resolve(tables(settlement_lines_staged=settled, product_dim=products)).collect()
    assert [tuple(r) for r in found] == [("a", "w-b")]


def test_one_cost_per_line(spark):
    sold = frame(spark, "order_id string, line_index int, units_delivered bigint", [
        {"order_id": o, "line_index": 0, "units_delivered": int(o != "refused")} for o in ("one", "two", "none", "refused")])
    costs = frame(spark, "order_id string, line_index int, sku string, delivered_date date, cost_valid_from date", [
        {"order_id": o, "line_index": 0, "sku": "s", "delivered_date": D(2025, 3, 1), "cost_valid_from": start}
        for o, start in (("one", D(2025, 1, 1)), ("two", D(2025, 1, 1)), ("two", D(2025, 2, 1)), ("none", None), ("refused", None))])
    found = by_key(checks.one_cost_per_line(tables(line_outcomes=sold, line_cost_as_of=costs)), "order_id")
    assert {o: r["versions"] for o, r in found.items()} == {"two": 2, "none": 0}


def test_loss_reason_coverage(spark):
    old = {**LINE, "loss_reason": "unknown"}
    late = dt.datetime.fromisoformat(f"{Params().as_of}T12:00:00+00:00") - dt.timedelta(days=6)
    fact = frame(spark, FACT, [{**old, "order_id": "open"}, {**old, "order_id": "test", "is_test_order": True},
                               {**old, "order_id": "known", "loss_reason": "not_collected"},
                               {**old, "order_id": "recent", "status_updated_at": late}])
    assert [r["order_id"] for r in checks.loss_reason_coverage(tables(order_line_fact=fact)).collect()] == ["open"]


def test_warehouse_checks(spark):
    sites = frame(spark, "warehouse_id int, warehouse_name string, warehouse_role string", [
        {"warehouse_id": 1, "warehouse_name": "Main", "warehouse_role": "fulfillment"},
        {"warehouse_id": 2, "warehouse_name": "Back", "warehouse_role": "returns"}])
    lines = frame(spark, "order_id string, warehouse_id int", [
        {"order_id": o, "warehouse_id": w} for o, w in (("a", 1), ("b", 2), ("b", 2), ("test", 2))])
    orders = frame(spark, "order_id string, is_test_order boolean", [{"order_id": o, "is_test_order": o == "test"} for o in ("a", "b", "test")])
    found = checks.no_shipments_from_returns(tables(warehouse_dim=sites, order_lines_staged=lines, orders_latest=orders))
    assert [tuple(r) for r in found.collect()] == [(2, "Back", 2, 1)]
    stock = frame(spark, "snapshot_date date, sku string, warehouse_name string, warehouse_id int, " + ", ".join(f"{c} bigint" for c in checks.UNIT_COLS), [
        {**dict.fromkeys(checks.UNIT_COLS, 0), "snapshot_date": D(2025, 3, day), "sku": "s", "warehouse_name": name, "warehouse_id": site, "units_fit": fit}
        for day, name, site, fit in ((1, "Main", 1, 5), (1, "Lost", None, 3), (2, "Lost", None, 0))])
    assert [(r["snapshot_date"], r["units_fit"]) for r in checks.no_units_excluded(tables(stock_pivot=stock)).collect()] == [(D(2025, 3, 1), 3)]
    assert [tuple(r) for r in checks.warehouses_resolve(tables(stock_pivot=stock)).collect()] == [("Lost", D(2025, 3, 1), D(2025, 3, 2), 2)]


def test_revenue_matches_settlement(spark):
    """An unpriced order is not missing, and half of 10.01 counts as 5.005."""
    settled = lambda *rows: frame(spark, "order_id string, event_type string, report_month date, total_after_discount decimal(18,2)", [
        {"order_id": o, "event_type": "delivered", "report_month": D(2025, month, 1), "total_after_discount": t} for o, month, t in rows])
    received = {**LINE, "delivered_date": D(2025, 3, 1), "units_delivered": 1}
    fact = frame(spark, FACT, [{**received, "order_id": "half", "units_ordered": 2, "units_rejected": 1, "price_total": 10.01},
                               {**received, "order_id": "unpriced"}])
    agree = settled(("half", 1, 5.01), ("unpriced", 1, 0))
    assert count(checks.revenue_matches_settlement(tables(settlement_lines_staged=agree, order_line_fact=fact))) == 0
    differ = settled(("half", 1, 6), ("unpriced", 1, 0), ("absent", 2, 0))
    found = by_key(checks.revenue_matches_settlement(tables(settlement_lines_staged=differ, order_line_fact=fact)), "month")
    assert {m.month: (float(r["fact_total"]), r["missing_orders"]) for m, r in found.items()} == {1: (5.01, 0), 2: (0, 1)}


@pytest.fixture(scope="module")
def sales(spark):
    """One order that kept one item and refused another, and the ledger that fits it."""
    day = D(2025, 3, 1)
    fact = frame(spark, FACT, [
        {**LINE, "order_id": "o", "sku": "kept", "delivered_date": day, "units_delivered": 1, "revenue": 10, "fee_total": 2,
         "fee_boost": 0.5, "cogs": 3, "contribution_margin": 5},
        {**LINE, "order_id": "o", "line_index": 1, "sku": "refused", "rejected_date": day, "units_rejected": 1, "fee_total": 1}])
    zero = {"event_date": day, "orders": 1, "units_delivered": 0, "units_lost": 0, "units_lost_defect": 0, **dict.fromkeys(MONEY, 0)}
    ledger = frame(spark, LEDGER, [
        {**zero, "sku": "kept", "outcome": "delivered", "units_delivered": 1, "revenue": 10, "fee_total": 2, "fee_boost": 0.5,
         "cogs": 3, "contribution_margin": 5},
        {**zero, "sku": "refused", "outcome": "unredeemed", "kept_instead": "other_item", "units_lost": 1, "fee_total": 1,
         "contribution_margin": -1}])
    return fact, ledger


@pytest.mark.parametrize(("check", "sku", "column"), [
    ("fees_counted_once", "refused", "fee_total"), ("kept_instead_covered", "refused", "units_lost"),
    ("losses_match_lines", "refused", "units_lost_defect"), ("ledger_matches_sales", "kept", "revenue")])
def test_ledger_reconciliations(sales, check, sku, column):
    fact, ledger = sales
    run = lambda ledger: getattr(checks, check)(tables(order_line_fact=fact, sales_ledger=ledger, daily_sales=economics.daily_sales(fact)))
    assert count(run(ledger)) == 0
    wrong = ledger.withColumn(column, F.when(F.col("sku") == sku, F.col(column) + 1).otherwise(F.col(column)).cast(ledger.schema[column].dataType))
    assert [r["sku"] for r in run(wrong).collect()] == [sku]
    assert sku in {r["sku"] for r in run(ledger.where(F.col("sku") != sku)).collect()}


def test_daily_sums_to_lines_knows_what_a_sale_is(sales):
    fact, _ = sales
    flagged = fact.withColumn("is_test_order", F.lit(True))
    found = checks.daily_sums_to_lines(tables(order_line_fact=flagged, daily_sales=economics.daily_sales(fact))).collect()
    assert [(r["sku"], r["issue"]) for r in found] == [("kept", "missing_in_lines")]


def test_fact_is_current(spark):
    spec = ("order_id string, line_index int, loss_reason string, loss_reason_is_inferred boolean, unit_cost decimal(18,4), "
            "line_status string, units_delivered bigint, fee_total decimal(18,2)")
    line = {"line_index": 0, "line_status": "delivered", "units_delivered": 1, "unit_cost": 3, "fee_total": 1}
    fresh = frame(spark, spec, [{**line, "order_id": o} for o in ("same", "new", "reason", "cost", "status")])
    stored = frame(spark, spec, [
        {**line, "order_id": "same"}, {**line, "order_id": "dropped"}, {**line, "order_id": "reason", "loss_reason": "unknown"},
        {**line, "order_id": "cost", "unit_cost": 2}, {**line, "order_id": "status", "line_status": "in_flight"}])
    assert {r["order_id"]: r["diagnosis"] for r in checks.fact_is_current(stored, fresh).collect()} == {
        "new": "missing_in_fact", "dropped": "missing_in_source", "reason": "stale_reason", "cost": "stale_cost", "status": "stale_status"}


def test_calendar_contiguous(spark):
    calendar = lambda *days: tables(calendar=frame(spark, "date_day date", [{"date_day": D(2025, 3, d)} for d in days]))
    assert count(checks.calendar_contiguous(calendar(1, 2, 3))) == 0
    assert count(checks.calendar_contiguous(calendar(1, 3))) == 1
    assert count(checks.calendar_contiguous(calendar(1, 2, 2, 4))) == 1
