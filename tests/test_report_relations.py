"""Reports and their inputs against results worked out by hand on small tables made up for the test."""

import datetime as dt

import pytest

from seamline.plans import analyses, demand, dimensions, economics, inventory
from seamline.sources.declared import landed_columns
from tests.helpers import by_key, frame

D = dt.date
UNITS = ", ".join(f"{c} bigint" for c in inventory.UNIT_COLS)
NO_UNITS = dict.fromkeys(inventory.UNIT_COLS, 0)


def march(day):
    return D(2025, 3, day)


def noon(day):
    return dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)


def test_daily_sales_and_demand(spark):
    money = ("revenue", "fee_total", "fee_boost", "cogs", "contribution_margin")
    line = {"sku": "s", "ordered_date": march(1), "is_test_order": False, "line_status": "delivered", "units_ordered": 1,
            "units_delivered": 0, "units_rejected": 0, "units_returned": 0, **dict.fromkeys(money, 0)}
    fact = frame(spark, "order_id string, sku string, ordered_date date, delivered_date date, is_test_order boolean, "
                 "line_status string, units_ordered int, units_delivered bigint, units_rejected bigint, units_returned bigint, "
                 + ", ".join(f"{m} decimal(18,2)" for m in money), [
        {**line, "order_id": "a", "delivered_date": march(4), "units_ordered": 2, "units_delivered": 1, "units_rejected": 1, "revenue": 10, "fee_total": 2},
        {**line, "order_id": "a", "delivered_date": march(4), "units_delivered": 1, "revenue": 5},
        {**line, "order_id": "b", "delivered_date": march(4), "units_returned": 1},
        {**line, "order_id": "c", "line_status": "in_flight", "units_ordered": 3, "units_delivered": 3},
        {**line, "order_id": "d", "line_status": "cancelled"},
        {**line, "order_id": "test", "delivered_date": march(4), "units_delivered": 1, "is_test_order": True},
        {**line, "order_id": "unflagged", "delivered_date": march(4), "units_delivered": 1, "is_test_order": None}])
    sold, = economics.daily_sales(fact).collect()
    assert (sold["orders"], sold["lines"], sold["units_ordered"], sold["units_delivered"]) == (1, 2, 3, 2)
    assert (sold["delivered_date"], float(sold["revenue"]), float(sold["fee_total"])) == (march(4), 15, 2)
    asked, = economics.demand_buckets(fact).collect()
    assert {k: v for k, v in asked.asDict().items() if k not in ("sku", "ordered_date")} == {
        "units_ordered": 9, "units_kept": 3, "units_unredeemed": 1, "units_returned": 1, "units_in_flight": 3, "units_cancelled": 1, "orders": 5}


def test_stock_by_warehouse_and_network(spark):
    sites = frame(spark, "warehouse_id int, warehouse_name string, is_current boolean", [
        {"warehouse_id": i, "warehouse_name": n, "is_current": True} for i, n in ((1, "Main"), (2, "Back"), (3, "New"))])
    levels = frame(spark, "snapshot_date date, sku string, reported_sku string, warehouse_name string, stock_type string, units int", [
        {"snapshot_date": march(1), "sku": "s", "reported_sku": label, "warehouse_name": site, "stock_type": kind, "units": n}
        for label, site, kind, n in (("w1", "Main", "FIT", 4), ("w2", "Main", "FIT", 2), ("w1", "Main", "AVAILABLE", 5), ("w1", "Main", "DEFECT", 2),
                                     ("w1", "Back", "FIT", 4), ("w1", "Back", "AVAILABLE", 4), ("w1", "Elsewhere", None, None))])
    pivot = inventory.stock_pivot(levels, sites)
    assert {n: (r["warehouse_id"], r["units_fit"], r["units_available"], r["units_defect"], r["is_out_of_stock"]) for n, r in by_key(pivot, "warehouse_name").items()} == {
        "Main": (1, 6, 5, 2, False), "Back": (2, 4, 4, 0, False), "Elsewhere": (None, 0, 0, 0, True)}
    roles = frame(spark, "warehouse_id bigint, cluster_name string, warehouse_role string", [
        {"warehouse_id": 1, "cluster_name": "West", "warehouse_role": "fulfillment"}, {"warehouse_id": 2, "cluster_name": "West", "warehouse_role": "returns"}])
    warehouses = dimensions.warehouse_dim(sites, roles, pivot)
    assert {i: (r["warehouse_role"], r["is_returns_warehouse"], r["first_stock_date"]) for i, r in by_key(warehouses, "warehouse_id").items()} == {
        1: ("fulfillment", False, march(1)), 2: ("returns", True, march(1)), 3: ("unknown", False, None)}
    network, = inventory.network_stock(pivot.where("warehouse_id is not null"), warehouses).collect()
    assert tuple(network)[2:] == (5, 6, 0, 2, 4)


def test_size_runs_availability_and_stock_ratios(spark):
    products = frame(spark, "sku string, model_colour_code string, product_type_code string, size string, is_in_catalogue boolean", [
        {"sku": "S", "model_colour_code": "m", "product_type_code": "TS", "size": "S", "is_in_catalogue": True},
        {"sku": "M", "model_colour_code": "m", "product_type_code": "TS", "size": "M", "is_in_catalogue": True},
        {"sku": "L", "model_colour_code": "m", "product_type_code": "TS", "size": "L", "is_in_catalogue": False},
        {"sku": "x", "product_type_code": "TS"}])
    stock = {1: (True, True, False), 2: (True, False, False), 3: (True, None, False)}
    days = frame(spark, "date_day date, sku string, is_report_missing boolean, is_in_stock boolean, is_stockout_day boolean, is_demand_known boolean, units_ordered bigint", [
        {"date_day": march(day), "sku": sku, "is_report_missing": held is None, "is_in_stock": held, "is_stockout_day": None if held is None else not held and sku == "M",
         "is_demand_known": True, "units_ordered": n}
        for day, row in stock.items() for sku, held, n in zip("SMLx", (*row, True), (2, 3, 0, 7), strict=True)])
    runs = inventory.size_runs(days, products)
    assert {d.day: (r["sizes_listed"], r["sizes_in_stock"], r["sizes_today"], r["is_full_run"], r["is_sized"]) for d, r in by_key(runs, "date_day").items()} == {
        1: (3, 2, 2, True, True), 2: (3, 1, 2, False, True), 3: (3, None, 2, None, True)}
    velocity = frame(spark, "sku string, velocity_recent double", [{"sku": "M", "velocity_recent": 1.5}])
    history = inventory.availability_history(days, products, runs, velocity)
    found = {(d.day, s): r for (d, s), r in by_key(history, "date_day", "sku").items()}
    assert {s: found[1, s]["mcc_full_run_units_ordered"] for s in "SMLx"} == {"S": 5, "M": 5, "L": 5, "x": 0}
    assert {k: found[2, k]["stock_state"] for k in "SMLx"} == {"S": "in_stock", "M": "stockout", "L": "not_delivered", "x": "in_stock"}
    assert (found[2, "M"]["expected_lost_units"], found[3, "M"]["expected_lost_units"], found[3, "M"]["stock_state"]) == (1.5, None, "no_report")
    ratios, = demand.stock_kpis(history).collect()
    # Units ordered on days in stock, over those days: S 2+2+2, M 3, x 7+7+7.
    assert (ratios["month"], ratios["lost_units"]) == (march(1), 1.5)
    assert ratios["velocity_per_evidence_day"] == pytest.approx(30 / 7)
    assert ratios["full_run_size_share"] == pytest.approx(5 / 15)


def test_monthly_turnover_marks_unbilled_storage(spark):
    rows = frame(spark, "report_date date, sku string, cluster_name string, turnover_days decimal(18,2), has_sales boolean, units_on_stock int, "
                 "avg_daily_units_sold decimal(18,2), storage_amount decimal(18,2)", [
        {"report_date": march(31), "sku": "billed", "storage_amount": 4}, {"report_date": march(31), "sku": "free"}])
    assert {s: (r["month"], float(r["storage_amount"]), r["is_storage_billed"]) for s, r in by_key(inventory.monthly_turnover(rows), "sku").items()} == {
        "billed": (march(1), 4, True), "free": (march(1), 0, False)}


def test_revenue_against_settlement(spark):
    """Half of 10.01 is 5.005 exactly, which rounds to 5.01."""
    outcomes = frame(spark, "order_id string, line_index int, order_status string, units_ordered int, units_rejected bigint, units_returned bigint", [
        {"order_id": o, "line_index": 0, "order_status": s, "units_ordered": 2, "units_rejected": 1, "units_returned": 0}
        for o, s in (("half", "DELIVERED"), ("unsettled", "DELIVERED"), ("cancelled", "CANCELLED_IN_DELIVERY"))])
    lines = frame(spark, "order_id string, line_index int, price_buyer_total decimal(18,2), price_marketplace_total decimal(18,2), cashback_total decimal(18,2)", [
        {"order_id": "half", "line_index": 0, "price_buyer_total": 10.01}, {"order_id": "unsettled", "line_index": 0, "price_buyer_total": 8, "price_marketplace_total": 2, "cashback_total": 4}])
    coupons = frame(spark, "order_id string, subsidy_coupons decimal(28,2)", [{"order_id": "unsettled", "subsidy_coupons": 1}])
    orders = frame(spark, "order_id string, order_status string, status_updated_at timestamp", [
        {"order_id": o, "order_status": "DELIVERED", "status_updated_at": noon(5)} for o in ("half", "unsettled", "unknown")])
    settlement = frame(spark, "order_id string, event_type string, report_month date, total_before_discount decimal(18,2), total_after_discount decimal(18,2), event_date date", [
        {"order_id": o, "event_type": kind, "report_month": march(1), "total_before_discount": t, "total_after_discount": t, "event_date": march(2)}
        for o, kind, t in (("half", "delivered", 4), ("half", "shipped", 99), ("unknown", "delivered", 6))])
    settled, ordered = analyses.settlement_side(settlement), analyses.order_side(outcomes, lines, coupons)
    month, = analyses.revenue_candidates(settled, ordered, orders).collect()
    assert (month["month"], month["orders"], month["missing_in_settlement"], month["missing_in_orders"]) == ("2025-03", 3, 1, 1)
    assert [str(month[f"c{i}_total"]) for i in range(1, 5)] == ["9.01", "11.01", "12.01", "10.01"]
    assert (float(month["settlement_total"]), str(month["gap_pct_c4"])) == (10, "0.10")
    gaps = analyses.worst_order_gaps(settled, ordered, orders)
    assert {o: (str(r["gap"]), r["gap_rank"]) for o, r in by_key(gaps, "order_id").items()} == {
        "unknown": ("-6.00", 1), "unsettled": ("5.00", 2), "half": ("1.01", 3)}
    assert [tuple(r) for r in analyses.receipt_lag(settled, ordered, orders).collect()] == [("DELIVERED", 3, 1)]


def test_status_combinations(spark):
    outcomes = frame(spark, "order_id string, order_status string, is_final boolean, units_ordered int, units_rejected bigint, units_returned bigint, line_status string", [
        {"order_id": o, "order_status": "DELIVERED", "is_final": True, "units_ordered": 2, "units_rejected": r, "units_returned": b, "line_status": "x"}
        for o, r, b in (("a", 0, 0), ("a", 0, 0), ("b", 1, 1), ("c", 1, 0))])
    found = by_key(analyses.status_combinations(outcomes), "has_rejected", "has_returned", "all_back")
    assert {k: (r["lines"], r["orders"]) for k, r in found.items()} == {(False, False, False): (2, 1), (True, True, True): (1, 1), (True, False, False): (1, 1)}


def test_report_gaps(spark):
    levels = frame(spark, "snapshot_date date, stock_type string", [
        {"snapshot_date": march(d), "stock_type": t} for d, t in ((1, "FIT"), (1, "FIT"), (2, "FIT"), (5, None))])
    assert [tuple(r) for r in analyses.report_gaps(levels).collect()] == [(march(3), march(4), 2, 1, 1.0, 2, 0.25)]


def test_orders_against_stock_reports(spark):
    pivot = frame(spark, f"snapshot_date date, sku string, {UNITS}", [
        {**NO_UNITS, "snapshot_date": march(d), "sku": "s", "units_fit": 5, "units_available": free, "units_freeze": 5 - free} for d, free in ((1, 5), (2, 4), (3, 4))])
    outcomes = frame(spark, "order_id string, line_index int, sku string, ordered_date date, is_test_order boolean, units_ordered int", [
        {"order_id": "a", "line_index": 0, "sku": "s", "ordered_date": march(2), "is_test_order": False, "units_ordered": 1}])
    found = by_key(analyses.snapshot_offset(pivot, outcomes), "offset")
    assert {o: (r["available_fell_share"], r["reserved_matches_units_share"], r["baseline_available_fell_share"]) for o, r in found.items()} == {
        0: (1.0, 1.0, 0.0), 1: (0.0, 0.0, 0.0)}
    large = outcomes.selectExpr("order_id", "line_index", "sku", "date'2025-03-01' as ordered_date", "is_test_order", "6 as units_ordered")
    found = by_key(analyses.stock_covers_orders(pivot, large), "lag")
    assert {g: (r["lines_unknown"], r["lines_beyond"], r["share_beyond"], r["lines_beyond_launch"]) for g, r in found.items()} == {
        0: (0, 1, 1.0, 1), 1: (1, 0, None, 0)}


def test_sales_ratios(spark):
    money = ("revenue", "fee_total", "fee_boost", "contribution_margin")
    ledger = frame(spark, "event_date date, product_type_code string, outcome string, units_delivered bigint, units_lost bigint, " + ", ".join(f"{m} decimal(28,2)" for m in money), [
        {"event_date": march(4), "product_type_code": "TS", "outcome": "delivered", "units_delivered": 2, "units_lost": 0, "revenue": 20, "fee_total": 4, "fee_boost": 1, "contribution_margin": 9},
        {"event_date": march(5), "product_type_code": "TS", "outcome": "unredeemed", "units_delivered": 0, "units_lost": 2, "revenue": 0, "fee_total": 1, "fee_boost": 1, "contribution_margin": -1}])
    fact = frame(spark, "sku string, is_test_order boolean, delivered_date date, rejected_date date, status_updated_at timestamp, units_delivered bigint, units_rejected bigint, "
                 "loss_reason_is_inferred boolean, cogs decimal(18,2), cogs_estimated decimal(18,2)", [
        {"sku": "s", "is_test_order": False, "delivered_date": march(4), "units_delivered": 2, "units_rejected": 0, "cogs": 8, "cogs_estimated": 2},
        {"sku": "s", "is_test_order": False, "status_updated_at": noon(5), "units_delivered": 0, "units_rejected": 1, "loss_reason_is_inferred": True, "cogs": 0, "cogs_estimated": 0}])
    products = frame(spark, "sku string, product_type_code string", [{"sku": "s", "product_type_code": "TS"}])
    ratios, = economics.sales_kpis(ledger, fact, products).collect()
    assert tuple(ratios) == ("TS", march(1), 0.4, 0.25, 10.0, 0.5, 0.5, 0.05, 0.25)


def test_freshness_and_schema_drift(spark, tmp_path):
    loaded = lambda text: frame(spark, "_LOADED_AT string, A string", [{"_LOADED_AT": "2025-01-01T00:00:00Z"}, {"_LOADED_AT": text}])
    raw = {"new": loaded("2025-03-09T12:00:00Z"), "late": loaded("2025-03-07T00:00:00Z"), "old": loaded("2025-03-01T00:00:00Z")}
    found = analyses.source_freshness(raw, dt.datetime(2025, 3, 10), dict.fromkeys(raw, (2, 7)))
    assert {t: (r["age_hours"], r["status"]) for t, r in by_key(found, "table_name").items()} == {"new": (12, "pass"), "late": (72, "warn"), "old": (216, "error")}
    raw["new"].write.parquet(str(tmp_path / "declared.parquet"))
    raw["new"].write.parquet(str(tmp_path / "surprise.parquet"))
    raw["new"].select("A").write.parquet(str(tmp_path / "lookup.parquet"))
    drift = analyses.schema_drift(spark, landed_columns(spark, str(tmp_path)), {"declared": ["a ", "B"]})
    assert {tuple(r) for r in drift.collect()} == {("declared", "B", "absent"), ("surprise", "A", "unknown_table")}
