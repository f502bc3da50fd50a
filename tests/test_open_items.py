"""Claims, fees of failed orders, production and turnover on small tables made up for the test, and their laws."""

import datetime as dt

from pyspark.sql import functions as F

from seamline.plans import demand, economics, inventory, settlement
from seamline.plans.workspace import workspace
from tests.helpers import by_key, frame

D = dt.date


def test_goods_that_never_came_back(spark):
    line = {"is_test_order": False, "units_rejected": 0, "units_returned": 0}
    outcomes = frame(spark, "order_id string, sku string, is_test_order boolean, units_rejected bigint, units_returned bigint, "
                            "rejected_date date, returned_date date", [
        line | {"order_id": "1", "sku": "A", "units_rejected": 2, "rejected_date": D(2025, 3, 1)},
        line | {"order_id": "1", "sku": "A", "units_returned": 3, "returned_date": D(2025, 3, 9), "rejected_date": D(2025, 3, 2)},
        line | {"order_id": "2", "sku": "A", "units_rejected": 1, "is_test_order": True},
        line | {"order_id": "3", "sku": None, "units_rejected": 1, "is_test_order": None},
        line | {"order_id": "4", "sku": "A", "units_rejected": 1, "rejected_date": D(2025, 4, 1)},
        line | {"order_id": "5", "sku": "A", "units_rejected": 1, "rejected_date": D(2025, 3, 31)}, line | {"order_id": "6", "sku": "A"}])
    rows = frame(spark, "order_id string, sku string, event_type string, event_units int, report_month date", [
        {"order_id": o, "sku": s, "event_type": t, "event_units": n, "report_month": D(2025, m, 1)} for o, s, t, n, m in (
            ("1", "A", "unredeemed", 1, 2), ("1", "A", "returned", 1, 3), ("1", "A", "lost", 1, 3), ("1", "A", "delivered", 9, 3),
            ("1", "A", "returned", None, 3), ("1", "a", "returned", 9, 3), ("3", None, "returned", 1, 3))])
    found = settlement.missing_returns(outcomes, rows).collect()
    assert {tuple(r) for r in found} == {
        ("1", "A", 5, 2, 1, 2, D(2025, 3, 9), 22), ("3", None, 1, 0, 0, 1, None, None), ("5", "A", 1, 0, 0, 1, D(2025, 3, 31), 0)}


def test_what_to_produce(spark):
    plan = frame(spark, "sku string, is_restock_candidate boolean, units_available_sod bigint, units_kept_horizon double", [
        {"sku": s, "is_restock_candidate": c, "units_available_sod": n, "units_kept_horizon": u}
        for s, c, n, u in (("M", True, 2, 10.2), ("L", True, 0, 3.0), ("S", True, 4, 4.0), ("CAP", True, 0, 0.5), ("no", False, 0, 9.0))])
    products = frame(spark, "sku string, model_colour_code string, size string", [
        {"sku": s, "model_colour_code": "H-B-001", "size": s} for s in ("M", "L", "S")])
    today, before = D(2025, 9, 30), D(2025, 9, 29)
    network = frame(spark, "snapshot_date date, sku string, units_fit_at_returns bigint", [
        {"snapshot_date": today, "sku": "M", "units_fit_at_returns": 3}, {"snapshot_date": before, "sku": "L", "units_fit_at_returns": 9}])
    costs = frame(spark, "sku string, valid_from date, valid_to date, unit_cost decimal(18,4)", [
        {"sku": "M", "valid_from": before, "valid_to": today, "unit_cost": 1.2345}, {"sku": "M", "valid_from": D(2025, 1, 1), "unit_cost": 9},
        {"sku": "M", "valid_from": D(2025, 10, 1), "unit_cost": 8}, {"sku": "L", "valid_from": D(2025, 1, 1), "valid_to": before, "unit_cost": 7}])
    bounds = frame(spark, "latest_snapshot_date date", [{"latest_snapshot_date": today}])
    found = by_key(demand.production_order(plan, products, network, costs, bounds), "sku")
    get = lambda *names: {k: tuple(None if r[n] is None else float(r[n]) for n in names) for k, r in found.items()}
    assert get("units_coming_back", "batch_units", "batch_cost", "size_share") == {
        "M": (3, 6, 7.41, 6 / 9), "L": (0, 3, None, 3 / 9), "S": (0, 0, None, 0), "CAP": (0, 1, None, 1)}


def test_turnover_is_reported_by_sku_or_label(spark):
    products = frame(spark, "sku string, warehouse_sku string, is_in_catalogue boolean, product_type_code string, model_code string, size string", [
        {"sku": "a", "warehouse_sku": "L1", "is_in_catalogue": False}, {"sku": "b", "warehouse_sku": "L1", "is_in_catalogue": True, "size": "M"},
        {"sku": "c", "warehouse_sku": "L1", "is_in_catalogue": True}, {"sku": "d", "warehouse_sku": "a", "is_in_catalogue": True}])
    day, other = D(2025, 3, 1), D(2025, 4, 1)
    turnover = frame(spark, "report_date date, cluster_name string, sku string, units_on_stock int, avg_daily_units_sold decimal(12,6), storage_amount decimal(18,2)", [
        {"report_date": d, "cluster_name": c, "sku": s, "units_on_stock": n, "storage_amount": 2} for d, c, s, n in (
            (day, "W", "L1", 1), (day, "W", "b", 2), (day, "E", "a", 4), (other, "W", "x", None))])
    stock = frame(spark, "snapshot_date date, sku string, warehouse_id int, units_fit bigint", [
        {"snapshot_date": day, "sku": "b", "warehouse_id": i, "units_fit": 5} for i in (1, 2, 3)])
    sites = frame(spark, "warehouse_id int, cluster_name string", [{"warehouse_id": 1, "cluster_name": "W"}, {"warehouse_id": 2, "cluster_name": "W"}, {"warehouse_id": 3}])
    found = inventory.turnover_by_cluster(turnover, products, stock, sites).collect()
    assert {(r["report_date"], r["cluster_name"], r["sku"], r["size"], r["units_on_stock"], int(r["storage_amount"]), r["own_units"]) for r in found} == {
        (day, "W", "b", "M", 3, 4, 10), (day, "E", "a", None, 4, 2, 0), (other, "W", "x", None, 0, 2, None)}


def test_fees_and_storage_add_up(spark, data_dir):
    """On the sample tables, splitting by kind or cluster loses no money."""
    ws = workspace(spark, f"{data_dir}/sf0.01")
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    failed = ws.order_line_fact().dropDuplicates(["order_id", "line_index"]).where(economics.not_test() & (F.col("units_rejected") > 0)).where(
        ~F.col("order_status").isin(economics.RECEIVED_STATUSES) | (F.col("units_delivered") <= 0))
    assert total(ws.order_economics(), "fee_amount") == total(failed, "fee_total") > 0
    assert total(ws.turnover_by_cluster(), "storage_amount") == total(ws.monthly_turnover(), "storage_amount") > 0
    shares = ws.production_order().groupBy("model_colour_code").agg(F.sum("size_share").alias("s")).where("model_colour_code is not null").collect()
    assert shares and all(r["s"] is None or abs(r["s"] - 1) < 1e-9 for r in shares)
