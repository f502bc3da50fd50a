"""Staging on small raw rows built here (all values invented for the tests)."""

import json

import pytest

from seamline.plans import staging
from tests.helpers import by_key, frame

ORDERS = ("ID string, PARTNERORDERID string, CREATIONDATE string, STATUSUPDATEDATE string, STATUS string, "
          "PAYMENTTYPE string, BUYERTYPE string, CURRENCY string, FAKE string, DELIVERYREGION string, ITEMS string, "
          "COMMISSIONS string, PAYMENTS string, SUBSIDIES string, _LOADED_AT string, _SOURCE_FILE string")


def item(sku, count=1, prices=None, details=None, quoted=False):
    q = (lambda v: str(v)) if quoted else (lambda v: v)
    return {"shopSku": sku, "marketSku": "1", "offerName": "Тест", "count": q(count), "bidFee": q(1.5),
            "warehouse": {"id": q(7), "name": "Main"}, "prices": prices, "details": details or []}


def order_row(oid, items, loaded, source, status="DELIVERED", fake="false", commissions=None):
    return {"ID": oid, "CREATIONDATE": "2025-01-02", "STATUSUPDATEDATE": "2025-01-05T00:30:00.5+03:00",
            "STATUS": status, "FAKE": fake, "DELIVERYREGION": json.dumps({"id": "213", "name": "X"}),
            "ITEMS": json.dumps(items, ensure_ascii=False), "COMMISSIONS": json.dumps(commissions or []),
            "_LOADED_AT": loaded, "_SOURCE_FILE": source}


def test_newest_export_wins_before_unnesting(spark):
    early = "2025-04-03T06:00:00.000000Z"
    late = "2025-10-01T06:00:00.000000Z"
    prices = [{"type": "BUYER", "costPerItem": "100.50", "total": "201.00"},
              {"type": "MARKETPLACE", "costPerItem": 5, "total": 10},
              {"type": "MARKETPLACE", "costPerItem": 7, "total": 14}]
    rows = [
        order_row("1", [item("A", 2, prices), item("B")], early, "orders_stats/2025-04-03/q1.jsonl"),
        # the re-export dropped line B; a copy of the same row was landed twice
        order_row("1", [item("A", 2, prices)], late, "orders_stats/2025-10-01/q1.jsonl", status="RETURNED"),
        order_row("1", [item("A", 2, prices)], late, "orders_stats/2025-10-01/q1.jsonl", status="RETURNED"),
        order_row("2", [item("C", "3", None, quoted=True)], early, "orders_stats/2025-04-03/q1.jsonl", fake="TRUE"),
    ]
    raw = staging.order_documents(frame(spark, ORDERS, rows))
    orders = by_key(staging.orders_latest(frame(spark, ORDERS, rows)), "order_id")
    assert orders["1"]["order_status"] == "RETURNED" and orders["2"]["is_test_order"] is True
    assert str(orders["1"]["status_updated_at"]) == "2025-01-04 21:30:00.500000"
    assert orders["1"]["delivery_region_id"] == 213
    lines = by_key(staging.order_lines_staged(raw), "order_id", "line_index")
    assert set(lines) == {("1", 0), ("2", 0)}
    a = lines[("1", 0)]
    assert (str(a["price_buyer_total"]), str(a["price_buyer_per_item"]), str(a["price_marketplace_total"])) == \
        ("201.00", "100.50", "14.00")
    assert a["cashback_total"] is None and a["warehouse_id"] == 7 and str(a["bid_fee"]) == "1.50"
    c = lines[("2", 0)]
    assert c["units_ordered"] == 3 and c["price_buyer_total"] is None


def test_events_fees_two_levels_deep(spark):
    details = [{"itemStatus": "REJECTED", "itemCount": 1, "updateDate": None, "stockType": "FIT"},
               {"itemStatus": "RETURNED", "itemCount": "2", "updateDate": "2025-02-01", "stockType": "DEFECT"}]
    rows = [order_row("1", [item("A"), item("B", details=details)], "2025-04-03T06:00:00Z", "f.jsonl",
                      commissions=[{"type": "FEE", "actual": "-1.25"}, {"type": "NEW", "actual": 3}])]
    raw = staging.order_documents(frame(spark, ORDERS, rows))
    events = by_key(staging.order_line_events_staged(raw), "line_index", "event_index")
    assert set(events) == {(1, 0), (1, 1)}
    assert events[(1, 0)]["event_date"] is None and events[(1, 1)]["units"] == 2
    fees = by_key(staging.order_fees_staged(raw), "fee_index")
    assert str(fees[0]["amount"]) == "-1.25" and fees[1]["fee_type"] == "NEW"


COGS = ("SKU string, COST_BASIS string, VALID_FROM string, VALID_TO string, UNIT_COST string, IS_ESTIMATE string, "
        "HAS_COST_BREAKDOWN string, COST_MATERIALS string, COST_MANUFACTURING string, COST_PRINT string, "
        "COST_LABEL string, COST_PACKAGING string, COST_SHIPPING string, COST_OTHER string, "
        "_LOADED_AT string, _SOURCE_FILE string")


def test_newest_cost_file_wins_as_a_whole(spark):
    old = {"_LOADED_AT": "2025-01-01T00:00:00Z", "_SOURCE_FILE": "finance/cogs/2025-01-01/c.csv"}
    new = {"_LOADED_AT": "2025-06-01T00:00:00Z", "_SOURCE_FILE": "finance/cogs/2025-06-01/c.csv"}
    rows = [{"SKU": "A", "VALID_FROM": "2024-01-01", "UNIT_COST": "1.5", "COST_BASIS": "batch_actual", **old},
            {"SKU": "B", "VALID_FROM": "2024-01-01", "UNIT_COST": "2", "COST_BASIS": "plan_2024", **old},
            {"SKU": "A", "VALID_FROM": "2024-01-01", "VALID_TO": "", "UNIT_COST": "1.75", "IS_ESTIMATE": "false",
             "COST_BASIS": "batch_actual", **new}]
    out = staging.unit_costs_staged(frame(spark, COGS, rows)).collect()
    assert [(r["sku"], str(r["unit_cost"]), r["valid_to"]) for r in out] == [("A", "1.7500", None)]


def test_uncastable_cost_fails_the_job(spark):
    rows = [{"SKU": "A", "VALID_FROM": "2024-01-01", "UNIT_COST": "1,5", "COST_BASIS": "batch_actual",
             "_LOADED_AT": "2025-01-01T00:00:00Z", "_SOURCE_FILE": "c.csv"}]
    with pytest.raises(Exception, match="uncastable"):
        staging.unit_costs_staged(frame(spark, COGS, rows)).collect()


STOCK = ("SHOP_SKU string, ARTICLE string, WAREHOUSE string, VALID string, AVAILABLE_FOR_ORDER string, "
         "RESERVED string, QUARANTINE string, DEFECT string, EXPIRED string, UTILIZATION string, "
         "_LOADED_AT string, _SOURCE_FILE string")


def test_stock_unpivot_keeps_empty_pairs_and_newest_load(spark):
    first = {"_LOADED_AT": "2025-01-02T06:00:00Z", "_SOURCE_FILE": "stock_reports/2025-01-02/2025-01-01/s.csv"}
    again = {"_LOADED_AT": "2025-01-05T06:00:00Z", "_SOURCE_FILE": "stock_reports/2025-01-05/2025-01-01/s.csv"}
    zero = {"VALID": "0", "AVAILABLE_FOR_ORDER": "0", "RESERVED": "", "QUARANTINE": "x", "DEFECT": "0",
            "EXPIRED": "0", "UTILIZATION": "0"}
    rows = [{"SHOP_SKU": "K1", "ARTICLE": "A", "WAREHOUSE": "W", **zero, **first},
            {"SHOP_SKU": "K2", "ARTICLE": "B", "WAREHOUSE": "W", **zero, "VALID": "5", "AVAILABLE_FOR_ORDER": "4",
             **first},
            {"SHOP_SKU": "K2", "ARTICLE": "B", "WAREHOUSE": "W", **zero, "VALID": "9", **again},
            {"SHOP_SKU": "K2", "ARTICLE": "B", "WAREHOUSE": "W", **zero, "VALID": "1", "DEFECT": "2", **again}]
    out = sorted((r["reported_sku"], r["stock_type"], r["units"], str(r["snapshot_date"]))
                 for r in staging.stock_levels_staged(frame(spark, STOCK, rows)).collect())
    assert out == [("K1", None, 0, "2025-01-01"), ("K2", "DEFECT", 2, "2025-01-01"),
                   ("K2", "FIT", 10, "2025-01-01")]


BUSINESS = ("ORDERID string, PROGRAMTYPE string, STATUS string, SUBSTATUS string, CANCELREQUESTED string, "
            "CREATIONDATE string, UPDATEDATE string, PAYMENTTYPE string, PAYMENTMETHOD string, FAKE string, "
            "DELIVERY string, NOTES string, _LOADED_AT string, _SOURCE_FILE string")


def test_second_feed_bad_json_and_missing_to_date(spark):
    base = {"STATUS": "CANCELLED", "UPDATEDATE": "2025-01-05T10:00:00+03:00", "_SOURCE_FILE": "b.jsonl",
            "NOTES": "made-up buyer note for the test"}
    rows = [{"ORDERID": "1", "DELIVERY": '{"type": "PICKUP", "dates": {"fromDate": "2025-01-03"', **base,
             "_LOADED_AT": "2025-01-06T00:00:00Z"},
            {"ORDERID": "2", "DELIVERY": json.dumps({"type": "POST", "dates": {"fromDate": "2025-01-03"}}),
             "CANCELREQUESTED": None, **base, "_LOADED_AT": "2025-01-06T00:00:00Z"}]
    out = staging.business_orders_staged(frame(spark, BUSINESS, rows))
    assert "NOTES" not in out.columns and "notes" not in out.columns
    got = by_key(out, "order_id")
    assert got["1"]["delivery_type"] is None and got["1"]["delivery_from_date"] is None
    assert str(got["2"]["delivery_to_date"]) == "2025-01-03" and got["2"]["is_cancel_requested"] is None


REALIZATION = ("REPORT_MONTH string, PARTNER_ORDER_ID string, SHOP_SKU string, WAREHOUSE_SKU string, "
               "ORDER_DATE string, SHIPPED_DATE string, DELIVERED_DATE string, UNREDEEMED_RECEIVED_DATE string, "
               "RETURN_RECEIVED_DATE string, LOST_RECEIVED_DATE string, UNITS_SHIPPED string, "
               "UNITS_DELIVERED string, UNITS_UNREDEEMED string, UNITS_RETURNED string, REDEEMED_AMOUNT string, "
               "PRICE_AFTER_DISCOUNT string, TOTAL_AFTER_DISCOUNT string, TOTAL_DISCOUNT string, "
               "TOTAL_BEFORE_DISCOUNT string, _LOADED_AT string, _SOURCE_FILE string")


def test_settlement_merges_repeated_keys_of_the_newest_load(spark):
    f1 = {"_LOADED_AT": "2025-02-05T00:00:00Z", "_SOURCE_FILE": "goods_realization/2025-02-05/2025-01/delivered.csv"}
    f2 = {"_LOADED_AT": "2025-02-09T00:00:00Z", "_SOURCE_FILE": "goods_realization/2025-02-09/2025-01/delivered.csv"}
    key = {"REPORT_MONTH": "2025-01", "PARTNER_ORDER_ID": "9", "SHOP_SKU": "A"}
    rows = [{**key, "UNITS_DELIVERED": "5", "DELIVERED_DATE": "01.01.2025", "TOTAL_AFTER_DISCOUNT": "50", **f1},
            {**key, "UNITS_DELIVERED": "1", "DELIVERED_DATE": "3.1.2025", "TOTAL_AFTER_DISCOUNT": "10.5", **f2},
            {**key, "UNITS_DELIVERED": "2", "DELIVERED_DATE": "02.01.2025", "TOTAL_AFTER_DISCOUNT": "", **f2}]
    out = staging.settlement_lines_staged(frame(spark, REALIZATION, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["event_type"], r["event_units"], str(r["event_date"]), str(r["total_after_discount"]),
            str(r["report_month"])) == ("delivered", 3, "2025-01-03", "10.50", "2025-01-01")


UNITED = ("ORDER_ID string, SHOP_SKU string, OFFER_STATUS string, OFFER_NAME string, DELIVERY_REGION string, "
          "SHIPMENT_WAREHOUSE string, CREATION_DATE string, DELIVERY_DATE string, STATUS_CHANGED string, "
          "TRANSFERRED_FOR_DELIVERY string, DELIVERED_OR_RETURNED string, BILLING_PRICE string, "
          "BUYER_PAYMENT_AMOUNT string, REFUND_BUYER_PAYMENT_AMOUNT string, _LOADED_AT string, _SOURCE_FILE string")


def test_flat_order_report_types_and_dedups(spark):
    key = {"ORDER_ID": "7", "SHOP_SKU": "A", "OFFER_STATUS": "DELIVERED"}
    rows = [{**key, "CREATION_DATE": "01.02.2025", "TRANSFERRED_FOR_DELIVERY": "1", "BILLING_PRICE": "10",
             "_LOADED_AT": "2025-02-02T00:00:00Z", "_SOURCE_FILE": "a.csv"},
            {**key, "CREATION_DATE": "1.2.2025", "DELIVERY_DATE": "", "STATUS_CHANGED": "2025-02-05 10:11:12",
             "TRANSFERRED_FOR_DELIVERY": "2.0", "BILLING_PRICE": "n/a",
             "_LOADED_AT": "2025-02-06T00:00:00Z", "_SOURCE_FILE": "b.csv"}]
    out = staging.report_order_items(frame(spark, UNITED, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (str(r["created_date"]), r["delivery_date"], str(r["status_changed_at"]), r["units_transferred"],
            r["billing_price"]) == ("2025-02-01", None, "2025-02-05 10:11:12", 2, None)


def test_order_headers_never_touch_the_nested_lists(spark, data_dir):
    headers = staging.orders_latest(spark.read.parquet(f"{data_dir}/sf0.001/orders_stats.parquet"))
    plan = headers._jdf.queryExecution().executedPlan().toString()
    assert "STATUSUPDATEDATE" in plan
    assert not any(name in plan for name in [*staging.ORDER_LISTS, "_RAW_JSON"])
