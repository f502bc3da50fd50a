"""Hand-computed cases for SKU parsing, the dense inventory fill and the loss rows."""

import datetime as dt

from pyspark.sql import functions as F

from seamline.plans import dimensions, economics, inventory
from tests.helpers import by_key, frame

D = dt.date

OFFERS = ("snapshot_date date, sku string, offer_name string, category string, is_archived boolean, "
          "price decimal(18,2), market_sku string, card_status string, length_cm decimal(10,2), "
          "width_cm decimal(10,2), height_cm decimal(10,2), weight_kg decimal(10,3), market_category_name string")
TYPES = "product_type_code string, product_type string, has_sizes boolean, sort_order int"


def test_sku_codes_parse_and_product_dimension(spark):
    offers = frame(spark, OFFERS, [{"sku": s, "snapshot_date": d} for s, d in [
        ("H-L-B-001", D(2026, 9, 9)), ("sc-Gr-001", D(2026, 9, 9)), ("CAP-Bg-6", D(2026, 9, 9)),
        ("H-B-001", D(2026, 9, 9)), ("SW-M-B-015", D(2026, 9, 9)), ("H-XXL-B-001", D(2026, 9, 9)),
        ("CAP-Bur-006", D(2026, 9, 1))]])
    types = frame(spark, TYPES, [
        {"product_type_code": "H", "product_type": "Hoodie", "has_sizes": True, "sort_order": 1},
        {"product_type_code": "CAP", "product_type": "Cap", "has_sizes": False, "sort_order": 5},
        {"product_type_code": "SC", "product_type": "Scarf", "has_sizes": False, "sort_order": 6}])
    colours = frame(spark, "colour_code string, colour_name string, sort_order int", [
        {"colour_code": "B", "colour_name": "blue"}, {"colour_code": "GR", "colour_name": "graphite"},
        {"colour_code": "BG", "colour_name": "beige"}])
    models = frame(spark, "model_code string, model_name string, collection string, launch_date date, "
                          "lifecycle_status string, discontinued_date date",
                   [{"model_code": "H-001", "model_name": "hooded one", "lifecycle_status": "core"}])
    settlement = frame(spark, "sku string, warehouse_sku string, report_month date, event_date date",
                       [{"sku": "CAP-Bur-006", "warehouse_sku": "K4", "report_month": D(2026, 8, 1)}])
    late = dt.datetime(2026, 8, 3, 21, 30)  # the next day in Moscow

    def line(order, day, **values):
        return {"order_id": order, "line_index": 0, "sku": "CAP-Bg-6", "ordered_date": D(2026, 8, day), "status_updated_at": late,
                "order_status": "DELIVERED", "is_test_order": False, "units_delivered": 1} | values

    lines = frame(spark, "order_id string, line_index int, sku string, ordered_date date, status_updated_at timestamp, "
                         "order_status string, is_test_order boolean, units_delivered bigint, price_buyer_per_item decimal(18,2)", [
        line("1", 3, price_buyer_per_item=10), line("2", 2, order_status="CANCELLED_IN_DELIVERY", price_buyer_per_item=9),
        line("3", 1, is_test_order=True), line("4", 1, is_test_order=None),
        line("5", 5, order_status="RETURNED", status_updated_at=dt.datetime(2026, 8, 20)),
        line("6", 5, units_delivered=0, status_updated_at=dt.datetime(2026, 8, 21)),
        line("7", 6, is_test_order=None, status_updated_at=dt.datetime(2026, 8, 22), price_buyer_per_item=12),
        line("8", 5, sku="H-B-001", order_status="RETURNED")])
    parsed = dimensions.sku_parse(offers, types)
    dim = by_key(dimensions.product_dim(dimensions.catalogue_last_seen(offers), parsed, colours, models,
                                        settlement, lines), "sku")
    cols = ["product_type_code", "product_type", "size", "size_order", "colour_code", "colour_name", "model_code",
            "model_name", "model_colour_code", "is_in_catalogue", "warehouse_sku"]
    got = {k: tuple(v[c] for c in cols) for k, v in dim.items()}
    dates = {k: (v["first_ordered_date"], v["last_delivered_date"], v["price"]) for k, v in dim.items() if v["first_ordered_date"]}
    assert dates == {"CAP-Bg-6": (D(2026, 8, 2), D(2026, 8, 4), 12), "H-B-001": (D(2026, 8, 5), None, None)}
    assert got == {
        "H-L-B-001": ("H", "Hoodie", "L", 3, "B", "blue", "H-001", "hooded one", "H-B-001", True, "H-L-B-001"),
        "sc-Gr-001": ("SC", "Scarf", "ONE", 0, "GR", "graphite", "SC-001", "SC-001", "SC-GR-001", True,
                      "sc-Gr-001"),
        "CAP-Bg-6": ("CAP", "Cap", "ONE", 0, "BG", "beige", "CAP-006", "CAP-006", "CAP-BG-006", True, "CAP-Bg-6"),
        "H-B-001": ("H", "Hoodie", None, None, None, None, None, None, None, True, "H-B-001"),
        "SW-M-B-015": ("SW", None, None, None, None, None, None, None, None, True, "SW-M-B-015"),
        "H-XXL-B-001": ("H", "Hoodie", None, None, None, None, None, None, None, True, "H-XXL-B-001"),
        "CAP-Bur-006": ("CAP", "Cap", "ONE", 0, "BUR", None, "CAP-006", "CAP-006", "CAP-BUR-006", False, "K4"),
    }


PIVOT = ("snapshot_date date, sku string, warehouse_name string, warehouse_id int, reported_sku string, "
         "units_fit bigint, units_available bigint, units_freeze bigint, units_quarantine bigint, "
         "units_defect bigint, units_expired bigint, units_utilization bigint")


def test_inventory_fills_report_days_only(spark):
    z = {"units_quarantine": 0, "units_defect": 0, "units_expired": 0, "units_utilization": 0}

    def row(day, sku, wid, avail, freeze, fit, name="Main"):
        return {"snapshot_date": D(2026, 9, day), "sku": sku, "warehouse_id": wid, "warehouse_name": name,
                "reported_sku": sku, "units_available": avail, "units_freeze": freeze, "units_fit": fit, **z}

    pivot = frame(spark, PIVOT, [
        row(1, "CAP-Bur-006", 172, 3, 1, 4), row(1, "H-M-B-001", 172, 0, 0, 0), row(2, "H-M-B-001", 172, 2, 0, 2),
        row(4, "H-M-B-001", 172, 1, 1, 2), row(4, "T-M-B-008", 172, 5, 0, 5),
        row(2, "H-M-B-001", None, 7, 0, 7, name="Unresolved")])
    out = by_key(inventory.inventory_daily(pivot), "snapshot_date", "sku")
    got = {(d.day, s): (r["is_reported"], r["units_fit"], r["last_stocked_date"], r["next_stocked_date"])
           for (d, s), r in out.items()}
    d1, d2, d4 = D(2026, 9, 1), D(2026, 9, 2), D(2026, 9, 4)
    assert got == {
        (1, "CAP-Bur-006"): (True, 4, d1, None), (2, "CAP-Bur-006"): (False, 0, d1, None),
        (4, "CAP-Bur-006"): (False, 0, d1, None),
        (1, "H-M-B-001"): (True, 0, None, d2), (2, "H-M-B-001"): (True, 2, d2, d4),
        (4, "H-M-B-001"): (True, 2, d4, None),
        (4, "T-M-B-008"): (True, 5, d4, None),
    }


FACT = ("order_line_key string, order_id string, line_index int, sku string, loss_reason string, "
        "loss_reason_is_inferred boolean, is_order_partly_kept boolean, units_rejected bigint, units_returned bigint, "
        "units_rejected_defect bigint, units_returned_defect bigint, units_delivered bigint, rejected_date date, "
        "returned_date date, delivered_date date, status_updated_at timestamp, fee_total decimal(18,2), "
        "fee_boost decimal(18,2), is_test_order boolean")


def test_loss_rows_label_what_was_kept_instead(spark):
    products = frame(spark, "sku string, model_code string, size string, product_type_code string, "
                            "colour_code string, launch_date date", [
        {"sku": "H-L-B-001", "model_code": "H-001", "size": "L"},
        {"sku": "H-M-B-001", "model_code": "H-001", "size": "M"},
        {"sku": "H-L-GR-001", "model_code": "H-001", "size": "L"},
        {"sku": "CAP-BG-006", "model_code": "CAP-006", "size": "ONE"},
        {"sku": "CAP-BUR-006", "model_code": "CAP-006", "size": "ONE"},
        {"sku": "SW-M-B-015", "model_code": None, "size": None}])
    base = {"units_rejected_defect": 0, "units_returned_defect": 0, "fee_total": 100, "fee_boost": 10,
            "is_test_order": False, "units_returned": 0}

    def lost(i, order, sku, reason, partly, day, delivered=0, delivered_date=None, **kw):
        return {**base, "order_line_key": f"k{i}", "order_id": order, "line_index": i, "sku": sku,
                "loss_reason": reason, "is_order_partly_kept": partly, "units_rejected": 1,
                "units_delivered": delivered, "rejected_date": day, "delivered_date": delivered_date, **kw}

    def kept(i, order, sku, day):
        return {**base, "order_line_key": f"k{i}", "order_id": order, "line_index": i, "sku": sku,
                "is_order_partly_kept": True, "units_rejected": 0, "units_delivered": 1, "delivered_date": day}

    j = [D(2026, 1, d) for d in range(1, 21)]
    rows = [
        lost(1, "o1", "H-L-B-001", "refused_at_handover", True, j[0], delivered_date=j[0]),
        kept(2, "o1", "H-M-B-001", j[0]),
        lost(3, "o2", "CAP-BG-006", "refused_at_handover", True, j[1], delivered_date=j[1]),
        kept(4, "o2", "CAP-BUR-006", j[1]),
        lost(5, "o3", "H-L-B-001", "refused_at_handover", True, j[2], delivered=1, delivered_date=j[2]),
        lost(6, "o4", "H-L-B-001", "refused_at_handover", True, j[3], delivered_date=j[3]),
        kept(7, "o4", "CAP-BG-006", j[3]),
        lost(8, "o5", "H-L-B-001", "not_collected", False, j[4]),
        lost(9, "o6", "H-L-B-001", "refused_at_handover", True, j[5], delivered_date=j[5]),
        kept(10, "o6", "SW-M-B-015", j[5]),
        lost(11, "o7", "H-L-B-001", "refused_at_handover", True, j[6], delivered_date=j[6]),
        kept(12, "o7", "H-M-B-001", j[6]), kept(13, "o7", "H-L-GR-001", j[6]),
        lost(14, "o8", "H-L-B-001", "not_collected", False, None,
             status_updated_at=dt.datetime(2026, 1, 8, 7, 0)),
        lost(15, "o9", "H-L-B-001", "not_collected", False, j[10], units_returned=1, returned_date=j[19]),
    ]
    fact = frame(spark, FACT, rows)
    labels = economics.kept_instead_labels(fact, products)
    out = economics.loss_rows(fact, labels)
    got = sorted((r["event_date"].day, r["outcome"], r["loss_reason"], r["kept_instead"], r["units_lost"],
                  int(r["fee_total"])) for r in out.collect())
    assert got == [
        (1, "unredeemed", "refused_at_handover", "other_size", 1, 100),
        (2, "unredeemed", "refused_at_handover", "other_colour", 1, 100),
        (3, "unredeemed", "refused_at_handover", "same_sku", 1, 0),
        (4, "unredeemed", "refused_at_handover", "other_item", 1, 100),
        (5, "unredeemed", "not_collected", None, 1, 100),
        (6, "unredeemed", "refused_at_handover", "other_item", 1, 100),
        (7, "unredeemed", "refused_at_handover", "other_size", 1, 100),
        (8, "unredeemed", "not_collected", None, 1, 100),
        (11, "unredeemed", "not_collected", None, 1, 100),
        (20, "returned", None, None, 1, 0),
    ]
    margin = out.agg(F.sum("contribution_margin")).first()[0]
    assert margin == -800


def test_calendar_is_contiguous_with_iso_parts(spark):
    cal = dimensions.calendar(spark, D(2024, 12, 28), D(2025, 1, 6))
    rows = {r["date_day"]: r for r in cal.collect()}
    assert len(rows) == 10
    first_monday = rows[D(2024, 12, 30)]
    assert (first_monday["iso_day_of_week"], first_monday["iso_week"], first_monday["iso_year"]) == (1, 1, 2025)
    assert rows[D(2024, 12, 28)]["is_weekend"] and rows[D(2024, 12, 31)]["is_month_end"]
    assert rows[D(2025, 1, 5)]["week_start"] == D(2024, 12, 30)


def test_sku_days_morning_stock_gaps_and_stockouts(spark):
    network = frame(spark, "snapshot_date date, sku string, units_available bigint, units_fit bigint, "
                           "units_freeze bigint, units_unsellable bigint, units_fit_at_returns bigint", [
        {"snapshot_date": D(2025, 3, 1), "sku": "A", "units_available": 0, "units_fit": 0, "units_freeze": 0,
         "units_unsellable": 0},
        {"snapshot_date": D(2025, 3, 2), "sku": "A", "units_available": 3, "units_fit": 3, "units_freeze": 0,
         "units_unsellable": 1},
        # no snapshot on Mar 3: the morning of Mar 4 is a gap
        {"snapshot_date": D(2025, 3, 4), "sku": "A", "units_available": 0, "units_fit": 1, "units_freeze": 1,
         "units_unsellable": 0}])
    demand = frame(spark, "ordered_date date, sku string, units_ordered bigint, units_kept bigint, "
                          "units_unredeemed bigint, units_returned bigint, units_in_flight bigint, "
                          "units_cancelled bigint, orders bigint", [
        {"ordered_date": D(2025, 3, 3), "sku": "A", "units_ordered": 2, "units_kept": 2, "units_unredeemed": 0,
         "units_returned": 0, "units_in_flight": 0, "units_cancelled": 0, "orders": 1},
        {"ordered_date": D(2025, 3, 9), "sku": "A", "units_ordered": 1, "units_kept": 0, "units_unredeemed": 0,
         "units_returned": 0, "units_in_flight": 1, "units_cancelled": 0, "orders": 1}])
    bounds = inventory.horizon(network, demand)
    days = by_key(inventory.sku_days(network, demand, bounds), "date_day")
    got = {d.day: (r["is_report_missing"], r["units_available_sod"], r["is_in_stock"], r["is_stockout_day"],
                   r["is_demand_known"], r["units_ordered"], r["is_latest_day"]) for d, r in days.items()}
    assert got == {
        2: (False, 0, False, False, True, 0, False),    # before the first stocked morning: not a stock-out
        3: (False, 3, True, False, True, 2, False),
        # no snapshot on the 3rd; demand is known only up to the last order date (the 3rd) not after S + 1
        4: (True, None, None, None, False, 0, False),
        5: (False, 0, False, True, False, 0, True),     # out of stock after being stocked
    }
    assert {r["first_stocked_date"] for r in days.values()} == {D(2025, 3, 3)}
