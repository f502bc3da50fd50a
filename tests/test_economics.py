"""Order economics: fee pivot and allocation, cancellation rules, outcomes, cost as of delivery, margin."""

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from seamline.operators.ranking import numbered
from seamline.plans import economics
from seamline.sources.sinks import publish
from tests.helpers import by_key, frame

LINES = "order_id string, line_index int, price_buyer_total decimal(18,2), units_ordered int"
PIVOT = ("order_id string, fee_commission decimal(18,2), fee_delivery decimal(18,2), fee_boost decimal(18,2), "
         "fee_payment_transfer decimal(18,2), fee_agency decimal(18,2), fee_crossregional decimal(18,2), "
         "fee_return_processing decimal(18,2), fee_loyalty decimal(18,2), fee_total decimal(18,2)")


def allocate(spark, lines, fees):
    out = economics.fee_allocation(frame(spark, LINES, lines), frame(spark, PIVOT, fees))
    return by_key(out, "order_id", "line_index")


def test_allocation_examples(spark):
    lines = [{"order_id": "a", "line_index": i, "price_buyer_total": 10, "units_ordered": 1} for i in range(3)]
    lines += [{"order_id": "b", "line_index": i, "price_buyer_total": 10, "units_ordered": 1} for i in range(2)]
    lines += [{"order_id": "c", "line_index": 0, "price_buyer_total": 0, "units_ordered": 1},
              {"order_id": "c", "line_index": 1, "price_buyer_total": 0, "units_ordered": 2}]
    fees = [{"order_id": "a", "fee_total": "100.00"}, {"order_id": "b", "fee_total": "-0.05"},
            {"order_id": "c", "fee_total": "9.00"}]
    out = allocate(spark, lines, fees)
    got = {k: str(v["fee_total"]) for k, v in out.items()}
    assert got == {("a", 0): "33.34", ("a", 1): "33.33", ("a", 2): "33.33", ("b", 0): "-0.02",
                   ("b", 1): "-0.03", ("c", 0): "3.00", ("c", 1): "6.00"}


def _brute_force(prices, units, amount):
    """Reference allocation in plain Python: halves away from zero, anchor takes the rest."""
    priced = sum(p or 0 for p in prices) > 0
    weights = [(p or 0) if priced else u for p, u in zip(prices, units)]
    total = sum(weights)
    order = sorted(range(len(prices)), key=lambda i: (prices[i] is None, -(prices[i] or 0), i))
    anchor = order[0]
    shares = {}
    for i, w in enumerate(weights):
        if i == anchor:
            continue
        if total == 0:
            shares[i] = Decimal("0.00")
            continue
        exact = Decimal(amount) * Decimal(w) / Decimal(total)
        shares[i] = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact) \
            if exact != 0 else Decimal("0.00")
    shares[anchor] = Decimal(amount) - sum(shares.values())
    return shares


def test_allocation_matches_brute_force_and_conserves_cents(spark):
    rng = random.Random(7)
    lines, fees, expected = [], [], {}
    for o in range(60):
        n = rng.randint(1, 5)
        prices = [None if rng.random() < 0.15 else Decimal(rng.randint(0, 500000)) / 100 for _ in range(n)]
        if rng.random() < 0.1:
            prices = [Decimal(0)] * n  # a free order falls back to unit weights
        units = [rng.randint(1, 4) for _ in range(n)]
        amount = Decimal(rng.randint(-5000, 200000)) / 100
        oid = f"o{o}"
        for i in range(n):
            lines.append({"order_id": oid, "line_index": i, "price_buyer_total": prices[i], "units_ordered": units[i]})
        fees.append({"order_id": oid, "fee_total": amount, "fee_commission": amount})
        for i, v in _brute_force(prices, units, amount).items():
            expected[(oid, i)] = v
    out = allocate(spark, lines, fees)
    assert {k: v["fee_total"] for k, v in out.items()} == expected
    assert {k: v["fee_commission"] for k, v in out.items()} == expected


def test_unlisted_fee_type_reaches_only_the_total(spark):
    fees = frame(spark, "order_id string, fee_index int, fee_type string, amount decimal(18,2)", [
        {"order_id": "a", "fee_index": 0, "fee_type": "FEE", "amount": 10},
        {"order_id": "a", "fee_index": 1, "fee_type": "SOMETHING_NEW", "amount": 5},
        {"order_id": "a", "fee_index": 2, "fee_type": "FEE", "amount": -3}])
    row = economics.order_fee_pivot(fees).first()
    assert (row["fee_commission"], row["fee_total"], row["fee_boost"]) == (7, 12, 0)


BUSINESS = ("order_id string, order_status_coarse string, order_substatus string, is_cancel_requested boolean, "
            "order_updated_at timestamp, delivery_type string, real_delivery_date date")


def test_nine_cancellation_rules(spark):
    arrived = dt.date(2025, 3, 1)

    def order(oid, sub=None, requested=None, real=arrived, kind="PICKUP", updated=dt.datetime(2025, 3, 5, 9)):
        return {"order_id": oid, "order_status_coarse": "CANCELLED", "order_substatus": sub,
                "is_cancel_requested": requested, "order_updated_at": updated, "delivery_type": kind,
                "real_delivery_date": real}

    rows = [order("r1", "PICKUP_EXPIRED"), order("r2", "DAMAGED_BOX"), order("r3", "USER_NOT_PAID"),
            order("r4", "USER_CHANGED_MIND", requested=True), order("r5", "USER_REFUSED_QUALITY"),
            order("r6", "USER_CHANGED_MIND", real=None), order("r7", "USER_CHANGED_MIND", kind="DELIVERY"),
            # 21:30 UTC on Mar 7 is already Mar 8 in Moscow: 7 days at pickup, still refused
            order("r8", "USER_CHANGED_MIND", updated=dt.datetime(2025, 3, 7, 20, 59)),
            order("r9", "USER_CHANGED_MIND", updated=dt.datetime(2025, 3, 8, 21, 30)),
            {**order("delivered"), "order_status_coarse": "DELIVERED"}]
    out = by_key(economics.cancellation_reasons(frame(spark, BUSINESS, rows)), "order_id")
    got = {k: (v["reason_rule"], v["cancellation_reason"], v["is_reason_inferred"], v["days_at_pickup"])
           for k, v in out.items()}
    assert got == {
        "r1": ("stated_not_collected", "not_collected", False, 4),
        "r2": ("stated_failure", "delivery_failed", False, 4),
        "r3": ("payment_abandoned", "not_paid", False, 4),
        "r4": ("buyer_request", "cancelled_by_buyer", False, 4),
        "r5": ("stated_refusal", "refused_at_handover", False, 4),
        "r6": ("no_evidence", "unknown", False, None),
        "r7": ("arrival_is_handover", "refused_at_handover", True, 4),
        "r8": ("within_storage_window", "refused_at_handover", True, 6),
        "r9": ("after_storage_window", "not_collected", True, 8),
    }


def test_day_seven_refused_day_eight_not_collected(spark):
    rows = [{"order_id": f"d{d}", "order_status_coarse": "CANCELLED", "order_substatus": "FULL_NOT_RANSOM",
             "order_updated_at": dt.datetime(2025, 3, 1 + d, 12), "delivery_type": "PICKUP",
             "real_delivery_date": dt.date(2025, 3, 1)} for d in (7, 8)]
    out = by_key(economics.cancellation_reasons(frame(spark, BUSINESS, rows)), "order_id")
    assert out["d7"]["cancellation_reason"] == "refused_at_handover"
    assert out["d8"]["cancellation_reason"] == "not_collected"


OUTCOME_LINES = "order_id string, line_index int, sku string, units_ordered int"
ORDERS = "order_id string, order_status string, is_test_order boolean, status_updated_at timestamp, ordered_date date"
ROLLUP = ("order_id string, line_index int, units_rejected bigint, units_returned bigint, "
          "units_rejected_defect bigint, units_returned_defect bigint, rejected_date date, returned_date date, "
          "returned_stock_type string")


def test_line_status_and_cost_version_on_moscow_delivery_date(spark):
    statuses = ["CANCELLED_IN_PROCESSING", "PICKUP", "RETURNED", "CANCELLED_IN_DELIVERY", "PARTIALLY_DELIVERED",
                "DELIVERED", "LOST"]
    lines = frame(spark, OUTCOME_LINES, [{"order_id": s, "line_index": 0, "sku": "X", "units_ordered": 2}
                                         for s in statuses])
    orders = frame(spark, ORDERS, [{"order_id": s, "order_status": s, "is_test_order": False,
                                    "status_updated_at": dt.datetime(2025, 5, 31, 21, 30)} for s in statuses])
    rollup = frame(spark, ROLLUP, [
        {"order_id": "RETURNED", "line_index": 0, "units_rejected": 0, "units_returned": 2},
        {"order_id": "CANCELLED_IN_DELIVERY", "line_index": 0, "units_rejected": 2, "units_returned": 0},
        {"order_id": "PARTIALLY_DELIVERED", "line_index": 0, "units_rejected": 1, "units_returned": 0}])
    outcomes = economics.line_outcomes(lines, orders, rollup)
    got = {k: (v["line_status"], v["units_delivered"], v["is_final"]) for k, v in by_key(outcomes, "order_id").items()}
    assert got == {
        "CANCELLED_IN_PROCESSING": ("cancelled", 0, True), "PICKUP": ("in_flight", 2, False),
        "RETURNED": ("returned", 0, True), "CANCELLED_IN_DELIVERY": ("unredeemed", 0, True),
        "PARTIALLY_DELIVERED": ("partially_delivered", 1, True), "DELIVERED": ("delivered", 2, True),
        "LOST": ("delivered", 2, True),
    }
    costs = frame(spark, "sku string, valid_from date, valid_to date, unit_cost decimal(18,4), cost_basis string, "
                         "is_estimate boolean", [
        {"sku": "X", "valid_from": dt.date(2025, 1, 1), "valid_to": dt.date(2025, 5, 31), "unit_cost": 10},
        {"sku": "X", "valid_from": dt.date(2025, 6, 1), "valid_to": None, "unit_cost": 12, "is_estimate": True}])
    costed = by_key(economics.line_cost_as_of(outcomes, costs), "order_id")
    assert costed["DELIVERED"]["delivered_date"] == dt.date(2025, 6, 1)
    assert costed["DELIVERED"]["unit_cost"] == 12 and costed["DELIVERED"]["is_cost_estimate"] is True
    assert costed["PICKUP"]["delivered_date"] is None and costed["PICKUP"]["unit_cost"] is None
    assert costed["LOST"]["delivered_date"] is None


def test_revenue_rounds_half_away_from_zero(spark):
    df = frame(spark, "price_buyer_total decimal(18,2), price_marketplace_total decimal(18,2), units_ordered int, "
                      "units_delivered bigint, delivered_date date, fee_total decimal(18,2), unit_cost decimal(18,4), "
                      "is_cost_estimate boolean, k int", [
        {"k": 1, "price_buyer_total": "0.05", "units_ordered": 2, "units_delivered": 1,
         "delivered_date": dt.date(2025, 1, 1), "fee_total": 0, "unit_cost": "0.0050", "is_cost_estimate": True},
        {"k": 2, "price_buyer_total": "10.00", "price_marketplace_total": "0.01", "units_ordered": 3,
         "units_delivered": 1, "delivered_date": None, "fee_total": "1.00"},
        {"k": 3, "price_buyer_total": None, "units_ordered": 1, "units_delivered": 1,
         "delivered_date": dt.date(2025, 1, 1), "fee_total": 0}])
    out = by_key(economics.line_margin_columns(df), "k")
    assert str(out[1]["revenue"]) == "0.03" and str(out[1]["cogs"]) == "0.01" and str(out[1]["cogs_estimated"]) == "0.01"
    assert str(out[2]["price_total"]) == "10.01" and str(out[2]["revenue"]) == "0.00"
    assert str(out[2]["contribution_margin"]) == "-1.00"
    assert out[3]["revenue"] is None


def test_a_repeated_refused_line_has_one_label(spark):
    """The fact repeats a line that matches two cost versions; what was kept instead is stated once."""
    day = dt.date(2025, 1, 5)
    line = {"order_id": "1", "is_order_partly_kept": True, "is_test_order": False}
    refused = line | {"line_index": 0, "sku": "T-S-RED-1", "units_rejected": 1, "units_delivered": 0}
    kept = line | {"line_index": 1, "sku": "T-M-RED-1", "units_rejected": 0, "units_delivered": 1, "delivered_date": day}
    fact = frame(spark, "order_id string, line_index int, sku string, units_rejected bigint, units_delivered bigint, delivered_date date, "
                        "is_test_order boolean, is_order_partly_kept boolean", [refused, refused, kept])
    products = frame(spark, "sku string, model_code string, size string", [
        {"sku": "T-S-RED-1", "model_code": "T-1", "size": "S"}, {"sku": "T-M-RED-1", "model_code": "T-1", "size": "M"}])
    assert [tuple(r) for r in economics.kept_instead_labels(fact, products).collect()] == [("1", 0, "T-S-RED-1", "other_size")]


def test_lines_meet_the_cost_versions_of_their_date(spark):
    """Against a plain comparison of every line with every version: gaps, overlaps, open ends and missing dates."""
    pick = random.Random(6)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(days=pick.randrange(300))
    versions = [(pick.choice("AB"), day() if i else None, pick.choice((None, day(), day())), Decimal(i), "batch_actual", i % 2 == 0) for i in range(40)]
    lines = [(str(i), 0, pick.choice(("A", "B", "C", None)), pick.choice(("DELIVERED", "DELIVERED", "CANCELLED_IN_DELIVERY")),
              dt.datetime.combine(day(), dt.time(12)) if i else None) for i in range(300)]
    costs = spark.createDataFrame(versions, "sku string, valid_from date, valid_to date, unit_cost decimal(18,4), cost_basis string, is_estimate boolean")
    outcomes = spark.createDataFrame(lines, "order_id string, line_index int, sku string, order_status string, status_updated_at timestamp")
    want = Counter()
    for order, _, sku, status, at in lines:
        date = at.date() if at and status == "DELIVERED" else None
        found = [v[3] for v in versions if date and v[0] == sku and v[1] and v[1] <= date and (v[2] is None or date <= v[2])]
        want.update((order, cost) for cost in found or [None])
    assert Counter((r["order_id"], r["unit_cost"]) for r in economics.line_cost_as_of(outcomes, costs).collect()) == want
    assert economics.line_cost_as_of(outcomes.limit(0), costs).count() == 0


def test_all_rows_are_numbered_in_order(spark):
    rows = [(i * 7919 % 1000, f"s{i}") for i in range(3000)] + [(None, "z")]
    stored = lambda df: publish(df, "placed", "table", tempfile.mkdtemp(prefix="seamline-rank-"))
    margins = spark.createDataFrame(rows, "margin int, sku string").repartition(5)
    found = numbered(margins, [F.col("margin").desc_nulls_last(), F.col("sku").asc()], "place", stored)
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r["margin"], r["sku"]) for r in sorted(found.collect(), key=lambda r: r["place"])] == want
    assert sorted(r["place"] for r in found.collect()) == list(range(1, 3002))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert numbered(margins.limit(0), [F.col("sku")], "place", stored).count() == 0


def test_what_was_kept_is_counted_for_partly_kept_orders_only(spark, capsys):
    fact = frame(spark, "order_id string, line_index int, sku string, units_rejected bigint, units_delivered bigint, delivered_date date, "
                        "is_test_order boolean, is_order_partly_kept boolean", [])
    economics.kept_instead_labels(fact, frame(spark, "sku string, model_code string, size string", [])).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line and "delivered_date" in line]
    assert filters and all("is_order_partly_kept" in line for line in filters)
