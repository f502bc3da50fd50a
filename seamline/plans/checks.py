"""Data-quality checks over a build. Each returns its violating rows.

Checks are also user-level reports: a warn-level check lists rows to review,
an error-level check must come back empty before dependants are published
(see :func:`seamline.plans.build.quality_gate`). Reconciliations repeat the
filters of what they check but never reuse its classification, so a bug in
one layer cannot hide itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.columns import business_date
from seamline.operators import quality as q
from seamline.operators.compare import keyed_diff
from seamline.operators.scalars import attach_scalars
from seamline.plans import economics
from seamline.plans.economics import EXPECTED_INFERRED_SUBSTATUSES, FEE_AMOUNTS, INFERRED_RULES, not_test
from seamline.plans.inventory import UNIT_COLS

ORDER_STATUSES = ["DELIVERED", "PARTIALLY_DELIVERED", "RETURNED", "CANCELLED_IN_DELIVERY", "CANCELLED_IN_PROCESSING",
                  "CANCELLED_BEFORE_PROCESSING", "PROCESSING", "DELIVERY", "PICKUP"]
COARSE_STATUSES = ["DELIVERED", "CANCELLED", "PICKUP", "DELIVERY", "PROCESSING"]
DELIVERY_TYPES = ["PICKUP", "DELIVERY", "POST"]
EVENT_TYPES = ["REJECTED", "RETURNED"]
PAYMENT_TYPES = ["PAYMENT", "REFUND"]


# ------------------------------------------------------------------ generic rule sets

def null_check(ws) -> DataFrame:
    return q.union_all([
        q.null_counts(ws.orders_latest(), "orders_latest", ["order_status", "ordered_date"]),
        q.null_counts(ws.order_lines_staged(), "order_lines_staged", ["sku", "units_ordered"]),
        q.null_counts(ws.settlement_lines_staged(), "settlement_lines_staged", ["event_date"]),
        q.null_counts(ws.stock_pivot(), "stock_pivot", ["warehouse_id"]),
    ])


def unique_check(ws) -> DataFrame:
    return q.union_all([
        q.repeated_values(ws.orders_latest(), "orders_latest", "order_id"),
        q.repeated_values(ws.business_orders_staged(), "business_orders_staged", "order_id"),
        q.repeated_values(ws.warehouses_staged(), "warehouses_staged", "warehouse_id"),
        q.repeated_values(ws.warehouses_staged(), "warehouses_staged", "warehouse_name"),
        q.repeated_values(ws.product_dim(), "product_dim", "sku"),
    ])


def grain_check(ws) -> DataFrame:
    return q.union_all([
        q.repeated_keys(ws.offers_staged(), "offers_staged", ["snapshot_date", "sku"]),
        q.repeated_keys(ws.unit_costs_staged(), "unit_costs_staged", ["sku", "valid_from"]),
        q.repeated_keys(ws.stock_pivot(), "stock_pivot", ["snapshot_date", "sku", "warehouse_name"]),
        q.repeated_keys(ws.inventory_daily(), "inventory_daily", ["snapshot_date", "sku", "warehouse_id"]),
    ])


def vocabulary_check(ws) -> DataFrame:
    bo = ws.business_orders_staged()
    return q.union_all([
        q.outside_vocabulary(ws.orders_latest(), "orders_latest", "order_status", ORDER_STATUSES),
        q.outside_vocabulary(bo, "business_orders_staged", "order_status_coarse", COARSE_STATUSES),
        q.outside_vocabulary(bo, "business_orders_staged", "delivery_type", DELIVERY_TYPES),
        q.outside_vocabulary(ws.order_line_events_staged(), "order_line_events_staged", "event_type", EVENT_TYPES),
        q.outside_vocabulary(ws.order_payments_staged(), "order_payments_staged", "payment_type", PAYMENT_TYPES),
    ])


def range_check(ws) -> DataFrame:
    pivot = ws.stock_pivot()
    return q.union_all([
        q.outside_range(ws.order_lines_staged(), "order_lines_staged", "units_ordered", 1, None),
        q.outside_range(ws.order_line_events_staged(), "order_line_events_staged", "units", 1, None),
        q.outside_range(pivot, "stock_pivot", "units_fit", 0, None),
        q.outside_range(pivot, "stock_pivot", "units_available", 0, None),
        q.outside_range(pivot, "stock_pivot", "units_freeze", 0, None),
        q.outside_range(ws.cancellation_reasons(), "cancellation_reasons", "days_at_pickup", 0, None),
        q.outside_range(ws.warehouses_staged(), "warehouses_staged", "latitude", -90, 90),
    ])


def reference_check(ws) -> DataFrame:
    offers = ws.offers_staged()
    return q.union_all([
        q.orphans(ws.order_lines_staged(), "order_lines_staged", "sku", offers, "sku"),
        q.orphans(ws.settlement_lines_staged(), "settlement_lines_staged", "order_id", ws.orders_latest(),
                  "order_id"),
        q.orphans(ws.stock_pivot(), "stock_pivot", "sku", offers, "sku"),
        q.orphans(ws.sku_parse(), "sku_parse", "product_type_code", ws.raw("product_types"), "product_type_code"),
    ])


def row_rule_check(ws) -> DataFrame:
    lo = ws.line_outcomes()
    delivered_ok = F.when(F.col("line_status") == "cancelled", F.lit(True)).otherwise(
        F.col("units_delivered").between(F.lit(0), F.col("units_ordered")))
    return q.union_all([
        q.broken_rule(lo, "delivered_within_ordered", delivered_ok, ["order_id", "line_index"]),
        q.broken_rule(lo, "rejected_plus_returned",
                      (F.col("units_rejected") + F.col("units_returned")) <= F.col("units_ordered"),
                      ["order_id", "line_index"]),
        q.broken_rule(ws.line_margin(), "revenue_not_negative", F.col("revenue") >= 0, ["order_id", "line_index"]),
        q.broken_rule(ws.stock_pivot(), "fit_covers_available",
                      (F.col("units_fit") + F.col("units_freeze")) >= F.col("units_available"),
                      ["snapshot_date", "sku", "warehouse_name"]),
    ])


def rowcount_match_check(ws) -> DataFrame:
    return q.union_all([
        q.rowcount_mismatch(ws.availability_history(), "availability_history", ws.sku_days(), "sku_days"),
        q.rowcount_mismatch(ws.restock_plan(), "restock_plan", ws.sku_evidence(), "sku_evidence"),
        q.rowcount_mismatch(ws.line_margin(), "line_margin", ws.order_lines_staged(), "order_lines_staged"),
    ])


def fill_rate_check(ws) -> DataFrame:
    return q.union_all([
        q.low_fill_rate(ws.order_lines_staged(), "order_lines_staged", "price_buyer_total", 0.95),
        q.low_fill_rate(ws.business_orders_staged(), "business_orders_staged", "real_delivery_date", 0.95,
                        F.col("order_status_coarse") == "DELIVERED"),
    ])


def recency_check(ws, allowed_days: int = 3) -> DataFrame:
    return q.stale(ws.sku_days(), "sku_days", "date_day", ws.params.as_of, allowed_days)


# ------------------------------------------------------------------ orders and catalogue

def order_feeds_agree(ws) -> DataFrame:
    """Orders missing from the second feed, or disagreeing on date, payment type or test flag."""
    o = ws.orders_latest().select("order_id", "ordered_date", "payment_type", "is_test_order")
    b = ws.business_orders_staged().select(
        F.col("order_id").alias("__bid"), business_date("ordered_at").alias("__b_date"),
        F.col("payment_type").alias("__b_pay"), F.col("is_test_order").alias("__b_test"))
    x = o.join(b, o["order_id"] == b["__bid"], "left")
    missing = F.col("__bid").isNull()
    issues = F.array_compact(F.array(
        F.when(missing, F.lit("missing_in_business_orders")),
        F.when(~missing & ~F.col("ordered_date").eqNullSafe(F.col("__b_date")), F.lit("ordered_date")),
        F.when(~missing & ~F.col("payment_type").eqNullSafe(F.col("__b_pay")), F.lit("payment_type")),
        F.when(~missing & ~F.col("is_test_order").eqNullSafe(F.col("__b_test")), F.lit("test_flag")),
    ))
    return x.select("order_id", F.explode(issues).alias("issue"))


def substatuses_known(ws) -> DataFrame:
    """Substatuses other than the expected two that reached an inferred reason rule."""
    inferred = ws.cancellation_reasons().filter(F.col("reason_rule").isin(INFERRED_RULES))
    unexpected = inferred.filter(~F.coalesce(F.col("order_substatus").isin(EXPECTED_INFERRED_SUBSTATUSES),
                                             F.lit(False)))
    return unexpected.groupBy("order_substatus").agg(
        F.count(F.lit(1)).alias("orders"),
        F.array_join(F.array_sort(F.collect_set("reason_rule")), ",").alias("reason_rules"))


def recent_catalogue_deletions(ws, days: int = 7) -> DataFrame:
    as_of = F.lit(ws.params.as_of).cast("date")
    return ws.catalogue_last_seen().filter(
        ~F.col("is_in_catalogue") & (F.col("last_snapshot_date") >= F.date_sub(as_of, days))
    ).select("sku", "last_snapshot_date")


def catalogue_not_shrunk(ws, share: float = 0.8, window: int = 7) -> DataFrame:
    """Fails when the newest snapshot lists under ``share`` of the largest of the previous ``window``."""
    per_day = ws.offers_staged().groupBy("snapshot_date").agg(F.countDistinct("sku").alias("skus"))
    # One row per snapshot date: the window runs over a calendar-sized relation.
    ordered = Window.orderBy("snapshot_date")
    newest = per_day.agg(F.max("snapshot_date").alias("__newest"))
    x = (per_day
         .withColumn("prior_max", F.max("skus").over(ordered.rowsBetween(-window, -1)))
         .transform(attach_scalars, newest))
    return x.filter((F.col("snapshot_date") == F.col("__newest")) & F.col("prior_max").isNotNull()
                    & (F.col("skus") < F.lit(share) * F.col("prior_max"))).select(
        "snapshot_date", "skus", F.col("prior_max").cast("bigint"))


def one_cost_per_line(ws) -> DataFrame:
    """Delivered lines that match no cost version, or several."""
    sold = ws.line_outcomes().filter(F.col("units_delivered") > 0).select("order_id", "line_index")
    versions = ws.line_cost_as_of().filter(F.col("delivered_date").isNotNull()).groupBy(
        "order_id", "line_index", "sku", "delivered_date").agg(F.count("cost_valid_from").alias("versions"))
    return versions.join(sold, ["order_id", "line_index"], "left_semi").filter(F.col("versions") != 1).select(
        "order_id", "line_index", "sku", "delivered_date", "versions")


def allocation_conserved(ws) -> DataFrame:
    """Orders whose fees allocated to lines differ from the order's fees."""
    allocated = ws.fee_allocation().groupBy("order_id").agg(*[F.sum(c).alias(c) for c in FEE_AMOUNTS])
    diff = keyed_diff(allocated, ws.order_fee_pivot(), ["order_id"], FEE_AMOUNTS, missing_as_zero=True,
                      left_suffix="__a", right_suffix="__e")
    rows = diff.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("fee_column"), F.col(c + "__a").cast("decimal(28,2)").alias("allocated"),
                 F.col(c + "__e").cast("decimal(28,2)").alias("expected")) for c in FEE_AMOUNTS
    ])).alias("r")).select("order_id", "r.*")
    return rows.filter(F.col("allocated") != F.col("expected"))


def loss_reason_coverage(ws, days: int = 7) -> DataFrame:
    as_of = F.lit(ws.params.as_of).cast("date")
    fact = ws.order_line_fact().withColumn("status_updated_date", business_date("status_updated_at"))
    return fact.filter(not_test() & F.col("loss_reason").isin("unknown", "not_in_source")
                       & (F.col("status_updated_date") <= F.date_sub(as_of, days))).select(
        "order_id", "line_index", "loss_reason", "status_updated_date")


def no_shipments_from_returns(ws) -> DataFrame:
    returns = ws.warehouse_dim().filter(F.col("warehouse_role") == "returns").select(
        "warehouse_id", "warehouse_name")
    lines = ws.order_lines_staged().select("order_id", "warehouse_id").join(
        ws.orders_latest().select("order_id", "is_test_order"), "order_id", "left").filter(not_test())
    return lines.join(F.broadcast(returns), "warehouse_id").groupBy("warehouse_id", "warehouse_name").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"))


def type_matches_category(ws) -> DataFrame:
    """Product types and categories that are not one-to-one among listed SKUs."""
    listed = ws.product_dim().filter(F.col("is_in_catalogue")).select("sku", "product_type_code").join(
        ws.catalogue_last_seen().select("sku", "category"), "sku", "left")
    pairs = listed.groupBy("product_type_code", "category").agg(F.count(F.lit(1)).alias("skus"))
    per_type = pairs.groupBy("product_type_code").agg(F.count(F.lit(1)).alias("__cats")) \
        .withColumnRenamed("product_type_code", "__t")
    per_cat = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("__types")).withColumnRenamed("category", "__c")
    x = (pairs.join(per_type, pairs["product_type_code"].eqNullSafe(per_type["__t"]))
         .join(per_cat, pairs["category"].eqNullSafe(per_cat["__c"])))
    return x.filter((F.col("__cats") > 1) | (F.col("__types") > 1)).select("product_type_code", "category", "skus")


def revenue_matches_settlement(ws, tolerance: float = 0.03) -> DataFrame:
    """Months where revenue before returns differs from the settlement by over ``tolerance``."""
    settled = (ws.settlement_lines_staged().filter(F.col("event_type") == "delivered").groupBy("order_id")
               .agg(F.min("report_month").alias("month"), F.sum("total_after_discount").alias("settled")))
    lines = ws.order_line_fact().filter(F.col("is_test_order") == F.lit(False))
    fact = lines.groupBy("order_id").agg(F.sum(F.when(
        F.col("delivered_date").isNotNull(), economics.before_returns("price_total")).otherwise(0)).alias("fact_revenue"),
        F.lit(True).alias("in_fact"))
    x = settled.join(fact, "order_id", "left")
    per_month = x.groupBy("month").agg(
        F.sum("settled").cast("decimal(28,2)").alias("settled_total"),
        F.sum(F.coalesce(F.col("fact_revenue"), F.lit(0))).cast("decimal(28,2)").alias("fact_total"),
        F.count_if(F.col("in_fact").isNull()).cast("bigint").alias("missing_orders"))
    gap = F.when(F.col("settled_total") == 0, F.lit(None).cast("double")).otherwise(
        ((F.col("fact_total") - F.col("settled_total")) / F.col("settled_total")).cast("double"))
    return per_month.withColumn("gap_pct", gap).filter(
        F.coalesce(F.abs(F.col("gap_pct")) > tolerance, F.lit(False)) | (F.col("missing_orders") > 0))


# ------------------------------------------------------------------ inventory

def no_units_excluded(ws) -> DataFrame:
    pivot = ws.stock_pivot()
    any_units = F.lit(False)
    for c in UNIT_COLS:
        any_units = any_units | (F.col(c) > 0)
    return pivot.filter(F.col("warehouse_id").isNull() & any_units).select(
        "snapshot_date", "sku", "warehouse_name", "units_fit", "units_available")


def warehouses_resolve(ws) -> DataFrame:
    return ws.stock_pivot().filter(F.col("warehouse_id").isNull()).groupBy("warehouse_name").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def inventory_is_dense(ws) -> DataFrame:
    """Report days whose dense rows differ from the pairs alive that day."""
    pivot = ws.stock_pivot()
    days = pivot.select("snapshot_date").distinct()
    inv = ws.inventory_daily()
    # First appearances come from the source rows, so a fact that lost a pair's first day is caught.
    firsts = (pivot.filter(F.col("warehouse_id").isNotNull()).groupBy("sku", "warehouse_id")
              .agg(F.min("snapshot_date").alias("snapshot_date"))) \
        .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("__new_pairs"))
    # Running total over report days: a calendar-sized relation.
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alive = days.join(firsts, "snapshot_date", "left").withColumn(
        "alive_pairs", F.sum(F.coalesce(F.col("__new_pairs"), F.lit(0))).over(running).cast("bigint"))
    rows = inv.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    x = alive.join(rows, "snapshot_date", "left").withColumn("fact_rows",
                                                             F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint"))
    return x.filter(F.col("fact_rows") != F.col("alive_pairs")).select("snapshot_date", "fact_rows", "alive_pairs")


def _bucket_totals(df: DataFrame) -> DataFrame:
    sums = df.groupBy("snapshot_date").agg(*[F.sum(c).alias(c) for c in UNIT_COLS])
    return sums.select("snapshot_date", F.explode(F.array(*[
        F.struct(F.lit(c.replace("units_", "")).alias("bucket"), F.col(c).cast("bigint").alias("units"))
        for c in UNIT_COLS])).alias("r")).select("snapshot_date", "r.*")


def inventory_conserved(ws) -> DataFrame:
    src = _bucket_totals(ws.stock_pivot().filter(F.col("warehouse_id").isNotNull()))
    fact = _bucket_totals(ws.inventory_daily())
    d = keyed_diff(src, fact, ["snapshot_date", "bucket"], ["units"], left_suffix="__s", right_suffix="__f")
    return d.filter("__differs").select("snapshot_date", "bucket", F.col("units__s").alias("source_units"),
                                        F.col("units__f").alias("fact_units"))


def cost_versions_continuous(ws) -> DataFrame:
    """Cost versions of a SKU that leave a gap, overlap, or follow an open-ended version."""
    nxt = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    x = ws.unit_costs_staged().withColumn("next_valid_from", nxt).filter(F.col("next_valid_from").isNotNull())
    issue = (F.when(F.col("valid_to").isNull(), "open_then_more")
             .when(F.col("next_valid_from") > F.date_add("valid_to", 1), "gap")
             .when(F.col("next_valid_from") <= F.col("valid_to"), "overlap"))
    return x.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "sku", "valid_from", "valid_to", "next_valid_from", "issue")


# ------------------------------------------------------------------ products

def sku_codes_parse(ws) -> DataFrame:
    listed = ws.catalogue_last_seen().filter(F.col("is_in_catalogue")).select("sku")
    parsed = ws.sku_parse()
    return listed.join(parsed, "sku", "left").filter(F.col("model_code").isNull()).select(
        "sku", F.when(F.col("product_type").isNotNull(), F.col("product_type_code")).alias("product_type_code"))


def warehouse_labels_resolve(ws) -> DataFrame:
    pairs = ws.settlement_lines_staged().filter(F.col("warehouse_sku").isNotNull()).select(
        "sku", "warehouse_sku").distinct()
    return pairs.join(ws.product_dim().select("sku", "warehouse_sku"), ["sku", "warehouse_sku"], "left_anti")


# ------------------------------------------------------------------ sales ledger reconciliations

def _loss_date(date_col: str):
    return F.coalesce(F.col(date_col), business_date("status_updated_at"))


def fees_counted_once(ws) -> DataFrame:
    fact = ws.order_line_fact().filter(not_test() & (
        F.coalesce(economics.is_sale(), F.lit(False)) | ((F.col("units_rejected") + F.col("units_returned")) > 0)))
    f = fact.groupBy("sku").agg(F.sum("fee_total").alias("fee_total"), F.sum("fee_boost").alias("fee_boost"))
    led = ws.sales_ledger().groupBy("sku").agg(F.sum("fee_total").alias("fee_total"),
                                               F.sum("fee_boost").alias("fee_boost"))
    d = keyed_diff(led, f, ["sku"], ["fee_total", "fee_boost"], left_suffix="__l", right_suffix="__f")
    return d.filter("__differs").select(
        "sku", F.col("fee_total__l").cast("decimal(28,2)").alias("ledger_fee_total"),
        F.col("fee_total__f").cast("decimal(28,2)").alias("fact_fee_total"),
        F.col("fee_boost__l").cast("decimal(28,2)").alias("ledger_fee_boost"),
        F.col("fee_boost__f").cast("decimal(28,2)").alias("fact_fee_boost"))


def kept_instead_covered(ws) -> DataFrame:
    led = (ws.sales_ledger().filter((F.col("outcome") == "unredeemed") & F.col("kept_instead").isNotNull())
           .groupBy("event_date", "sku").agg(F.sum("units_lost").alias("units")))
    fact = ws.order_line_fact().filter(not_test())
    received_orders = fact.filter(F.col("units_delivered") > 0).select("order_id").distinct()
    refused = (fact.filter(F.coalesce(F.col("is_order_partly_kept"), F.lit(False)) & (F.col("units_rejected") > 0))
               .join(received_orders, "order_id", "left_semi")
               .groupBy(_loss_date("rejected_date").alias("event_date"), "sku")
               .agg(F.sum("units_rejected").alias("units")))
    d = keyed_diff(led, refused, ["event_date", "sku"], ["units"], left_suffix="__l", right_suffix="__f")
    return d.filter("__differs").select("event_date", "sku", F.col("units__l").cast("bigint").alias("ledger_units"),
                                        F.col("units__f").cast("bigint").alias("fact_units"))


def losses_match_lines(ws) -> DataFrame:
    fact = ws.order_line_fact().filter(not_test())
    rejected = fact.filter(F.col("units_rejected") > 0).select(
        _loss_date("rejected_date").alias("event_date"), "sku", F.col("units_rejected").alias("lost"),
        F.col("units_rejected_defect").alias("defect"))
    returned = fact.filter(F.col("units_returned") > 0).select(
        _loss_date("returned_date").alias("event_date"), "sku", F.col("units_returned").alias("lost"),
        F.col("units_returned_defect").alias("defect"))
    f = rejected.unionByName(returned).groupBy("event_date", "sku").agg(
        F.sum("lost").alias("lost"), F.sum("defect").alias("defect"))
    led = ws.sales_ledger().groupBy("event_date", "sku").agg(
        F.sum("units_lost").alias("lost"), F.sum("units_lost_defect").alias("defect"))
    led = led.filter((F.col("lost") != 0) | (F.col("defect") != 0))
    d = keyed_diff(led, f, ["event_date", "sku"], ["lost", "defect"], left_suffix="__l", right_suffix="__f")
    return d.filter("__differs").select(
        "event_date", "sku", F.col("lost__l").cast("bigint").alias("ledger_lost"),
        F.col("lost__f").cast("bigint").alias("fact_lost"), F.col("defect__l").cast("bigint").alias("ledger_defect"),
        F.col("defect__f").cast("bigint").alias("fact_defect"))


def _issue(d: DataFrame, only_left: str, only_right: str) -> DataFrame:
    issue = (F.when(~F.col("__in_left"), F.lit(only_right)).when(~F.col("__in_right"), F.lit(only_left))
             .when(F.col("__differs"), F.lit("measure_differs")))
    return d.withColumn("issue", issue).filter(F.col("issue").isNotNull())


LEDGER_MEASURES = ["orders", "units_delivered", "revenue", "fee_total", "fee_boost", "cogs", "contribution_margin",
                   "units_lost", "units_lost_defect"]


def ledger_matches_sales(ws) -> DataFrame:
    led = ws.sales_ledger().filter(F.col("outcome") == "delivered").select(
        F.col("event_date").alias("delivered_date"), "sku", *LEDGER_MEASURES)
    daily = ws.daily_sales().withColumn("units_lost", F.lit(0).cast("bigint")).withColumn(
        "units_lost_defect", F.lit(0).cast("bigint"))
    d = keyed_diff(led, daily, ["delivered_date", "sku"], LEDGER_MEASURES, missing_as_zero=False,
                   left_suffix="__l", right_suffix="__d")
    return _issue(d, "missing_in_sales", "missing_in_ledger").select("delivered_date", "sku", "issue")


DAILY_MEASURES = ["orders", "lines", "units_ordered", "units_delivered", "units_returned", "revenue", "fee_total",
                  "fee_boost", "cogs", "contribution_margin"]


def daily_sums_to_lines(ws) -> DataFrame:
    """Days and SKUs whose stored sales differ from the sums over lines.

    The rule for a sale is stated here again, so that a wrong one in the stored table shows.
    """
    sold = ws.order_line_fact().filter("delivered_date is not null and units_delivered > 0 and is_test_order = false")
    fresh = sold.groupBy("delivered_date", "sku").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).alias(c) for c in DAILY_MEASURES[2:]])
    d = keyed_diff(fresh, ws.daily_sales(), ["delivered_date", "sku"], DAILY_MEASURES, missing_as_zero=False,
                   left_suffix="__f", right_suffix="__d")
    return _issue(d, "missing_in_daily", "missing_in_lines").select("delivered_date", "sku", "issue")


def fact_is_current(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Diagnose each line where the stored fact differs from a fresh computation."""
    cols = ["loss_reason", "loss_reason_is_inferred", "unit_cost", "line_status", "units_delivered", "fee_total"]
    d = keyed_diff(fresh.select("order_id", "line_index", *cols), stored.select("order_id", "line_index", *cols),
                   ["order_id", "line_index"], cols, missing_as_zero=False, left_suffix="__n", right_suffix="__s")

    def differs(*names):
        out = F.lit(False)
        for n in names:
            out = out | ~F.col(n + "__n").eqNullSafe(F.col(n + "__s"))
        return out

    diagnosis = (F.when(~F.col("__in_right"), "missing_in_fact").when(~F.col("__in_left"), "missing_in_source")
                 .when(differs("loss_reason", "loss_reason_is_inferred"), "stale_reason")
                 .when(differs("unit_cost"), "stale_cost")
                 .when(differs("line_status", "units_delivered", "fee_total"), "stale_status"))
    return d.withColumn("diagnosis", diagnosis).filter(F.col("diagnosis").isNotNull()).select(
        "order_id", "line_index", "diagnosis")


def calendar_contiguous(ws) -> DataFrame:
    """Fails when the calendar's row count differs from its span or a day repeats."""
    cal = ws.calendar().agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("date_day").alias("distinct_days"),
                            (F.datediff(F.max("date_day"), F.min("date_day")) + 1).alias("span_days"))
    return cal.filter((F.col("row_count") != F.col("span_days")) | (F.col("row_count") != F.col("distinct_days")))
