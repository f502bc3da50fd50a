"""Order economics: why orders failed, fees per line, outcomes, margin and the sales ledger.

The grain of the core fact is the order line. Everything order-level (fees,
cancellation reason, second-feed row) is aggregated to one row per order
before it is joined to lines, so a join can never fan lines out and double a
fee. Order-level totals over lines use windows partitioned by ``order_id``,
which reuse the shuffle of the join on the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.functions.columns import business_date, from_cents, round_ratio_cents, surrogate_key, to_cents
from seamline.operators.allocation import allocate_pro_rata
from seamline.operators.ranking import numbered
from seamline.operators.scalars import attach_scalars

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"

# Fee types of the commission list and the column each one fills.
FEE_COLUMNS = [
    ("FEE", "fee_commission"),
    ("DELIVERY_TO_CUSTOMER", "fee_delivery"),
    ("AUCTION_PROMOTION", "fee_boost"),
    ("PAYMENT_TRANSFER", "fee_payment_transfer"),
    ("AGENCY", "fee_agency"),
    ("CROSSREGIONAL_DELIVERY", "fee_crossregional"),
    ("RETURN_PROCESSING", "fee_return_processing"),
    ("LOYALTY_PARTICIPATION_FEE", "fee_loyalty"),
]
FEE_AMOUNTS = [c for _, c in FEE_COLUMNS] + ["fee_total"]

IN_FLIGHT_STATUSES = ["PROCESSING", "DELIVERY", "PICKUP"]
CANCELLED_EARLY_STATUSES = ["CANCELLED_BEFORE_PROCESSING", "CANCELLED_IN_PROCESSING"]
RECEIVED_STATUSES = ["DELIVERED", "PARTIALLY_DELIVERED", "RETURNED"]

# Cancellation substatuses, by the rule they trigger.
NOT_COLLECTED_SUBSTATUSES = ["PICKUP_EXPIRED", "USER_HAS_NO_TIME_TO_PICKUP_ORDER"]
FAILURE_SUBSTATUSES = [
    "DELIVERY_SERVICE_UNDELIVERED", "DELIVERY_SERVICE_FAILED", "DELIVERY_PROBLEMS", "DELIVERY_NOT_MANAGED_REGION",
    "WAREHOUSE_FAILED_TO_SHIP", "DAMAGED_BOX", "SERVICE_FAULT", "LOST", "SORTING_CENTER_LOST",
    "DELIVERY_SERVICE_LOST", "CANCELLED_COURIER_NOT_FOUND",
]
PAYMENT_SUBSTATUSES = ["USER_NOT_PAID", "RESERVATION_EXPIRED", "USER_WANTED_ANOTHER_PAYMENT_METHOD",
                       "USER_FORGOT_TO_USE_BONUS"]
REFUSAL_SUBSTATUSES = ["USER_REFUSED_PRODUCT", "USER_REFUSED_QUALITY"]
INFERRED_RULES = ["arrival_is_handover", "within_storage_window", "after_storage_window"]
EXPECTED_INFERRED_SUBSTATUSES = ["USER_CHANGED_MIND", "FULL_NOT_RANSOM"]


def cancellation_reasons(business_orders: DataFrame, params: Params = Params()) -> DataFrame:
    """Nine ordered rules: the first that matches gives the rule, the reason and
    whether the reason is inferred rather than stated."""
    cancelled = business_orders.filter(F.col("order_status_coarse") == "CANCELLED")
    sub = F.col("order_substatus")
    requested = F.coalesce(F.col("is_cancel_requested"), F.lit(False))
    arrived = F.col("real_delivery_date").isNotNull()
    days_at_pickup = F.when(arrived, F.datediff(
        business_date("order_updated_at", params.business_utc_offset_hours), F.col("real_delivery_date")))
    rules = [
        (sub.isin(NOT_COLLECTED_SUBSTATUSES), "stated_not_collected", "not_collected", False),
        (sub.isin(FAILURE_SUBSTATUSES), "stated_failure", "delivery_failed", False),
        (sub.isin(PAYMENT_SUBSTATUSES), "payment_abandoned", "not_paid", False),
        (requested, "buyer_request", "cancelled_by_buyer", False),
        (sub.isin(REFUSAL_SUBSTATUSES) & arrived, "stated_refusal", "refused_at_handover", False),
        (~arrived, "no_evidence", "unknown", False),
        (F.col("delivery_type") == "DELIVERY", "arrival_is_handover", "refused_at_handover", True),
        (F.col("days_at_pickup") <= params.pickup_storage_days, "within_storage_window", "refused_at_handover",
         True),
    ]
    rule = F.lit("after_storage_window")
    reason = F.lit("not_collected")
    inferred = F.lit(True)
    for cond, r, why, inf in reversed(rules):
        hit = F.coalesce(cond, F.lit(False))
        rule = F.when(hit, F.lit(r)).otherwise(rule)
        reason = F.when(hit, F.lit(why)).otherwise(reason)
        inferred = F.when(hit, F.lit(inf)).otherwise(inferred)
    return (cancelled.withColumn("days_at_pickup", days_at_pickup.cast("int"))
            .select("order_id", "order_substatus", "days_at_pickup",
                    rule.alias("reason_rule"), reason.alias("cancellation_reason"),
                    inferred.alias("is_reason_inferred")))


def line_event_rollup(events: DataFrame) -> DataFrame:
    rejected = F.col("event_type") == "REJECTED"
    returned = F.col("event_type") == "RETURNED"
    defect = F.col("stock_type") == "DEFECT"
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return events.groupBy("order_id", "line_index").agg(
        F.sum(F.when(rejected, units).otherwise(0)).cast("bigint").alias("units_rejected"),
        F.sum(F.when(returned, units).otherwise(0)).cast("bigint").alias("units_returned"),
        F.sum(F.when(rejected & defect, units).otherwise(0)).cast("bigint").alias("units_rejected_defect"),
        F.sum(F.when(returned & defect, units).otherwise(0)).cast("bigint").alias("units_returned_defect"),
        F.max(F.when(rejected, F.col("event_date"))).alias("rejected_date"),
        F.max(F.when(returned, F.col("event_date"))).alias("returned_date"),
        F.max(F.when(returned, F.col("stock_type"))).alias("returned_stock_type"),
    )


def order_fee_pivot(fees: DataFrame) -> DataFrame:
    """Eight named fee types as columns plus a total over every type, one row per order."""
    amount = F.coalesce(F.col("amount"), F.lit(0))
    return fees.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("fee_type") == t, amount).otherwise(0)).cast(MONEY).alias(c) for t, c in FEE_COLUMNS],
        F.sum(amount).cast(MONEY).alias("fee_total"),
    )


def with_fees(lines: DataFrame, fee_pivot: DataFrame) -> DataFrame:
    """Add each line's part of its order's fees, pro rata to the buyer price (units for a free order)."""
    return allocate_pro_rata(
        lines.join(fee_pivot, "order_id", "left"), "order_id", [to_cents("price_buyer_total"), F.col("units_ordered")],
        [F.col("price_buyer_total").desc_nulls_last(), F.col("line_index").asc()], FEE_AMOUNTS)


def fee_allocation(lines: DataFrame, fee_pivot: DataFrame) -> DataFrame:
    """Order fees split over lines."""
    priced = lines.select("order_id", "line_index", "price_buyer_total", "units_ordered")
    return with_fees(priced, fee_pivot).select("order_id", "line_index", *FEE_AMOUNTS)


def line_outcomes(lines: DataFrame, orders: DataFrame, rollup: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Order context, finality, delivered units and the six-way line status; ``carried`` columns of lines stay.

    Events are looked up in one map per order, so that lines are shuffled by order alone.
    """
    measures = [c for c in rollup.columns if c not in ("order_id", "line_index")]
    events = rollup.groupBy("order_id").agg(
        F.map_from_entries(F.collect_list(F.struct("line_index", F.struct(*measures)))).alias("__events"))
    joined = (lines.select("order_id", "line_index", "sku", "units_ordered", *carried)
              .join(orders.select("order_id", "order_status", "is_test_order", "status_updated_at", "ordered_date"),
                    "order_id", "left")
              .join(events, "order_id", "left")
              .withColumn("__events", F.try_element_at("__events", F.col("line_index")))
              .select("*", "__events.*"))
    status = F.col("order_status")
    ordered = F.col("units_ordered")
    rej = F.coalesce(F.col("units_rejected"), F.lit(0)).cast("bigint")
    ret = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    line_status = (F.when(status.isin(CANCELLED_EARLY_STATUSES), "cancelled")
                   .when(status.isin(IN_FLIGHT_STATUSES), "in_flight")
                   .when(ret >= ordered, "returned")
                   .when(rej >= ordered, "unredeemed")
                   .when(rej + ret > 0, "partially_delivered")
                   .otherwise("delivered"))
    return joined.select(
        "order_id", "line_index", "sku", "order_status", "is_test_order",
        (~status.isin(IN_FLIGHT_STATUSES)).alias("is_final"),
        ordered.alias("units_ordered"),
        rej.alias("units_rejected"),
        ret.alias("units_returned"),
        F.when(status.isin(CANCELLED_EARLY_STATUSES), F.lit(0).cast("bigint"))
        .otherwise(ordered.cast("bigint") - rej - ret).alias("units_delivered"),
        line_status.alias("line_status"),
        "status_updated_at", "ordered_date",
        F.coalesce(F.col("units_rejected_defect"), F.lit(0)).cast("bigint").alias("units_rejected_defect"),
        F.coalesce(F.col("units_returned_defect"), F.lit(0)).cast("bigint").alias("units_returned_defect"),
        "rejected_date", "returned_date", "returned_stock_type", *carried,
    )


def with_losses(outcomes: DataFrame, business_orders: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add whether each line's order was partly kept, and the reason refused units came back."""
    per_order = Window.partitionBy("order_id")
    partly_kept = ((F.sum("units_delivered").over(per_order) > 0) & (F.sum("units_rejected").over(per_order) > 0))
    in_feed = business_orders.select("order_id", F.lit(True).alias("__in_feed"))
    why = reasons.select("order_id", "cancellation_reason", "is_reason_inferred")
    joined = (outcomes.withColumn("is_order_partly_kept", partly_kept)
              .join(in_feed, "order_id", "left")
              .join(why, "order_id", "left"))
    none = F.col("units_rejected") == 0
    kept = F.col("is_order_partly_kept")
    missing = F.col("__in_feed").isNull()
    reason = (F.when(none, F.lit(None).cast("string")).when(kept, "refused_at_handover")
              .when(missing, "not_in_source").otherwise(F.coalesce(F.col("cancellation_reason"), F.lit("unknown"))))
    inferred = (F.when(none, F.lit(None).cast("boolean")).when(kept, F.lit(False))
                .when(missing, F.lit(None).cast("boolean")).otherwise(F.col("is_reason_inferred")))
    return joined.select(*outcomes.columns, "is_order_partly_kept",
                         reason.alias("loss_reason"), inferred.alias("loss_reason_is_inferred"))


def loss_attribution(outcomes: DataFrame, business_orders: DataFrame, reasons: DataFrame) -> DataFrame:
    """Why each line was lost."""
    return with_losses(outcomes, business_orders, reasons).select(
        "order_id", "line_index", "units_rejected", "is_order_partly_kept", "loss_reason", "loss_reason_is_inferred")


def delivered_date(outcomes: DataFrame, params: Params = Params()) -> DataFrame:
    return outcomes.withColumn(
        "delivered_date",
        F.when(F.col("order_status").isin(RECEIVED_STATUSES),
               business_date("status_updated_at", params.business_utc_offset_hours)))


def costs_by_month(costs: DataFrame, until: DataFrame) -> DataFrame:
    """Each cost version once for every month that its validity touches, up to the date in the one-row ``until``."""
    end = F.least(F.coalesce("valid_to", "until"), "until")
    return costs.transform(attach_scalars, until).where(F.col("valid_from") <= end).withColumn(
        "month", F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))))


def with_costs(outcomes: DataFrame, costs: DataFrame, params: Params = Params(), orders: DataFrame | None = None) -> DataFrame:
    """Add the delivery date in Moscow and the cost version valid on it.

    Lines meet the versions that touch the month of their delivery, not all of their SKU, and the many lines of a
    popular SKU are spread by month. Lines without a match keep NULL cost fields, lines matching several versions
    repeat (a check reports them). ``orders``, if given, tells the last delivery date in place of the lines.
    """
    dated = outcomes if "delivered_date" in outcomes.columns else delivered_date(outcomes, params)
    until = (dated if orders is None else delivered_date(orders, params)).agg(F.max("delivered_date").alias("until"))
    c = costs_by_month(costs, until).select(
        F.col("sku").alias("__csku"), F.col("month").alias("__month"), F.col("valid_from").alias("cost_valid_from"),
        F.col("valid_to").alias("__valid_to"), "unit_cost", "cost_basis", F.col("is_estimate").alias("__is_estimate"))
    cond = ((dated["sku"] == c["__csku"]) & (F.trunc(dated["delivered_date"], "month") == c["__month"])
            & (dated["delivered_date"] >= c["cost_valid_from"])
            & (c["__valid_to"].isNull() | (dated["delivered_date"] <= c["__valid_to"])))
    return dated.join(c, cond, "left").select(
        *dated.columns, "cost_valid_from", "unit_cost", "cost_basis",
        F.when(F.col("__csku").isNull(), F.lit(False)).otherwise(F.coalesce(F.col("__is_estimate"), F.lit(False)))
        .alias("is_cost_estimate"))


def line_cost_as_of(outcomes: DataFrame, costs: DataFrame, params: Params = Params()) -> DataFrame:
    """Each line with its cost version."""
    return with_costs(outcomes.select("order_id", "line_index", "sku", "order_status", "status_updated_at"), costs,
                      params).drop("order_status", "status_updated_at")


def line_revenue_columns(df: DataFrame) -> DataFrame:
    """Price and revenue on receipt.

    Revenue is round(price_total * delivered / ordered, 2) computed in integer
    cents, so a half-cent tie rounds away from zero exactly.
    """
    price_total = (F.col("price_buyer_total") + F.coalesce(F.col("price_marketplace_total"), F.lit(0))).cast(MONEY)
    ordered = F.col("units_ordered")
    delivered = F.col("units_delivered")
    revenue_cents = F.when(ordered == 0, F.lit(0).cast("bigint")).otherwise(
        round_ratio_cents(to_cents(F.col("price_total")), delivered, ordered))
    revenue = F.when(F.col("delivered_date").isNotNull(), from_cents(revenue_cents)).otherwise(
        F.lit(0).cast(MONEY))
    with_price = df.select(*[c for c in df.columns if c != "price_total"], price_total.alias("price_total"))
    return with_price.select("*", revenue.alias("revenue"))


def line_cost_columns(df: DataFrame) -> DataFrame:
    """Cost of goods and contribution margin of lines with revenue."""
    cogs = F.round(F.col("units_delivered").cast("decimal(20,0)")
                   * F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(18,4)")), 2).cast(MONEY)
    return df.select("*", cogs.alias("cogs")).select(
        "*",
        F.when(F.col("is_cost_estimate"), F.col("cogs")).otherwise(F.lit(0).cast(MONEY)).alias("cogs_estimated"),
        (F.col("revenue") - F.col("fee_total") - F.col("cogs")).cast(MONEY).alias("contribution_margin"))


def line_margin_columns(df: DataFrame) -> DataFrame:
    """Price, revenue on receipt, cost of goods and contribution margin."""
    return line_cost_columns(line_revenue_columns(df))


def order_line_fact(lines: DataFrame, orders: DataFrame, rollup: DataFrame, business_orders: DataFrame,
                    reasons: DataFrame, fee_pivot: DataFrame, costs: DataFrame, params: Params = Params()) -> DataFrame:
    """Every staged line with outcome, loss reason, allocated fees, cost version and margin.

    The columns are added one group after another to lines that are shuffled by order once; only the cost version,
    which is joined last, needs them by SKU.
    """
    outcomes = line_outcomes(lines, orders, rollup, ["price_buyer_total", "price_marketplace_total",
                                                     "price_buyer_per_item", "warehouse_id"])
    # Revenue, fees and costs are worked out between different windows: in one step, they make a method too large to compile.
    sold = with_fees(line_revenue_columns(delivered_date(outcomes, params)), fee_pivot)
    base = with_costs(with_losses(sold, business_orders, reasons), costs, params, orders)
    fact = line_cost_columns(base.select(*[c for c in base.columns if c not in FEE_AMOUNTS], *FEE_AMOUNTS))
    return fact.withColumn("order_line_key", surrogate_key("order_id", "line_index"))


ORDER_LINE_FACT_COLUMNS = (
    "order_line_key string, order_id string, line_index int, sku string, ordered_date date, units_ordered int, "
    "units_rejected bigint, units_returned bigint, units_delivered bigint, line_status string, is_final boolean, "
    "is_test_order boolean, is_order_partly_kept boolean, loss_reason string, loss_reason_is_inferred boolean, "
    "delivered_date date, unit_cost decimal(18,4), is_cost_estimate boolean, fee_boost decimal(18,2), "
    "fee_total decimal(18,2), revenue decimal(18,2), cogs decimal(18,2), contribution_margin decimal(18,2)"
)

# Columns the stored fact keeps beyond the published ones, for the reports built on it.
ORDER_LINE_FACT_EXTRA = (
    "status_updated_at timestamp, order_status string, units_rejected_defect bigint, units_returned_defect bigint, "
    "rejected_date date, returned_date date, price_total decimal(18,2), price_buyer_total decimal(18,2), "
    "price_marketplace_total decimal(18,2), price_buyer_per_item decimal(18,2), cogs_estimated decimal(18,2), "
    "cost_valid_from date, cost_basis string, warehouse_id int, fee_commission decimal(18,2), "
    "fee_delivery decimal(18,2), fee_payment_transfer decimal(18,2), fee_agency decimal(18,2), "
    "fee_crossregional decimal(18,2), fee_return_processing decimal(18,2), fee_loyalty decimal(18,2)"
)


def is_sale():
    """A received line that kept at least one unit."""
    return (F.col("delivered_date").isNotNull()) & (F.col("units_delivered") > 0)


def not_test():
    """Not a test order; an unknown test flag counts as a real order."""
    return ~F.coalesce(F.col("is_test_order"), F.lit(False))


def before_returns(amount: str):
    """The part of a line's amount that is due for the units not refused, in exact decimals."""
    ordered = F.col("units_ordered").cast("decimal(10,0)")
    taken = (F.col("units_ordered") - F.col("units_rejected")).cast("decimal(10,0)")
    return F.when(ordered == 0, F.lit(0)).otherwise(F.col(amount).cast(MONEY) * taken / ordered).cast("decimal(28,10)")


def real_sales(lines: DataFrame) -> DataFrame:
    """Received, kept, non-test lines."""
    return lines.filter((F.col("is_test_order") == F.lit(False)) & is_sale())


def daily_sales(fact: DataFrame) -> DataFrame:
    """Real sales per delivered date and SKU."""
    return real_sales(fact).groupBy("delivered_date", "sku").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_ordered").cast("bigint").alias("units_ordered"),
        F.sum("units_delivered").cast("bigint").alias("units_delivered"),
        F.sum("units_returned").cast("bigint").alias("units_returned"),
        *[F.sum(c).cast(SUM_MONEY).alias(c) for c in ["revenue", "fee_total", "fee_boost", "cogs",
                                                       "contribution_margin"]],
    )


def demand_buckets(fact: DataFrame) -> DataFrame:
    """Ordered units per order date and SKU, split into where they ended up."""
    lines = fact.filter(not_test())
    status = F.col("line_status")
    return lines.groupBy("ordered_date", "sku").agg(
        F.sum("units_ordered").cast("bigint").alias("units_ordered"),
        F.sum(F.when(F.col("delivered_date").isNotNull(), F.col("units_delivered")).otherwise(0))
        .cast("bigint").alias("units_kept"),
        F.sum("units_rejected").cast("bigint").alias("units_unredeemed"),
        F.sum("units_returned").cast("bigint").alias("units_returned"),
        F.sum(F.when(status == "in_flight", F.col("units_delivered")).otherwise(0)).cast("bigint")
        .alias("units_in_flight"),
        F.sum(F.when(status == "cancelled", F.col("units_ordered") - F.col("units_rejected") - F.col("units_returned"))
              .otherwise(0)).cast("bigint").alias("units_cancelled"),
        F.countDistinct("order_id").alias("orders"),
    )


def kept_instead_labels(fact: DataFrame, products: DataFrame) -> DataFrame:
    """For refused lines of partly kept orders, what the buyer kept from the same order.

    Kept evidence is a received line: delivered, with units kept, not a test
    order. Labels in priority order: the same model in another size, the same
    model and size as another SKU (another colour), the line's own SKU, else
    another item; a kept SKU whose code does not parse has no model and can
    only be another item.

    Instead of pairing every refused line with every kept line of its order,
    kept lines are counted per (order, model), (order, model, size) and
    (order, sku); each label is then a difference of two counts looked up by
    equi-join, so the work stays linear in the number of lines however large
    an order is.
    """
    attrs = products.select("sku", "model_code", "size")
    lines = fact.select("order_id", "line_index", "sku", "units_rejected", "units_delivered", "delivered_date",
                        "is_test_order", "is_order_partly_kept").join(attrs, "sku", "left")
    # Only refused lines of partly kept orders get a label, so no other order needs counts.
    kept = lines.filter(F.col("is_order_partly_kept") & F.col("delivered_date").isNotNull() & (F.col("units_delivered") > 0) & not_test())
    n_kept = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n_kept"))
    modelled = kept.filter(F.col("model_code").isNotNull())
    n_model = modelled.groupBy("order_id", "model_code").agg(F.count(F.lit(1)).alias("__n_model"))
    n_size = modelled.groupBy("order_id", "model_code", "size").agg(F.count(F.lit(1)).alias("__n_size"))
    n_sku = kept.groupBy("order_id", "sku").agg(F.count(F.lit(1)).alias("__n_sku"))

    def lookup(df, counts, keys):
        renamed = counts
        for k in keys:
            renamed = renamed.withColumnRenamed(k, "__k_" + k)
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(renamed["__k_" + k])
            cond = c if cond is None else cond & c
        return df.join(renamed, cond, "left").drop(*["__k_" + k for k in keys])

    # A line that matches several cost versions is repeated in the fact, but has one label.
    refused = lines.filter(F.col("units_rejected") > 0).dropDuplicates(["order_id", "line_index"])
    x = refused.join(n_kept, "order_id", "left")
    x = lookup(x, n_model, ["order_id", "model_code"])
    x = lookup(x, n_size, ["order_id", "model_code", "size"])
    x = lookup(x, n_sku, ["order_id", "sku"])

    def n(c):
        return F.coalesce(F.col(c), F.lit(0))

    has_model = F.col("model_code").isNotNull()
    other_size = has_model & ((n("__n_model") - n("__n_size")) > 0)
    other_colour = has_model & ((n("__n_size") - n("__n_sku")) > 0)
    same_sku = n("__n_sku") > 0
    eligible = F.coalesce(F.col("is_order_partly_kept"), F.lit(False)) & (n("__n_kept") > 0)
    label = (F.when(~eligible, F.lit(None).cast("string")).when(other_size, "other_size")
             .when(other_colour, "other_colour").when(same_sku, "same_sku").otherwise("other_item"))
    return x.select("order_id", "line_index", "sku", label.alias("kept_instead"))


def loss_events(lines: DataFrame, params: Params = Params(), carried: Sequence[str] = ()) -> DataFrame:
    """Refused and returned units of single lines, dated by their own events; ``carried`` columns stay.

    Each line yields up to two rows through one ``explode`` of conditional
    structs; fees ride on the unredeemed row when both exist, and only for
    lines that are not also a sale.
    """
    lines = lines.filter(not_test() & ((F.col("units_rejected") + F.col("units_returned")) > 0))
    fallback = business_date("status_updated_at", params.business_utc_offset_hours)
    has_rej = F.col("units_rejected") > 0
    has_ret = F.col("units_returned") > 0
    sale = F.coalesce(is_sale(), F.lit(False))
    fee_total = F.when(sale, F.lit(0).cast(MONEY)).otherwise(F.col("fee_total"))
    fee_boost = F.when(sale, F.lit(0).cast(MONEY)).otherwise(F.col("fee_boost"))
    zero = F.lit(0).cast(MONEY)
    unredeemed = F.struct(
        F.lit("unredeemed").alias("outcome"),
        F.coalesce(F.col("rejected_date"), fallback).alias("event_date"),
        F.col("units_rejected").alias("units_lost"),
        F.col("units_rejected_defect").alias("units_lost_defect"),
        F.col("loss_reason").alias("loss_reason"),
        F.col("kept_instead").alias("kept_instead"),
        fee_total.alias("fee_total"), fee_boost.alias("fee_boost"))
    returned = F.struct(
        F.lit("returned").alias("outcome"),
        F.coalesce(F.col("returned_date"), fallback).alias("event_date"),
        F.col("units_returned").alias("units_lost"),
        F.col("units_returned_defect").alias("units_lost_defect"),
        F.lit(None).cast("string").alias("loss_reason"),
        F.lit(None).cast("string").alias("kept_instead"),
        F.when(has_rej, zero).otherwise(fee_total).alias("fee_total"),
        F.when(has_rej, zero).otherwise(fee_boost).alias("fee_boost"))
    return lines.select("order_id", "sku", *carried, F.explode(F.array_compact(F.array(
        F.when(has_rej, unredeemed), F.when(has_ret, returned)))).alias("r")).select("order_id", "sku", *carried, "r.*")


def loss_rows(fact: DataFrame, labels: DataFrame, params: Params = Params()) -> DataFrame:
    """Refused and returned units per event date, SKU and reason."""
    labelled = fact.join(labels.select("order_id", "line_index", "kept_instead"), ["order_id", "line_index"], "left")
    return loss_events(labelled, params).groupBy("event_date", "sku", "outcome", "loss_reason", "kept_instead").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("units_lost").cast("bigint").alias("units_lost"),
        F.sum("units_lost_defect").cast("bigint").alias("units_lost_defect"),
        F.sum("fee_total").cast(SUM_MONEY).alias("fee_total"),
        F.sum("fee_boost").cast(SUM_MONEY).alias("fee_boost"),
        (-F.sum("fee_total")).cast(SUM_MONEY).alias("contribution_margin"),
    )


def sales_ledger(daily: DataFrame, losses: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and losses in one table; its summed margin is the margin after failed sales."""
    zero = F.lit(0).cast(SUM_MONEY)
    sold = daily.select(
        F.col("delivered_date").alias("event_date"), "sku", F.lit("delivered").alias("outcome"),
        F.lit(None).cast("string").alias("loss_reason"), F.lit(None).cast("string").alias("kept_instead"),
        F.col("units_delivered").cast("bigint").alias("units_delivered"),
        F.lit(0).cast("bigint").alias("units_lost"), F.lit(0).cast("bigint").alias("units_lost_defect"),
        "orders", "revenue", "fee_total", "fee_boost", "cogs", "contribution_margin")
    lost = losses.select(
        "event_date", "sku", "outcome", "loss_reason", "kept_instead",
        F.lit(0).cast("bigint").alias("units_delivered"), "units_lost", "units_lost_defect", "orders",
        zero.alias("revenue"), "fee_total", "fee_boost", zero.alias("cogs"), "contribution_margin")
    attrs = products.select("sku", "product_type_code", "model_code", "size", "colour_code", "launch_date")
    return (sold.unionByName(lost).join(attrs, "sku", "left")
            .withColumn("days_since_launch", F.datediff(F.col("event_date"), F.col("launch_date")))
            .drop("launch_date"))


def sku_margin_ranking(fact: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Margin after fees per SKU, best first (dense rank, ties by SKU)."""
    per_sku = fact.filter(not_test()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_delivered").cast("bigint").alias("units_delivered"),
        *[F.sum(c).cast(SUM_MONEY).alias(c) for c in ["revenue", "fee_total", "cogs", "contribution_margin"]],
    )
    best_first = [F.col("contribution_margin").desc_nulls_last(), F.col("sku").asc()]
    return numbered(per_sku, best_first, "margin_rank", store)


def order_economics(fact: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The fees of refused lines that weren't a sale, by who ordered how, from where, why it failed and kind of fee.

    Each fee other than zero becomes a row of its own; what the total holds beyond the named fees is 'other'.
    """
    sold = F.col("order_status").isin(RECEIVED_STATUSES) & (F.col("units_delivered") > 0)
    # A line that matches several cost versions is repeated in the fact, but was charged once.
    failed = fact.where(not_test() & (F.col("units_rejected") > 0) & ~F.coalesce(sold, F.lit(False))).dropDuplicates(["order_id", "line_index"])
    named = [c for _, c in FEE_COLUMNS]
    amounts = {c.removeprefix("fee_"): F.col(c) for c in named} | {"other": F.col("fee_total") - sum(F.col(c) for c in named)}
    fees = failed.select("order_id", "line_index", "loss_reason", F.explode(F.array(*(
        F.struct(F.lit(name).alias("fee_type"), amount.cast(SUM_MONEY).alias("amount")) for name, amount in amounts.items()))).alias("fee"))
    return (fees.select("order_id", "line_index", "loss_reason", "fee.*").where("amount <> 0")
            .join(lines.select("order_id", "line_index", "warehouse_name"), ["order_id", "line_index"], "left")
            .join(orders.select("order_id", "payment_type", "delivery_region_name"), "order_id", "left")
            .groupBy("payment_type", "delivery_region_name", "warehouse_name", "loss_reason", "fee_type")
            .agg(F.countDistinct("order_id").alias("orders"), F.sum("amount").cast(SUM_MONEY).alias("fee_amount")))


def signed_subsidies(subsidies: DataFrame, orders: DataFrame) -> DataFrame:
    """Coupon, cashback and delivery subsidies per order, deductions negative."""
    signed = F.when(F.col("operation_type") == "DEDUCTION", -F.col("amount")).otherwise(F.col("amount"))
    sums = subsidies.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("subsidy_type") == t, signed)).alias(c)
          for t, c in [("SUBSIDY", "subsidy_coupons"), ("CASHBACK", "subsidy_cashback"),
                       ("DELIVERY", "subsidy_delivery")]])
    out = orders.select("order_id").join(sums, "order_id", "left")
    return out.select("order_id", *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_MONEY).alias(c)
                                    for c in ["subsidy_coupons", "subsidy_cashback", "subsidy_delivery"]])


def sales_kpis(ledger: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Dashboard ratios of sums per product type and month; NULL on a zero denominator."""
    month = F.trunc(F.col("event_date"), "month")
    unredeemed = F.col("outcome") == "unredeemed"
    delivered = F.col("outcome") == "delivered"
    # Inferred-reason units come from the lines: the ledger row does not carry the flag.
    inferred_units = (fact.filter(not_test() & (F.col("units_rejected") > 0)
                                  & F.coalesce(F.col("loss_reason_is_inferred"), F.lit(False)))
                      .withColumn("event_date", F.coalesce(F.col("rejected_date"),
                                                           business_date("status_updated_at")))
                      .join(products.select("sku", "product_type_code"), "sku", "left")
                      .groupBy("product_type_code", month.alias("month"))
                      .agg(F.sum("units_rejected").cast("double").alias("__inferred_units")))
    estimated = (fact.filter((F.col("is_test_order") == F.lit(False)) & is_sale())
                 .join(products.select("sku", "product_type_code"), "sku", "left")
                 .groupBy("product_type_code", F.trunc("delivered_date", "month").alias("month"))
                 .agg(F.sum("cogs_estimated").cast("double").alias("__cogs_est"),
                      F.sum("cogs").cast("double").alias("__cogs_all")))
    base = ledger.groupBy("product_type_code", month.alias("month")).agg(
        F.sum("contribution_margin").cast("double").alias("__margin"),
        F.sum("revenue").cast("double").alias("__revenue"),
        F.sum("fee_total").cast("double").alias("__fees"),
        F.sum("units_delivered").cast("double").alias("__delivered"),
        F.sum("units_lost").cast("double").alias("__lost"),
        F.sum(F.when(unredeemed, F.col("units_lost")).otherwise(0)).cast("double").alias("__unredeemed"),
        F.sum(F.when(delivered, F.col("fee_boost")).otherwise(0)).cast("double").alias("__boost"),
        F.sum(F.when(delivered, F.col("revenue")).otherwise(0)).cast("double").alias("__delivered_revenue"),
    )
    keys = ["product_type_code", "month"]

    def attach(left, right):
        right = right.withColumnRenamed("product_type_code", "__t").withColumnRenamed("month", "__m")
        cond = left["product_type_code"].eqNullSafe(right["__t"]) & (left["month"] == right["__m"])
        return left.join(right, cond, "left").drop("__t", "__m")

    out = attach(attach(base, inferred_units), estimated)

    def ratio(n, d):
        return F.when(F.col(d) == 0, F.lit(None).cast("double")).otherwise(F.col(n) / F.col(d))

    return out.select(
        *keys,
        ratio("__margin", "__revenue").alias("margin_pct"),
        ratio("__fees", "__revenue").alias("fee_share"),
        ratio("__revenue", "__delivered").alias("avg_price"),
        F.when((F.col("__delivered") + F.col("__lost")) == 0, F.lit(None).cast("double"))
        .otherwise(F.col("__unredeemed") / (F.col("__delivered") + F.col("__lost"))).alias("unredeemed_rate"),
        F.when(F.col("__unredeemed") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("__inferred_units"), F.lit(0.0)) / F.col("__unredeemed")).alias("inferred_share"),
        ratio("__boost", "__delivered_revenue").alias("promotion_share"),
        F.when(F.coalesce(F.col("__cogs_all"), F.lit(0.0)) == 0, F.lit(None).cast("double"))
        .otherwise(F.col("__cogs_est") / F.col("__cogs_all")).alias("estimated_cost_share"),
    )
