"""How each month's sales, fees and margin changed from load to load.

Returns, late fees and new costs restate past months. Instead of rebuilding the facts for every load date, each load
of an order counts from its date until the order's next load, and each cost version for as long as the cost files
repeat it. A line then adds its amounts on the date from which it was known with a cost, and takes them off on the date
on which that ended; running totals of these changes are the months as they stood on each date. The work grows with
what was loaded, not with loads times orders.

The second order feed only tells why an order failed, which moves no amount, so it isn't read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.functions.columns import instant, utc_date
from seamline.operators.scalars import attach_scalars
from seamline.plans import economics, staging

COUNTS = ["units_delivered", "units_lost"]
AMOUNTS = ["revenue", "fee_total", "cogs", "contribution_margin"]
BEGINNING = dt.date(1900, 1, 1)


def load_date():
    return utc_date(instant("_LOADED_AT"))


def version_id():
    return F.concat("ID", F.lit("@"), load_date().cast("string"))


def orders_by_load(orders_stats: DataFrame) -> DataFrame:
    """The raw order feed with an order's rows of each load date as an order of their own."""
    return orders_stats.where(load_date().isNotNull()).withColumn("ID", version_id())


def order_periods(orders_stats: DataFrame) -> DataFrame:
    """From when until when each order of ``orders_by_load`` was the newest version."""
    loads = orders_stats.select("ID", version_id().alias("order_id"), load_date().alias("known_from")).where(
        F.col("order_id").isNotNull()).distinct()
    return loads.select("order_id", "known_from",
                        F.lead("known_from").over(Window.partitionBy("ID").orderBy("known_from")).alias("known_until"))


def load_dates(*tables: DataFrame) -> DataFrame:
    """One row with the sorted load dates of all ``tables``: bounded by the calendar."""
    dates = tables[0].select(load_date().alias("d"))
    for table in tables[1:]:
        dates = dates.union(table.select(load_date()))
    return dates.agg(F.array_sort(F.collect_set("d")).alias("load_dates"))


def cost_periods(cogs_by_sku: DataFrame) -> DataFrame:
    """Cost versions with the periods in which the newest cost file held them, and how many times it did."""
    loaded = cogs_by_sku.withColumn("__date", load_date())
    newest = loaded.where(F.col("__date").isNotNull()).groupBy(F.col("__date").alias("known_from")).agg(
        F.max(F.struct(instant("_LOADED_AT").alias("at"), F.col("_SOURCE_FILE").alias("file")))["file"].alias("__file"))
    files = newest.transform(attach_scalars, load_dates(cogs_by_sku)).select(
        "__file", "known_from",
        F.array_min(F.filter("load_dates", lambda d: d > F.col("known_from"))).alias("known_until"))
    held = loaded.join(files, (F.col("_SOURCE_FILE") == F.col("__file")) & (F.col("__date") <= F.col("known_from")))
    version = ["sku", "valid_from", "valid_to", "unit_cost"]
    counted = staging.typed_unit_costs(held, "known_from", "known_until").groupBy(
        *version, "known_from", "known_until").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    in_order = Window.partitionBy(*version, "copies").orderBy("known_from")
    is_new = F.coalesce(F.lag("known_until").over(in_order) != F.col("known_from"), F.lit(True))
    return (counted.withColumn("__new", is_new.cast("int")).withColumn("__run", F.sum("__new").over(in_order))
            .groupBy(*version, "copies", "__run")
            .agg(F.max_by("known_until", "known_from").alias("known_until"), F.min("known_from").alias("known_from"))
            .drop("__run"))


def costs_by_day(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """For each SKU and delivery date of ``lines``, the periods between changes of its cost, each with its unit costs."""
    until = lines.agg(F.max("delivered_date").alias("until"))
    monthly = economics.costs_by_month(costs, until).withColumnRenamed("sku", "__sku")
    days = lines.select("sku", "delivered_date").where(F.col("delivered_date").isNotNull()).distinct()
    day = F.col("delivered_date")
    held = days.join(monthly, (F.col("sku") == F.col("__sku")) & (F.trunc(day, "month") == F.col("month"))
                     & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    # One entry per change of the cost of one SKU on one date.
    changes = held.groupBy("sku", "delivered_date").agg(
        F.collect_list(F.struct("known_from", "known_until", "unit_cost", "copies")).alias("held"))
    starts = F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.array(F.lit(BEGINNING)), F.col("held.known_from"), F.col("held.known_until")))))

    def period(start, i):
        valid = F.filter("held", lambda c: (c["known_from"] <= start) & (c["known_until"].isNull() | (c["known_until"] > start)))
        return F.struct(start.alias("start"), F.get("starts", i + 1).alias("end"),
                        F.flatten(F.transform(valid, lambda c: F.array_repeat(c["unit_cost"], c["copies"]))).alias("unit_costs"))

    return changes.withColumn("starts", starts).select("sku", "delivered_date", F.transform("starts", period).alias("cost_periods"))


def with_known_costs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Each line once for every period in which its cost stayed the same, and for every cost version valid then."""
    always = F.array(F.struct(F.lit(BEGINNING).alias("start"), F.lit(None).cast("date").alias("end"),
                              F.array().cast("array<decimal(18,4)>").alias("unit_costs")))
    split = lines.join(costs_by_day(lines, costs), ["sku", "delivered_date"], "left").withColumn(
        "__period", F.explode(F.coalesce("cost_periods", always)))
    return (split.withColumn("known_from", F.greatest("known_from", "__period.start"))
            .withColumn("known_until", F.least("known_until", "__period.end"))
            .where(F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until")))
            .select(*lines.columns, F.explode_outer("__period.unit_costs").alias("unit_cost")))


def known_lines(lines: DataFrame, orders: DataFrame, rollup: DataFrame, fee_pivot: DataFrame, periods: DataFrame,
                costs: DataFrame, params: Params = Params()) -> DataFrame:
    """Every order line as it was known in some period, with its amounts."""
    outcomes = economics.line_outcomes(lines, orders, rollup, ["price_buyer_total", "price_marketplace_total"])
    dated = economics.delivered_date(economics.with_fees(outcomes, fee_pivot), params).join(periods, "order_id")
    fees = {c: F.coalesce(F.col(c), F.lit(0)).cast(economics.MONEY) for c in ("fee_total", "fee_boost")}
    priced = with_known_costs(dated.withColumns(fees), costs).withColumn("is_cost_estimate", F.lit(False))
    return economics.line_margin_columns(priced)


def monthly_changes(lines: DataFrame, params: Params = Params()) -> DataFrame:
    """By how much each month's sums and number of rows changed on each load date."""
    none = F.lit(0)
    sold = economics.real_sales(lines).select(
        "known_from", "known_until", F.trunc("delivered_date", "month").alias("month"), "units_delivered",
        none.alias("units_lost"), *AMOUNTS)
    unlabelled = lines.withColumns({c: F.lit(None).cast("string") for c in ("loss_reason", "kept_instead")})
    lost = economics.loss_events(unlabelled, params, ["known_from", "known_until"]).select(
        "known_from", "known_until", F.trunc("event_date", "month").alias("month"), none.alias("units_delivered"),
        "units_lost", none.alias("revenue"), "fee_total", none.alias("cogs"), (-F.col("fee_total")).alias("contribution_margin"))
    sums = sold.unionByName(lost).groupBy("known_from", "known_until", "month").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in COUNTS + AMOUNTS])
    both = F.explode(F.array(F.struct(F.col("known_from").alias("known_on"), F.lit(1).alias("sign")),
                             F.struct(F.col("known_until").alias("known_on"), F.lit(-1).alias("sign"))))
    return sums.withColumn("__at", both).select("__at.known_on", "month", *[
        (F.col(c) * F.col("__at.sign")).alias(c) for c in ["rows"] + COUNTS + AMOUNTS]).where(F.col("known_on").isNotNull())


def margin_restatement(changes: DataFrame, dates: DataFrame) -> DataFrame:
    """Each month as it stood on each load date, with the change of its margin since the load date before.

    A month appears while it has sales or losses, and once more, with zeros, when it has lost them all. Losses without
    a date form a month of their own, NULL.
    """
    sums = ["rows"] + COUNTS + AMOUNTS
    every_date = changes.select("month").distinct().transform(attach_scalars, dates).select(
        F.explode("load_dates").alias("known_on"), "month", *[F.lit(0).alias(c) for c in sums])
    per_date = changes.unionByName(every_date).groupBy("known_on", "month").agg(*[F.sum(c).alias(c) for c in sums])
    by_date = Window.partitionBy("month").orderBy("known_on")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    types = dict.fromkeys(["rows"] + COUNTS, "bigint") | dict.fromkeys(AMOUNTS, economics.SUM_MONEY)
    stood = per_date.select("known_on", "month", *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in types.items()])

    def before(c):
        return F.coalesce(F.lag(c).over(by_date), F.lit(0))

    return (stood.withColumn("margin_change", F.col("contribution_margin") - before("contribution_margin"))
            .withColumn("__before", before("rows"))
            .where((F.col("rows") > 0) | (F.col("__before") > 0)).drop("rows", "__before"))
