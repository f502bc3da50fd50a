"""Inventory time series: pivoted stock, the dense daily fact, network stock and SKU days.

Three states are kept apart throughout: a pair absent from a report is zero
stock, a day without any report is unknown, and demand after the last order
date is unknown. Nothing is ``fillna``-ed wholesale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars

from seamline.operators.series import densify_over_report_days, stock_life

BUCKETS = ["fit", "available", "freeze", "quarantine", "defect", "expired", "utilization"]
UNIT_COLS = [f"units_{b}" for b in BUCKETS]


def stock_pivot(levels: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Seven buckets as columns per date, SKU and warehouse name; labels of a SKU summed.

    The warehouse list is of fixed size, so the name lookup is a broadcast join.
    """
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    pivot = levels.groupBy("snapshot_date", "sku", "warehouse_name").agg(
        F.min("reported_sku").alias("reported_sku"),
        *[F.sum(F.when(F.col("stock_type") == b.upper(), units).otherwise(0)).cast("bigint").alias(f"units_{b}")
          for b in BUCKETS],
    )
    names = F.broadcast(warehouses.select(F.col("warehouse_name").alias("__name"), "warehouse_id"))
    return (pivot.join(names, F.col("warehouse_name") == F.col("__name"), "left")
            .select("snapshot_date", "sku", "warehouse_name", "warehouse_id", "reported_sku", *UNIT_COLS,
                    (F.col("units_available") == 0).alias("is_out_of_stock")))


def inventory_daily(pivot: DataFrame) -> DataFrame:
    """Every report day from each SKU-warehouse pair's first appearance.

    Report days include days whose rows all sit at unresolved warehouses;
    those rows themselves are dropped. Days without any report get no row.
    """
    report_days = pivot.select("snapshot_date")
    resolved = pivot.filter(F.col("warehouse_id").isNotNull())
    dense = densify_over_report_days(resolved, ["sku", "warehouse_id"], "snapshot_date", UNIT_COLS, report_days)
    return stock_life(dense, ["sku", "warehouse_id"], "snapshot_date", "units_fit")


def stock_life_marks(pivot: DataFrame) -> DataFrame:
    """Last and next stocked dates over the days a pair actually has rows."""
    series = (pivot.filter(F.col("warehouse_id").isNotNull())
              .groupBy("snapshot_date", "sku", "warehouse_id").agg(F.sum("units_fit").alias("units_fit")))
    return stock_life(series, ["sku", "warehouse_id"], "snapshot_date", "units_fit")


def network_stock(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Sellable stock over non-returns warehouses, unsellable units, good stock at returns sites."""
    roles = F.broadcast(warehouses.select("warehouse_id", "is_returns_warehouse"))
    x = inventory.join(roles, "warehouse_id", "left")
    sellable = ~F.coalesce(F.col("is_returns_warehouse"), F.lit(False))

    def total(expr, where):
        return F.sum(F.when(where, expr).otherwise(0)).cast("bigint")

    unsellable = F.col("units_quarantine") + F.col("units_defect") + F.col("units_expired") + \
        F.col("units_utilization")
    return x.groupBy("snapshot_date", "sku").agg(
        total(F.col("units_available"), sellable).alias("units_available"),
        total(F.col("units_fit"), sellable).alias("units_fit"),
        total(F.col("units_freeze"), sellable).alias("units_freeze"),
        total(unsellable, sellable).alias("units_unsellable"),
        total(F.col("units_fit"), ~sellable).alias("units_fit_at_returns"),
    )


def horizon(network: DataFrame, demand: DataFrame) -> DataFrame:
    """One row: S, the latest snapshot, and Dm, the latest order date not after S + 1."""
    s = network.agg(F.max("snapshot_date").alias("latest_snapshot_date"))
    dm = (demand.select("ordered_date").transform(attach_scalars, s)
          .filter(F.col("ordered_date") <= F.date_add("latest_snapshot_date", 1))
          .agg(F.max("ordered_date").alias("latest_demand_date")))
    return attach_scalars(s, dm)


DEMAND_COLS = ["units_ordered", "units_kept", "units_unredeemed", "units_returned", "units_in_flight",
               "units_cancelled", "orders"]


def sku_days(network: DataFrame, demand: DataFrame, bounds: DataFrame) -> DataFrame:
    """Dense calendar per SKU: morning stock (snapshot of D - 1) beside the demand of D.

    The per-SKU span and first stocked day are computed on the SKU grain first;
    the grid is then expanded with ``sequence`` and joined to the stock of the
    previous day and the demand of the day by (sku, date).
    """
    spans = network.groupBy("sku").agg(
        F.min("snapshot_date").alias("__first_snapshot"),
        F.min(F.when(F.col("units_fit") > 0, F.col("snapshot_date"))).alias("__first_fit_snapshot"),
    ).transform(attach_scalars, bounds)
    grid = spans.select(
        "sku", "latest_snapshot_date", "latest_demand_date",
        F.date_add("__first_fit_snapshot", 1).alias("first_stocked_date"),
        F.explode(F.sequence(F.date_add("__first_snapshot", 1), F.date_add("latest_snapshot_date", 1)))
        .alias("date_day"))
    morning = network.select(
        "sku", F.date_add("snapshot_date", 1).alias("date_day"),
        F.col("units_available").alias("units_available_sod"), F.col("units_fit").alias("units_fit_sod"),
        F.col("units_freeze").alias("units_freeze_sod"), F.col("units_unsellable").alias("units_unsellable_sod"),
        F.lit(True).alias("__reported"))
    day_demand = demand.select("sku", F.col("ordered_date").alias("date_day"), *DEMAND_COLS)
    x = grid.join(morning, ["sku", "date_day"], "left").join(day_demand, ["sku", "date_day"], "left")
    missing = F.col("__reported").isNull()
    return x.select(
        "date_day", "sku",
        missing.alias("is_report_missing"),
        "units_available_sod", "units_fit_sod", "units_freeze_sod", "units_unsellable_sod",
        F.when(missing, F.lit(None).cast("boolean")).otherwise(F.col("units_available_sod") > 0).alias("is_in_stock"),
        F.coalesce(F.col("date_day") <= F.col("latest_demand_date"), F.lit(False)).alias("is_demand_known"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in DEMAND_COLS],
        "first_stocked_date",
        F.when(missing, F.lit(None).cast("boolean"))
        .otherwise((F.col("units_available_sod") == 0)
                   & F.coalesce(F.col("date_day") >= F.col("first_stocked_date"), F.lit(False)))
        .alias("is_stockout_day"),
        (F.col("date_day") == F.date_add("latest_snapshot_date", 1)).alias("is_latest_day"),
        "latest_snapshot_date", "latest_demand_date",
    )


def monthly_turnover(turnover: DataFrame) -> DataFrame:
    """The reported turnover per month, SKU and cluster; unbilled storage as 0 with a flag."""
    return turnover.select(
        F.trunc("report_date", "month").alias("month"), "report_date", "sku", "cluster_name", "turnover_days",
        "has_sales", "units_on_stock", "avg_daily_units_sold",
        F.coalesce(F.col("storage_amount"), F.lit(0).cast("decimal(18,2)")).alias("storage_amount"),
        F.col("storage_amount").isNotNull().alias("is_storage_billed"),
    )


def sku_of_label(products: DataFrame) -> DataFrame:
    """Columns printed and sku: what a report may print for a product, its SKU or its warehouse label.

    A SKU stands for itself; a label for the product that has it, of several one in the catalogue, then the smallest.
    """
    by_label = products.groupBy(F.col("warehouse_sku").alias("printed")).agg(
        F.min(F.struct(~F.coalesce("is_in_catalogue", F.lit(False)), "sku"))["sku"].alias("sku"))
    own = products.select(F.col("sku").alias("printed"), "sku")
    return own.union(by_label.join(own.select("printed"), "printed", "left_anti"))


def turnover_by_cluster(turnover: DataFrame, products: DataFrame, stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The marketplace's stock, sales and storage cost per report date, cluster and SKU, beside the seller's own stock.

    Own stock is NULL on dates without a stock report.
    """
    known = sku_of_label(products)
    reported = turnover.withColumnRenamed("sku", "printed").join(known, "printed", "left").groupBy(
        "report_date", "cluster_name", F.coalesce("sku", "printed").alias("sku")).agg(
            F.sum(F.coalesce("units_on_stock", F.lit(0))).alias("units_on_stock"),
            F.sum(F.coalesce("avg_daily_units_sold", F.lit(0))).cast("decimal(28,6)").alias("avg_daily_units_sold"),
            F.sum(F.coalesce("storage_amount", F.lit(0))).cast("decimal(28,2)").alias("storage_amount"))
    # As many rows as warehouses, and as days with a report.
    clusters = F.broadcast(warehouses.select("warehouse_id", "cluster_name"))
    days = F.broadcast(stock.select(F.col("snapshot_date").alias("report_date")).distinct().withColumn("__reported", F.lit(True)))
    own = stock.join(clusters, "warehouse_id").groupBy(
        F.col("snapshot_date").alias("report_date"), "cluster_name", "sku").agg(F.sum("units_fit").alias("__own"))
    return (reported.join(own, ["report_date", "cluster_name", "sku"], "left").join(days, "report_date", "left")
            .join(products.select("sku", "product_type_code", "model_code", "size"), "sku", "left")
            .select("report_date", "cluster_name", "sku", "product_type_code", "model_code", "size", "units_on_stock", "avg_daily_units_sold",
                    "storage_amount", F.when(F.col("__reported"), F.coalesce("__own", F.lit(0))).alias("own_units")))


def size_runs(days: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and colourway: sizes listed, in stock (NULL on any gap) and in the catalogue today."""
    attrs = products.filter(F.col("model_colour_code").isNotNull()).select(
        "sku", "model_colour_code", "size", "is_in_catalogue")
    today = (attrs.filter(F.col("is_in_catalogue")).groupBy("model_colour_code")
             .agg(F.countDistinct("size").alias("sizes_today")))
    sized = attrs.groupBy("model_colour_code").agg(
        F.bool_or(F.col("size") != "ONE").alias("is_sized"))
    per_day = (days.select("date_day", "sku", "is_in_stock", "is_report_missing").join(attrs, "sku")
               .groupBy("date_day", "model_colour_code").agg(
                   F.countDistinct("size").alias("sizes_listed"),
                   F.countDistinct(F.when(F.col("is_in_stock"), F.col("size"))).alias("__in_stock"),
                   F.bool_or(F.col("is_report_missing")).alias("__gap")))
    out = per_day.join(today, "model_colour_code", "left").join(sized, "model_colour_code", "left")
    in_stock = F.when(F.col("__gap"), F.lit(None).cast("bigint")).otherwise(F.col("__in_stock"))
    return out.select(
        "date_day", "model_colour_code", "sizes_listed", in_stock.alias("sizes_in_stock"),
        F.coalesce(F.col("sizes_today"), F.lit(0)).cast("bigint").alias("sizes_today"),
        (in_stock == F.coalesce(F.col("sizes_today"), F.lit(0))).alias("is_full_run"),
        F.coalesce(F.col("is_sized"), F.lit(False)).alias("is_sized"),
    )


def availability_history(days: DataFrame, products: DataFrame, runs: DataFrame, velocity: DataFrame) -> DataFrame:
    """Per day and SKU: stock state, additive 0/1 counters and expected lost units."""
    attrs = products.select("sku", "model_colour_code", "product_type_code")
    x = (days.join(attrs, "sku", "left")
         .join(runs.select("date_day", "model_colour_code", "sizes_in_stock", "sizes_today"),
               ["date_day", "model_colour_code"], "left")
         .join(velocity.select("sku", "velocity_recent"), "sku", "left"))
    state = (F.when(F.col("is_report_missing"), "no_report").when(F.col("is_in_stock"), "in_stock")
             .when(F.col("is_stockout_day"), "stockout").otherwise("not_delivered"))

    def flag(c):
        return F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0).cast("int")

    evidence = F.coalesce(F.col("is_in_stock") & F.col("is_demand_known"), F.lit(False))
    full_run = F.coalesce(F.col("model_colour_code").isNotNull() & (F.col("sizes_in_stock") == F.col("sizes_today")),
                          F.lit(False))
    full_run_known = full_run & F.col("is_demand_known")
    x = x.withColumn("__full_run_units", F.when(full_run_known, F.col("units_ordered")).otherwise(0).cast("bigint"))
    # SKUs without a colourway have no sum to share, so they need not meet in one task.
    alone = F.when(F.col("model_colour_code").isNull(), F.col("sku"))
    colourway_day = Window.partitionBy("date_day", "model_colour_code", alone)
    mcc_units = F.when(F.col("model_colour_code").isNull(), F.col("__full_run_units")).otherwise(
        F.sum("__full_run_units").over(colourway_day))
    return x.select(
        "date_day", "sku", state.alias("stock_state"), "is_demand_known", "units_ordered",
        flag(~F.col("is_report_missing")).alias("report_day_n"),
        flag(F.col("is_in_stock")).alias("in_stock_day_n"),
        flag(F.col("is_stockout_day")).alias("stockout_day_n"),
        flag(evidence).alias("evidence_day_n"),
        F.when(evidence, F.col("units_ordered")).otherwise(0).cast("bigint").alias("evidence_units_ordered"),
        flag(full_run_known).alias("full_run_evidence_day_n"),
        F.col("__full_run_units").alias("full_run_units_ordered"),
        mcc_units.cast("bigint").alias("mcc_full_run_units_ordered"),
        "velocity_recent",
        F.when(F.col("is_report_missing"), F.lit(None).cast("double"))
        .when(F.col("is_stockout_day"), F.col("velocity_recent")).otherwise(F.lit(0.0)).alias("expected_lost_units"),
        "product_type_code",
    )
