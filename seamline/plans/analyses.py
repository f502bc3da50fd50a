"""Analyses: reconciliation with the settlement report, stock-report diagnostics, freshness and drift."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seamline.functions.columns import business_date, instant, utc_date
from seamline.operators.quality import union_all
from seamline.operators.scalars import attach_scalars
from seamline.plans.economics import before_returns, not_test

MONEY_SUM = "decimal(28,2)"


def status_combinations(outcomes: DataFrame) -> DataFrame:
    """Lines and orders per combination of status, finality, refusal, return and line status."""
    x = outcomes.select(
        "order_id", "order_status", "is_final",
        (F.col("units_rejected") > 0).alias("has_rejected"),
        (F.col("units_returned") > 0).alias("has_returned"),
        ((F.col("units_rejected") + F.col("units_returned")) >= F.col("units_ordered")).alias("all_back"),
        "line_status")
    return x.groupBy("order_status", "is_final", "has_rejected", "has_returned", "all_back", "line_status").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"))


def settlement_side(settlement: DataFrame) -> DataFrame:
    """Per order, from the delivered appendix: first report month, totals and first delivery date."""
    return (settlement.filter(F.col("event_type") == "delivered").groupBy("order_id").agg(
        F.min("report_month").alias("report_month"),
        F.sum("total_before_discount").alias("settlement_before"),
        F.sum("total_after_discount").alias("settlement_after"),
        F.min("event_date").alias("settled_delivered_date")))


def order_side(outcomes: DataFrame, lines: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Per received order: four candidate revenue formulas before returns."""
    received = outcomes.filter(F.col("order_status").isin("DELIVERED", "PARTIALLY_DELIVERED")
                               | (F.col("units_returned") > 0))
    x = received.select("order_id", "line_index", "units_ordered", "units_rejected").join(
        lines.select("order_id", "line_index", "price_buyer_total", "price_marketplace_total", "cashback_total"),
        ["order_id", "line_index"], "left")
    per_order = x.groupBy("order_id").agg(
        F.sum(before_returns("price_buyer_total")).alias("buyer"),
        F.sum(F.coalesce(before_returns("cashback_total"), F.lit(0))).alias("cashback"),
        F.sum(F.coalesce(before_returns("price_marketplace_total"), F.lit(0))).alias("marketplace"))
    with_coupons = per_order.join(subsidies.select("order_id", "subsidy_coupons"), "order_id", "left")
    c2 = F.col("buyer") + F.col("cashback")
    return with_coupons.select(
        "order_id",
        F.col("buyer").alias("c1"),
        c2.alias("c2"),
        (c2 + F.coalesce(F.col("subsidy_coupons"), F.lit(0))).alias("c3"),
        (F.col("buyer") + F.col("marketplace")).alias("c4"))


def matched_orders(settled: DataFrame, ordered: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", "order_status", "status_updated_at")
    x = settled.withColumn("__has_settlement", F.lit(True)).join(
        ordered.withColumn("__has_order", F.lit(True)), "order_id", "full")
    return x.join(o, "order_id", "left").withColumn(
        "month", F.coalesce(F.date_format("report_month", "yyyy-MM"),
                            F.date_format(business_date("status_updated_at"), "yyyy-MM")))


def revenue_candidates(settled: DataFrame, ordered: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month, four order-feed revenue formulas against the settlement before returns."""
    x = matched_orders(settled, ordered, orders)
    cands = ["c1", "c2", "c3", "c4"]
    per_month = x.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("__has_settlement").isNull()).cast("bigint").alias("missing_in_settlement"),
        F.count_if(F.col("__has_order").isNull()).cast("bigint").alias("missing_in_orders"),
        F.coalesce(F.sum("settlement_before"), F.lit(0)).cast(MONEY_SUM).alias("settlement_total"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(f"{c}_total") for c in cands])
    s = F.col("settlement_total")
    return per_month.select(
        "month", "orders", "missing_in_settlement", "missing_in_orders", "settlement_total",
        *[f"{c}_total" for c in cands],
        *[F.when(s == 0, F.lit(0).cast("decimal(10,2)")).otherwise(
            F.round(F.lit(100) * (F.col(f"{c}_total") - s) / s, 2).cast("decimal(10,2)")).alias(f"gap_pct_{c}")
          for c in cands])


def worst_order_gaps(settled: DataFrame, ordered: DataFrame, orders: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` orders whose buyer-plus-marketplace revenue differs most from the settlement."""
    x = matched_orders(settled, ordered, orders)
    gap = F.coalesce(F.col("c4"), F.lit(0)) - F.coalesce(F.col("settlement_before"), F.lit(0))
    gaps = x.withColumn("gap", gap.cast(MONEY_SUM)).filter(F.abs(F.col("gap")) > 1)
    # The ranking is the report itself: a bounded top-k over orders.
    ranked = gaps.orderBy(F.abs(F.col("gap")).desc(), F.col("order_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.abs(F.col("gap")).desc(), F.col("order_id").asc()))
    return ranked.select(
        "order_id", F.date_format("report_month", "yyyy-MM").alias("report_month"), "order_status",
        F.col("settlement_before").cast(MONEY_SUM).alias("settlement_before_discount"),
        F.col("c4").cast(MONEY_SUM).alias("c4"), "gap", rank.cast("int").alias("gap_rank"))


def receipt_lag(settled: DataFrame, ordered: DataFrame, orders: DataFrame) -> DataFrame:
    """Histogram of days from the settlement delivery date to the order's status update date."""
    x = settled.join(ordered.select("order_id"), "order_id").join(
        orders.select("order_id", "order_status", "status_updated_at"), "order_id")
    lag = F.datediff(utc_date("status_updated_at"), F.col("settled_delivered_date"))
    return (x.filter(F.col("settled_delivered_date").isNotNull() & F.col("status_updated_at").isNotNull())
            .groupBy("order_status", lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("orders")))


def report_gaps(levels: DataFrame) -> DataFrame:
    """Runs of missing report dates, with rows-per-day statistics and the all-zero share."""
    per_day = levels.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("__rows"))
    stats = per_day.agg(F.min("__rows").cast("bigint").alias("min_rows_per_day"),
                        F.median("__rows").cast("double").alias("median_rows_per_day"),
                        F.max("__rows").cast("bigint").alias("max_rows_per_day"))
    zero = levels.agg(F.try_divide(F.count_if(F.col("stock_type").isNull()), F.count(F.lit(1))).cast("double")
                      .alias("zero_row_share"))
    # One row per report day: the ordering window spans a calendar-sized relation.
    prev = F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    gaps = (per_day.select("snapshot_date").withColumn("__prev", prev)
            .filter(F.datediff("snapshot_date", "__prev") > 1)
            .select(F.date_add("__prev", 1).alias("gap_start"), F.date_sub("snapshot_date", 1).alias("gap_end"),
                    (F.datediff("snapshot_date", "__prev") - 1).cast("int").alias("gap_days")))
    return gaps.transform(attach_scalars, stats).transform(attach_scalars, zero)


def sku_report_days(pivot: DataFrame) -> DataFrame:
    """Stock per report day and SKU summed over warehouses."""
    return pivot.groupBy("snapshot_date", "sku").agg(
        F.sum("units_available").alias("available"), F.sum("units_freeze").alias("reserved"),
        F.sum("units_fit").alias("fit"))


def snapshot_offset(pivot: DataFrame, outcomes: DataFrame, offsets: Sequence[int] = (-2, -1, 0, 1, 2)
                    ) -> DataFrame:
    """Which report date shows an order's reservation.

    For each SKU, consecutive report days give day-over-day changes. Order
    days are shifted by each offset and matched to the change ending that day:
    how often available stock fell, reserved stock rose, and reserved rose by
    exactly the units ordered while good stock stayed flat. SKU-days with no
    order give the baseline rates.
    """
    daily = sku_report_days(pivot)
    prev_day = Window.partitionBy("sku").orderBy("snapshot_date")
    changes = (daily.withColumn("__prev_date", F.lag("snapshot_date").over(prev_day))
               .withColumn("__d_avail", F.col("available") - F.lag("available").over(prev_day))
               .withColumn("__d_res", F.col("reserved") - F.lag("reserved").over(prev_day))
               .withColumn("__d_fit", F.col("fit") - F.lag("fit").over(prev_day))
               .filter(F.datediff("snapshot_date", "__prev_date") == 1))
    demand = (outcomes.filter(not_test() & F.col("ordered_date").isNotNull())
              .groupBy("sku", "ordered_date").agg(F.sum("units_ordered").alias("__units")))
    shifted = demand.select("sku", "ordered_date", "__units",
                            F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset")) \
        .withColumn("snapshot_date", F.date_add("ordered_date", F.col("offset")))
    hit = shifted.join(changes, ["sku", "snapshot_date"])
    flat = F.col("__d_fit") == 0
    per_offset = hit.groupBy("offset").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg(F.when(F.col("__d_avail") < 0, 1.0).otherwise(0.0)).alias("available_fell_share"),
        F.avg(F.when(F.col("__d_res") > 0, 1.0).otherwise(0.0)).alias("reserved_rose_share"),
        (F.count_if(flat & (F.col("__d_res") == F.col("__units"))) / F.greatest(F.count_if(flat), F.lit(1)))
        .cast("double").alias("reserved_matches_units_share"))
    quiet = changes.join(demand.withColumnRenamed("ordered_date", "snapshot_date"), ["sku", "snapshot_date"],
                         "left_anti")
    baseline = quiet.agg(
        F.avg(F.when(F.col("__d_avail") < 0, 1.0).otherwise(0.0)).alias("baseline_available_fell_share"),
        F.avg(F.when(F.col("__d_res") > 0, 1.0).otherwise(0.0)).alias("baseline_reserved_rose_share"))
    return per_offset.transform(attach_scalars, baseline).select(
        F.col("offset").cast("int").alias("offset"), "order_days", "available_fell_share", "reserved_rose_share",
        "reserved_matches_units_share", "baseline_available_fell_share", "baseline_reserved_rose_share")


def stock_covers_orders(pivot: DataFrame, outcomes: DataFrame, lags: Sequence[int] = (0, 1)) -> DataFrame:
    """Share of order lines ordered beyond the same or previous day's available stock."""
    daily = sku_report_days(pivot)
    # Report days form a calendar-sized relation; the ordering window and the broadcast are bounded by it.
    days = daily.select("snapshot_date").distinct().withColumn(
        "__prev_report", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    first_seen = daily.groupBy("sku").agg(F.min("snapshot_date").alias("__first_seen"))
    lines = outcomes.filter(not_test() & F.col("ordered_date").isNotNull()).select(
        "order_id", "line_index", "sku", "units_ordered", "ordered_date")
    x = lines.select("*", F.explode(F.array(*[F.lit(g) for g in lags])).alias("lag")) \
        .withColumn("snapshot_date", F.date_sub("ordered_date", F.col("lag")))
    x = x.join(F.broadcast(days.withColumn("__has_report", F.lit(True))), "snapshot_date", "left")
    x = x.join(daily.select("sku", "snapshot_date", "available", "fit"), ["sku", "snapshot_date"], "left")
    prev = daily.select("sku", F.col("snapshot_date").alias("__prev_report"), F.col("fit").alias("__prev_fit"))
    x = x.join(prev, ["sku", "__prev_report"], "left").join(first_seen, "sku", "left")
    known = F.coalesce(F.col("__has_report"), F.lit(False))
    stock = F.coalesce(F.col("available"), F.lit(0))
    beyond = known & (F.col("units_ordered") > stock)
    inflow = beyond & (F.coalesce(F.col("fit"), F.lit(0)) > F.coalesce(F.col("__prev_fit"), F.lit(0)))
    launch = beyond & (F.col("__first_seen") >= F.date_sub("snapshot_date", 1))
    out = x.groupBy("lag").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~known).cast("bigint").alias("lines_unknown"),
        F.count_if(beyond).cast("bigint").alias("lines_beyond"),
        F.count_if(inflow).cast("bigint").alias("lines_beyond_inflow"),
        F.count_if(F.coalesce(launch, F.lit(False))).cast("bigint").alias("lines_beyond_launch"))
    share = F.when((F.col("lines") - F.col("lines_unknown")) == 0, F.lit(None).cast("double")).otherwise(
        F.col("lines_beyond") / (F.col("lines") - F.col("lines_unknown")))
    return out.select(F.col("lag").cast("int"), "lines", "lines_unknown", "lines_beyond",
                      share.cast("double").alias("share_beyond"), "lines_beyond_inflow", "lines_beyond_launch")


def source_freshness(raw_tables: Mapping[str, DataFrame], as_of: dt.datetime,
                     thresholds: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Age of the newest load per raw table against ``as_of``, with warn and error thresholds in days."""
    as_of_ts = F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    rows = []
    for name, df in raw_tables.items():
        warn, error = thresholds[name]
        last = df.agg(F.max(instant("_LOADED_AT")).alias("last_loaded_at"))
        age_micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("last_loaded_at"))
        age_hours = F.floor(age_micros / F.lit(3_600_000_000)).cast("bigint")
        status = (F.when(age_micros > F.lit(error * 86_400_000_000), "error")
                  .when(age_micros > F.lit(warn * 86_400_000_000), "warn").otherwise("pass"))
        rows.append(last.select(F.lit(name).alias("table_name"), "last_loaded_at", age_hours.alias("age_hours"),
                                status.alias("status")))
    return union_all(rows)


RAW_META_COLUMNS = {"_LOADED_AT", "_SOURCE_FILE", "_RAW_JSON"}


def schema_drift(spark: SparkSession, observed: Mapping[str, Sequence[str]],
                 declared: Mapping[str, Sequence[str]]) -> DataFrame:
    """Columns of landed raw tables against the declared column lists.

    ``observed`` and ``declared`` are table -> column names (schema metadata,
    a few hundred names at most). Names compare case-insensitively after
    trimming.
    """
    obs = [(t, c) for t, cols in observed.items() for c in cols if c.strip().upper() not in RAW_META_COLUMNS]
    dec = [(t, c) for t, cols in declared.items() for c in cols]
    schema = "table_name string, column_name string"
    o = spark.createDataFrame(obs, schema).select(
        F.lower(F.trim("table_name")).alias("t"), F.upper(F.trim("column_name")).alias("c"), "table_name",
        "column_name").distinct()
    d = spark.createDataFrame(dec, schema).select(
        F.lower(F.trim("table_name")).alias("t"), F.upper(F.trim("column_name")).alias("c"),
        F.col("table_name").alias("__dt"), F.col("column_name").alias("__dc")).distinct()
    known_tables = d.select(F.col("t").alias("__kt")).distinct()
    joined = o.join(d, ["t", "c"], "full").join(known_tables, F.col("t") == F.col("__kt"), "left")
    finding = (F.when(F.col("__dc").isNull() & F.col("__kt").isNull(), "unknown_table")
               .when(F.col("__dc").isNull(), "undeclared")
               .when(F.col("column_name").isNull(), "absent"))
    return joined.withColumn("finding", finding).filter(F.col("finding").isNotNull()).select(
        F.coalesce(F.col("table_name"), F.col("__dt")).alias("table_name"),
        F.coalesce(F.col("column_name"), F.col("__dc")).alias("column_name"), "finding")
