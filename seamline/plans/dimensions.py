"""Dimensions: calendar, catalogue, parsed SKU codes, products and warehouses.

Lookups (product types, colours, models, warehouse attributes) are small,
hand-kept and of fixed size, so they are broadcast. Catalogue-sized relations
are joined without hints and left to AQE, which broadcasts them only when
their runtime size allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars

from seamline.config import Params
from seamline.functions.columns import business_date
from seamline.operators.dedup import latest_per_key
from seamline.operators.series import state_history


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` with ISO week parts, names, and weekend and month-end flags."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_between(bounds)


def calendar_between(bounds: DataFrame) -> DataFrame:
    """The calendar over the span of a one-row ``bounds`` frame (columns ``start`` and ``end``)."""
    days = bounds.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date_day"))
    d = F.col("date_day")
    iso_dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    return days.select(
        d,
        iso_dow.alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.date_sub(d, iso_dow - 1).alias("week_start"),
        F.trunc(d, "month").alias("month_start"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def catalogue_last_seen(offers: DataFrame) -> DataFrame:
    """Each SKU's row from the last snapshot that contained it.

    ``is_in_catalogue`` compares with the newest snapshot overall, found by a
    one-row aggregate broadcast to every task (no unpartitioned window).
    """
    newest = offers.agg(F.max("snapshot_date").alias("__newest"))
    last = latest_per_key(offers, ["sku"], [F.col("snapshot_date").desc_nulls_last()])
    return last.transform(attach_scalars, newest).select(
        "sku",
        F.col("snapshot_date").alias("last_snapshot_date"),
        (F.col("snapshot_date") == F.col("__newest")).alias("is_in_catalogue"),
        "offer_name", "category", "is_archived", "price",
        "market_sku", "card_status", "length_cm", "width_cm", "height_cm", "weight_kg", "market_category_name",
    )


CATALOGUE_STATE = ["offer_name", "category", "card_status", "is_archived", "price"]


def catalogue_history(offers: DataFrame) -> DataFrame:
    """Versions of each SKU's name, category, card status, archive flag and price, with rows for its absence."""
    return state_history(offers.where(F.col("sku").isNotNull()), ["sku"], "snapshot_date", CATALOGUE_STATE)


def sku_parse(skus: DataFrame, product_types: DataFrame, params: Params = Params()) -> DataFrame:
    """Type, size, colour, model and colourway from the SKU code.

    After upper-casing, sized types read TYPE-SIZE-COLOUR-N and one-size types
    TYPE-COLOUR-N with N of 1-3 digits. The type lookup picks the shape, so a
    code missing a segment fails instead of passing as another shape. On a
    failed parse only the type code and name are kept.
    """
    sizes = "|".join(params.sizes)
    up = F.upper(F.col("sku"))
    types = F.broadcast(product_types.select(
        F.col("product_type_code").alias("__type"), "product_type", "has_sizes"))
    parts = skus.select("sku").distinct().withColumn("product_type_code", F.split_part(up, F.lit("-"), F.lit(1)))
    joined = parts.join(types, F.col("product_type_code") == F.col("__type"), "left")
    sized = F.col("has_sizes")
    parsed = (F.when(F.col("__type").isNull(), F.lit(False))
              .when(sized, up.rlike(rf"^[A-Z]+-({sizes})-[A-Z]+-[0-9]{{1,3}}$"))
              .otherwise(up.rlike(r"^[A-Z]+-[A-Z]+-[0-9]{1,3}$")))
    size = F.when(sized, F.split_part(up, F.lit("-"), F.lit(2))).otherwise(F.lit("ONE"))
    colour = F.when(sized, F.split_part(up, F.lit("-"), F.lit(3))).otherwise(F.split_part(up, F.lit("-"), F.lit(2)))
    number = F.lpad(F.split_part(up, F.lit("-"), F.lit(-1)), 3, "0")
    size_order = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(params.sizes, start=1))):
        size_order = F.when(size == s, F.lit(i)).otherwise(size_order)
    size_order = F.when(size == "ONE", F.lit(0)).otherwise(size_order)
    ok = F.coalesce(parsed, F.lit(False))

    def if_ok(c):
        return F.when(ok, c)

    return joined.select(
        "sku", "product_type_code", "product_type",
        if_ok(size).alias("size"),
        if_ok(size_order).cast("int").alias("size_order"),
        if_ok(colour).alias("colour_code"),
        if_ok(F.concat_ws("-", F.col("product_type_code"), number)).alias("model_code"),
        if_ok(F.concat_ws("-", F.col("product_type_code"), colour, number)).alias("model_colour_code"),
        F.coalesce(sized, F.lit(False)).alias("has_sizes"),
    )


DELIVERED_STATUSES = ["DELIVERED", "PARTIALLY_DELIVERED"]

PRODUCT_DIM_COLUMNS = (
    "sku string, product_type_code string, product_type string, size string, size_order int, colour_code string, "
    "colour_name string, model_code string, model_name string, model_colour_code string, collection string, "
    "launch_date date, lifecycle_status string, is_in_catalogue boolean, warehouse_sku string, "
    "first_ordered_date date, last_delivered_date date, price decimal(18,2), volume_l decimal(18,3)"
)


def product_dim(catalogue: DataFrame, parsed: DataFrame, colour_codes: DataFrame, product_models: DataFrame,
                settlement: DataFrame, lines: DataFrame, params: Params = Params()) -> DataFrame:
    """One row per catalogue SKU with parsed code, lookups, label, lifecycle dates and price.

    ``lines`` are order lines with their outcome and buyer price, as in the order-line fact. Test orders give no
    lifecycle dates, and an order that came back wholly gives no delivery date.
    """
    label = latest_per_key(
        settlement.filter(F.col("warehouse_sku").isNotNull()).select("sku", "warehouse_sku", "report_month",
                                                                      "event_date"),
        ["sku"], [F.col("report_month").desc_nulls_last(), F.col("event_date").desc_nulls_last(),
                  F.col("warehouse_sku").desc_nulls_last()],
    ).select("sku", F.col("warehouse_sku").alias("__label"))
    received = F.col("order_status").isin(DELIVERED_STATUSES) & (F.col("units_delivered") > 0)
    real = F.col("is_test_order") == F.lit(False)
    of_lines = lines.groupBy("sku").agg(
        F.min(F.when(real, F.col("ordered_date"))).alias("first_ordered_date"),
        F.max(F.when(real & received, business_date("status_updated_at", params.business_utc_offset_hours))).alias("last_delivered_date"),
        F.max(F.when(F.col("price_buyer_per_item").isNotNull(),
                     F.struct("ordered_date", "status_updated_at", "order_id", "line_index", "price_buyer_per_item")))
        ["price_buyer_per_item"].alias("__line_price"))
    colours = F.broadcast(colour_codes.select(F.col("colour_code").alias("__colour"), "colour_name"))
    models = product_models.select(
        F.col("model_code").alias("__model"), F.col("model_name").alias("__model_name"), "collection",
        "launch_date", "lifecycle_status", "discontinued_date")
    p = parsed.drop("has_sizes")
    dim = (catalogue.join(p, "sku", "left")
           .join(label, "sku", "left")
           .join(of_lines, "sku", "left")
           .join(colours, F.col("colour_code") == F.col("__colour"), "left")
           .join(models, F.col("model_code") == F.col("__model"), "left"))
    return dim.select(
        "sku", "product_type_code", "product_type", "size", "size_order", "colour_code", "colour_name",
        "model_code", F.coalesce(F.col("__model_name"), F.col("model_code")).alias("model_name"),
        "model_colour_code", "collection", "launch_date", "lifecycle_status", "is_in_catalogue",
        F.coalesce(F.col("__label"), F.col("sku")).alias("warehouse_sku"),
        "first_ordered_date", "last_delivered_date",
        F.coalesce(F.col("price"), F.col("__line_price")).cast("decimal(18,2)").alias("price"),
        (F.col("length_cm") * F.col("width_cm") * F.col("height_cm") / F.lit(1000)).cast("decimal(18,3)")
        .alias("volume_l"),
        "discontinued_date", "category",
    )


def warehouse_dim(warehouses: DataFrame, attributes: DataFrame, stock: DataFrame) -> DataFrame:
    """Warehouses with cluster, role (default 'unknown') and their stock-report span."""
    attrs = F.broadcast(attributes.select(F.col("warehouse_id").cast("int").alias("__id"), "cluster_name",
                                          "warehouse_role"))
    span = (stock.filter(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id")
            .agg(F.min("snapshot_date").alias("first_stock_date"), F.max("snapshot_date").alias("last_stock_date")))
    role = F.coalesce(F.col("warehouse_role"), F.lit("unknown"))
    return (warehouses.join(attrs, F.col("warehouse_id") == F.col("__id"), "left")
            .join(span, "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name", "cluster_name", role.alias("warehouse_role"),
                    (role == "returns").alias("is_returns_warehouse"), "is_current", "first_stock_date",
                    "last_stock_date"))

