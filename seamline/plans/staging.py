"""Staging: typed, deduplicated relations, one per raw table or nested array.

Every function takes the all-text raw DataFrame as landed and returns a typed
relation. Deduplication always happens on the raw record, before any unnest,
so an item that a later export dropped disappears with the old version.
JSON leaves are read as text and cast afterwards, because the exports quote
some numbers and Spark's JSON reader would turn a quoted number into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars

from seamline.functions.columns import (
    blank_to_null, file_stem, instant, lenient_decimal, lenient_int, parse_date, parse_dotted_date,
    path_segment, strict_bool, strict_date, strict_decimal, text_bool,
)
from seamline.operators.dedup import latest_file, latest_per_key, newest_load_rows

MONEY = "decimal(18,2)"

ITEMS_SCHEMA = (
    "array<struct<shopSku:string, marketSku:string, offerName:string, count:string, bidFee:string, "
    "warehouse:struct<id:string, name:string>, "
    "prices:array<struct<type:string, costPerItem:string, total:string>>, "
    "details:array<struct<itemStatus:string, itemCount:string, updateDate:string, stockType:string>>>>"
)
COMMISSIONS_SCHEMA = "array<struct<type:string, actual:string>>"
PAYMENTS_SCHEMA = ("array<struct<id:string, type:string, source:string, total:string, date:string, "
                   "paymentOrder:struct<id:string, date:string>>>")
SUBSIDIES_SCHEMA = "array<struct<operationType:string, type:string, amount:string>>"
REGION_SCHEMA = "struct<id:string, name:string>"
DELIVERY_SCHEMA = ("struct<type:string, dispatchType:string, deliveryServiceId:string, warehouseId:string, "
                   "dates:struct<fromDate:string, toDate:string, realDeliveryDate:string>>")
OFFER_SCHEMA = (
    "struct<offerId:string, name:string, vendor:string, vendorCode:string, category:string, type:string, "
    "groupId:string, cardStatus:string, archived:string, barcodes:array<string>, "
    "basicPrice:struct<value:string, discountBase:string, currencyId:string, updatedAt:string>, "
    "weightDimensions:struct<length:string, width:string, height:string, weight:string>>"
)
MAPPING_SCHEMA = ("struct<marketSku:string, marketSkuName:string, marketModelId:string, marketModelName:string, "
                  "marketCategoryId:string, marketCategoryName:string>")
ADDRESS_SCHEMA = "struct<city:string, street:string, gps:struct<latitude:string, longitude:string>>"

# Stock report columns and the bucket each one fills, in report order.
STOCK_BUCKETS = [
    ("VALID", "FIT"),
    ("AVAILABLE_FOR_ORDER", "AVAILABLE"),
    ("RESERVED", "FREEZE"),
    ("QUARANTINE", "QUARANTINE"),
    ("DEFECT", "DEFECT"),
    ("EXPIRED", "EXPIRED"),
    ("UTILIZATION", "UTILIZATION"),
]

# Settlement appendices: units column and date column of each event type.
SETTLEMENT_APPENDICES = {
    "shipped": ("UNITS_SHIPPED", "SHIPPED_DATE"),
    "delivered": ("UNITS_DELIVERED", "DELIVERED_DATE"),
    "unredeemed": ("UNITS_UNREDEEMED", "UNREDEEMED_RECEIVED_DATE"),
    "returned": ("UNITS_RETURNED", "RETURN_RECEIVED_DATE"),
    "lost": ("UNITS_SHIPPED", "LOST_RECEIVED_DATE"),
}

TURNOVER_NO_SALES = "Нет продаж"  # report text for "no sales in the period"
STORAGE_NOT_BILLED = "-"


def _loaded_at(c: str = "_LOADED_AT"):
    return instant(c)


# ---------------------------------------------------------------------------
# Order feed
# ---------------------------------------------------------------------------

ORDER_HEADER = ["PARTNERORDERID", "CREATIONDATE", "STATUSUPDATEDATE", "STATUS", "PAYMENTTYPE", "BUYERTYPE", "CURRENCY",
                "FAKE", "DELIVERYREGION"]
ORDER_LISTS = ["ITEMS", "COMMISSIONS", "PAYMENTS", "SUBSIDIES"]


def newest_orders(orders_stats: DataFrame, columns: list[str]) -> DataFrame:
    """ID, load instant, source file and some raw ``columns`` of the newest landed version of each order.

    No other column is read or shuffled. Exact copies of a row tie on every column, so whichever is kept is the same.
    """
    return latest_per_key(
        orders_stats.select("ID", *columns, "_SOURCE_FILE", _loaded_at().alias("__loaded")),
        ["ID"],
        [F.col("__loaded").desc_nulls_last(), F.col("_SOURCE_FILE").desc_nulls_last()],
    )


def order_documents(orders_stats: DataFrame) -> DataFrame:
    """The nested lists of each order, as JSON text."""
    return newest_orders(orders_stats, ORDER_LISTS)


def orders_latest(orders_stats: DataFrame) -> DataFrame:
    """Typed headers of the newest version of each order."""
    region = F.from_json("DELIVERYREGION", REGION_SCHEMA)
    return newest_orders(orders_stats, ORDER_HEADER).select(
        F.col("ID").alias("order_id"),
        F.col("PARTNERORDERID").alias("partner_order_id"),
        parse_date("CREATIONDATE").alias("ordered_date"),
        instant("STATUSUPDATEDATE").alias("status_updated_at"),
        F.col("STATUS").alias("order_status"),
        F.col("PAYMENTTYPE").alias("payment_type"),
        F.col("BUYERTYPE").alias("buyer_type"),
        F.col("CURRENCY").alias("currency"),
        text_bool("FAKE").alias("is_test_order"),
        lenient_int(region["id"]).alias("delivery_region_id"),
        region["name"].alias("delivery_region_name"),
        F.col("__loaded").alias("loaded_at"),
        F.col("_SOURCE_FILE").alias("source_file"),
    )


def _price(prices, kind: str, field: str):
    picked = F.filter(prices, lambda p: p["type"] == F.lit(kind))
    return F.array_max(F.transform(picked, lambda p: lenient_decimal(p[field]))).cast(MONEY)


def order_lines_staged(documents: DataFrame) -> DataFrame:
    """One row per element of ITEMS of the newest order version."""
    items = documents.select(
        F.col("ID").alias("order_id"),
        F.posexplode(F.from_json("ITEMS", ITEMS_SCHEMA)).alias("line_index", "item"),
    )
    it = F.col("item")
    return items.select(
        "order_id",
        F.col("line_index").cast("int").alias("line_index"),
        it["shopSku"].alias("sku"),
        it["marketSku"].alias("market_sku"),
        it["offerName"].alias("product_name"),
        lenient_int(it["count"]).alias("units_ordered"),
        lenient_int(it["warehouse"]["id"]).alias("warehouse_id"),
        it["warehouse"]["name"].alias("warehouse_name"),
        lenient_decimal(it["bidFee"]).alias("bid_fee"),
        _price(it["prices"], "BUYER", "costPerItem").alias("price_buyer_per_item"),
        _price(it["prices"], "BUYER", "total").alias("price_buyer_total"),
        _price(it["prices"], "MARKETPLACE", "total").alias("price_marketplace_total"),
        _price(it["prices"], "CASHBACK", "total").alias("cashback_total"),
    )


def order_line_events_staged(documents: DataFrame) -> DataFrame:
    """Two-level unnest: ITEMS[line_index].details[event_index]."""
    lines = documents.select(
        F.col("ID").alias("order_id"),
        F.posexplode(F.from_json("ITEMS", ITEMS_SCHEMA)).alias("line_index", "item"),
    )
    events = lines.select(
        "order_id", "line_index",
        F.posexplode(F.col("item")["details"]).alias("event_index", "ev"),
    )
    ev = F.col("ev")
    return events.select(
        "order_id",
        F.col("line_index").cast("int").alias("line_index"),
        F.col("event_index").cast("int").alias("event_index"),
        ev["itemStatus"].alias("event_type"),
        lenient_int(ev["itemCount"]).alias("units"),
        F.coalesce(parse_date(ev["updateDate"]), instant(ev["updateDate"]).cast("date")).alias("event_date"),
        ev["stockType"].alias("stock_type"),
    )


def order_fees_staged(documents: DataFrame) -> DataFrame:
    fees = documents.select(
        F.col("ID").alias("order_id"),
        F.posexplode(F.from_json("COMMISSIONS", COMMISSIONS_SCHEMA)).alias("fee_index", "fee"),
    )
    return fees.select(
        "order_id",
        F.col("fee_index").cast("int").alias("fee_index"),
        F.col("fee")["type"].alias("fee_type"),
        lenient_decimal(F.col("fee")["actual"]).alias("amount"),
    )


def order_payments_staged(documents: DataFrame) -> DataFrame:
    pays = documents.select(
        F.col("ID").alias("order_id"),
        F.explode(F.from_json("PAYMENTS", PAYMENTS_SCHEMA)).alias("p"),
    )
    p = F.col("p")
    return pays.select(
        "order_id",
        p["id"].alias("payment_id"),
        p["type"].alias("payment_type"),
        p["source"].alias("payment_source"),
        lenient_decimal(p["total"]).alias("amount"),
        parse_date(p["date"]).alias("payment_date"),
        p["paymentOrder"]["id"].alias("payout_id"),
        parse_date(p["paymentOrder"]["date"]).alias("payout_date"),
    )


def order_subsidies(documents: DataFrame) -> DataFrame:
    """Subsidy entries of the newest order version (orders without any keep one NULL row)."""
    subs = documents.select(
        F.col("ID").alias("order_id"),
        F.explode_outer(F.from_json("SUBSIDIES", SUBSIDIES_SCHEMA)).alias("s"),
    )
    s = F.col("s")
    return subs.select(
        "order_id",
        s["operationType"].alias("operation_type"),
        s["type"].alias("subsidy_type"),
        lenient_decimal(s["amount"]).alias("amount"),
    )


# ---------------------------------------------------------------------------
# Second order feed
# ---------------------------------------------------------------------------

def business_orders_staged(business_orders: DataFrame) -> DataFrame:
    """Newest row per order; NOTES (free buyer text) is never read."""
    ranked = latest_per_key(
        business_orders.select(
            "ORDERID", "PROGRAMTYPE", "STATUS", "SUBSTATUS", "CANCELREQUESTED", "CREATIONDATE", "UPDATEDATE",
            "PAYMENTTYPE", "PAYMENTMETHOD", "FAKE", "DELIVERY", "_LOADED_AT", "_SOURCE_FILE",
        ).withColumn("__loaded", _loaded_at()).withColumn("__updated", instant("UPDATEDATE")),
        ["ORDERID"],
        [F.col("__loaded").desc_nulls_last(), F.col("__updated").desc_nulls_last(),
         F.col("_SOURCE_FILE").desc_nulls_last()],
    )
    d = F.from_json("DELIVERY", DELIVERY_SCHEMA)
    from_date = parse_date(d["dates"]["fromDate"])
    return ranked.select(
        F.col("ORDERID").alias("order_id"),
        F.col("PROGRAMTYPE").alias("program_type"),
        F.col("STATUS").alias("order_status_coarse"),
        F.col("SUBSTATUS").alias("order_substatus"),
        text_bool("CANCELREQUESTED").alias("is_cancel_requested"),
        instant("CREATIONDATE").alias("ordered_at"),
        F.col("__updated").alias("order_updated_at"),
        F.col("PAYMENTTYPE").alias("payment_type"),
        F.col("PAYMENTMETHOD").alias("payment_method"),
        text_bool("FAKE").alias("is_test_order"),
        d["type"].alias("delivery_type"),
        from_date.alias("delivery_from_date"),
        F.coalesce(parse_date(d["dates"]["toDate"]), from_date).alias("delivery_to_date"),
        parse_date(d["dates"]["realDeliveryDate"]).alias("real_delivery_date"),
        F.col("__loaded").alias("loaded_at"),
    )


# ---------------------------------------------------------------------------
# Catalogue, costs, warehouses
# ---------------------------------------------------------------------------

def offers_staged(offer_mappings: DataFrame) -> DataFrame:
    parsed = offer_mappings.select(
        parse_date("SNAPSHOT_DATE").alias("snapshot_date"),
        F.from_json("OFFER", OFFER_SCHEMA).alias("o"),
        F.from_json("MAPPING", MAPPING_SCHEMA).alias("m"),
        F.col("OFFER").alias("__offer_text"),
        _loaded_at().alias("__loaded"),
        F.col("_SOURCE_FILE").alias("__file"),
    ).withColumn("sku", F.col("o")["offerId"])
    kept = latest_per_key(parsed, ["snapshot_date", "sku"],
                          [F.col("__loaded").desc_nulls_last(), F.col("__file").desc_nulls_last(),
                           F.col("__offer_text").desc_nulls_last()])
    o, m, dims = F.col("o"), F.col("m"), F.col("o")["weightDimensions"]
    return kept.select(
        "snapshot_date", "sku",
        o["name"].alias("offer_name"),
        o["vendorCode"].alias("vendor_code"),
        o["category"].alias("category"),
        o["groupId"].alias("group_id"),
        o["cardStatus"].alias("card_status"),
        F.coalesce(text_bool(o["archived"]), F.lit(False)).alias("is_archived"),
        F.get(o["barcodes"], 0).alias("barcode"),
        lenient_decimal(o["basicPrice"]["value"]).alias("price"),
        lenient_decimal(dims["length"], 10, 2).alias("length_cm"),
        lenient_decimal(dims["width"], 10, 2).alias("width_cm"),
        lenient_decimal(dims["height"], 10, 2).alias("height_cm"),
        lenient_decimal(dims["weight"], 10, 3).alias("weight_kg"),
        m["marketSku"].alias("market_sku"),
        m["marketCategoryName"].alias("market_category_name"),
    )


COST_COMPONENTS = ["cost_materials", "cost_manufacturing", "cost_print", "cost_label", "cost_packaging",
                   "cost_shipping", "cost_other"]


def unit_costs_staged(cogs_by_sku: DataFrame) -> DataFrame:
    """Cost versions of the newest cost file; a bad cost value fails the job."""
    return typed_unit_costs(latest_file(cogs_by_sku.withColumn("__loaded", _loaded_at()), "__loaded", "_SOURCE_FILE"))


def typed_unit_costs(rows: DataFrame, *carried: str) -> DataFrame:
    return rows.select(
        *carried,
        F.col("SKU").alias("sku"),
        strict_date("VALID_FROM").alias("valid_from"),
        strict_date("VALID_TO").alias("valid_to"),
        strict_decimal("UNIT_COST").alias("unit_cost"),
        *[strict_decimal(c.upper()).alias(c) for c in COST_COMPONENTS],
        blank_to_null("COST_BASIS").alias("cost_basis"),
        strict_bool("IS_ESTIMATE").alias("is_estimate"),
        strict_bool("HAS_COST_BREAKDOWN").alias("has_cost_breakdown"),
        _loaded_at().alias("loaded_at"),
    )


def warehouses_staged(warehouses: DataFrame) -> DataFrame:
    typed = warehouses.select(
        lenient_int("ID").alias("warehouse_id"),
        F.col("NAME").alias("warehouse_name"),
        F.from_json("ADDRESS", ADDRESS_SCHEMA).alias("a"),
        parse_date("SNAPSHOT_DATE").alias("last_seen_date"),
        _loaded_at().alias("__loaded"),
    )
    newest_pull = typed.agg(F.max("last_seen_date").alias("__newest"))
    kept = latest_per_key(typed, ["warehouse_id"],
                          [F.col("last_seen_date").desc_nulls_last(), F.col("__loaded").desc_nulls_last()])
    a = F.col("a")
    return kept.transform(attach_scalars, newest_pull).select(
        "warehouse_id", "warehouse_name",
        a["city"].alias("city"),
        a["street"].alias("street"),
        F.trim(a["gps"]["latitude"]).try_cast("double").alias("latitude"),
        F.trim(a["gps"]["longitude"]).try_cast("double").alias("longitude"),
        "last_seen_date",
        (F.col("last_seen_date") == F.col("__newest")).alias("is_current"),
    )


# ---------------------------------------------------------------------------
# Settlement, stock and turnover reports
# ---------------------------------------------------------------------------

def settlement_lines_staged(goods_realization: DataFrame) -> DataFrame:
    """The five appendices as one relation with each appendix's own units and date.

    The appendix is the file name. Per key the newest load wins; rows of that
    load that still share the key (one SKU on two lines of an order) are merged.
    """
    event_type = file_stem("_SOURCE_FILE")
    units = F.lit(None).cast("string")
    date_text = F.lit(None).cast("string")
    for kind, (units_col, date_col) in SETTLEMENT_APPENDICES.items():
        units = F.when(event_type == kind, F.col(units_col)).otherwise(units)
        date_text = F.when(event_type == kind, F.col(date_col)).otherwise(date_text)
    typed = goods_realization.select(
        F.col("REPORT_MONTH").alias("__month_text"),
        event_type.alias("event_type"),
        F.col("PARTNER_ORDER_ID").alias("order_id"),
        F.col("SHOP_SKU").alias("sku"),
        F.col("WAREHOUSE_SKU").alias("warehouse_sku"),
        parse_dotted_date("ORDER_DATE").alias("order_date"),
        lenient_int(units).alias("event_units"),
        parse_dotted_date(date_text).alias("event_date"),
        lenient_decimal("PRICE_AFTER_DISCOUNT").alias("price_after_discount"),
        lenient_decimal("TOTAL_AFTER_DISCOUNT").alias("total_after_discount"),
        lenient_decimal("TOTAL_DISCOUNT").alias("total_discount"),
        lenient_decimal("REDEEMED_AMOUNT").alias("redeemed_amount"),
        lenient_decimal("TOTAL_BEFORE_DISCOUNT").alias("total_before_discount"),
        _loaded_at().alias("__loaded"),
        F.col("_SOURCE_FILE").alias("__file"),
    )
    key = ["__month_text", "event_type", "order_id", "sku"]
    newest = newest_load_rows(typed, key, ["__loaded", "__file"])
    money = ["price_after_discount", "total_after_discount", "total_discount", "redeemed_amount",
             "total_before_discount"]
    merged = newest.groupBy(*key).agg(
        F.max("warehouse_sku").alias("warehouse_sku"),
        F.max("order_date").alias("order_date"),
        F.sum("event_units").cast("int").alias("event_units"),
        F.max("event_date").alias("event_date"),
        *[F.sum(m).cast(MONEY).alias(m) for m in money],
    )
    return merged.select(
        parse_date(F.concat(F.trim("__month_text"), F.lit("-01"))).alias("report_month"),
        "event_type", "order_id", "sku", "warehouse_sku", "order_date", "event_units", "event_date", *money,
    )


def stock_levels_staged(stock_reports: DataFrame) -> DataFrame:
    """Wide daily stock report to one row per positive bucket, dated by its folder."""
    typed = stock_reports.select(
        parse_date(path_segment("_SOURCE_FILE", 2)).alias("snapshot_date"),
        F.col("SHOP_SKU").alias("reported_sku"),
        F.col("ARTICLE").alias("sku"),
        F.col("WAREHOUSE").alias("warehouse_name"),
        *[lenient_int(src).alias(bucket) for src, bucket in STOCK_BUCKETS],
        _loaded_at().alias("__loaded"),
        F.col("_SOURCE_FILE").alias("__file"),
    )
    key = ["snapshot_date", "reported_sku", "warehouse_name"]
    newest = newest_load_rows(typed, key, ["__loaded", "__file"])
    merged = newest.groupBy(*key).agg(
        F.max("sku").alias("sku"),
        *[F.sum(F.col(b)).alias(b) for _, b in STOCK_BUCKETS],
    )
    positive = F.array_compact(F.array(*[
        F.when(F.col(b) > 0, F.struct(F.lit(b).alias("stock_type"), F.col(b).cast("int").alias("units")))
        for _, b in STOCK_BUCKETS
    ]))
    empty = F.array(F.struct(F.lit(None).cast("string").alias("stock_type"), F.lit(0).alias("units")))
    exploded = merged.select(
        *key, "sku",
        F.explode(F.when(F.size(positive) > 0, positive).otherwise(empty)).alias("b"),
    )
    return exploded.select(
        "snapshot_date", "sku", "reported_sku", "warehouse_name",
        F.col("b")["stock_type"].alias("stock_type"),
        F.col("b")["units"].alias("units"),
    )


def turnover_staged(goods_turnover: DataFrame) -> DataFrame:
    typed = goods_turnover.withColumn("report_date", parse_date(path_segment("_SOURCE_FILE", 2))) \
        .withColumn("__loaded", _loaded_at())
    kept = latest_per_key(typed, ["report_date", "SHOP_SKU", "MACROREGION_NAME"],
                          [F.col("__loaded").desc_nulls_last(), F.col("_SOURCE_FILE").desc_nulls_last(),
                           F.col("ITEMS_ON_STOCK").desc_nulls_last()])
    turnover = F.col("TURNOVER")
    amount = F.col("AMOUNT")
    return kept.select(
        "report_date",
        F.col("SHOP_SKU").alias("sku"),
        F.col("MACROREGION_NAME").alias("cluster_name"),
        F.when(turnover == TURNOVER_NO_SALES, F.lit(None)).otherwise(lenient_decimal(turnover, 12, 6))
        .cast("decimal(12,6)").alias("turnover_days"),
        (turnover != F.lit(TURNOVER_NO_SALES)).alias("has_sales"),
        F.when(F.trim(amount) == STORAGE_NOT_BILLED, F.lit(None)).otherwise(lenient_decimal(amount))
        .cast(MONEY).alias("storage_amount"),
        lenient_decimal("AVG_SOLD_ITEMS", 12, 6).alias("avg_daily_units_sold"),
        lenient_int("ITEMS_ON_STOCK").alias("units_on_stock"),
        lenient_decimal("VOLUME", 10, 3).alias("volume_l"),
    )


def report_order_items(united_orders: DataFrame) -> DataFrame:
    """The flat order report typed and deduplicated per order, SKU and offer status.

    Dates are dotted (dd.MM.yyyy), the status time has no zone, numbers are
    lenient; the newest load of each key wins.
    """
    typed = united_orders.withColumn("__loaded", _loaded_at())
    kept = latest_per_key(typed, ["ORDER_ID", "SHOP_SKU", "OFFER_STATUS"],
                          [F.col("__loaded").desc_nulls_last(), F.col("_SOURCE_FILE").desc_nulls_last()])
    return kept.select(
        F.col("ORDER_ID").alias("order_id"),
        F.col("SHOP_SKU").alias("sku"),
        F.col("OFFER_STATUS").alias("offer_status"),
        F.col("OFFER_NAME").alias("offer_name"),
        F.col("DELIVERY_REGION").alias("delivery_region"),
        F.col("SHIPMENT_WAREHOUSE").alias("shipment_warehouse"),
        parse_dotted_date("CREATION_DATE").alias("created_date"),
        parse_dotted_date("DELIVERY_DATE").alias("delivery_date"),
        F.try_to_timestamp(F.trim(F.col("STATUS_CHANGED")), F.lit("yyyy-MM-dd HH:mm:ss"))
        .cast("timestamp_ntz").alias("status_changed_at"),
        lenient_int("TRANSFERRED_FOR_DELIVERY").alias("units_transferred"),
        lenient_int("DELIVERED_OR_RETURNED").alias("units_delivered_or_returned"),
        lenient_decimal("BILLING_PRICE").alias("billing_price"),
        lenient_decimal("BUYER_PAYMENT_AMOUNT").alias("buyer_payment_amount"),
        lenient_decimal("REFUND_BUYER_PAYMENT_AMOUNT").alias("refund_buyer_payment_amount"),
    )
