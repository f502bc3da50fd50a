"""What landed in a folder of raw tables, and the columns that each table should have.

The schema-drift report compares the two. Declared columns leave out _LOADED_AT, _SOURCE_FILE and _RAW_JSON.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def table_files(spark: SparkSession, source_dir: str) -> dict[str, tuple[int, int]]:
    """Modification time and size of each table in the folder, by name; works on any file system Spark can read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return {f.getPath().getName().removesuffix(".parquet"): (f.getModificationTime(), f.getLen())
            for f in found if f.getPath().getName().endswith(".parquet")}


def landed_columns(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Columns of every landed table in the folder; only landed tables carry a load time."""
    columns = {t: spark.read.parquet(f"{source_dir}/{t}.parquet").columns for t in sorted(table_files(spark, source_dir))}
    return {t: names for t, names in columns.items() if "_LOADED_AT" in names}


DECLARED_RAW_COLUMNS = {
    "orders_stats": ["ID", "PARTNERORDERID", "CREATIONDATE", "STATUSUPDATEDATE", "STATUS", "PAYMENTTYPE",
                     "BUYERTYPE", "CURRENCY", "FAKE", "DELIVERYREGION", "ITEMS", "COMMISSIONS", "PAYMENTS",
                     "SUBSIDIES"],
    "business_orders": ["ORDERID", "PROGRAMTYPE", "STATUS", "SUBSTATUS", "CANCELREQUESTED", "CREATIONDATE",
                        "UPDATEDATE", "PAYMENTTYPE", "PAYMENTMETHOD", "FAKE", "DELIVERY", "NOTES"],
    "goods_realization": ["REPORT_MONTH", "PARTNER_ORDER_ID", "SHOP_SKU", "WAREHOUSE_SKU", "OFFER_NAME",
                          "ORDER_TYPE", "PAYMENT_METHOD", "VAT_RATE", "ORDER_DATE", "SHIPPED_DATE", "DELIVERED_DATE",
                          "UNREDEEMED_RECEIVED_DATE", "RETURN_RECEIVED_DATE", "LOST_RECEIVED_DATE", "UNITS_SHIPPED",
                          "UNITS_DELIVERED", "UNITS_UNREDEEMED", "UNITS_RETURNED", "REDEEMED_AMOUNT",
                          "PRICE_BEFORE_DISCOUNT", "PRICE_AFTER_DISCOUNT", "DISCOUNT_MARKETPLACE_PROMO",
                          "DISCOUNT_BANK_POINTS", "DISCOUNT_LOYALTY_POINTS", "TOTAL_BEFORE_DISCOUNT",
                          "TOTAL_DISCOUNT", "TOTAL_AFTER_DISCOUNT", "TOTAL_VAT"],
    "stock_reports": ["SHOP_SKU", "ARTICLE", "WAREHOUSE", "VALID", "AVAILABLE_FOR_ORDER", "RESERVED", "QUARANTINE",
                      "DEFECT", "EXPIRED", "UTILIZATION"],
    "offer_mappings": ["SNAPSHOT_DATE", "OFFER", "MAPPING"],
    "cogs_by_sku": ["SKU", "PRODUCT_NAME", "CURRENCY", "COST_BASIS", "BATCH_LABEL", "BATCH_PERIOD", "BATCH_UNITS",
                    "SOURCE_FILE", "SOURCE_SHEET", "NOTE", "VALID_FROM", "VALID_TO", "UNIT_COST", "COST_MATERIALS",
                    "COST_MANUFACTURING", "COST_PRINT", "COST_LABEL", "COST_PACKAGING", "COST_SHIPPING",
                    "COST_OTHER", "IS_ESTIMATE", "HAS_COST_BREAKDOWN", "SKU_IN_CATALOGUE"],
    "goods_turnover": ["SHOP_SKU", "MACROREGION_NAME", "MARKET_SKU", "OFFER_NAME", "CATEGORY",
                       "MARKET_RECOMMENDATION", "LENGTH", "WIDTH", "HEIGHT", "VOLUME", "AVG_SOLD_ITEMS",
                       "AVG_SOLD_VOLUME", "AVG_SOLD_VOLUME_ON_STOCK", "TURNOVER", "AMOUNT", "ITEMS_ON_STOCK"],
    "warehouses": ["SNAPSHOT_DATE", "ID", "NAME", "ADDRESS"],
    "united_orders_orders": ["ORDER_ID", "SHOP_SKU", "OFFER_STATUS", "CREATION_DATE", "STATUS_CHANGED",
                             "DELIVERY_DATE", "OFFER_NAME", "TRANSFERRED_FOR_DELIVERY", "DELIVERED_OR_RETURNED",
                             "BILLING_PRICE", "BUYER_PAYMENT_AMOUNT", "REFUND_BUYER_PAYMENT_AMOUNT",
                             "DELIVERY_REGION", "SHIPMENT_WAREHOUSE"],
}
