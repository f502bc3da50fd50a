"""What is still open between the seller and the marketplace: goods that never came back, and money not paid out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars
from seamline.plans.economics import SUM_MONEY, not_test


def missing_returns(outcomes: DataFrame, settlement: DataFrame) -> DataFrame:
    """Refused or returned units, per order and SKU, that the settlement neither reports back nor as lost.

    Units whose last event lies after the newest settled month are left out: the report can't show them yet.
    """
    failed = outcomes.where(not_test()).groupBy("order_id", "sku").agg(
        F.sum(F.col("units_rejected") + F.col("units_returned")).alias("units_failed"),
        F.max(F.greatest("rejected_date", "returned_date")).alias("last_event_date"))
    units = F.coalesce("event_units", F.lit(0))
    seen = settlement.where(F.col("event_type").isin("unredeemed", "returned", "lost")).groupBy("order_id", "sku").agg(
        F.sum(F.when(F.col("event_type") != "lost", units).otherwise(0)).alias("__back"),
        F.sum(F.when(F.col("event_type") == "lost", units).otherwise(0)).alias("__lost"))
    settled_to = settlement.agg(F.last_day(F.max("report_month")).alias("__settled_to"))
    back, lost = (F.coalesce(c, F.lit(0)) for c in ("__back", "__lost"))
    waiting = F.datediff("__settled_to", "last_event_date")
    return (failed.join(seen, ["order_id", "sku"], "left").transform(attach_scalars, settled_to)
            .select("order_id", "sku", "units_failed", back.alias("units_back"), lost.alias("units_lost"),
                    (F.col("units_failed") - back - lost).alias("units_missing"), "last_event_date", waiting.alias("days_waiting"))
            .where((F.col("units_missing") > 0) & F.coalesce(F.col("days_waiting") >= 0, F.lit(True))))


def payouts_due(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose buyer payments and refunds without a payout don't cancel out.

    Refunds count against payments whatever sign they are printed with.
    """
    kind, amount = F.col("payment_type"), F.abs(F.coalesce("amount", F.lit(0)))
    signed = F.when(kind == "PAYMENT", amount).when(kind == "REFUND", -amount).otherwise(0)
    open_ = F.col("payout_id").isNull()
    per_order = payments.groupBy("order_id").agg(
        F.sum(signed).cast(SUM_MONEY).alias("net_paid"),
        F.sum(F.when(open_, 0).otherwise(signed)).cast(SUM_MONEY).alias("amount_settled"),
        F.sum(F.when(open_, signed).otherwise(0)).cast(SUM_MONEY).alias("amount_due"),
        F.min(F.when(open_, F.col("payment_date"))).alias("waiting_since"))
    return per_order.where("amount_due <> 0").join(
        orders.where(not_test()).select("order_id", "order_status", "payment_type"), "order_id")
