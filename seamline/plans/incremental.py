"""Incremental restatement of the order-line fact by whole-order replacement.

Storage layout of a month-partitioned table at ``root``::

    root/data/run=<run id>/order_month=<yyyy-MM>/part-*.parquet
    root/_manifests/                      (append-only Parquet table)

Three such tables are kept: the newest version of each order of either feed, still raw, and the fact. A run reads the
loads since the last one, merges them into the newest versions, and restates the changed orders from there. Of what
was stored it opens the months of these orders only, and a few columns of the others to find them.

A run writes the new version of each touched month under its own run folder and then appends one manifest row per live
partition, carrying the run time. The manifest append is a single file, so it is the commit: readers take the
partitions of the newest manifest and never see a half-replaced order. The fact commits last. A run stopped before that
leaves its run folder unreferenced or its loads merged early; the next run reads the same loads again, and merging them
twice changes nothing. Files are never deleted by a run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.columns import instant, parse_date
from seamline.operators.dedup import latest_per_key
from seamline.operators.scalars import attach_scalars

EPOCH_START = dt.datetime(1900, 1, 1)
MANIFEST_SCHEMA = "seq long, run_id string, run_time timestamp, order_month string, path string"


def order_month(date="ordered_date"):
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def distinct_months(rows: DataFrame) -> set[str]:
    """The values of ``order_month``: bounded by the calendar."""
    return {r[0] for r in rows.select("order_month").distinct().collect()}


class FactStore:
    """A versioned, month-partitioned Parquet table with an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifests"

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as exc:  # a store that was never committed has no manifest table
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> list[tuple]:
        """(seq, run_id, run_time, order_month, path) rows of the newest commit."""
        m = self._manifests()
        if m is None:
            return []
        newest = m.agg(F.max("seq").alias("__seq"))
        rows = m.join(F.broadcast(newest), F.col("seq") == F.col("__seq")).drop("__seq")
        # A manifest has one row per month partition: bounded by the calendar.
        return [tuple(r) for r in rows.orderBy("order_month").collect()]

    def last_run_time(self) -> dt.datetime:
        cur = self.current()
        return cur[0][2] if cur else EPOCH_START

    def read(self, fallback_schema=None) -> DataFrame | None:
        cur = [r for r in self.current() if r[4]]
        if not cur:
            if fallback_schema is None:
                return None
            return self.spark.createDataFrame([], fallback_schema)
        return self.spark.read.option("mergeSchema", "true").parquet(*[r[4] for r in cur])

    def read_months(self, months: set[str]) -> DataFrame | None:
        """The rows of some months; the files of others stay closed."""
        paths = [r[4] for r in self.current() if r[3] in months and r[4]]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def replace_months(self, months: set[str], rows: DataFrame, run_time: dt.datetime) -> list[str]:
        """Make ``months`` hold exactly ``rows`` (which carry their ``order_month``) and return the months written."""
        run_id = uuid.uuid4().hex[:12]
        run_dir = f"{self.root}/data/run={run_id}"
        rows.write.partitionBy("order_month").parquet(run_dir)
        written = sorted(distinct_months(self.spark.read.schema("order_month string").parquet(run_dir)))
        partitions = {r[3]: r[4] for r in self.current() if r[3] is not None and r[3] not in months}
        self.commit(run_id, run_time, partitions | {m: f"{run_dir}/order_month={m}" for m in written})
        return written

    def commit(self, run_id: str, run_time: dt.datetime, partitions: dict[str, str]) -> None:
        cur = self.current()
        seq = (cur[0][0] + 1) if cur else 1
        rows = [(seq, run_id, run_time, month, path) for month, path in sorted(partitions.items())]
        if not rows:  # an empty table still records its run time
            rows = [(seq, run_id, run_time, None, None)]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))


class NewestVersions(FactStore):
    """The newest landed row of each order, as raw text, by the month in which the order was made."""

    def __init__(self, spark: SparkSession, root: str, key: str, newest_first: list):
        super().__init__(spark, root)
        self.key = key
        self.newest_first = newest_first

    def with_month(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("order_month", order_month(parse_date(F.substring("CREATIONDATE", 1, 10))))

    def months_of(self, ids: DataFrame) -> set[str]:
        """Where the orders ``ids`` (column order_id) are kept; reads two columns of the stored rows."""
        stored = self.read()
        return set() if stored is None else distinct_months(
            self.with_month(stored.select(self.key, "CREATIONDATE")).join(ids, F.col(self.key) == F.col("order_id"), "left_semi"))

    def merge(self, loaded: DataFrame, run_time: dt.datetime) -> None:
        """Take newly landed rows in."""
        new = self.with_month(loaded)
        months = distinct_months(new) | self.months_of(loaded.select(F.col(self.key).alias("order_id")))
        if months:
            kept = self.read_months(months)
            rows = new if kept is None else new.unionByName(self.with_month(kept), allowMissingColumns=True)
            self.replace_months(months, latest_per_key(rows, [self.key], self.newest_first), run_time)

    def rows_of(self, ids: DataFrame, like: DataFrame) -> DataFrame:
        """The rows of the orders ``ids``; without any, an empty table with the columns of ``like``."""
        rows = self.read_months(self.months_of(ids))
        return like.limit(0) if rows is None else rows.join(ids, F.col(self.key) == F.col("order_id"), "left_semi")


def newest_load(*more: str) -> list:
    return [instant("_LOADED_AT").desc_nulls_last(), *(F.col(c).desc_nulls_last() if c == "_SOURCE_FILE" else instant(c).desc_nulls_last() for c in more)]


def loaded_since(raw: DataFrame, last_run_time: dt.datetime) -> DataFrame:
    """Rows landed after the last run. Load times are ISO text, so their date can be compared in the file scan already."""
    loaded = F.col("_LOADED_AT")
    recent = loaded.isNull() | (loaded >= last_run_time.strftime("%Y-%m-%d"))
    return raw.where(recent & F.coalesce(instant("_LOADED_AT") > F.lit(last_run_time).cast("timestamp"), F.lit(True)))


def orders_to_restate(orders: DataFrame, business_orders: DataFrame, costs: DataFrame, fact: DataFrame | None,
                      last_run_time: dt.datetime, lookback_days: int) -> DataFrame:
    """Column order_id: orders whose lines may differ from the fact since the last run.

    An order qualifies when its status changed within ``lookback_days`` of the
    newest status change already in the fact, when the cost file was reloaded
    after the last run (then every order), or when its second-feed row landed
    after the last run. Both bounds fall back to 1900-01-01 on an empty fact.
    """
    floor = F.lit(EPOCH_START).cast("timestamp")
    run_time = F.lit(last_run_time).cast("timestamp")
    if fact is None:
        newest = orders.sparkSession.range(1).select(floor.alias("__m"))
    else:
        newest = fact.agg(F.coalesce(F.max("status_updated_at"), floor).alias("__m"))
    cost_load = costs.agg(F.coalesce(F.max("loaded_at"), floor).alias("__cost_loaded"))
    late_feed = business_orders.filter(F.col("loaded_at") > run_time).select(
        "order_id", F.lit(True).alias("__late"))
    o = (orders.select("order_id", "status_updated_at")
         .transform(attach_scalars, newest).transform(attach_scalars, cost_load)
         .join(late_feed, "order_id", "left"))
    return o.filter(
        (F.col("status_updated_at") >= F.col("__m") - F.expr(f"INTERVAL {int(lookback_days)} DAYS"))
        | (F.col("__cost_loaded") > run_time)
        | F.coalesce(F.col("__late"), F.lit(False))
    ).select("order_id")


def changed_orders(lines: DataFrame, orders: DataFrame, business_orders: DataFrame, costs: DataFrame,
                   fact: DataFrame | None, last_run_time: dt.datetime, lookback_days: int) -> DataFrame:
    """Order lines an incremental run must restate, selected by whole order."""
    selected = orders_to_restate(orders, business_orders, costs, fact, last_run_time, lookback_days)
    return lines.select("order_id", "line_index").join(selected, "order_id", "left_semi")


def refresh_order_line_fact(ws, store: FactStore, run_time: dt.datetime) -> dict:
    """Bring the fact in ``store`` up to date with the raw tables of workspace ``ws``.

    Returns a summary of the run. An empty store behaves as a full build.
    """
    spark, prior, stored = ws.spark, store.last_run_time(), store.read()
    orders = NewestVersions(spark, f"{store.root}/newest_orders", "ID", newest_load("_SOURCE_FILE"))
    feed = NewestVersions(spark, f"{store.root}/newest_business_orders", "ORDERID", newest_load("UPDATEDATE", "_SOURCE_FILE"))
    exported = loaded_since(ws.raw("orders_stats").drop("_RAW_JSON"), prior)
    pulled = loaded_since(ws.raw("business_orders"), prior)
    orders.merge(exported, run_time)
    feed.merge(pulled, run_time)

    known = orders.read()
    known = exported if known is None else known
    status_times = known.select(F.col("ID").alias("order_id"), instant("STATUSUPDATEDATE").alias("status_updated_at"))
    late = pulled.select(F.col("ORDERID").alias("order_id"), instant("_LOADED_AT").alias("loaded_at")).distinct()
    changed = orders_to_restate(status_times, late, ws.unit_costs_staged(), stored, prior, ws.params.fct_order_lines_lookback_days)
    # An order exported again may have other items or fees under its old status time, or no items at all.
    ids = ws.persist(f"restated/{uuid.uuid4().hex}", changed.union(exported.select("ID")).distinct())

    restated = ws.of_orders(orders.rows_of(ids, exported), feed.rows_of(ids, pulled))
    # Lines have the date of their order, so the orders tell the months, and the lines are written once, to the store.
    with_lines = restated.orders_latest().join(restated.order_lines_staged(), "order_id", "left_semi")
    months, kept = distinct_months(with_lines.select(order_month().alias("order_month"))), None
    fresh = restated.order_line_fact_fresh().withColumn("order_month", order_month())
    if stored is not None:
        months |= distinct_months(stored.select("order_id", order_month().alias("order_month")).join(ids, "order_id", "left_semi"))
        kept = store.read_months(months)
    if kept is not None:
        kept = kept.withColumn("order_month", order_month()).join(ids, "order_id", "left_anti")
        fresh = kept.unionByName(fresh, allowMissingColumns=True)
    written = store.replace_months(months, fresh, run_time)
    return {"run_time": run_time, "months_rewritten": written, "partitions": len(store.current())}
