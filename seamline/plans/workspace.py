"""Wiring: raw tables in, every derived relation out, each built once per run.

A ``Workspace`` reads the landed raw tables of one folder and exposes every
staging relation, fact, dimension and report as a method. Results are lazy
DataFrames memoised per workspace; the core facts are written as Parquet
tables under the shared work folder (``spark.checkpoint.dir``) and read back,
which both publishes them and cuts their lineage, so downstream jobs start
from stored files instead of re-planning the whole chain. Each table goes to
a fresh folder of this run, so a reader never sees a half-written table and a
lost executor only re-runs the tasks of the stage it was in.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.plans import demand, dimensions, economics, inventory, restatement, settlement, staging
from seamline.session import new_run_dir
from seamline.sources.declared import table_files
from seamline.sources.sinks import publish

RAW_TABLES = ["orders_stats", "business_orders", "goods_realization", "stock_reports", "offer_mappings",
              "cogs_by_sku", "goods_turnover", "warehouses"]
LOOKUPS = ["product_types", "colour_codes", "product_models", "warehouse_attributes"]

_lock = threading.Lock()
_workspaces: dict = {}


def workspace(spark: SparkSession, source_dir: str, params: Params | None = None) -> "Workspace":
    """The workspace of ``source_dir`` for this Spark application, made anew once a table of the folder changes."""
    params = params or Params()
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), params)
    version = table_files(spark, source_dir)
    with _lock:
        if key not in _workspaces or _workspaces[key][0] != version:
            _workspaces[key] = version, Workspace(spark, source_dir, params)
        return _workspaces[key][1]


def reset_workspaces() -> None:
    """Forget every workspace, so the next job rebuilds its inputs from the raw tables."""
    with _lock:
        _workspaces.clear()


def memo(fn):
    """Build a relation once per workspace.

    Each relation has its own lock, so independent relations can be built by
    concurrent threads; the dependency graph has no cycles, so no two builds
    wait on each other.
    """
    name = fn.__name__

    def wrapper(self):
        with self._mutex:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._memo:
                self._memo[name] = fn(self)
            return self._memo[name]

    wrapper.__name__ = name
    wrapper.__doc__ = fn.__doc__
    return wrapper


class Workspace:
    def __init__(self, spark: SparkSession, source_dir: str, params: Params | None = None,
                 work_dir: str | None = None, tables: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.params = params or Params()
        self._work_dir = work_dir
        self._tables = dict(tables or {})
        self._memo: dict = {}
        self._locks: dict = {}
        self._mutex = threading.Lock()

    # -- inputs and storage ---------------------------------------------------

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_run_dir(self.spark, "build")
        return self._work_dir

    def raw(self, name: str) -> DataFrame:
        """A landed raw table or lookup; an explicitly given DataFrame wins over the folder."""
        if name in self._tables:
            return self._tables[name]
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def persist(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return the stored table."""
        return publish(df, name, "table", self.work_dir, partition_by)

    def table_path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def of_orders(self, orders_stats: DataFrame, business_orders: DataFrame) -> "Workspace":
        """A workspace over the same tables with other orders."""
        return Workspace(self.spark, self.source_dir, self.params,
                         tables=self._tables | {"orders_stats": orders_stats, "business_orders": business_orders})

    # -- staging ----------------------------------------------------------------

    @memo
    def order_documents(self) -> DataFrame:
        """The nested lists of each order's newest version (raw text), stored once: five relations unnest them."""
        return self.persist("order_documents", staging.order_documents(self.raw("orders_stats")))

    @memo
    def orders_latest(self) -> DataFrame:
        return self.persist("orders_latest", staging.orders_latest(self.raw("orders_stats")))

    @memo
    def order_lines_staged(self) -> DataFrame:
        """Stored once: the item JSON is parsed a single time for all of its consumers."""
        return self.persist("order_lines_staged", staging.order_lines_staged(self.order_documents()))

    @memo
    def order_line_events_staged(self) -> DataFrame:
        """Stored once for the same reason as the lines."""
        return self.persist("order_line_events_staged", staging.order_line_events_staged(self.order_documents()))

    @memo
    def order_fees_staged(self) -> DataFrame:
        return staging.order_fees_staged(self.order_documents())

    @memo
    def order_payments_staged(self) -> DataFrame:
        return staging.order_payments_staged(self.order_documents())

    @memo
    def order_subsidies(self) -> DataFrame:
        return staging.order_subsidies(self.order_documents())

    @memo
    def business_orders_staged(self) -> DataFrame:
        return staging.business_orders_staged(self.raw("business_orders"))

    @memo
    def offers_staged(self) -> DataFrame:
        return staging.offers_staged(self.raw("offer_mappings"))

    @memo
    def unit_costs_staged(self) -> DataFrame:
        return staging.unit_costs_staged(self.raw("cogs_by_sku"))

    @memo
    def warehouses_staged(self) -> DataFrame:
        return staging.warehouses_staged(self.raw("warehouses"))

    @memo
    def settlement_lines_staged(self) -> DataFrame:
        return staging.settlement_lines_staged(self.raw("goods_realization"))

    @memo
    def stock_levels_staged(self) -> DataFrame:
        return staging.stock_levels_staged(self.raw("stock_reports"))

    @memo
    def turnover_staged(self) -> DataFrame:
        return staging.turnover_staged(self.raw("goods_turnover"))

    # -- order economics ----------------------------------------------------------

    @memo
    def cancellation_reasons(self) -> DataFrame:
        return economics.cancellation_reasons(self.business_orders_staged(), self.params)

    @memo
    def line_event_rollup(self) -> DataFrame:
        return economics.line_event_rollup(self.order_line_events_staged())

    @memo
    def order_fee_pivot(self) -> DataFrame:
        return economics.order_fee_pivot(self.order_fees_staged())

    @memo
    def fee_allocation(self) -> DataFrame:
        return economics.fee_allocation(self.order_lines_staged(), self.order_fee_pivot())

    @memo
    def line_outcomes(self) -> DataFrame:
        return economics.line_outcomes(self.order_lines_staged(), self.orders_latest(), self.line_event_rollup())

    @memo
    def loss_attribution(self) -> DataFrame:
        return economics.loss_attribution(self.line_outcomes(), self.business_orders_staged(),
                                          self.cancellation_reasons())

    @memo
    def line_cost_as_of(self) -> DataFrame:
        return economics.line_cost_as_of(self.line_outcomes(), self.unit_costs_staged(), self.params)

    @memo
    def order_line_fact_fresh(self) -> DataFrame:
        """The order-line fact as a lazy plan (not stored)."""
        return economics.order_line_fact(
            self.order_lines_staged(), self.orders_latest(), self.line_event_rollup(), self.business_orders_staged(),
            self.cancellation_reasons(), self.order_fee_pivot(), self.unit_costs_staged(), self.params)

    @memo
    def order_line_fact(self) -> DataFrame:
        """Full rebuild of the order-line fact, stored as a table."""
        return self.persist("order_line_fact", self.order_line_fact_fresh())

    @memo
    def line_margin(self) -> DataFrame:
        return self.order_line_fact()

    @memo
    def daily_sales(self) -> DataFrame:
        return self.persist("daily_sales", economics.daily_sales(self.order_line_fact()))

    @memo
    def demand_buckets(self) -> DataFrame:
        return economics.demand_buckets(self.order_line_fact())

    @memo
    def kept_instead_labels(self) -> DataFrame:
        return economics.kept_instead_labels(self.order_line_fact(), self.product_dim())

    @memo
    def loss_rows(self) -> DataFrame:
        return economics.loss_rows(self.order_line_fact(), self.kept_instead_labels(), self.params)

    @memo
    def sales_ledger(self) -> DataFrame:
        return self.persist("sales_ledger", economics.sales_ledger(self.daily_sales(), self.loss_rows(),
                                                                   self.product_dim()))

    @memo
    def sales_kpis(self) -> DataFrame:
        return economics.sales_kpis(self.sales_ledger(), self.order_line_fact(), self.product_dim())

    @memo
    def sku_margin_ranking(self) -> DataFrame:
        return economics.sku_margin_ranking(self.order_line_fact(), lambda df: self.persist("sku_margins", df))

    @memo
    def signed_subsidies(self) -> DataFrame:
        return economics.signed_subsidies(self.order_subsidies(), self.orders_latest())

    @memo
    def order_economics(self) -> DataFrame:
        return self.persist("order_economics", economics.order_economics(
            self.order_line_fact(), self.order_lines_staged(), self.orders_latest()))

    @memo
    def margin_restatement(self) -> DataFrame:
        orders, costs = self.raw("orders_stats"), self.raw("cogs_by_sku")
        loads = self.of_orders(restatement.orders_by_load(orders), self.raw("business_orders"))
        lines = restatement.known_lines(
            loads.order_lines_staged(), loads.orders_latest(), loads.line_event_rollup(), loads.order_fee_pivot(),
            restatement.order_periods(orders), restatement.cost_periods(costs), self.params)
        changes = self.persist("margin_changes", restatement.monthly_changes(lines, self.params))
        return restatement.margin_restatement(changes, restatement.load_dates(orders, costs))

    @memo
    def missing_returns(self) -> DataFrame:
        return self.persist("missing_returns", settlement.missing_returns(self.line_outcomes(), self.settlement_lines_staged()))

    @memo
    def payouts_due(self) -> DataFrame:
        return self.persist("payouts_due", settlement.payouts_due(self.order_payments_staged(), self.orders_latest()))

    # -- dimensions -------------------------------------------------------------------

    @memo
    def calendar(self) -> DataFrame:
        """Day dimension from the first order date to ``calendar_days_ahead`` past ``as_of``."""
        end = self.params.as_of + dt.timedelta(days=self.params.calendar_days_ahead)
        bounds = self.orders_latest().agg(F.min("ordered_date").alias("start")).select(
            "start", F.lit(end).cast("date").alias("end"))
        return dimensions.calendar_between(bounds)

    @memo
    def catalogue_last_seen(self) -> DataFrame:
        return dimensions.catalogue_last_seen(self.offers_staged())

    @memo
    def catalogue_history(self) -> DataFrame:
        return self.persist("catalogue_history", dimensions.catalogue_history(self.offers_staged()))

    @memo
    def sku_parse(self) -> DataFrame:
        return dimensions.sku_parse(self.offers_staged(), self.raw("product_types"), self.params)

    @memo
    def product_dim(self) -> DataFrame:
        dim = dimensions.product_dim(
            self.catalogue_last_seen(), self.sku_parse(), self.raw("colour_codes"), self.raw("product_models"),
            self.settlement_lines_staged(), self.order_line_fact(), self.params)
        return self.persist("product_dim", dim)

    @memo
    def warehouse_dim(self) -> DataFrame:
        return dimensions.warehouse_dim(self.warehouses_staged(), self.raw("warehouse_attributes"),
                                        self.stock_pivot())

    # -- inventory ------------------------------------------------------------------

    @memo
    def stock_pivot(self) -> DataFrame:
        return self.persist("stock_pivot", inventory.stock_pivot(self.stock_levels_staged(),
                                                                 self.warehouses_staged()))

    @memo
    def inventory_daily(self) -> DataFrame:
        return self.persist("inventory_daily", inventory.inventory_daily(self.stock_pivot()))

    @memo
    def stock_life_marks(self) -> DataFrame:
        return inventory.stock_life_marks(self.stock_pivot())

    @memo
    def network_stock(self) -> DataFrame:
        return inventory.network_stock(self.inventory_daily(), self.warehouse_dim())

    @memo
    def horizon(self) -> DataFrame:
        return inventory.horizon(self.network_stock(), self.demand_buckets())

    @memo
    def sku_days(self) -> DataFrame:
        return self.persist("sku_days", inventory.sku_days(self.network_stock(), self.demand_buckets(),
                                                           self.horizon()))

    @memo
    def monthly_turnover(self) -> DataFrame:
        return inventory.monthly_turnover(self.turnover_staged())

    @memo
    def turnover_by_cluster(self) -> DataFrame:
        return self.persist("turnover_by_cluster", inventory.turnover_by_cluster(
            self.monthly_turnover(), self.product_dim(), self.inventory_daily(), self.warehouse_dim()))

    @memo
    def size_runs(self) -> DataFrame:
        return inventory.size_runs(self.sku_days(), self.product_dim())

    @memo
    def availability_history(self) -> DataFrame:
        return inventory.availability_history(self.sku_days(), self.product_dim(), self.size_runs(),
                                              self.shrunk_velocity())

    # -- demand estimation --------------------------------------------------------------

    @memo
    def evidence_days(self) -> DataFrame:
        return self.persist("evidence_days", demand.evidence_days(self.sku_days(), self.product_dim(),
                                                                  self.params))

    @memo
    def type_curve(self) -> DataFrame:
        return demand.type_curve(self.evidence_days(), self.sku_days(), self.params)

    @memo
    def sku_evidence(self) -> DataFrame:
        return self.persist("sku_evidence", demand.sku_evidence(self.sku_days(), self.evidence_days(),
                                                                self.type_curve()))

    @memo
    def brand_rates(self) -> DataFrame:
        return demand.brand_rates(self.sku_evidence())

    @memo
    def pooled_rates(self) -> DataFrame:
        return demand.pooled_rates(self.sku_evidence(), self.product_dim(), self.params)

    @memo
    def size_index(self) -> DataFrame:
        return demand.size_index(self.sku_evidence(), self.product_dim(), self.params)

    @memo
    def shrunk_velocity(self) -> DataFrame:
        return demand.shrunk_velocity(self.sku_evidence(), self.pooled_rates(), self.brand_rates(),
                                      self.size_index(), self.product_dim(), self.params)

    @memo
    def velocity_interval(self) -> DataFrame:
        return demand.velocity_interval(self.shrunk_velocity())

    @memo
    def season_index(self) -> DataFrame:
        return demand.season_index(self.sku_evidence(), self.product_dim(), self.pooled_rates(),
                                   self.brand_rates(), self.type_curve(), self.params)

    @memo
    def arrival_velocity(self) -> DataFrame:
        return demand.arrival_velocity(self.sku_evidence(), self.shrunk_velocity(), self.type_curve(),
                                       self.season_index(), self.product_dim(), self.params)

    @memo
    def kept_share(self) -> DataFrame:
        return demand.kept_share(self.sku_evidence(), self.pooled_rates(), self.brand_rates(),
                                 self.product_dim(), self.params)

    @memo
    def restock_plan(self) -> DataFrame:
        plan = demand.restock_plan(self.sku_evidence(), self.shrunk_velocity(), self.velocity_interval(),
                                   self.arrival_velocity(), self.kept_share(), self.product_dim(),
                                   self.sku_days(), self.params)
        return self.persist("restock_plan", plan)

    @memo
    def stock_kpis(self) -> DataFrame:
        return demand.stock_kpis(self.availability_history())

    @memo
    def production_order(self) -> DataFrame:
        return self.persist("production_order", demand.production_order(
            self.restock_plan(), self.product_dim(), self.network_stock(), self.unit_costs_staged(), self.horizon()))
