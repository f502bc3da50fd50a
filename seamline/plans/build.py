"""The nightly build: land, rebuild in dependency order, check, and gate publishing.

Checks run in two stages. Checks on staging, facts and dimensions run before
the reports are built; an error-level failure there closes the gate and the
reports (sales ledger, restock plan, availability history and the KPI pages)
are not published. Otherwise they are written aside, reconciled with the
facts, and published only if that finds no error either. The
violation rows of every check are stored beside the build's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.quality import union_all
from seamline.operators.scalars import attach_scalars
from seamline.plans import checks

# Checks on staging, facts and dimensions, with their severity.
CORE_CHECKS = [
    ("null_check", "error"), ("unique_check", "error"), ("grain_check", "error"), ("range_check", "error"),
    ("row_rule_check", "error"), ("catalogue_not_shrunk", "error"), ("allocation_conserved", "error"),
    ("no_units_excluded", "error"), ("inventory_is_dense", "error"), ("inventory_conserved", "error"),
    ("daily_sums_to_lines", "error"), ("cost_versions_continuous", "error"), ("warehouse_labels_resolve", "error"),
    ("recency_check", "error"),
    ("vocabulary_check", "warn"), ("reference_check", "warn"), ("fill_rate_check", "warn"),
    ("order_feeds_agree", "warn"), ("substatuses_known", "warn"), ("recent_catalogue_deletions", "warn"),
    ("one_cost_per_line", "warn"), ("loss_reason_coverage", "warn"), ("no_shipments_from_returns", "warn"),
    ("type_matches_category", "warn"), ("revenue_matches_settlement", "warn"), ("sku_codes_parse", "warn"),
    ("warehouses_resolve", "warn"),
]
# Reconciliations of the reports against the facts.
REPORT_CHECKS = [
    ("rowcount_match_check", "error"), ("fees_counted_once", "error"), ("kept_instead_covered", "error"),
    ("losses_match_lines", "error"), ("ledger_matches_sales", "error"), ("fact_is_current", "error"),
]
ALL_CHECKS = CORE_CHECKS + REPORT_CHECKS

CORE_TABLES = ["order_line_fact", "daily_sales", "product_dim", "warehouse_dim", "stock_pivot", "inventory_daily",
               "sku_days", "sku_evidence"]
REPORTS = ["sales_ledger", "sales_kpis", "restock_plan", "availability_history", "stock_kpis"]


def _check_rows(ws, name: str) -> DataFrame:
    if name == "fact_is_current":
        # The stored fact of this build against a fresh plan; a build that keeps the fact
        # incrementally passes its own table through ``extra`` instead.
        return checks.fact_is_current(ws.order_line_fact(), ws.order_line_fact_fresh())
    return getattr(checks, name)(ws)


def run_checks(ws, selected, extra: dict | None = None) -> DataFrame:
    """Run ``selected`` (name, severity) checks; store each one's violation rows; return the counts."""
    extra = extra or {}
    counts = []
    for name, severity in selected:
        rows = extra[name] if name in extra else _check_rows(ws, name)
        stored = ws.persist(f"quality/{name}", rows)
        counts.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                      .select(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"))
    table = union_all(counts)
    closed = table.agg(F.count_if((F.col("severity") == "error") & (F.col("violations") > 0)).alias("__errors"))
    return table.transform(attach_scalars, closed).select(
        "check_name", "severity", "violations", (F.col("violations") == 0).alias("passed"),
        (F.col("__errors") == 0).alias("gate_open"))


def quality_gate(ws, extra: dict | None = None) -> DataFrame:
    """Every data-quality check: violation count, severity, and whether the gate is open."""
    return run_checks(ws, ALL_CHECKS, extra)


def nightly_build(ws) -> DataFrame:
    """Rebuild every table in dependency order, gate on the core checks, then publish reports.

    Returns one row per step: the step, its layer, 'built', 'skipped' or 'checked', and its row count.
    """
    spark = ws.spark
    steps = []
    for name in CORE_TABLES:
        n = getattr(ws, name)().count()
        steps.append((name, "core", "built", n))
    gate = ws.persist("quality/core_gate", run_checks(ws, CORE_CHECKS))
    # One row per check: a fixed, small list.
    gate_rows = gate.collect()
    open_ = all(r["gate_open"] for r in gate_rows)
    for r in gate_rows:
        steps.append((r["check_name"], "check", "checked", r["violations"]))
    if open_:
        staged = {name: ws.persist(f"staged_reports/{name}", getattr(ws, name)()) for name in REPORTS}
        report_rows = run_checks(ws, REPORT_CHECKS).collect()
        open_ = all(r["gate_open"] for r in report_rows)
        for r in report_rows:
            steps.append((r["check_name"], "check", "checked", r["violations"]))
    for name in REPORTS:
        if open_:
            steps.append((name, "report", "built", ws.persist(f"reports/{name}", staged[name]).count()))
        else:
            steps.append((name, "report", "skipped", 0))
    return spark.createDataFrame(steps, "step string, layer string, status string, rows bigint")


# Raw table of each staging input, as the landing names it (the folder before the run date).
LANDED_TABLES = {
    "orders_stats": "ORDERS_STATS", "business_orders": "BUSINESS_ORDERS", "goods_realization": "GOODS_REALIZATION",
    "stock_reports": "STOCK_REPORTS", "offer_mappings": "OFFER_MAPPINGS", "cogs_by_sku": "COGS_BY_SKU",
    "goods_turnover": "GOODS_TURNOVER", "warehouses": "WAREHOUSES",
}


def landed_workspace(spark, raw_dir: str, lookup_dir: str, params=None):
    """A workspace over the landed raw tables of ``raw_dir`` and the typed lookups of ``lookup_dir``."""
    from seamline.plans.workspace import LOOKUPS, Workspace
    from seamline.sources.landing import read_raw_table
    tables = {name: read_raw_table(spark, raw_dir, landed) for name, landed in LANDED_TABLES.items()}
    tables.update({name: spark.read.parquet(f"{lookup_dir.rstrip('/')}/{name}") for name in LOOKUPS})
    return Workspace(spark, raw_dir, params, tables=tables)


def nightly_build_from_files(spark, landing_dir: str, raw_dir: str, lookup_dir: str, params=None,
                             loaded_at=None) -> DataFrame:
    """Land the export files not yet landed, then run :func:`nightly_build` over the landed tables."""
    from seamline.sources.landing import land_new_files
    land_new_files(spark, landing_dir, raw_dir, loaded_at)
    return nightly_build(landed_workspace(spark, raw_dir, lookup_dir, params))
