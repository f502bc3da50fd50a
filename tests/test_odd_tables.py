"""Jobs keep their grain and run to completion on tables with NULLs, repeated rows and repeated keys."""

import pytest

from seamline import jobs
from seamline.plans.workspace import reset_workspaces

GRAINS = {
    "orders_latest": ["order_id"],
    "order_lines_staged": ["order_id", "line_index"],
    "business_orders_staged": ["order_id"],
    "offers_staged": ["snapshot_date", "sku"],
    "settlement_lines_staged": ["report_month", "event_type", "order_id", "sku"],
    "turnover_staged": ["report_date", "sku", "cluster_name"],
    "warehouses_staged": ["warehouse_id"],
    "fee_allocation": ["order_id", "line_index"],
    "line_outcomes": ["order_id", "line_index"],
    "daily_sales": ["delivered_date", "sku"],
    "stock_pivot": ["snapshot_date", "sku", "warehouse_name"],
    "inventory_daily": ["snapshot_date", "sku", "warehouse_id"],
    "sku_days": ["date_day", "sku"],
    "product_dim": ["sku"],
    "sku_evidence": ["sku"],
    "restock_plan": ["sku"],
    "sales_ledger": ["event_date", "sku", "outcome", "loss_reason", "kept_instead"],
}


@pytest.fixture(scope="module")
def odd(data_dir):
    reset_workspaces()
    return f"{data_dir}/odd"


@pytest.mark.parametrize("name", sorted(GRAINS))
def test_grain_holds_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = GRAINS[name]
    dupes = df.groupBy(*keys).count().filter("count > 1").count()
    assert dupes == 0


def test_checks_and_gate_run_on_odd_tables(spark, odd):
    gate = jobs.quality_gate(spark, odd).collect()
    assert len(gate) > 30 and len({r["gate_open"] for r in gate}) == 1
