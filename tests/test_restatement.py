"""Months as they stood on each load date, against facts built from only what was loaded by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seamline import jobs
from seamline.plans import restatement
from seamline.plans.workspace import Workspace, workspace
from tests.helpers import by_key, frame

SUMS = restatement.COUNTS + restatement.AMOUNTS


def months_of(ws):
    """The sums of daily sales and losses by month."""
    zero = F.lit(0)
    sold = ws.daily_sales().select(F.trunc("delivered_date", "month").alias("month"), "units_delivered",
                                   zero.alias("units_lost"), *restatement.AMOUNTS)
    lost = ws.loss_rows().select(F.trunc("event_date", "month").alias("month"), zero.alias("units_delivered"), "units_lost",
                                 zero.alias("revenue"), "fee_total", zero.alias("cogs"), "contribution_margin")
    sums = sold.unionByName(lost).groupBy("month").agg(*[F.sum(c).alias(c) for c in SUMS])
    return {r["month"]: tuple(r[c] for c in SUMS) for r in sums.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_each_load_date_equals_a_build_from_its_loads(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    found = jobs.margin_restatement(spark, source).collect()
    dates = sorted({r["known_on"] for r in found})
    at = lambda day: {r["month"]: tuple(r[c] for c in SUMS) for r in found if r["known_on"] == day and any(r[c] for c in SUMS)}
    today = months_of(workspace(spark, source))
    assert at(dates[-1]) == today and today
    changes = {}
    for r in found:
        changes[r["month"]] = changes.get(r["month"], 0) + r["margin_change"]
    assert {m: c for m, c in changes.items() if c} == {m: v[-1] for m, v in today.items() if v[-1]}
    earlier = dates[-3]
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet").where(restatement.load_date() <= F.lit(earlier))
              for name in ("orders_stats", "business_orders", "cogs_by_sku")}
    assert at(earlier) == months_of(Workspace(spark, source, tables=tables)) != today


def test_costs_are_known_while_the_newest_file_holds_them(spark):
    """Made-up cost files: one repeats a cost, one drops it, one brings it back twice."""
    rows = [("A", "2025-01-01", "5", 1), ("A", "2025-01-01", "5", 2), ("B", "2025-01-01", "7", 3),
            ("A", "2025-01-01", "5", 4), ("A", "2025-01-01", "5", 4)]
    costs = frame(spark, "SKU string, VALID_FROM string, VALID_TO string, UNIT_COST string, _SOURCE_FILE string, _LOADED_AT string, "
                         "COST_MATERIALS string, COST_MANUFACTURING string, COST_PRINT string, COST_LABEL string, COST_PACKAGING string, "
                         "COST_SHIPPING string, COST_OTHER string, COST_BASIS string, IS_ESTIMATE string, HAS_COST_BREAKDOWN string",
                  [{"SKU": s, "VALID_FROM": v, "UNIT_COST": c, "_SOURCE_FILE": f"costs/{d}.csv", "_LOADED_AT": f"2025-03-0{d}T06:00:00Z"}
                   for s, v, c, d in rows])
    day = lambda n: dt.date(2025, 3, n)
    periods = restatement.cost_periods(costs)
    assert {(r["sku"], r["copies"], r["known_from"], r["known_until"]) for r in periods.collect()} == {
        ("A", 1, day(1), day(3)), ("B", 1, day(3), day(4)), ("A", 2, day(4), None)}
    lines = frame(spark, "sku string, delivered_date date, known_from date, known_until date", [
        {"sku": "A", "delivered_date": day(1), "known_from": day(2)}, {"sku": "C", "known_from": day(2), "known_until": day(3)}])
    found = restatement.with_known_costs(lines, periods).collect()
    assert sorted((r["sku"], r["known_from"], r["known_until"] or day(9), int(r["unit_cost"] or 0)) for r in found) == [
        ("A", day(2), day(3), 5), ("A", day(3), day(4), 0), ("A", day(4), day(9), 5), ("A", day(4), day(9), 5), ("C", day(2), day(3), 0)]


def test_a_month_that_vanishes_is_reported_once_with_zeros(spark):
    day, march = lambda n: dt.date(2025, 4, n), dt.date(2025, 3, 1)
    changes = frame(spark, "known_on date, month date, rows bigint, units_delivered bigint, units_lost bigint, revenue decimal(28,2), "
                           "fee_total decimal(28,2), cogs decimal(28,2), contribution_margin decimal(28,2)", [
        {"known_on": day(n), "month": m, "rows": s, "units_delivered": 2 * s, "units_lost": 0, "revenue": 9 * s, "fee_total": 1 * s,
         "cogs": 3 * s, "contribution_margin": 5 * s} for n, m, s in ((2, march, 1), (3, march, -1), (1, None, 1))])
    dates = spark.createDataFrame([([day(n) for n in (1, 2, 3, 4)],)], "load_dates array<date>")
    found = by_key(restatement.margin_restatement(changes, dates.groupBy().agg(F.first("load_dates").alias("load_dates"))), "known_on", "month")
    assert {k: (r["units_delivered"], int(r["contribution_margin"]), int(r["margin_change"])) for k, r in found.items()} == {
        (day(2), march): (2, 5, 5), (day(3), march): (0, 0, -5),
        (day(1), None): (2, 5, 5), (day(2), None): (2, 5, 0), (day(3), None): (2, 5, 0), (day(4), None): (2, 5, 0)}
