"""Scoring the velocity estimator against demand that happened after past cut-offs.

For each cut-off C the SKU-day fact is cut back to what was known then (days
up to C + 1, demand known up to C), the estimator is re-run on it, and each
SKU's predicted units over the next ``horizon`` days are compared with what it
sold on its in-stock days with known demand: Poisson deviance and mean
absolute error, for the shrunk estimate and for the raw 180-day rate it
replaced. Cut-offs are a short, fixed list of dates (a parameter, not data),
so they run one after another; each run is an ordinary distributed job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.operators.quality import union_all
from seamline.plans import demand


def days_known_at(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """The SKU-day fact as it stood after the snapshot of ``cutoff``."""
    c = F.lit(cutoff).cast("date")
    dm = F.least(F.col("latest_demand_date"), c)
    cut = days.filter(F.col("date_day") <= F.date_add(c, 1))
    return cut.select(
        *[x for x in cut.columns if x not in ("latest_snapshot_date", "latest_demand_date", "is_demand_known",
                                              "is_latest_day")],
        c.alias("latest_snapshot_date"), dm.alias("latest_demand_date"),
        (F.col("date_day") <= dm).alias("is_demand_known"),
        (F.col("date_day") == F.date_add(c, 1)).alias("is_latest_day"))


def deviance_term(y, mu):
    """Half of one prediction's Poisson deviance."""
    mu = F.greatest(mu, F.lit(1e-9))
    return F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu)


def score_cutoff(days: DataFrame, products: DataFrame, cutoff: dt.date, horizon: int,
                 params: Params = Params()) -> DataFrame:
    known = days_known_at(days, cutoff)
    ev = demand.evidence_days(known, products, params)
    curve = demand.type_curve(ev, known, params)
    evidence = demand.sku_evidence(known, ev, curve)
    brand = demand.brand_rates(evidence)
    pooled = demand.pooled_rates(evidence, products, params)
    sizes = demand.size_index(evidence, products, params)
    velocity = demand.shrunk_velocity(evidence, pooled, brand, sizes, products, params)
    c = F.lit(cutoff).cast("date")
    future = days.filter((F.col("date_day") > F.date_add(c, 1)) & (F.col("date_day") <= F.date_add(c, 1 + horizon))
                         & F.col("is_in_stock") & F.col("is_demand_known"))
    realised = future.groupBy("sku").agg(F.count(F.lit(1)).alias("days"),
                                         F.sum("units_ordered").cast("double").alias("y"))
    rates = (velocity.select("sku", F.col("velocity_recent").alias("shrunk"))
             .join(evidence.select("sku", F.col("velocity_recent_180").alias("raw_180")), "sku", "left"))
    x = realised.join(rates, "sku")
    scored = x.select("sku", "days", "y", F.explode(F.array(
        F.struct(F.lit("shrunk_velocity").alias("method"), F.col("shrunk").alias("rate")),
        F.struct(F.lit("raw_180_day_rate").alias("method"), F.coalesce(F.col("raw_180"), F.lit(0.0)).alias("rate"))
    )).alias("m")).select("sku", "days", "y", "m.method", (F.col("m.rate") * F.col("days")).alias("mu"))
    return scored.filter(F.col("mu").isNotNull()).groupBy("method").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("days").cast("bigint").alias("in_stock_days"),
        F.sum("y").cast("bigint").alias("units"), F.sum("mu").alias("predicted_units"),
        (F.lit(2.0) * F.sum(deviance_term(F.col("y"), F.col("mu")))).alias("poisson_deviance"),
        F.avg(F.abs(F.col("y") - F.col("mu"))).alias("mae"),
    ).select(c.alias("cutoff"), "*")


def velocity_backtest(days: DataFrame, products: DataFrame, cutoffs: Sequence[dt.date], horizon: int = 28,
                      params: Params = Params()) -> DataFrame:
    """One row per cut-off and method with the deviance and absolute error of predicted units."""
    return union_all([score_cutoff(days, products, c, horizon, params) for c in cutoffs])


def default_cutoffs(latest_snapshot: dt.date, count: int = 5, step: int = 28) -> list[dt.date]:
    """``count`` cut-offs ``step`` days apart, the newest leaving one full horizon after it."""
    return [latest_snapshot - dt.timedelta(days=step * k) for k in range(count, 0, -1)]
