"""Choosing the half-life and prior weight of the velocity estimator by past demand.

Every pair of the grid is scored at the cut-offs of the backtest, on the same SKUs and with the same measures. One pass
over the SKU-day fact gathers each SKU's evidence and later demand for all cut-offs and half-lives; the brand, type and
size priors are then grouped by these two, and the prior weights are tried on the finished sums. The formulas are those
of :mod:`seamline.plans.demand`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.config import Params
from seamline.functions.columns import safe_div, shrink
from seamline.plans.backtest import deviance_term

HALF_LIVES = (30, 60, 90, 120)
PRIOR_UNITS = (1, 3, 5, 10)
RUN = ["cutoff", "half_life_days"]


def past_evidence(days: DataFrame, cutoffs: Sequence[dt.date], half_lives: Sequence[int], horizon: int) -> DataFrame:
    """Per SKU, cut-off and half-life: weighted in-stock days and units up to the cut-off, and demand after it.

    A day's weight halves with every ``half_life_days`` in-stock days between it and the cut-off. In-stock days are
    numbered once, from the newest back; those after a cut-off are then taken off the number.
    """
    day, cutoff = F.col("date_day"), F.col("cutoff")
    known = F.col("is_in_stock") & F.col("is_demand_known")
    newest_first = Window.partitionBy("sku").orderBy(day.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = days.select("sku", "date_day", F.coalesce(known, F.lit(False)).alias("known"),
                           F.col("units_ordered").cast("double").alias("units"),
                           F.count(F.when(known, 1)).over(newest_first).alias("nth"))
    split = numbered.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    used = F.col("known") & (day <= cutoff)
    target = F.col("known") & (day > F.date_add(cutoff, 1)) & (day <= F.date_add(cutoff, 1 + horizon))

    def weighted(h, amount):
        return F.coalesce(F.sum(F.when(used, F.pow(F.lit(0.5), (F.col("nth") - 1) / F.lit(float(h))) * amount)), F.lit(0.0))

    sums = split.groupBy("sku", "cutoff").agg(
        F.min("date_day").alias("first_day"), F.count(F.when(F.col("known") & (day > cutoff), 1)).alias("later"),
        F.count(F.when(target, 1)).alias("days"), F.sum(F.when(target, F.col("units"))).alias("y"),
        F.array(*[F.struct(F.lit(h).alias("half_life_days"), weighted(h, F.lit(1.0)).alias("t"),
                           weighted(h, F.col("units")).alias("n")) for h in half_lives]).alias("runs"))
    rescale = F.pow(F.lit(2.0), F.col("later") / F.col("run.half_life_days"))
    return (sums.where(F.col("first_day") <= F.date_add(cutoff, 1)).withColumn("run", F.explode("runs"))
            .select("sku", "cutoff", "run.half_life_days", "days", "y",
                    (F.col("run.t") * rescale).alias("t_eff"), (F.col("run.n") * rescale).alias("n_eff")))


def size_ratios(evidence: DataFrame, k: float) -> DataFrame:
    """The rate of each size against size M of the same colourway, per cut-off and half-life."""
    m = evidence.where(F.col("size") == "M").select(
        *RUN, "model_colour_code", F.col("t_eff").alias("t_m"), F.col("n_eff").alias("n_m"))
    both = F.col("t_eff") + F.col("t_m")
    pairs = evidence.where(~F.col("size").isin("M", "ONE")).join(m, RUN + ["model_colour_code"]).where(both != 0)
    return pairs.groupBy(*RUN, "size").agg(
        safe_div(F.sum(F.col("n_eff") * F.col("t_m") / both) + k, F.sum(F.col("n_m") * F.col("t_eff") / both) + k).alias("ratio"))


def with_priors(evidence: DataFrame, products: DataFrame, params: Params = Params()) -> DataFrame:
    """Add the sums of brand and product type and the size index that a SKU's prior is made of."""
    attrs = products.select("sku", "product_type_code", "size", "model_colour_code", F.lit(True).alias("in_products"))
    own = evidence.join(attrs, "sku", "left")
    brand = own.groupBy(*RUN).agg(safe_div(F.sum("n_eff"), F.sum("t_eff")).alias("brand_velocity"))
    sized = own.join(size_ratios(own, float(params.index_prior_units)), RUN + ["size"], "left").withColumn(
        "ratio", F.coalesce("ratio", F.lit(1.0)))
    # SKUs without a type share a size norm, but no type rate.
    types = sized.where("in_products").groupBy(*RUN, F.coalesce("product_type_code", F.lit("")).alias("type")).agg(
        F.sum("n_eff").alias("type_n"), F.sum("t_eff").alias("type_t"),
        safe_div(F.sum(F.col("t_eff") * F.col("ratio")), F.sum("t_eff")).alias("norm"))
    norm = F.when(F.col("norm") != 0, F.col("norm")).otherwise(F.lit(1.0))
    return (sized.withColumn("type", F.when(F.col("in_products"), F.coalesce("product_type_code", F.lit(""))))
            .join(types, RUN + ["type"], "left").join(brand, RUN)
            .withColumn("size_index", F.when(F.col("in_products"), F.col("ratio") / norm).otherwise(F.lit(1.0))))


def velocity_tuning(days: DataFrame, products: DataFrame, cutoffs: Sequence[dt.date], horizon: int = 28,
                    half_lives: Sequence[int] = HALF_LIVES, prior_units: Sequence[int] = PRIOR_UNITS,
                    params: Params = Params()) -> DataFrame:
    """One row per candidate: mean Poisson deviance and absolute error over all pairs of SKU and cut-off.

    Scored are SKUs that were in stock on some day of the horizon. The best candidate has the least deviance, of equals
    the shorter half-life, then the smaller prior. Without any such pair the measures are NULL and none is best.
    """
    evidence = with_priors(past_evidence(days, cutoffs, half_lives, horizon), products, params)
    a = F.col("prior_units")
    tried = evidence.where(F.col("days") > 0).withColumn("prior_units", F.explode(F.array(*[F.lit(p) for p in prior_units])))
    brand = F.col("brand_velocity")
    type_rate = F.when(F.col("product_type_code").isNotNull(), shrink(F.col("type_n"), F.col("type_t"), a, brand))
    prior = F.coalesce(type_rate, brand) * F.col("size_index")
    scored = tried.withColumn("prior", prior).where(F.col("prior") != 0).select(
        "half_life_days", "prior_units", "y",
        ((F.col("n_eff") + a) / (F.col("t_eff") + a / F.col("prior")) * F.col("days")).alias("mu"))
    sums = scored.groupBy("half_life_days", "prior_units").agg(
        F.count(F.lit(1)).alias("scored_rows"), (F.lit(2.0) * F.avg(deviance_term(F.col("y"), F.col("mu")))).alias("deviance"),
        F.avg(F.abs(F.col("y") - F.col("mu"))).alias("mae"))
    grid = days.sparkSession.createDataFrame([(h, p) for h in half_lives for p in prior_units],
                                             "half_life_days int, prior_units int")
    # One row per candidate of the grid, whatever the data.
    best_first = Window.partitionBy(F.lit(0)).orderBy(F.col("deviance").asc_nulls_last(), "half_life_days", "prior_units")
    return grid.join(sums, ["half_life_days", "prior_units"], "left").select(
        "half_life_days", "prior_units", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), "deviance", "mae",
        (F.col("deviance").isNotNull() & (F.row_number().over(best_first) == 1)).alias("is_best"))
