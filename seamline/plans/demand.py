"""Demand estimation and the restock decision.

Per-SKU evidence is the in-stock days with known demand. Rates are shrunk
towards pooled priors (brand -> product type -> size within colourway) with
Gamma-Poisson and Beta-binomial posteriors, all as column arithmetic. Two
clocks are used and never mixed: a SKU's own weight ages in *in-stock days*,
the type's seasonal curve ages in *calendar days*.

One-row brand aggregates and calendar-month weights (bounded by the calendar)
are broadcast explicitly. Type- and size-level aggregates are small in
practice but derived from SKU codes, so their joins carry no hint and AQE
broadcasts them from their measured runtime size; SKU-grain relations are
joined on ``sku``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.operators.scalars import attach_scalars

from seamline.config import Params
from seamline.functions.columns import gamma_quantile, safe_div, shrink


def evidence_days(days: DataFrame, products: DataFrame, params: Params = Params()) -> DataFrame:
    """In-stock days with known demand, weighted by age in in-stock days."""
    h = float(params.velocity_half_life_days)
    lead, horizon_days = params.restock_lead_days, params.restock_horizon_days
    s, dm = F.col("latest_snapshot_date"), F.col("latest_demand_date")
    ev = days.filter((F.col("date_day") <= s) & F.col("is_in_stock") & F.col("is_demand_known"))
    newest_first = Window.partitionBy("sku").orderBy(F.col("date_day").desc())
    last_year = F.add_months(dm, -12)
    season_lo = F.add_months(F.date_add(s, lead), -12)
    season_hi = F.add_months(F.date_add(s, lead + horizon_days), -12)
    types = products.select("sku", "product_type_code")
    return (ev.join(types, "sku", "left")
            .withColumn("__rank", F.row_number().over(newest_first))
            .select(
                "sku", "date_day", "product_type_code",
                F.trunc("date_day", "month").alias("month_start"),
                "units_ordered", "units_kept",
                (F.col("units_ordered") - F.col("units_in_flight")).alias("units_resolved"),
                F.pow(F.lit(0.5), (F.col("__rank") - 1) / F.lit(h)).alias("w_now"),
                F.when(F.col("date_day") <= last_year,
                       F.pow(F.lit(0.5), F.datediff(last_year, F.col("date_day")) / F.lit(h)))
                .otherwise(F.lit(0.0)).alias("w_ly"),
                (F.col("date_day") > F.date_sub(dm, 180)).alias("is_r180"),
                ((F.col("date_day") > season_lo) & (F.col("date_day") <= season_hi)).alias("is_season"),
                "latest_snapshot_date", "latest_demand_date",
            ))


def type_curve(evidence: DataFrame, days: DataFrame, params: Params = Params()) -> DataFrame:
    """Shrunk monthly demand rate per type and its calendar-decayed value now."""
    k = float(params.index_prior_units)
    h = float(params.velocity_half_life_days)
    # A SKU without a product type has no curve.
    monthly = evidence.where(F.col("product_type_code").isNotNull()).groupBy("product_type_code", "month_start").agg(
        F.sum("units_ordered").cast("double").alias("__units"), F.count(F.lit(1)).cast("double").alias("__days"))
    per_type = Window.partitionBy("product_type_code")
    level = F.sum("__units").over(per_type) / F.sum("__days").over(per_type)
    curves = monthly.withColumn("__level", level).withColumn(
        "curve_rate", F.when((F.col("__level") == 0) | F.col("__level").isNull(), F.lit(None).cast("double"))
        .otherwise((F.col("__units") + k) / (F.col("__days") + k / F.col("__level"))))
    # Calendar weights: one row per calendar day up to Dm, folded to months.
    cal = (days.select("date_day", "latest_demand_date").distinct()
           .filter(F.col("date_day") <= F.col("latest_demand_date"))
           .withColumn("__w", F.pow(F.lit(0.5), F.datediff("latest_demand_date", "date_day") / F.lit(h))))
    month_w = cal.groupBy(F.trunc("date_day", "month").alias("month_start")).agg(F.sum("__w").alias("__mw"))
    total_w = cal.agg(F.sum("__w").alias("__tw"))
    covered = (curves.filter(F.col("curve_rate").isNotNull())
               .join(F.broadcast(month_w), "month_start")
               .groupBy("product_type_code").agg(
                   safe_div(F.sum(F.col("__mw") * F.col("curve_rate")), F.sum("__mw")).alias("type_curve_now"),
                   F.sum("__mw").alias("__cw"))
               .transform(attach_scalars, total_w)
               .select(F.col("product_type_code").alias("__t"), "type_curve_now",
                       safe_div(F.col("__cw"), F.col("__tw")).alias("type_curve_now_coverage")))
    out = curves.join(covered, curves["product_type_code"].eqNullSafe(covered["__t"]), "left")
    return out.select("product_type_code", "month_start", "curve_rate", "type_curve_now",
                      F.coalesce(F.col("type_curve_now_coverage"), F.lit(0.0)).alias("type_curve_now_coverage"))


def sku_evidence(days: DataFrame, evidence: DataFrame, curve: DataFrame) -> DataFrame:
    """Raw and weighted evidence sums per SKU; SKUs without evidence keep zeros."""
    s = F.col("latest_snapshot_date")
    on_days = days.groupBy("sku").agg(
        F.min("first_stocked_date").alias("first_stocked_date"),
        F.max(F.when((F.col("date_day") <= s) & F.col("is_in_stock"), F.col("date_day"))).alias("last_in_stock_date"),
        F.count(F.when((F.col("date_day") <= s) & F.col("is_stockout_day")
                       & (F.col("date_day") > F.date_sub(s, 90)), F.lit(1))).alias("stockout_days_90"),
    )
    rates = curve.select(F.col("product_type_code").alias("__t"), F.col("month_start").alias("__m"), "curve_rate")
    # Plain equality: a day of a SKU without a product type has no curve under it.
    ev = evidence.join(rates, (evidence["product_type_code"] == rates["__t"])
                       & (evidence["month_start"] == rates["__m"]), "left")
    w, wly = F.col("w_now"), F.col("w_ly")

    def cnt(cond):
        return F.count(F.when(cond, F.lit(1)))

    def tot(c, cond=None):
        return F.sum(c if cond is None else F.when(cond, c).otherwise(0))

    sums = ev.groupBy("sku").agg(
        F.count(F.lit(1)).alias("life_in_stock_days"),
        tot(F.col("units_ordered")).cast("bigint").alias("life_units_ordered"),
        tot(F.col("units_kept")).cast("bigint").alias("life_units_kept"),
        cnt(F.col("is_r180")).alias("r180_in_stock_days"),
        tot(F.col("units_ordered"), F.col("is_r180")).cast("bigint").alias("r180_units_ordered"),
        cnt(F.col("is_season")).alias("season_in_stock_days"),
        tot(F.col("units_ordered"), F.col("is_season")).cast("bigint").alias("season_units_ordered"),
        F.sum(w).alias("t_eff"),
        F.sum(w * F.col("units_ordered")).alias("n_eff"),
        F.sum(w * F.col("units_kept")).alias("kept_eff"),
        F.sum(w * F.col("units_resolved")).alias("resolved_eff"),
        F.sum(wly).alias("t_eff_ly"),
        F.sum(wly * F.col("units_ordered")).alias("n_eff_ly"),
        F.sum(w * F.coalesce(F.col("curve_rate"), F.lit(0.0))).alias("e_eff"),
    )
    counts = ["life_in_stock_days", "life_units_ordered", "life_units_kept", "r180_in_stock_days",
              "r180_units_ordered", "season_in_stock_days", "season_units_ordered"]
    weights = ["t_eff", "n_eff", "kept_eff", "resolved_eff", "t_eff_ly", "n_eff_ly", "e_eff"]
    out = on_days.join(sums, "sku", "left")
    return out.select(
        "sku", "first_stocked_date", "last_in_stock_date", F.col("stockout_days_90").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in weights],
        safe_div(F.col("life_units_ordered").cast("double"), F.col("life_in_stock_days")).alias("velocity_lifetime"),
        safe_div(F.col("r180_units_ordered").cast("double"), F.col("r180_in_stock_days")).alias("velocity_recent_180"),
        safe_div(F.col("season_units_ordered").cast("double"), F.col("season_in_stock_days"))
        .alias("velocity_season_ly"),
    )


def pooled_rates(evidence: DataFrame, products: DataFrame, params: Params = Params()) -> DataFrame:
    """Brand rates over all SKUs, and each product type's rates shrunk to the brand."""
    a, k_kept = params.velocity_prior_units, params.kept_prior_units
    brand = evidence.agg(
        safe_div(F.sum("n_eff"), F.sum("t_eff")).alias("brand_velocity"),
        safe_div(F.sum("n_eff_ly"), F.sum("t_eff_ly")).alias("brand_velocity_ly"),
        safe_div(F.sum("kept_eff"), F.sum("resolved_eff")).alias("brand_kept_share"),
    )
    per_type = (evidence.join(products.select("sku", "product_type_code"), "sku")
                .groupBy("product_type_code").agg(
                    F.sum("n_eff").alias("__n"), F.sum("t_eff").alias("__t"),
                    F.sum("kept_eff").alias("__k"), F.sum("resolved_eff").alias("__z")))
    out = per_type.transform(attach_scalars, brand)
    return out.select(
        "product_type_code", "brand_velocity", "brand_velocity_ly", "brand_kept_share",
        shrink(F.col("__n"), F.col("__t"), a, F.col("brand_velocity")).alias("type_velocity"),
        safe_div(F.col("__k") + F.lit(k_kept) * F.col("brand_kept_share"), F.col("__z") + F.lit(k_kept))
        .alias("type_kept_share"),
    )


def brand_rates(evidence: DataFrame) -> DataFrame:
    """The one-row brand values, present even when no SKU has a product row."""
    return evidence.agg(
        safe_div(F.sum("n_eff"), F.sum("t_eff")).alias("brand_velocity"),
        safe_div(F.sum("n_eff_ly"), F.sum("t_eff_ly")).alias("brand_velocity_ly"),
        safe_div(F.sum("kept_eff"), F.sum("resolved_eff")).alias("brand_kept_share"),
    )


def size_index(evidence: DataFrame, products: DataFrame, params: Params = Params()) -> DataFrame:
    """Mantel-Haenszel rate ratio of each size against size M of the same colourway.

    Each non-M SKU is paired with the M SKU(s) of its colourway by an equi-join
    on the colourway code, pooled per size over all types, shrunk to 1 by k,
    and normalised so that the type's T-weighted mean index is 1.
    """
    k = float(params.index_prior_units)
    attrs = products.select("sku", "product_type_code", "size", "model_colour_code")
    ev = evidence.select("sku", "t_eff", "n_eff").join(attrs, "sku")
    m = ev.filter(F.col("size") == "M").select(
        F.col("model_colour_code").alias("__mcc"), F.col("t_eff").alias("__tm"), F.col("n_eff").alias("__nm"))
    others = ev.filter(F.col("size").isNotNull() & ~F.col("size").isin("M", "ONE") & F.col("model_colour_code")
                       .isNotNull())
    pairs = others.join(m, others["model_colour_code"] == m["__mcc"]).filter((F.col("t_eff") + F.col("__tm")) != 0)
    ratios = pairs.groupBy("size").agg(
        safe_div(F.sum(F.col("n_eff") * F.col("__tm") / (F.col("t_eff") + F.col("__tm"))) + k,
                 F.sum(F.col("__nm") * F.col("t_eff") / (F.col("t_eff") + F.col("__tm"))) + k).alias("__ratio"))
    dim = products.select("sku", "product_type_code", "size").join(evidence.select("sku", "t_eff"), "sku", "left")
    with_ratio = dim.join(ratios.withColumnRenamed("size", "__size"),
                          dim["size"] == F.col("__size"), "left")
    ratio = F.when(F.col("size").isNull() | F.col("size").isin("M", "ONE"), F.lit(1.0)).otherwise(
        F.coalesce(F.col("__ratio"), F.lit(1.0)))
    with_ratio = with_ratio.withColumn("size_ratio_to_m", ratio)
    norm = (with_ratio.groupBy("product_type_code")
            .agg(safe_div(F.sum(F.col("t_eff") * F.col("size_ratio_to_m")), F.sum("t_eff")).alias("__norm"))
            .withColumnRenamed("product_type_code", "__t"))
    out = with_ratio.join(norm, with_ratio["product_type_code"].eqNullSafe(norm["__t"]), "left")
    norm_value = F.when(F.col("__norm").isNull() | (F.col("__norm") == 0), F.lit(1.0)).otherwise(F.col("__norm"))
    return out.select("sku", "product_type_code", "size", "size_ratio_to_m",
                      (F.col("size_ratio_to_m") / norm_value).alias("size_index"))


def shrunk_velocity(evidence: DataFrame, pooled: DataFrame, brand: DataFrame, sizes: DataFrame,
                    products: DataFrame, params: Params = Params()) -> DataFrame:
    """Gamma-Poisson posterior of each SKU's recent daily demand."""
    a = params.velocity_prior_units
    types = products.select("sku", "product_type_code")
    tv = pooled.select(F.col("product_type_code").alias("__t"), F.col("type_velocity").alias("__tv"))
    x = (evidence.select("sku", "t_eff", "n_eff").join(types, "sku", "left")
         .join(tv, F.col("product_type_code") == F.col("__t"), "left")
         .transform(attach_scalars, brand.select("brand_velocity"))
         .join(sizes.select("sku", F.col("size_index").alias("__si")), "sku", "left"))
    prior_ok = F.col("velocity_prior").isNotNull() & (F.col("velocity_prior") != 0)

    def guarded(c):
        return F.when(prior_ok, c).otherwise(F.lit(None).cast("double"))

    x = (x.withColumn("type_velocity", F.coalesce(F.col("__tv"), F.col("brand_velocity")))
         .withColumn("size_index", F.coalesce(F.col("__si"), F.lit(1.0)))
         .withColumn("velocity_prior", F.col("type_velocity") * F.col("size_index")))
    n, t, p = F.col("n_eff"), F.col("t_eff"), F.col("velocity_prior")
    return x.select(
        "sku", "type_velocity", "size_index", "velocity_prior",
        guarded(safe_div(n + a, t + F.lit(a) / p)).alias("velocity_recent"),
        guarded(F.lit(a) + n).alias("post_shape"),
        guarded(F.lit(a) / p + t).alias("post_rate"),
        guarded(safe_div(t, F.lit(a) / p + t)).alias("velocity_recent_own_share"),
        F.when(n >= params.velocity_min_units, "own").when(n >= 3, "blended").otherwise("prior")
        .alias("velocity_recent_basis"),
    )


def velocity_interval(velocity: DataFrame, z: float = 1.96) -> DataFrame:
    """95 % posterior interval by the Wilson-Hilferty approximation."""
    shape, rate = F.col("post_shape"), F.col("post_rate")
    return velocity.select("sku", "velocity_recent",
                           gamma_quantile(shape, rate, -z).alias("velocity_recent_lo"),
                           gamma_quantile(shape, rate, z).alias("velocity_recent_hi"))


def season_index(evidence: DataFrame, products: DataFrame, pooled: DataFrame, brand: DataFrame,
                 curve: DataFrame, params: Params = Params()) -> DataFrame:
    """Last year's arrival-window orders against their expectation, per product type."""
    a, k = params.velocity_prior_units, float(params.index_prior_units)
    lo, hi = params.season_index_clamp
    per_type = (evidence.join(products.select("sku", "product_type_code"), "sku")
                .groupBy("product_type_code").agg(
                    F.sum("season_units_ordered").cast("double").alias("__su"),
                    F.sum("season_in_stock_days").cast("double").alias("__sd"),
                    F.sum("n_eff_ly").alias("__nly"), F.sum("t_eff_ly").alias("__tly")))
    coverage = curve.groupBy("product_type_code").agg(F.max("type_curve_now_coverage").alias("__cov")) \
        .withColumnRenamed("product_type_code", "__t")
    x = (per_type.join(coverage, per_type["product_type_code"] == coverage["__t"], "left")
         .transform(attach_scalars, brand.select("brand_velocity_ly")))
    expected = F.col("__sd") * shrink(F.col("__nly"), F.col("__tly"), a, F.col("brand_velocity_ly"))
    gate = (F.col("__tly") >= params.season_min_weighted_days) & \
        (F.coalesce(F.col("__cov"), F.lit(0.0)) >= params.season_min_coverage)
    raw = F.when(gate, safe_div(F.col("__su") + k, expected + k))
    x = x.withColumn("type_season_index_raw", raw)
    r = F.col("type_season_index_raw")
    return x.select(
        "product_type_code", "type_season_index_raw",
        F.when(r.isNull(), F.lit(1.0)).otherwise(F.least(F.greatest(r, F.lit(lo)), F.lit(hi)))
        .alias("type_season_index"),
        F.when(r.isNull(), "no_history").when((r >= lo) & (r <= hi), "type_last_year").otherwise("clamped")
        .alias("season_index_basis"),
    )


def arrival_velocity(evidence: DataFrame, velocity: DataFrame, curve: DataFrame, season: DataFrame,
                     products: DataFrame, params: Params = Params()) -> DataFrame:
    """Velocity brought to now on the type curve, seasoned, blended with last year's window."""
    a, a_s = params.velocity_prior_units, params.season_prior_units
    now = curve.groupBy("product_type_code").agg(
        F.max("type_curve_now").alias("__curve_now"), F.max("type_curve_now_coverage").alias("__coverage")) \
        .withColumnRenamed("product_type_code", "__t")
    si = season.select(F.col("product_type_code").alias("__st"), F.col("type_season_index").alias("__si"))
    x = (evidence.select("sku", "n_eff", "e_eff", "season_units_ordered", "season_in_stock_days")
         .join(products.select("sku", "product_type_code"), "sku", "left")
         .join(velocity.select("sku", "type_velocity", "size_index", "velocity_recent"), "sku", "left")
         .join(now, F.col("product_type_code") == F.col("__t"), "left")
         .join(si, F.col("product_type_code") == F.col("__st"), "left"))
    n, e = F.col("n_eff"), F.col("e_eff")
    strength = F.when((n > 0) & (e == 0), F.lit(None).cast("double")).otherwise(
        shrink(n, e, a, F.col("size_index")))
    x = (x.withColumn("velocity_strength", strength)
         .withColumn("type_curve_now", F.coalesce(F.col("__curve_now"), F.col("type_velocity")))
         .withColumn("velocity_now", F.coalesce(F.col("velocity_strength") * F.col("type_curve_now"),
                                                F.col("velocity_recent")))
         .withColumn("type_season_index", F.coalesce(F.col("__si"), F.lit(1.0)))
         .withColumn("__p", F.col("velocity_now") * F.col("type_season_index")))
    p = F.col("__p")
    ok = p.isNotNull() & (p != 0)
    su, sd = F.col("season_units_ordered").cast("double"), F.col("season_in_stock_days").cast("double")
    return x.select(
        "sku", "velocity_strength", "type_curve_now", "velocity_now", "type_season_index",
        F.when(ok, safe_div(su + a_s, sd + F.lit(a_s) / p)).alias("velocity_restock"),
        F.when(ok, safe_div(sd, sd + F.lit(a_s) / p)).alias("velocity_restock_own_share"),
        F.when(F.col("season_units_ordered") >= 10, "own_season")
        .when(F.col("season_units_ordered") >= 3, "blended").otherwise("recent_x_season")
        .alias("velocity_restock_basis"),
    )


def kept_share(evidence: DataFrame, pooled: DataFrame, brand: DataFrame, products: DataFrame,
               params: Params = Params()) -> DataFrame:
    """Beta-binomial share of resolved units that buyers keep, shrunk SKU -> type -> brand."""
    k = params.kept_prior_units
    tk = pooled.select(F.col("product_type_code").alias("__t"), F.col("type_kept_share").alias("__tk"))
    x = (evidence.select("sku", "kept_eff", "resolved_eff")
         .join(products.select("sku", "product_type_code"), "sku", "left")
         .join(tk, F.col("product_type_code") == F.col("__t"), "left")
         .transform(attach_scalars, brand.select("brand_kept_share")))
    x = x.withColumn("kept_prior", F.coalesce(F.col("__tk"), F.col("brand_kept_share")))
    return x.select("sku", "kept_prior",
                    safe_div(F.col("kept_eff") + F.lit(k) * F.col("kept_prior"), F.col("resolved_eff") + F.lit(k))
                    .alias("kept_share"))


def restock_plan(evidence: DataFrame, velocity: DataFrame, interval: DataFrame, arrival: DataFrame,
                 kept: DataFrame, products: DataFrame, days: DataFrame, params: Params = Params()) -> DataFrame:
    """Today's stock, stock-out run, cover, lost units, batch size and the candidate flag per SKU."""
    lead, horizon_days = params.restock_lead_days, params.restock_horizon_days
    today = days.filter(F.col("is_latest_day")).select(
        "sku", "units_available_sod", F.col("is_in_stock").alias("__in_stock"),
        F.col("is_stockout_day").alias("__stockout"), "latest_snapshot_date")
    x = (evidence.select("sku", "first_stocked_date", "last_in_stock_date", "stockout_days_90")
         .join(products.select("sku", "lifecycle_status"), "sku", "left")
         .join(today, "sku", "left")
         .join(velocity.select("sku", "velocity_recent"), "sku", "left")
         .join(interval.select("sku", "velocity_recent_lo"), "sku", "left")
         .join(arrival.select("sku", "velocity_restock"), "sku", "left")
         .join(kept.select("sku", "kept_share"), "sku", "left"))
    out_now = F.coalesce(F.col("__stockout"), F.lit(False))
    run_start = F.coalesce(F.col("last_in_stock_date"), F.date_sub(F.col("first_stocked_date"), 1))
    cover = safe_div(F.col("units_available_sod").cast("double"), F.col("velocity_recent"))
    units_h = F.lit(float(horizon_days)) * F.col("velocity_restock")
    status = F.coalesce(F.col("lifecycle_status"), F.lit("core"))
    candidate = (~status.isin("discontinued", "limited")
                 & F.col("first_stocked_date").isNotNull()
                 & F.coalesce(F.col("velocity_recent_lo") * lead >= 1, F.lit(False))
                 & (F.coalesce(F.col("units_available_sod") == 0, F.lit(False))
                    | F.coalesce(cover < lead, F.lit(False))))
    return x.select(
        "sku", "lifecycle_status", "units_available_sod",
        F.coalesce(F.col("__in_stock"), F.lit(False)).alias("is_in_stock"),
        out_now.alias("is_stockout_now"),
        F.when(out_now, F.datediff(F.date_add(F.col("latest_snapshot_date"), 1), run_start)).cast("int")
        .alias("stockout_run_days"),
        "velocity_recent", "velocity_recent_lo", "velocity_restock", "kept_share",
        cover.alias("cover_days"),
        (F.col("stockout_days_90") * F.col("velocity_recent")).alias("lost_units_90"),
        units_h.alias("units_ordered_horizon"),
        (units_h * F.col("kept_share")).alias("units_kept_horizon"),
        F.coalesce(candidate, F.lit(False)).alias("is_restock_candidate"),
    )


def stock_kpis(history: DataFrame) -> DataFrame:
    """Stock page ratios per product type and month."""
    g = history.groupBy("product_type_code", F.trunc("date_day", "month").alias("month")).agg(
        F.sum("evidence_units_ordered").cast("double").alias("__eu"),
        F.sum("evidence_day_n").cast("double").alias("__ed"),
        F.sum("full_run_units_ordered").cast("double").alias("__fu"),
        F.sum("mcc_full_run_units_ordered").cast("double").alias("__mu"),
        F.sum("expected_lost_units").alias("lost_units"))
    return g.select("product_type_code", "month",
                    F.when(F.col("__ed") == 0, F.lit(None)).otherwise(F.col("__eu") / F.col("__ed"))
                    .cast("double").alias("velocity_per_evidence_day"),
                    F.when(F.col("__mu") == 0, F.lit(None)).otherwise(F.col("__fu") / F.col("__mu"))
                    .cast("double").alias("full_run_size_share"),
                    F.col("lost_units").cast("double").alias("lost_units"))


def production_order(plan: DataFrame, products: DataFrame, network: DataFrame, costs: DataFrame, bounds: DataFrame) -> DataFrame:
    """What to produce of each restock candidate: its batch net of stock on hand and stock on its way back, with its cost.

    ``bounds`` is the one-row horizon, whose latest snapshot dates both the returning stock and the unit cost. A
    colourway's batches are set in proportion to each other as size shares.
    """
    today = bounds.select(F.col("latest_snapshot_date").alias("__today"))
    returning = (network.transform(attach_scalars, today).where(F.col("snapshot_date") == F.col("__today"))
                 .select("sku", F.col("units_fit_at_returns").alias("__returning")))
    valid = costs.transform(attach_scalars, today).where(
        (F.col("valid_from") <= F.col("__today")) & (F.col("valid_to").isNull() | (F.col("__today") <= F.col("valid_to"))))
    cost = valid.groupBy("sku").agg(F.max(F.struct("valid_from", "unit_cost"))["unit_cost"].alias("unit_cost"))
    on_hand, coming = F.col("units_available_sod"), F.coalesce("__returning", F.lit(0))
    short = F.col("units_kept_horizon") - F.coalesce(on_hand, F.lit(0)) - coming
    batches = (plan.where("is_restock_candidate").join(products.select("sku", "model_colour_code", "size"), "sku", "left")
               .join(returning, "sku", "left").join(cost, "sku", "left").select(
                   "sku", "model_colour_code", "size", on_hand.alias("units_on_hand"), coming.alias("units_coming_back"),
                   F.ceil(F.greatest(short, F.lit(0.0))).cast("bigint").alias("batch_units"), "unit_cost"))
    # A SKU without a colourway is one of its own.
    colourway = Window.partitionBy("model_colour_code", F.when(F.col("model_colour_code").isNull(), F.col("sku")))
    return batches.select("*", F.round(F.col("batch_units").cast("decimal(20,0)") * F.col("unit_cost"), 2).cast("decimal(28,2)").alias("batch_cost"),
                          safe_div(F.col("batch_units").cast("double"), F.sum("batch_units").over(colourway)).alias("size_share"))
