"""The estimator's hand-computed cases: sparse SKU-day rows in, posterior rates and decisions out."""

import datetime as dt

import pytest

from seamline.config import Params
from seamline.plans import demand
from tests.helpers import frame

D = dt.date
S, DM, LATEST = D(2026, 9, 15), D(2026, 9, 4), D(2026, 9, 16)

DAY_SCHEMA = ("sku string, date_day date, is_latest_day boolean, units_available_sod bigint, is_in_stock boolean, "
              "is_stockout_day boolean, is_demand_known boolean, units_ordered bigint, units_kept bigint, "
              "units_in_flight bigint, latest_snapshot_date date, latest_demand_date date, first_stocked_date date")
PRODUCT_SCHEMA = ("sku string, product_type_code string, lifecycle_status string, model_colour_code string, "
                  "size string, size_order int")


def day(sku, date_day, available, in_stock, stockout, known, ordered, kept, first, latest=False):
    return (sku, date_day, latest, available, in_stock, stockout, known, ordered, kept, 0, S, DM, first)


def run(spark, products, days, params):
    p = spark.createDataFrame(products, PRODUCT_SCHEMA).cache()
    d = spark.createDataFrame(days, DAY_SCHEMA).cache()
    ev = demand.evidence_days(d, p, params).cache()
    curve = demand.type_curve(ev, d, params).cache()
    se = demand.sku_evidence(d, ev, curve).cache()
    brand = demand.brand_rates(se).cache()
    pooled = demand.pooled_rates(se, p, params).cache()
    sizes = demand.size_index(se, p, params).cache()
    vel = demand.shrunk_velocity(se, pooled, brand, sizes, p, params).cache()
    interval = demand.velocity_interval(vel)
    season = demand.season_index(se, p, pooled, brand, curve, params)
    arrival = demand.arrival_velocity(se, vel, curve, season, p, params)
    kept = demand.kept_share(se, pooled, brand, p, params)
    plan = demand.restock_plan(se, vel, interval, arrival, kept, p, d, params)
    out = {}
    for name, df in [("evidence", se), ("velocity", vel), ("arrival", arrival), ("kept", kept), ("plan", plan),
                     ("sizes", sizes)]:
        for r in df.collect():
            out.setdefault(r["sku"], {}).update({f"{name}.{k}": v for k, v in r.asDict().items()})
    out["__season"] = {r["product_type_code"]: r.asDict() for r in season.collect()}
    out["__curve"] = curve.collect()
    return out


def test_shrinks_to_the_prior(spark):
    params = Params(velocity_prior_units=2, season_prior_units=2, kept_prior_units=1)
    products = [("A", "CAP", "core", "CAP-A", "ONE", 0), ("B", "CAP", "core", "CAP-B", "ONE", 0)]
    days = [day("A", LATEST, 0, False, True, False, 0, 0, D(2026, 9, 1), True),
            day("A", DM, 3, True, False, True, 3, 1, D(2026, 9, 1)),
            day("B", LATEST, 5, True, False, False, 0, 0, D(2026, 9, 1), True),
            day("B", DM, 5, True, False, True, 1, 1, D(2026, 9, 1))]
    out = run(spark, products, days, params)
    a, b = out["A"], out["B"]
    assert a["velocity.velocity_prior"] == pytest.approx(2)
    assert a["velocity.velocity_recent"] == pytest.approx(2.5)
    assert b["velocity.velocity_recent"] == pytest.approx(1.5)
    assert a["velocity.velocity_recent_own_share"] == pytest.approx(0.5)
    assert (a["velocity.velocity_recent_basis"], b["velocity.velocity_recent_basis"]) == ("blended", "prior")
    assert a["kept.kept_share"] == pytest.approx(0.375)
    assert b["kept.kept_share"] == pytest.approx(0.75)
    assert out["__season"]["CAP"]["season_index_basis"] == "no_history"
    assert a["arrival.type_season_index"] == 1
    assert a["arrival.velocity_restock"] == pytest.approx(2.5)
    assert b["arrival.velocity_restock"] == pytest.approx(1.5)
    assert a["plan.is_restock_candidate"] and b["plan.is_restock_candidate"]


def test_never_delivered_gets_the_prior(spark):
    params = Params(velocity_prior_units=2, season_prior_units=2, kept_prior_units=1)
    products = [("C", "SH", "new", "SH-C", "M", 2), ("D", "SH", "core", "SH-D", "M", 2),
                ("H", "SH", "core", "SH-H", "M", 2)]
    days = [day("C", LATEST, 0, False, False, False, 0, 0, None, True),
            day("D", LATEST, 4, True, False, False, 0, 0, D(2026, 9, 1), True),
            day("D", DM, 4, True, False, True, 3, 3, D(2026, 9, 1)),
            day("H", LATEST, None, None, None, False, 0, 0, D(2026, 9, 1), True),
            day("H", DM, 2, True, False, True, 1, 1, D(2026, 9, 1))]
    out = run(spark, products, days, params)
    assert out["C"]["velocity.velocity_recent"] == pytest.approx(2)
    assert out["C"]["velocity.velocity_recent_own_share"] == pytest.approx(0)
    assert out["D"]["velocity.velocity_recent"] == pytest.approx(2.5)
    assert out["H"]["velocity.velocity_recent"] == pytest.approx(1.5)
    flags = {k: (v["plan.is_in_stock"], v["plan.is_stockout_now"], v["plan.stockout_run_days"],
                 v["plan.is_restock_candidate"]) for k, v in out.items() if not k.startswith("__")}
    assert flags == {"C": (False, False, None, False), "D": (True, False, None, True),
                     "H": (False, False, None, False)}


def test_age_counts_in_stock_days(spark):
    params = Params(velocity_half_life_days=1)
    products = [("E", "SC", "core", "SC-E", "ONE", 0)]
    days = [day("E", LATEST, 1, True, False, False, 0, 0, D(2025, 9, 1), True),
            day("E", DM, 1, True, False, True, 0, 0, D(2025, 9, 1)),
            day("E", D(2025, 9, 4), 2, True, False, True, 2, 2, D(2025, 9, 1))]
    e = run(spark, products, days, params)["E"]
    assert e["evidence.n_eff"] == pytest.approx(1)
    assert e["evidence.t_eff"] == pytest.approx(1.5)
    assert e["evidence.life_units_ordered"] == 2


def test_size_ratio_within_colourway(spark):
    params = Params(index_prior_units=1)
    products = [("XM", "T", "core", "T-X", "M", 2), ("XX", "T", "core", "T-X", "XL", 4)]
    days = [day("XM", LATEST, 1, True, False, False, 0, 0, D(2026, 9, 1), True),
            day("XM", DM, 3, True, False, True, 2, 2, D(2026, 9, 1)),
            day("XX", LATEST, 1, True, False, False, 0, 0, D(2026, 9, 1), True),
            day("XX", DM, 3, True, False, True, 0, 0, D(2026, 9, 1))]
    out = run(spark, products, days, params)
    assert out["XM"]["sizes.size_ratio_to_m"] == pytest.approx(1)
    assert out["XX"]["sizes.size_ratio_to_m"] == pytest.approx(0.5)


def test_season_from_last_year_window(spark):
    products = [("F", "CAP", "core", "CAP-F", "ONE", 0)]
    days = [day("F", LATEST, 1, True, False, False, 0, 0, D(2025, 12, 1), True),
            day("F", DM, 1, True, False, True, 2, 2, D(2025, 12, 1)),
            day("F", D(2025, 12, 1), 5, True, False, True, 4, 4, D(2025, 12, 1))]
    out = run(spark, products, days, Params())
    f = out["F"]
    assert (f["evidence.season_in_stock_days"], f["evidence.season_units_ordered"]) == (1, 4)
    assert f["arrival.velocity_restock_basis"] == "blended"
    assert out["__season"]["CAP"]["season_index_basis"] == "no_history"
    assert f["arrival.type_season_index"] == 1


def test_restock_base_is_brought_to_now(spark):
    params = Params(velocity_prior_units=1, season_prior_units=2, index_prior_units=0, velocity_half_life_days=1)
    products = [("A", "SH", "core", "SH-A", "M", 2), ("B", "SH", "core", "SH-B", "M", 2)]
    april = D(2026, 4, 10)
    days = [day("A", LATEST, 5, True, False, False, 0, 0, april, True),
            day("A", DM, 5, True, False, True, 1, 1, april),
            day("A", april, 5, True, False, True, 2, 2, april),
            day("B", LATEST, 0, False, True, False, 0, 0, april, True),
            day("B", april, 3, True, False, True, 2, 2, april)]
    out = run(spark, products, days, params)
    a, b = out["A"], out["B"]
    assert a["evidence.e_eff"] / a["evidence.t_eff"] == pytest.approx(4 / 3)
    assert b["evidence.e_eff"] / b["evidence.t_eff"] == pytest.approx(2)
    for x in (a, b):
        assert x["arrival.velocity_strength"] == pytest.approx(1)
        assert x["arrival.type_curve_now"] == pytest.approx(1)
        assert x["arrival.velocity_now"] == pytest.approx(1)
        assert x["arrival.type_season_index"] == 1
        assert x["arrival.velocity_restock"] == pytest.approx(1)
    coverage = {r["product_type_code"]: r["type_curve_now_coverage"] for r in out["__curve"]}
    assert coverage["SH"] == pytest.approx(1)


def test_orphan_and_stale_type_keep_a_base(spark):
    params = Params(velocity_prior_units=2, season_prior_units=2, kept_prior_units=1, velocity_half_life_days=1)
    products = [("F", "CAP", "core", "CAP-F", "ONE", 0)]
    old = D(2023, 4, 10)
    days = [day("X", LATEST, 1, True, False, False, 0, 0, D(2026, 9, 1), True),
            day("X", DM, 1, True, False, True, 2, 2, D(2026, 9, 1)),
            day("F", LATEST, 0, False, True, False, 0, 0, old, True),
            day("F", old, 2, True, False, True, 2, 2, old)]
    out = run(spark, products, days, params)
    x, f = out["X"], out["F"]
    assert x["arrival.velocity_strength"] is None
    assert x["velocity.velocity_recent"] == pytest.approx(2)
    assert x["arrival.velocity_now"] == pytest.approx(2)
    assert f["arrival.velocity_strength"] == pytest.approx(1)
    assert f["velocity.velocity_recent"] == pytest.approx(2)
    assert f["arrival.velocity_now"] == pytest.approx(2)
    assert x["arrival.type_season_index"] == 1 and f["arrival.type_season_index"] == 1
    coverage = {r["product_type_code"]: r["type_curve_now_coverage"] for r in out["__curve"]}
    assert coverage["CAP"] == pytest.approx(0)


def test_posterior_lies_between_own_rate_and_prior(spark):
    products = [(f"S{i}", "CAP", "core", f"CAP-{i}", "ONE", 0) for i in range(5)]
    days = []
    for i in range(5):
        days.append(day(f"S{i}", LATEST, 1, True, False, False, 0, 0, D(2026, 9, 1), True))
        days.append(day(f"S{i}", DM, 1, True, False, True, i * 3, i, D(2026, 9, 1)))
    out = run(spark, products, days, Params())
    for i in range(5):
        v = out[f"S{i}"]
        own = v["evidence.n_eff"] / v["evidence.t_eff"]
        lo, hi = sorted([own, v["velocity.velocity_prior"]])
        assert lo - 1e-12 <= v["velocity.velocity_recent"] <= hi + 1e-12
        assert 0 <= v["plan.velocity_recent_lo"]


def test_a_missing_product_type_has_no_curve(spark):
    day = {"date_day": dt.date(2026, 9, 1), "month_start": dt.date(2026, 9, 1), "latest_demand_date": dt.date(2026, 9, 1), "units_ordered": 2}
    evidence = frame(spark, "product_type_code string, month_start date, units_ordered bigint", [day | {"product_type_code": "H"}, day])
    days = frame(spark, "date_day date, latest_demand_date date", [day])
    assert [r["product_type_code"] for r in demand.type_curve(evidence, days).collect()] == ["H"]
