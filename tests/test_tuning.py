"""The tuning grid against the estimator itself, run anew for single candidates."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from seamline import jobs
from seamline.config import Params
from seamline.plans.backtest import default_cutoffs, velocity_backtest
from seamline.plans.tuning import velocity_tuning
from seamline.plans.workspace import workspace
from tests.helpers import by_key


def test_candidates_score_like_the_backtest(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    found = by_key(jobs.velocity_tuning(spark, source), "half_life_days", "prior_units")
    assert len(found) == 16 and len({r["scored_rows"] for r in found.values()}) == 1
    best = min(found, key=lambda k: (found[k]["deviance"], k))
    assert [k for k, r in found.items() if r["is_best"]] == [best]
    ws = workspace(spark, source)
    latest = ws.sku_days().agg(F.max("latest_snapshot_date")).first()[0]
    for half_life, prior in ((60, 3), (30, 10)):
        params = dataclasses.replace(Params(), velocity_half_life_days=half_life, velocity_prior_units=float(prior))
        rows = [r for r in velocity_backtest(ws.sku_days(), ws.product_dim(), default_cutoffs(latest), 28, params).collect()
                if r["method"] == "shrunk_velocity"]
        pairs = sum(r["skus"] for r in rows)
        got = found[half_life, prior]
        assert got["scored_rows"] == pairs > 0
        assert got["deviance"] == pytest.approx(sum(r["poisson_deviance"] for r in rows) / pairs, rel=1e-9)
        assert got["mae"] == pytest.approx(sum(r["mae"] * r["skus"] for r in rows) / pairs, rel=1e-9)


def test_nothing_is_best_without_demand(spark, data_dir):
    ws = workspace(spark, f"{data_dir}/sf0.01")
    latest = ws.sku_days().agg(F.max("latest_snapshot_date")).first()[0]
    found = velocity_tuning(ws.sku_days().limit(0), ws.product_dim(), default_cutoffs(latest)).collect()
    assert len(found) == 16
    assert {(r["scored_rows"], r["deviance"], r["mae"], r["is_best"]) for r in found} == {(0, None, None, False)}
