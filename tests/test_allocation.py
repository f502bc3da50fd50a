"""Splitting order amounts over lines (amounts made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seamline.operators.allocation import allocate_pro_rata

AMOUNTS = [f"fee_{i}" for i in range(9)]


def allocated(lines):
    return allocate_pro_rata(lines, "order_id", [(F.col("price") * 100).cast("bigint"), F.col("units")],
                             [F.col("price").desc_nulls_last(), F.col("line")], AMOUNTS)


def frame(spark, rows):
    fees = [F.col("fee").alias(a) for a in AMOUNTS]
    return spark.createDataFrame(rows, "order_id string, line int, price decimal(18,2), units int, fee decimal(18,2)").select(
        "order_id", "line", "price", "units", *fees)


def test_amounts_are_split_to_the_cent_also_when_they_are_very_large(spark):
    d = Decimal
    large = d("9000000000000000.01")
    rows = [("priced", 1, d(1), 9, d("0.05")), ("priced", 2, d(1), 1, d("0.05")),
            ("refund", 1, d(3), 1, d("-0.02")), ("refund", 2, d(1), 1, d("-0.02")),
            ("free", 1, d(0), 1, d("1.00")), ("free", 2, None, 2, d("1.00")),
            ("nothing", 1, None, None, d("7.00")), ("nothing", 2, None, None, d("7.00")), ("no fee", 1, d(5), 1, None),
            ("large", 1, d("2000000000000000.00"), 1, large), ("large", 2, d("1000000000000000.00"), 1, large)]
    got = {(r["order_id"], r["line"]): {r[a] for a in AMOUNTS} for r in allocated(frame(spark, rows)).collect()}
    # halves away from zero; the first line takes the rest
    assert got == {k: {d(v)} for k, v in {
        ("priced", 1): "0.02", ("priced", 2): "0.03", ("refund", 1): "-0.01", ("refund", 2): "-0.01", ("free", 1): "0.33", ("free", 2): "0.67",
        ("nothing", 1): "7.00", ("nothing", 2): "0.00", ("no fee", 1): "0.00",
        ("large", 1): "6000000000000000.01", ("large", 2): "3000000000000000.00"}.items()}


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_generated_method_is_too_large_for_the_jvm_to_compile(spark, fixed_plans):
    plan = allocated(frame(spark, [("a", 1, Decimal(1), 1, Decimal(1))]))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_lines_are_sorted_once_and_passed_twice(spark):
    """One window finds totals and anchor, one the sum of the other shares; each further one copies every line again."""
    lines = spark.createDataFrame([("a", 0, 1, 1, 1)], "order_id string, line_index int, price int, units int, fee int")
    plan = allocate_pro_rata(lines, "order_id", [F.col("price"), F.col("units")], [F.col("price").desc(), F.col("line_index")], ["fee"])
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" :+-").startswith("Window ") for line in text.splitlines()) == 2
