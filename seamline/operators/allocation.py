"""Pro-rata allocation of order amounts to lines, conserving every cent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.columns import from_cents, round_ratio_cents, to_cents


def allocate_pro_rata(lines: DataFrame, group_key: str, weights: Sequence[Column], anchor_order: Sequence,
                      amounts: Sequence[str]) -> DataFrame:
    """Split each group's ``amounts`` over its lines in proportion to a weight.

    ``weights`` are whole numbers; a group uses the first one whose total is
    positive, else the last. Every line but the anchor (first under
    ``anchor_order``) gets round(x * w / W, 2) with halves away from zero; the
    anchor takes the rest, so each amount sums exactly to the group's value.
    Shares are computed in integer cents. A group whose total weight is 0 gives
    its whole amount to the anchor. ``lines`` must already carry the group
    amounts on every row; the windows run per group after one shuffle on
    ``group_key`` and one sort.
    """
    ranked = Window.partitionBy(group_key).orderBy(*anchor_order)
    # Totals share the order of the ranking, so that one pass over the sorted lines finds both.
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One projection per step: chained withColumn calls would re-analyse the growing plan each time.
    kept = [c for c in lines.columns if c not in amounts]
    own = [F.coalesce(w, F.lit(0)).cast("bigint") for w in weights]
    money = [F.coalesce(F.col(a), F.lit(0)).cast("decimal(18,2)").alias(a) for a in amounts]
    weighted = lines.select(
        *kept, *money, *[w.alias(f"__own{i}") for i, w in enumerate(own)],
        *[F.sum(w).over(whole).alias(f"__total{i}") for i, w in enumerate(own)], (F.row_number().over(ranked) == 1).alias("__anchor"))
    weight, total = F.col(f"__own{len(own) - 1}"), F.col(f"__total{len(own) - 1}")
    for i in reversed(range(len(own) - 1)):
        positive = F.col(f"__total{i}") > 0
        weight, total = F.when(positive, F.col(f"__own{i}")).otherwise(weight), F.when(positive, F.col(f"__total{i}")).otherwise(total)
    chosen = weighted.select(*kept, *amounts, "__anchor", weight.alias("__weight"), total.alias("__total"))
    # One expression for all amounts: written out for each, they make a method too large for the JVM to compile.
    # Anchors have no share of their own, so an order of one line needs no arithmetic.
    shares = chosen.select(*kept, *amounts, "__anchor", F.when(~F.col("__anchor") & (F.col("__total") != 0), F.transform(
        F.array(*[to_cents(a) for a in amounts]), lambda c: round_ratio_cents(c, F.col("__weight"), F.col("__total")))).alias("__shares"))
    others = [F.sum(F.get("__shares", F.lit(i))).over(whole) for i in range(len(amounts))]
    cents = shares.select(*kept, *amounts, "__anchor", *[
        F.when(F.col("__anchor"), o).otherwise(F.get("__shares", F.lit(i))).alias(f"__cents{i}") for i, o in enumerate(others)])
    parts = cents.select(*kept, *amounts, "__anchor", *[
        F.coalesce(from_cents(f"__cents{i}"), F.lit(0).cast("decimal(18,2)")).alias(f"__part{i}") for i in range(len(amounts))])
    return parts.select(*kept, *[F.when(F.col("__anchor"), F.col(a) - F.col(f"__part{i}")).otherwise(F.col(f"__part{i}"))
                                 .cast("decimal(18,2)").alias(a) for i, a in enumerate(amounts)])
