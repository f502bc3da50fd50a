"""Versions of the catalogue: hand-worked cases, and the law that they restore every snapshot."""

import datetime as dt

from pyspark.sql import functions as F

from seamline.plans import staging
from seamline.plans.dimensions import CATALOGUE_STATE, catalogue_history
from tests.helpers import frame

D = dt.date
OFFERS = "snapshot_date date, sku string, offer_name string, category string, card_status string, is_archived boolean, price decimal(18,2), barcode string"
WEEKS = [D(2025, 1, 6) + dt.timedelta(weeks=w) for w in range(6)]


def test_values_that_change_back_and_skus_that_return(spark):
    prices = {"A": [10, 10, 12, 10, None, None], "B": [5, None, 5, 5, None, None], "C": [None, None, None, 7, 7, 7]}
    rows = [{"snapshot_date": day, "sku": sku, "price": price, "is_archived": False, "barcode": str(day)}
            for sku, values in prices.items() for day, price in zip(WEEKS, values, strict=True) if price]
    # a SKU without a price stays in the catalogue
    rows += [{"snapshot_date": day, "sku": "D", "is_archived": False, "offer_name": "d" if day < WEEKS[3] else None} for day in WEEKS]
    found = catalogue_history(frame(spark, OFFERS, rows)).orderBy("sku", "valid_from").collect()
    w = [*WEEKS, None]
    assert [(r["sku"], r["valid_from"], r["valid_to"], r["is_deleted"], r["price"] and int(r["price"])) for r in found] == [
        ("A", w[0], w[2], False, 10), ("A", w[2], w[3], False, 12), ("A", w[3], w[4], False, 10), ("A", w[4], None, True, 10),
        ("B", w[0], w[1], False, 5), ("B", w[1], w[2], True, 5), ("B", w[2], w[4], False, 5), ("B", w[4], None, True, 5),
        ("C", w[3], None, False, 7), ("D", w[0], w[3], False, None), ("D", w[3], None, False, None)]
    assert catalogue_history(frame(spark, OFFERS, [])).count() == 0


def test_the_history_restores_every_snapshot(spark, data_dir):
    offers = staging.offers_staged(spark.read.parquet(f"{data_dir}/sf0.01/offer_mappings.parquet")).cache()
    history = catalogue_history(offers).cache()
    days = offers.select("snapshot_date").distinct()
    valid = days.join(F.broadcast(history), (F.col("snapshot_date") >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col("snapshot_date") < F.col("valid_to")))).where("not is_deleted")
    columns = ["snapshot_date", "sku", *CATALOGUE_STATE]
    assert valid.select(columns).exceptAll(offers.select(columns)).count() == 0
    assert offers.select(columns).exceptAll(valid.select(columns)).count() == 0
    # no gap and no overlap: every version but the newest ends where the next begins
    assert history.groupBy("sku").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open <> 1").count() == 0
