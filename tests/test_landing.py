"""Landing export files: round trip, exactly-once, schema growth, and the file stream (files invented here)."""

import csv
import io
import json
import os
import random
import tempfile
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seamline.sources import landing as landing_module
from seamline.sources.landing import land_new_files, parse_lines, read_raw_table, reload_raw_tables, table_name_col
from seamline.streaming.landing_stream import land_stream, landed_files


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def records(*objs):
    return "\n".join(json.dumps(o, ensure_ascii=False) for o in objs) + "\n\n"


def test_land_round_trip_and_rerun(spark):
    landing = tempfile.mkdtemp(prefix="seamline-landing-")
    raw = tempfile.mkdtemp(prefix="seamline-raw-")
    # made-up export rows for the test
    write(landing, "orders_stats/2025-01-03/orders_2024-Q4.jsonl", records(
        {"id": "1", "status": "DELIVERED", "items": [{"shopSku": "A", "count": 1}], "fake": False},
        {"id": "2", "status": None, "items": []}))
    write(landing, "stock_reports/2025-01-03/2025-01-02/s.csv", "SHOP_SKU;WAREHOUSE;VALID\nA;Main;3\nB;Main;\n")
    write(landing, "stock_reports/2025-01-04/2025-01-03/s.csv", "SHOP_SKU,WAREHOUSE,VALID,NEW_COLUMN\n")
    first = {(r["source_file"], r["rows_landed"]) for r in land_new_files(spark, landing, raw).collect()}
    assert first == {("orders_stats/2025-01-03/orders_2024-Q4.jsonl", 2),
                     ("stock_reports/2025-01-03/2025-01-02/s.csv", 2),
                     ("stock_reports/2025-01-04/2025-01-03/s.csv", 0)}
    assert land_new_files(spark, landing, raw).count() == 0
    orders = {r["ID"]: r.asDict() for r in read_raw_table(spark, raw, "ORDERS_STATS").collect()}
    assert orders["1"]["ITEMS"] == json.dumps([{"shopSku": "A", "count": 1}])
    assert orders["1"]["FAKE"] == "false" and orders["2"]["STATUS"] is None
    assert json.loads(orders["1"]["_RAW_JSON"])["id"] == "1"
    assert orders["1"]["_SOURCE_FILE"] == "orders_stats/2025-01-03/orders_2024-Q4.jsonl"
    stock = read_raw_table(spark, raw, "STOCK_REPORTS")
    assert "NEW_COLUMN" in stock.columns
    assert sorted((r["SHOP_SKU"], r["VALID"]) for r in stock.collect()) == [("A", "3"), ("B", None)]
    write(landing, "orders_stats/2025-04-03/orders_2025-Q1.jsonl", records({"id": "3", "status": "PICKUP"}))
    assert [r["source_file"] for r in land_new_files(spark, landing, raw).collect()] == \
        ["orders_stats/2025-04-03/orders_2025-Q1.jsonl"]
    assert read_raw_table(spark, raw, "ORDERS_STATS").select(F.countDistinct("ID")).first()[0] == 3


def test_stream_lands_each_file_once_across_triggers(spark):
    landing = tempfile.mkdtemp(prefix="seamline-stream-landing-")
    raw = tempfile.mkdtemp(prefix="seamline-stream-raw-")
    checkpoint = tempfile.mkdtemp(prefix="seamline-stream-ckpt-")
    write(landing, "warehouses/2025-01-01/w.jsonl", records({"ID": "1", "NAME": "A"}, {"ID": "2", "NAME": "B"}))
    land_stream(spark, landing, raw, checkpoint)
    # a late file for an old report date arrives after the first trigger
    write(landing, "warehouses/2024-12-01/w.jsonl", records({"ID": "3", "NAME": "C"}))
    land_stream(spark, landing, raw, checkpoint)
    land_stream(spark, landing, raw, checkpoint)
    got = sorted((r["source_file"], r["rows_landed"]) for r in landed_files(spark, raw).collect())
    assert got == [("warehouses/2024-12-01/w.jsonl", 1), ("warehouses/2025-01-01/w.jsonl", 2)]
    assert read_raw_table(spark, raw, "WAREHOUSES").count() == 3


def test_records_end_at_line_feeds_only_and_landed_files_stay_closed(spark):
    landing, raw = tempfile.mkdtemp(prefix="seamline-landing-"), tempfile.mkdtemp(prefix="seamline-raw-")
    # made-up rows; U+2028 and U+0085 stand inside a name
    write(landing, "orders_stats/a/one.jsonl", records({"id": "1", "name": "a\u2028b\u0085c"}, {"id": "2", "name": "d"}))
    assert [r["rows_landed"] for r in land_new_files(spark, landing, raw).collect()] == [2]
    # no longer readable as JSON: opening it again would fail
    write(landing, "orders_stats/a/one.jsonl", "{broken")
    write(landing, "orders_stats/a/two [x].jsonl", records({"id": "3"}))
    assert [r["source_file"] for r in land_new_files(spark, landing, raw).collect()] == ["orders_stats/a/two [x].jsonl"]
    assert {r["ID"]: r["NAME"] for r in read_raw_table(spark, raw, "ORDERS_STATS").collect()} == {"1": "a\u2028b\u0085c", "2": "d", "3": None}


def test_a_large_file_is_split_over_tasks(spark):
    landing, raw = tempfile.mkdtemp(prefix="seamline-landing-"), tempfile.mkdtemp(prefix="seamline-raw-")
    # made-up rows
    write(landing, "orders_stats/a b%20+c/all.jsonl", records(*({"id": str(i), "name": "x" * 100} for i in range(2000))))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        landed = {r["source_file"]: r["rows_landed"] for r in land_new_files(spark, landing, raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert landed == {"orders_stats/a b%20+c/all.jsonl": 2000}
    orders = read_raw_table(spark, raw, "ORDERS_STATS")
    assert orders.select(F.countDistinct("ID")).first()[0] == 2000
    # each task that parsed a part of the file wrote a file of its own
    assert len(orders.inputFiles()) > 1
    assert land_new_files(spark, landing, raw).count() == 0


def test_reload_makes_one_table_anew(spark):
    landing, raw = tempfile.mkdtemp(prefix="seamline-landing-"), tempfile.mkdtemp(prefix="seamline-raw-")
    # made-up rows
    write(landing, "orders_stats/a/one.jsonl", records({"id": "1"}, {"id": "2"}))
    write(landing, "warehouses/a/w.jsonl", records({"id": "7"}))
    land_new_files(spark, landing, raw)
    write(landing, "orders_stats/a/one.jsonl", records({"id": "1", "status": "DELIVERED"}))
    write(landing, "orders_stats/b/two.jsonl", records({"id": "3"}))
    assert land_new_files(spark, landing, raw, reload="ORDERS_STATS").count() == 2
    orders = lambda: sorted((r["ID"], r["STATUS"]) for r in read_raw_table(spark, raw, "ORDERS_STATS").collect())
    assert orders() == [("1", "DELIVERED"), ("3", None)]
    assert read_raw_table(spark, raw, "WAREHOUSES").count() == 1
    write(landing, "orders_stats/c/three.jsonl", records({"id": "4"}))
    assert land_new_files(spark, landing, raw).count() == 1
    assert orders() == [("1", "DELIVERED"), ("3", None), ("4", None)]


def test_the_folder_before_the_run_date_names_the_table(spark):
    paths = {"finance/cogs_by_sku/2025-03-14/unit_costs.csv": "COGS_BY_SKU", "stock_reports/2025-01-03/2025-01-02/s.csv": "STOCK_REPORTS",
             "goods realization-x/a.csv": "GOODS_REALIZATION_X", "2025-01-03/a.csv": "2025_01_03"}
    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r[0]: r[1] for r in rows.select("path", table_name_col("path")).collect()} == paths


def csv_text(rows, delimiter, line_end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=delimiter, lineterminator=line_end).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize(("delimiter", "line_end"), [(",", "\n"), (";", "\r\n")])
def test_a_large_csv_file_is_split_within_its_cells(spark, delimiter, line_end):
    """Rows made up for the test, with line ends, quotes and delimiters in cells, and a cell longer than a split."""
    landing, raw = tempfile.mkdtemp(prefix="seamline-landing-"), tempfile.mkdtemp(prefix="seamline-raw-")
    pick = random.Random(2)
    parts = ["x", 'say "so"', "\n", "\n\n", ",", ";", '"', " ", '5" pipe', "é ", "a,\"\nb"]
    rows = [[str(i), "".join(pick.choices(parts, k=pick.randrange(12))), pick.choice(("", "end", '"'))] for i in range(3000)]
    rows[1500][1] = "long\n" * 5000
    text = csv_text([["ID", "First\nname", "Last"], *rows], delimiter, line_end)
    write(landing, "stock_reports/2025-01-03/s.csv", "﻿" + text.replace(f"{line_end}7{delimiter}", f"{line_end * 2}7{delimiter}", 1))
    write(landing, "stock_reports/2025-01-04/s.csv", csv_text([["ID", "Extra"], ["small", "1"]], ","))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    try:
        landed = {r["source_file"]: r["rows_landed"] for r in land_new_files(spark, landing, raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert landed == {"stock_reports/2025-01-03/s.csv": 3000, "stock_reports/2025-01-04/s.csv": 1}
    table = read_raw_table(spark, raw, "STOCK_REPORTS")
    assert len(table.inputFiles()) > 3
    got = {r["ID"]: (r["FIRST_NAME"], r["LAST"]) for r in table.where("extra is null").collect()}
    assert got == {i: (first or None, last or None) for i, first, last in rows}


def test_reload_replaces_all_tables_in_one_commit(spark, monkeypatch):
    landing, raw = tempfile.mkdtemp(prefix="seamline-landing-"), tempfile.mkdtemp(prefix="seamline-raw-")
    # made-up rows
    write(landing, "orders_stats/2025-01-01/o.jsonl", records({"id": "1", "old": "x"}, {"id": "1", "old": "x"}))
    write(landing, "warehouses/2025-01-01/w.jsonl", records({"id": "7"}))
    write(landing, "finance/cogs_by_sku/2025-01-01/c.csv", "SKU\n")
    land_new_files(spark, landing, raw)
    write(landing, "orders_stats/2025-01-01/o.jsonl", records({"id": "1"}, {"id": "1"}, {"id": "2"}))
    write(landing, "orders_stats/2025-01-02/o.jsonl", records({"id": "3"}))
    state = lambda: {t: sorted(map(tuple, read_raw_table(spark, raw, t).drop("_LOADED_AT").collect())) for t in ("ORDERS_STATS", "WAREHOUSES")}
    before = state()

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    # the run stops after it has written some tables, before its commit
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(landing_module, "read_ledger", stop)
        reload_raw_tables(spark, landing, raw)
    assert state() == before
    for _ in range(2):
        found = {tuple(r) for r in reload_raw_tables(spark, landing, raw).collect()}
        assert found == {("ORDERS_STATS", 2, 4, 4), ("WAREHOUSES", 1, 1, 1), ("COGS_BY_SKU", 1, 0, 0)}
        orders = read_raw_table(spark, raw, "ORDERS_STATS")
        assert sorted(r["ID"] for r in orders.collect()) == ["1", "1", "2", "3"] and "OLD" not in orders.columns
        assert land_new_files(spark, landing, raw).count() == 0


def test_the_stream_splits_a_large_file_and_replays_nothing(spark):
    landing, raw = tempfile.mkdtemp(prefix="seamline-stream-landing-"), tempfile.mkdtemp(prefix="seamline-stream-raw-")
    # made-up rows
    write(landing, "orders_stats/2025-01-01/o.jsonl", records(*({"id": str(i), "name": "x" * 100} for i in range(2000))))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        land_stream(spark, landing, raw, tempfile.mkdtemp(prefix="seamline-stream-ckpt-"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(read_raw_table(spark, raw, "ORDERS_STATS").inputFiles()) > 1
    # a lost checkpoint gives the stream every file again
    land_stream(spark, landing, raw, tempfile.mkdtemp(prefix="seamline-stream-ckpt-"))
    assert read_raw_table(spark, raw, "ORDERS_STATS").count() == 2000


def test_parsing_holds_few_of_a_files_long_lines():
    def batches():
        line = json.dumps({"id": 1, "items": "x" * 5000})
        for _ in range(20):
            yield pd.DataFrame({"path": "a.jsonl", "block": 0, "value": [line] * 500})

    tracemalloc.start()
    try:
        assert sum(len(part) for part in parse_lines(batches(), {})) == 10_000
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
