"""The stages of the corpus pipeline treat every row by its own text, whatever its id."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import prose

PASSAGE = "which of these rivers crosses the old town before it reaches the northern sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark made up for the test: texts of signs are bad, prose is good."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = stage(spark, docs, folder)
    assert sorted(left.columns) == sorted(docs.columns)
    return Counter(map(tuple, left.select("doc_id", "text").collect()))


def test_bad_texts_go_and_good_ones_stay(spark, folder):
    signs = lambda i: f"$$ {i} ## %% " * 20
    good = [(i, prose(i, 80)) for i in range(1, 60, 2)] + [(None, prose(100, 80)), (70, prose(101, 80))]
    bad = [(i, signs(i)) for i in range(0, 60, 2)] + [(None, signs(100)), (70, signs(101))]
    assert kept(spark, corpus_pipeline.keep_good_texts, good + bad, folder) == Counter(good)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_copy_stays(spark, folder, stage):
    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(5, a), (5, a), (3, a), (None, a), (7, b), (7, b), (None, c), (None, c), (7, d)]
    assert kept(spark, stage, rows, folder) == Counter([(3, a), (7, b), (None, c), (7, d)])


def test_only_texts_with_benchmark_passages_go(spark, folder):
    clean, leaked = prose(1, 50), f"{prose(2, 50)} {PASSAGE} {prose(3, 50)}"
    rows = [(None, clean), (None, leaked), (4, clean), (4, leaked), (5, leaked)]
    assert kept(spark, corpus_pipeline.drop_benchmark_passages, rows, folder) == Counter([(None, clean), (4, clean)])


def test_the_whole_pipeline_packs_what_is_left(spark, folder, tmp_path):
    """Columns that the stages use themselves, a null text, and no documents at all."""
    docs = [(i, prose(i, 80)) for i in range(1, 60, 2)] + [(100, prose(1, 80)), (101, None), (102, f"{prose(5, 80)} {PASSAGE}")]
    for name, rows in (("some", docs), ("none", [])):
        path = f"{tmp_path}/{name}"
        spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, size int").write.parquet(f"{path}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{path}/{table}.parquet")
        packed = {r["doc_id"] for r in corpus_pipeline.run(spark, path).collect()}
        assert packed - {101} == ({i for i, _ in docs} - {100, 101, 102} if rows else set())
