"""The stages of the corpus pipeline on small, odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, found int, ledger int, row int, k int, t int"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(f"word{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q", prose(3, 12)), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark, folder):
    rows = [(5, prose(1)), (5, prose(1)), (5, prose(2)), (3, prose(2)), (None, prose(1)), (None, prose(4)), (None, prose(4)),
            (7, None), (8, ""), (9, prose(5))]
    docs = documents(spark, [(*r, "en", "a") for r in rows])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, prose(1)), (3, prose(2)), (None, prose(4)), (7, None), (9, prose(5))], key=str)


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = documents(spark, [(1, "so " + prose(3, 12) + " on", "en", "a"), (2, prose(6), "en", "a"), (3, None, None, None)])
    assert {r.doc_id for r in corpus_pipeline.keep_uncontaminated(spark, docs, folder).collect()} == {2, 3}


@pytest.mark.parametrize("languages", [(), ("en",), ("en", "de")])
def test_stages_keep_columns_whatever_languages_are_declared(spark, folder, languages):
    rows = [(i, prose(i), (languages or (None,))[i % max(len(languages), 1)], None) for i in range(6)] + [(9, None, None, None)]
    docs = documents(spark, rows)
    found = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert found.columns == docs.columns
    assert found.count() == (6 if languages else 0)
    kept = corpus_pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("ledger = 2 and found = 1").count() == 6


def test_stages_take_an_empty_table(spark, folder):
    docs = documents(spark, [(1, "a", "en", "a")]).where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
