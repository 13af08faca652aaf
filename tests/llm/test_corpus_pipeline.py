"""The corpus pipeline from made-up documents to token files."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from shopframe.session import new_run_dir

from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark):
    """Clean documents of two sources, near copies, one without letters, one that holds a benchmark item, and a null."""
    item = prose(7000, 12)
    texts = {i: " ".join(prose(i, 80)) for i in range(60)}
    for i in range(10):
        words = texts[i].split()
        texts[100 + i] = " ".join([*words[:-1], "changed"])
    texts |= {200: "12 34 !!", 201: None, 202: " ".join([*prose(90, 40), *item, *prose(91, 40)])}
    rows = [(i, t, random.Random(i).choice(["en", None]), "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs, found = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        docs.write.parquet(f"{tables}/{name}")
        docs = spark.read.parquet(f"{tables}/{name}")
        found[name] = {r.doc_id for r in docs.collect()}
    clean = {*range(60)}
    assert found["language"] == {*clean, *range(100, 110), 202}
    kept = found["near_duplicates"]
    assert kept >= {*range(10, 60), 202} and all(len(kept & {i, 100 + i}) == 1 for i in range(10))
    assert found["decontamination"] == kept - {202}
    assert found["mixing"] <= found["decontamination"]


@pytest.mark.parametrize("scale", ["odd"])
def test_odd_and_empty_tables(spark, tables, scale):
    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and found.count() > 0
    empty = new_run_dir(spark, "empty-corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
