"""The stages of the corpus pipeline, one after the other, on tables with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.tables import no_documents, odd_documents


@pytest.mark.parametrize("table", [odd_documents, no_documents])
def test_stages_pass_on_documents(spark, tmp_path, table):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark)
    columns = docs.columns
    docs.selectExpr("doc_id", "cast(0 as int) as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(path := str(tmp_path / name))
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
    assert (docs.count() > 0) == (table is odd_documents)
