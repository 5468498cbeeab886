"""Queries of the corpus operators over tables without rows."""

from __future__ import annotations

import pytest

from rillet.llm import mixing, near_copies, personal_data, repeats, sharding, token_alignment

QUERIES = {
    "alignments": token_alignment.document_alignments,
    "near_copies": near_copies.document_near_copies,
    "personal_data": personal_data.document_personal_data,
    "repeats": repeats.document_repeats,
    "mix": mixing.document_mix,
    "shards": sharding.document_shards,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_no_rows_give_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
