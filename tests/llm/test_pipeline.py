from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokehouse.llm.frames import store
from tests.llm import corpus
from tests.llm.test_jaccard import find_neighbours
from tests.llm.test_packing import assert_valid_packing
from tests.support import get_sample_data_dir


def test_applies_every_stage_to_sample_and_edge_case_rows(spark):
    edge_cases = [
        (doc_id and 1000 + doc_id, *rest)
        for doc_id, *rest in corpus.make_edge_case_rows()[1:]
    ]
    edge_cases.remove((1050, corpus.generate_text(3, 40), "de", "src1"))
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.read_sample_documents("sf0.001") + edge_cases)
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, get_sample_data_dir("sf0.001")))
        results.append(docs.collect())
    rule_filtered, quality_filtered, deduplicated, mixture, pieces = results
    assert (
        200
        > len(rule_filtered)
        > len(quality_filtered)
        > len(deduplicated)
        > len(mixture)
    )

    labels = {
        r["doc_id"]: r["quality"]
        for r in corpus.read_sample_table("sf0.001", "labels").to_pylist()
    }
    assert all(len(corpus.words(row.text)) >= 10 for row in rule_filtered)
    high_quality_ids = {
        row.doc_id for row in rule_filtered if labels.get(row.doc_id) == 1
    }
    assert {
        row.doc_id for row in quality_filtered if row.doc_id in labels
    } == high_quality_ids

    neighbours = find_neighbours([row.text for row in quality_filtered], 5, 75)
    assert {
        row for row, matches in zip(quality_filtered, neighbours) if not matches
    } <= set(deduplicated)
    assert not any(find_neighbours([row.text for row in deduplicated], 5, 75))

    tokens_before, tokens_after = (
        sum(len(corpus.words(r.text)) + 1 for r in rows)
        for rows in (deduplicated, mixture)
    )
    assert corpus_pipeline.MIXTURE_CORPUS_FRACTION <= tokens_after / tokens_before < 1
    assert assert_valid_packing(pieces, mixture) == pytest.approx(0, abs=0.04)


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            corpus.read_sample_table("sf0.001", name)[:0], tmp_path / f"{name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "stages")])
    for name, _ in corpus_pipeline.STAGES:
        assert spark.read.parquet(str(tmp_path / "stages" / name)).isEmpty()
