from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import expected_sql, queries
from spokehouse.llm.host_rules import (
    fit_beta_prior,
    evaluate_documents,
    filter_by_rules,
    extract_host,
)
from spokehouse.sources.scratch import literal_table
from tests.llm import corpus
from tests.support import get_sample_data_dir, get_physical_plan, values


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e f\n#é $\na b c d e f\n \n \nx a b c d e"
    (row,) = evaluate_documents(corpus.documents(spark, [(1, text)])).collect()
    assert row[:8] == (1, 20, 21, 2, 1, 17, True, False)


def test_base_thresholds_are_inclusive(spark):
    template = "a b c d e {} a b c d e"
    texts = [corpus.generate_text(0, 9), corpus.generate_text(0, 10)]
    texts += [
        template.format(corpus.generate_text(0, 39)),
        template.format(corpus.generate_text(0, 40)),
    ]
    evaluated_df = evaluate_documents(corpus.documents(spark, enumerate(texts)))
    assert values(evaluated_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_edge_case_rows_match_sql(spark, without_broadcast):
    docs = corpus.documents(spark, corpus.make_edge_case_rows())
    evaluated_df = evaluate_documents(corpus.with_conflicting_columns(docs))
    corpus.assert_matches_sql(
        evaluated_df, expected_sql.RULE_VERDICTS, documents=docs.toArrow()
    )


def test_sample_documents_match_sql_without_python_udfs(spark):
    evaluated_df = queries.rule_verdicts(spark, get_sample_data_dir("sf0.001"))
    table = corpus.read_sample_table("sf0.001", "documents")
    corpus.assert_matches_sql(evaluated_df, expected_sql.RULE_VERDICTS, documents=table)
    assert not any(
        keyword in get_physical_plan(evaluated_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_filter_drops_low_quality_host_but_keeps_host_with_few_documents(spark):
    def make_pages(host, n_passing, n_failing):
        return [(corpus.generate_text(0, 30), "en", host)] * n_passing + [
            ("too short", "en", host)
        ] * n_failing

    rows = [row for i in range(30) for row in make_pages(f"fine{i}", 18, 2)]
    rows += (
        make_pages("spam", 8, 32)
        + make_pages("unlucky", 1, 2)
        + make_pages(None, 1, 30)
    )
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(1, *row) for row in rows])
    )
    filtered_df = filter_by_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    counts = dict(filtered_df.groupBy("source").count().collect())
    assert counts == {**{f"fine{i}": 18 for i in range(30)}, "unlucky": 1, None: 1}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    rows = zip(doc_counts.tolist(), failure_counts.tolist())
    mean, strength = fit_beta_prior(
        literal_table(spark, rows, "n_documents long, n_failed long")
    )
    assert (mean, strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(15, rel=0.15),
    )


def test_extracts_normalized_host_from_url(spark):
    urls = [
        ("https://WWW.Example.com/a?b",),
        ("http://m.news.example.org",),
        ("not a url",),
    ]
    hosts = literal_table(spark, urls, "url string").select(
        extract_host(F.col("url")).alias("host")
    )
    assert values(hosts, "host") == [None, "example.com", "news.example.org"]


def test_empty_table(spark):
    assert evaluate_documents(corpus.documents(spark, [])).isEmpty()
