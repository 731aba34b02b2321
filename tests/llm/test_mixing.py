from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries, recipes
from spokehouse.llm.frames import row_key
from spokehouse.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from spokehouse.sources.scratch import literal_table
from tests.llm import corpus
from tests.support import get_sample_data_dir, get_physical_plan

MIXING_LEVELS = [
    MixtureLevel("lang", {"en": 3, "xx": 0}),
    MixtureLevel("source", {"b": 2}),
]


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        pytest.param((999, 999, 999, 999), (100, 200, 50, 50), id="no shortage"),
        pytest.param((10, 999, 999, 999), (20, 280, 50, 50), id="a sibling steps in"),
        pytest.param((10, 40, 999, 30), (20, 80, 240, 60), id="then the level above"),
        pytest.param((10, 40, 5, 30), (20, 80, 10, 60), id="everything runs dry"),
    ],
)
def test_budgets_match_hand_computed_values(spark, supplies, expected):
    paths = [["en", "a"], ["en", "b"], [None, "a"], [None, None]]
    rows = [*zip(paths, supplies), (["xx", "a"], 999)]
    leaves = literal_table(spark, rows, "path array<string>, n_tokens long")
    budgets = allocate_leaf_budgets(
        leaves, MIXING_LEVELS, total_tokens=400, max_epochs=2
    ).collect()
    assert {tuple(b.path): b.budget for b in budgets} == dict(
        zip(map(tuple, paths), expected)
    )


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(
    spark, without_broadcast
):
    docs = spark.range(0, 6000, 1, 4).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'en' AS lang",
        "if(id < 1000, 'b', 'a') AS source",
    )
    token_count = 1 + F.col("doc_id") % 9
    mixture_df = sample_mixture(
        docs,
        MIXING_LEVELS,
        total_tokens=18_000,
        max_epochs=3,
        seed=5,
        tokens=token_count,
    )

    sort_keys = [
        F.xxhash64(F.lit(5), F.lit(epoch).cast("long"), row_key()) for epoch in range(3)
    ]
    rows_by_source, expected = defaultdict(list), []
    keyed_df = docs.select("doc_id", "source", token_count, *sort_keys)
    for doc_id, source, n_tokens, *epoch_keys in keyed_df.collect():
        rows_by_source[source] += [
            (epoch, sort_key, doc_id, n_tokens)
            for epoch, sort_key in enumerate(epoch_keys)
        ]
    for source, remaining_budget in {"a": 6000, "b": 12_000}.items():
        for epoch, _, doc_id, n_tokens in sorted(rows_by_source[source]):
            if remaining_budget > 0:
                expected.append((doc_id, epoch, n_tokens))
            remaining_budget -= n_tokens
    corpus.assert_rows_equal(mixture_df.select("doc_id", "epoch", "n_tokens"), expected)


def test_full_budget_preserves_all_edge_case_rows_and_columns(spark):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    mixture_df = sample_mixture(docs, MIXING_LEVELS)
    assert mixture_df.columns == docs.columns
    expected = [(*row, "mine", 0, len(corpus.words(row[1])) + 1) for row in rows]
    columns = ("doc_id", "text", "lang", "source", "path", "epoch", "n_tokens")
    corpus.assert_rows_equal(mixture_df.select(*columns), expected)


def test_sample_documents_meet_target_weights_without_python_udfs(spark):
    mixture_df = queries.weighted_mixture(spark, get_sample_data_dir("sf0.1"))
    assert not any(
        keyword in get_physical_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    tokens_by_domain = Counter()
    tokens_by_language = Counter()
    for row in mixture_df.collect():
        tokens_by_domain[
            recipes.DOMAIN_OF_SOURCE.get(row.source, "web")
        ] += row.n_tokens
        tokens_by_language[row.lang] += row.n_tokens
    levels = [
        (tokens_by_domain, recipes.DOMAIN_WEIGHTS),
        (tokens_by_language, recipes.LANGUAGE_WEIGHTS),
    ]
    for token_counts, weights in levels:
        targets = {
            name: weight / sum(weights.values()) for name, weight in weights.items()
        }
        proportions = {
            name: n_tokens / token_counts.total()
            for name, n_tokens in token_counts.items()
        }
        assert proportions == pytest.approx(targets, abs=0.01)


def test_empty_table(spark):
    assert sample_mixture(corpus.documents(spark, []), MIXING_LEVELS).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
