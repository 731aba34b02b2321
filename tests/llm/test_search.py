from __future__ import annotations

import math

import numpy as np
import pytest

from spokehouse.llm import expected_sql, queries
from spokehouse.llm.metric_tree import BestFirstSearch, bulk_load
from spokehouse.llm.search import build_index, quantize, top_k
from spokehouse.sources.scratch import literal_table
from tests.llm import corpus
from tests.support import get_sample_data_dir


def embeddings(spark, rows):
    return corpus.with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_clustered_vectors(seed, count=3000):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(30, size=count)] + rng.normal(0, 5, (count, 8))
    ).astype(np.int64)


def test_sample_embeddings_match_sql(spark):
    neighbours = queries.nearest_embeddings(spark, get_sample_data_dir("sf0.01"))
    table = corpus.read_sample_table("sf0.01", "embeddings")
    corpus.assert_matches_sql(
        neighbours, expected_sql.NEAREST_EMBEDDINGS, embeddings=table
    )


def test_ties_duplicates_and_edge_cases_match_brute_force_across_shards_and_blocks(
    spark,
):
    rng = np.random.default_rng(0)
    valid_rows = [(i, tuple(rng.integers(-3, 4, 4).tolist())) for i in range(-5, 200)]
    valid_rows += [(i, (3, 3, 3, 3)) for i in range(200, 300)]
    valid_rows += [
        valid_rows[9],
        (300, ()),
        (301, (9,)),
        (302, (0, 0, 0, 0, 0, 7)),
        (303, (0, 0, 0, 0)),
    ]
    invalid_rows = [
        (400, None),
        (401, [1, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (None, [9]),
    ]
    vectors = quantize(embeddings(spark, valid_rows + invalid_rows), scale=1)
    neighbours = top_k(
        build_index(vectors, shard_rows=100, page_size=6), vectors, 5, block_rows=120
    )
    corpus.assert_rows_equal(
        neighbours, brute_force_top_k(set(valid_rows), valid_rows, 5)
    )


def test_quantize_floors_components_and_large_k_returns_all_candidates(spark):
    vectors = quantize(
        embeddings(spark, [(1, (0.5, -0.01)), (2, (0.03, 1.0))]), scale=64
    )
    corpus.assert_rows_equal(
        top_k(build_index(vectors), vectors, 20), [(1, 1, 2, -32), (2, 1, 1, -32)]
    )


def test_empty_table(spark):
    vectors = quantize(embeddings(spark, []), scale=64)
    assert top_k(build_index(vectors), vectors, 3).isEmpty()


def test_covering_radius_and_parent_distance_invariants_hold():
    vectors = generate_clustered_vectors(0, 600)
    pages = bulk_load(np.arange(600), vectors, page_size=10)

    def validate_and_collect_points(page):
        page_points = np.column_stack([page.vectors, page.lifts])
        subtree_points = [
            validate_and_collect_points(pages[child]) for child in page.children
        ]
        for centre, radius, child, points in zip(
            page_points, page.radii, page.children, subtree_points
        ):
            assert np.linalg.norm(points - centre, axis=1).max() <= radius
            entries = np.column_stack([pages[child].vectors, pages[child].lifts])
            distances = np.linalg.norm(entries - centre, axis=1)
            assert pages[child].parent_distances == pytest.approx(distances)
        return np.concatenate(subtree_points) if subtree_points else page_points

    assert len(validate_and_collect_points(pages[0])) == 600


@pytest.mark.parametrize("stretch", [1, 1_000_003])
def test_pruning_skips_most_inner_products_and_returns_exact_results(stretch):
    vectors = generate_clustered_vectors(1) * stretch + 1
    ids = np.arange(3000)
    search = BestFirstSearch(ids[:200], vectors[:200], k=4).run(
        bulk_load(ids, vectors, page_size=32)
    )
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :4])
    assert np.array_equal(search.scores, -np.sort(-scores)[:, :4])
    assert search.computed < 0.25 * scores.size
