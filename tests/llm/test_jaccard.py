from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import expected_sql, jaccard, queries
from spokehouse.llm.components import components
from spokehouse.llm.jaccard import JaccardJoin
from spokehouse.llm.shingles import ShingleSets
from spokehouse.sources.scratch import literal_table
from tests.llm import corpus
from tests.support import get_sample_data_dir, values


def shingles(text, width):
    words = corpus.split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_neighbours(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    return [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]


def brute_force_clusters(rows, width=5, threshold_pct=75):
    neighbours = find_neighbours([row[1] for row in rows], width, threshold_pct)
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier:
            frontier = {j for node in frontier for j in neighbours[node]} - visited
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield row[0], len(shingles(row[1], width)), component_id, len(neighbours[i])


def make_overlapping_texts():
    """Return near duplicates, sliding-window texts, exact duplicates and texts sharing a long header."""
    rng = random.Random(0)
    base, stream, header = (
        corpus.generate_text(length, length).split() for length in (90, 400, 50)
    )
    near_duplicates = [
        [w if rng.random() > 0.015 else "edit" for w in base] for _ in range(90)
    ]
    near_duplicates = [words[: rng.randint(60, 90)] for words in near_duplicates]
    windows = [stream[start : start + 60] for start in range(0, 300, 7)]
    with_header = [
        header + corpus.generate_text(100 + i, i).split() for i in range(1, 30)
    ]
    texts = [" ".join(words) for words in near_duplicates + windows + with_header]
    return (
        texts
        + [texts[0].upper(), "ONE", "two\twords"]
        + 40 * [corpus.generate_text(6, 30)]
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(cell_sets=8, hot_from=10, max_hot=60),
        JaccardJoin(width=2, percent=50, cell_shingles=1000),
    ],
)
def test_edge_case_and_overlapping_rows_match_brute_force(
    spark, without_broadcast, join
):
    texts = make_overlapping_texts()
    ids = random.Random(1).sample(range(100, 999), len(texts))
    rows = [*corpus.make_edge_case_rows(), *zip(ids, texts), (None, texts[3])]
    clusters = join.groups(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    corpus.assert_rows_equal(
        clusters, brute_force_clusters(rows, join.width, join.percent)
    )


def make_near_duplicates(count, edits, n_words=200):
    """Return a text and `count - 1` variants, each with k words replaced, k sampled from `edits`."""
    rng = random.Random(count)
    original = corpus.generate_text(9, n_words)
    texts = [original]
    for variant in range(1, count):
        words = original.split()
        for position in rng.sample(range(n_words), rng.choice(edits)):
            words[position] = f"edit{variant}"
        texts.append(" ".join(words))
    return texts


@pytest.fixture
def tiled_sets(spark, monkeypatch):
    """Return an accumulator that counts the shingle sets sent to tiles."""
    set_count = spark.sparkContext.accumulator(0)
    original_forest = jaccard._forest

    def forest_spy(tile, threshold_pct):
        set_count.add(len(tile))
        return original_forest(tile, threshold_pct)

    monkeypatch.setattr(jaccard, "_forest", forest_spy)
    return set_count


def test_counts_edges_between_close_duplicates_without_tiling(spark, tiled_sets):
    docs = corpus.documents(spark, enumerate(make_near_duplicates(1500, edits=[1, 2])))
    assert set(values(JaccardJoin().groups(docs), "component_id", "n_links")) == {
        (0, 1499)
    }
    assert tiled_sets.value == 0


def test_deduplicates_variants_connected_only_through_original_without_tiling(
    spark, tiled_sets
):
    docs = corpus.documents(
        spark, enumerate(reversed(make_near_duplicates(1500, edits=[5])))
    )
    assert values(JaccardJoin().keep_one_per_group(docs), "doc_id") == [0]
    assert tiled_sets.value == 0


def test_near_duplicates_at_varying_edit_distances_match_brute_force(spark, tiled_sets):
    texts = make_near_duplicates(250, edits=range(1, 9))
    stream = f"{texts[0]} {corpus.generate_text(10, 300)}".split()
    texts += texts[:20] + [
        " ".join(stream[start : start + 200]) for start in range(0, 300, 13)
    ]
    rows = list(enumerate(reversed(texts)))
    docs = corpus.documents(spark, rows)
    join = JaccardJoin(cell_sets=32)
    expected = list(brute_force_clusters(rows))
    corpus.assert_rows_equal(join.groups(docs), expected)
    assert values(join.keep_one_per_group(docs), "doc_id") == sorted(
        {row[2] for row in expected}
    )
    assert tiled_sets.value > 0


def test_sample_documents_match_sql(spark):
    clusters = queries.near_duplicate_groups(spark, get_sample_data_dir("sf0.01"))
    table = corpus.read_sample_table("sf0.01", "documents")
    corpus.assert_matches_sql(
        clusters, expected_sql.NEAR_DUPLICATE_GROUPS, documents=table
    )


def test_keeps_one_row_per_cluster_and_threshold_is_inclusive(spark):
    def make_prefix(seed, n_shingles):
        return corpus.generate_text(seed, n_shingles + 4)

    rows = [
        (2, make_prefix(0, 100)),
        (1, make_prefix(0, 75)),
        (3, make_prefix(1, 100)),
        (4, make_prefix(1, 74)),
    ]
    rows += [
        (5, "copy"),
        (5, "copy"),
        (5, "COPY"),
        (None, "copy"),
        (6, None),
        (7, ""),
        (None, "x"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated_df = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_bitmap_filter_has_no_false_negatives(percent):
    texts = [
        corpus.generate_text(seed, 5 + seed % 40, vocabulary=20) for seed in range(200)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), width=1)
    actual = {
        (i, j)
        for i, matches in shingle_sets.links(np.arange(200), None, percent)
        for j in matches
    }
    neighbours = find_neighbours(texts, 1, percent)
    assert actual == {(i, j) for i in range(200) for j in neighbours[i] if i < j}


def test_finds_connected_components_spanning_multiple_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 150)]
        + [(500, 500)]
    )
    edges_df = literal_table(spark, edges, "source long, target long")
    members = defaultdict(set)
    for node, component in components(edges_df, edges_per_task=60).collect():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(-149, 0)),
        list(range(151)),
    ]


def test_empty_table(spark):
    assert JaccardJoin().groups(corpus.documents(spark, [])).isEmpty()
