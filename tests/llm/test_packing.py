from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.packing import (
    CostModel,
    assign_to_sequences,
    pack_sequences,
    explode_pieces,
)
from spokehouse.llm.recipes import BYTE_VOCABULARY, WORD_VOCABULARY
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpus
from tests.support import get_sample_data_dir


def get_contiguous_lengths(spans_by_key):
    """Return each key's total length, asserting its (start, length) spans are contiguous from 0."""
    total_lengths = {}
    for key, spans in spans_by_key.items():
        starts, lengths = zip(*sorted(spans))
        *expected_starts, total_lengths[key] = accumulate(lengths, initial=0)
        assert list(starts) == expected_starts and min(lengths) > 0
    return total_lengths


def assert_valid_packing(pieces, rows, capacity=4096):
    """Validate pieces against documents with unique IDs and return the padding fraction."""
    token_ids_by_doc = {
        row[0]: [*corpus.get_reference_token_ids(WORD_VOCABULARY, row[1]), 2]
        for row in rows
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == corpus.checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert get_contiguous_lengths(by_document) == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = get_contiguous_lengths(by_sequence).values()
    assert max(sequence_lengths) <= capacity
    return 1 - sum(sequence_lengths) / (capacity * len(sequence_lengths))


def test_assigns_to_lowest_cost_sequence_with_enough_capacity():
    quadratic_cost = CostModel(linear=0, quadratic=1)
    assignments = assign_to_sequences(np.array([3, 6, 4, 2, 4]), 10, quadratic_cost)
    assert sorted(assignments) == [
        (0, 0, 1, 0, 6),
        (0, 6, 0, 0, 3),
        (1, 0, 2, 0, 4),
        (1, 4, 4, 0, 4),
        (1, 8, 3, 0, 2),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1), st.integers(1, 20))
def test_assigns_every_token_once_using_fewest_sequences(lengths, capacity):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for sequence, offset, document, start, n in assign_to_sequences(
        np.array(lengths), capacity, CostModel()
    ):
        by_document[document].append((start, n))
        by_sequence[sequence].append((offset, n))
    assert get_contiguous_lengths(by_document) == dict(enumerate(lengths))
    assert max(get_contiguous_lengths(by_sequence).values()) <= capacity
    assert sorted(by_sequence) == list(range(-(-sum(lengths) // capacity)))


def test_balances_costs_better_than_sequential_packing():
    lengths = np.random.default_rng(0).integers(10, 1500, 2000)
    sequence_ids, *_, piece_lengths = np.array(
        list(assign_to_sequences(lengths, 4096, CostModel()))
    ).T
    balanced_costs = np.bincount(sequence_ids, CostModel().of(piece_lengths))
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 4096))
    sequential_costs = np.bincount(
        boundaries[:-1] // 4096, CostModel().of(np.diff(boundaries))
    )[:-1]
    assert balanced_costs.max() - balanced_costs.mean() < 0.6 * (
        sequential_costs.max() - sequential_costs.mean()
    )


def test_packs_sample_documents_with_low_padding(spark):
    pieces = queries.packed_pieces(spark, get_sample_data_dir("sf0.001"))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert pieces.dtypes == [(name, "bigint") for name in columns]
    assert (
        assert_valid_packing(pieces.collect(), corpus.read_sample_documents("sf0.001"))
        < 0.025
    )


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_packs_edge_case_rows_across_shards(spark, vocabulary):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    sequences = pack_sequences(
        docs,
        resolve_tokenizer_path(vocabulary),
        end_id=2,
        pad_id=9,
        capacity=100,
        shard_bytes=40_000,
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in explode_pieces(sequences).collect()
        for i, token in enumerate(corpus.unpack_token_ids(piece.ids))
    )
    encoded = [
        (row[0], [*corpus.get_reference_token_ids(vocabulary, row[1]), 2])
        for row in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *t) for doc_id, ids in encoded for t in enumerate(ids)
    )
    packed = sequences.collect()
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    for sequence in packed:
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert (
            corpus.unpack_token_ids(sequence.ids)[sequence.n_tokens :] == [9] * padding
        )


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(i, corpus.generate_text(i, 20)) for i in range(60)]
    baseline, reordered = (
        pack_sequences(
            docs, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2, shard_bytes=3000
        ).collect()
        for docs in (
            corpus.documents(spark, rows, 1),
            corpus.documents(spark, rows[::-1], 5),
        )
    )
    assert sorted(baseline) == sorted(reordered)


def test_empty_table(spark):
    docs = corpus.documents(spark, [])
    assert pack_sequences(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2
    ).isEmpty()
