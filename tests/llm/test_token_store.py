from __future__ import annotations

import random
import string
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spokehouse.llm import queries, tokenizing
from spokehouse.llm.grammar import Grammar
from spokehouse.llm.recipes import WORD_VOCABULARY
from spokehouse.llm.token_store import (
    read_documents,
    read_shards,
    read_span,
    write_token_store,
)
from spokehouse.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm import corpus
from tests.support import get_sample_data_dir, setting


def encode_with_eos(text):
    return [*corpus.get_reference_token_ids(WORD_VOCABULARY, text), 1]


def write(docs, path, **options):
    write_token_store(
        docs, str(path), resolve_tokenizer_path(WORD_VOCABULARY), end_id=1, **options
    )
    return str(path)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.integers(1, 30), st.data())
def test_grammar_round_trips_any_span(motif, repeats, data):
    noise = np.random.default_rng(repeats).integers(0, 9, 30 * len(motif))
    ids = np.array([*motif * repeats, *noise], np.uint32)
    grammar = Grammar.compress(ids, min_gain=0)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])


def test_most_frequent_pair_becomes_a_rule():
    grammar = Grammar.compress(np.array([1, 2, 3, 1, 2, 4, 1, 2, 0, 1, 2]), min_gain=0)
    assert grammar.symbols.tolist() == [5, 3, 5, 4, 5, 0, 5]
    assert (grammar.rules.tolist(), grammar.rule_lengths.tolist()) == ([1, 2], [2])


@pytest.mark.parametrize("motif", [[7], list(range(100))])
def test_repeated_sequences_compress_to_few_symbols(motif):
    grammar = Grammar.compress(np.array(motif * 1024), min_gain=0.05)
    assert len(grammar.symbols) < 20 and len(grammar.rule_lengths) < len(motif) + 20


def test_encoder_matches_reference_tokenizer_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 100)
    encoder = Encoder(Path(resolve_tokenizer_path(WORD_VOCABULARY)).read_text())
    for text in 2 * corpus.EDGE_CASE_TEXTS:
        ids, lengths = encoder.encode(pa.array([text, "one"], pa.string()), end_id=1)
        assert ids.tolist() == encode_with_eos(text) + encode_with_eos("one")
        assert lengths.tolist() == [len(encode_with_eos(text)), 2]


@pytest.mark.parametrize("ignores_case", [True, False])
def test_encoder_matches_reference_tokenizer_on_word_variants(ignores_case):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    if not ignores_case:
        tokenizer.normalizer = None
    rng = random.Random(0)
    alphabet = [
        *map(chr, range(0xBF, 0x101)),
        *string.punctuation,
        *"aJs.'1\u030c" * 9,
        *" " * 40,
    ]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(2000)]
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(texts), end_id=1)
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [
        token for encoding in encodings for token in (*encoding.ids, 1)
    ]


def test_stored_token_digests_match_sample_documents(spark):
    digests = queries.stored_token_digests(spark, get_sample_data_dir("sf0.001"))
    assert digests.dtypes == [
        (c, "bigint") for c in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    encoded = {
        row[0]: encode_with_eos(row[1])
        for row in sorted(corpus.read_sample_documents("sf0.001"))
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), corpus.checksum(ids))
        for doc_id, ids in encoded.items()
    ]
    corpus.assert_rows_equal(digests, expected)


def test_edge_case_rows_round_trip_in_order_and_support_random_access(spark, tmp_path):
    rows = corpus.make_edge_case_rows() + [
        (200 - i, corpus.generate_text(i, 80, vocabulary=9)) for i in range(90)
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        path = write(docs, tmp_path / "store", shard_bytes=1500)
    partition_ids = [
        shard.part for shard in read_shards(spark, path).select("part").collect()
    ]
    assert 1 < len(set(partition_ids)) < len(partition_ids)

    stored_rows = read_documents(spark, path).orderBy("start").collect()
    actual = [(row.doc_id, corpus.unpack_token_ids(row.ids)) for row in stored_rows]
    assert sorted(actual, key=repr) == sorted(
        ((r[0], encode_with_eos(r[1])) for r in rows), key=repr
    )
    non_null_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [doc_id for doc_id, _ in actual] == [None, None, *non_null_doc_ids]
    assert [r.start for r in stored_rows[1:]] == list(
        accumulate(r.n_tokens for r in stored_rows[:-1])
    )

    token_stream = [token for _, ids in actual for token in ids]
    for start, stop in [
        (0, 1),
        (50_000, 50_017),
        (len(token_stream) - 5000, len(token_stream) + 9),
        (5, 5),
    ]:
        chunks = sorted(read_span(spark, path, start, stop).collect())
        assert [
            t for chunk in chunks for t in corpus.unpack_token_ids(chunk.ids)
        ] == token_stream[start:stop]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    path = write(corpus.documents(spark, []), tmp_path / "store")
    assert read_documents(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write(corpus.documents(spark, [(1, "text")]), path)
