"""Score a corpus with an n-gram language model trained on the same corpus.

The model is unpruned, so it grows with the corpus and is never collected on a single node.

1. Documents are batched into token blocks of a few megabytes, identified by the `tape` column.
2. Each block's distinct n-grams and their training counts are hash-partitioned into buckets. Each
   bucket sums the counts and returns the totals. A block emits each n-gram only once, regardless
   of its frequency, which avoids hot keys.
3. Each block uses the totals to build and traverse the part of the automaton that it can reach.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    row_sums,
    run_offsets,
    to_binary,
)
from spokehouse.llm.automaton import END_TOKEN, Automaton, Smoothing, TokenBlock
from spokehouse.llm.frames import doc_id, store, text_or_empty
from spokehouse.llm.words import LOWERCASE_TABLE, Words, iter_blocks

_TOKEN_BLOCK_SCHEMA = """
    doc_ids array<long>, held_out array<boolean>, n_tokens long, tokens binary, token_hashes binary
"""
_COUNT_REQUEST_SCHEMA = "bucket long, tape long, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "bucket long, tape long, totals binary, bucket_tokens long, bucket_grams long"
)
_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    *,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    tape_bytes: int = 2 << 20,
    bucket_tokens: int = 1 << 19,
) -> DataFrame:
    """Score every row of `docs` with a model trained on the rows where `held_out` is not true.

    Tokens are the words with A-Z lowercased, followed by one end token. The result has `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under the add-one unigram model), `score` (log10 probability under the model of the
    given `order`) and `perplexity`. To score one corpus with a model trained on another, union
    them and mark the first as held out.

    Each task holds one token block of about `tape_bytes` of text, or one bucket of about
    `bucket_tokens` n-grams. Each block sends one row to each bucket, so for a large corpus increase
    both as memory allows.

    Null or empty texts consist of the end token only, and long texts are not truncated. Duplicate
    rows are all counted and scored, and null ids pass through. If there are no training rows, every
    score is 0. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    texts = docs.select(
        doc_id(), text_or_empty(), held_out.eqNullSafe(True).alias("held_out")
    )
    encoded = texts.mapInArrow(
        lambda batches: map(_encode_token_block, iter_blocks(batches, tape_bytes)),
        _TOKEN_BLOCK_SCHEMA,
    )
    token_blocks = store(encoded.withColumn("tape", F.monotonically_increasing_id()))
    n_buckets = math.ceil(
        (token_blocks.agg(F.sum("n_tokens")).first()[0] or 1) / bucket_tokens
    )
    responses_by_order = [
        _count_ngrams(token_blocks, n, n_buckets).withColumn("order", F.lit(n))
        for n in range(1, order + 1)
    ]
    unigram_stats = (
        responses_by_order[0]
        .select("bucket", "bucket_tokens", "bucket_grams")
        .distinct()
    )
    totals = unigram_stats.agg(F.sum("bucket_tokens"), F.sum("bucket_grams")).first()
    train_tokens, vocab_size = (total or 0 for total in totals)
    unigram_denominator = train_tokens + vocab_size + 1

    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        token_block, block_responses = _decode_token_block(
            row
        ), block_responses.sort_by("bucket")
        counts = [
            _decode_leb128(block_responses.filter(pc.field("order") == n)["totals"])
            for n in range(1, order + 1)
        ]
        weights = Automaton(
            token_block, counts, unigram_denominator, smoothing
        ).traverse(token_block.tokens)
        unigrams = token_block.grams(1)
        train_counts = np.zeros(len(token_block.tokens))
        train_counts[unigrams.ends] = np.repeat(counts[0], np.diff(unigrams.runs))
        offsets = np.flatnonzero(token_block.tokens == END_TOKEN) + 1
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "held_out": row["held_out"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(train_counts > 0, offsets, np.int64),
                "train_tokens": np.full(len(offsets) - 1, train_tokens),
                "base_score": row_sums(
                    np.log10((train_counts + 1) / unigram_denominator), offsets
                ),
                "score": row_sums(weights, offsets),
            }
        )

    responses = reduce(DataFrame.union, responses_by_order).select(
        "tape", "order", "bucket", "totals"
    )
    scores = (
        token_blocks.groupBy("tape")
        .cogroup(responses.groupBy("tape"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def _encode_token_block(block: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(block["text"], LOWERCASE_TABLE)
    word_ids, hashes, _ = words.distinct()
    tokens = np.insert(word_ids + 1, words.offsets, END_TOKEN).astype("<u4")
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "held_out": pa.ListArray.from_arrays([0, len(block)], block["held_out"]),
            "n_tokens": [len(tokens)],
            # Split into byte planes, least significant first, so the zero high bytes compress well.
            "tokens": [tokens.view("u1").reshape(-1, 4).T.tobytes()],
            "token_hashes": [np.insert(hashes, END_TOKEN, ~GOLDEN_RATIO_64).tobytes()],
        }
    )


def _decode_token_block(row: pa.Table | pa.RecordBatch) -> TokenBlock:
    byte_planes, _ = from_binary(row["tokens"], "u1")
    tokens = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
    return TokenBlock(tokens, from_binary(row["token_hashes"], "<u8")[0])


def _count_ngrams(token_blocks: DataFrame, order: int, n_buckets: int) -> DataFrame:
    """Return global training counts for the n-grams of each block and bucket, by ascending hash."""

    def emit_count_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            token_block = _decode_token_block(row)
            held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
            doc_lengths = np.diff(np.flatnonzero(token_block.tokens == END_TOKEN))
            train_mask = np.append(False, np.repeat(~held_out, doc_lengths))
            ngrams = token_block.grams(order)
            bucket_ids = ((ngrams.hashes >> 32) * n_buckets >> 32).view(np.int64)
            bucket_offsets = run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "tape": pa.repeat(row["tape"][0], len(bucket_offsets) - 1),
                    "hashes": to_binary(ngrams.hashes, bucket_offsets),
                    "counts": _encode_leb128(
                        row_sums(train_mask[ngrams.ends], ngrams.runs, np.int64),
                        bucket_offsets,
                    ),
                }
            )

    requests = token_blocks.drop("doc_ids").mapInArrow(
        emit_count_requests, _COUNT_REQUEST_SCHEMA
    )
    return store(
        requests.groupBy("bucket").applyInArrow(
            _aggregate_bucket_counts, _COUNT_RESPONSE_SCHEMA
        )
    )


def _aggregate_bucket_counts(requests: pa.Table) -> pa.Table:
    hashes, request_offsets = from_binary(requests["hashes"], "<u8")
    sort_indices = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[sort_indices])
    ngram_counts = row_sums(
        _decode_leb128(requests["counts"])[sort_indices], hash_offsets
    )
    totals = np.empty(len(sort_indices), np.int64)
    totals[sort_indices] = np.repeat(ngram_counts, np.diff(hash_offsets))
    return pa.table(
        {
            "bucket": requests["bucket"],
            "tape": requests["tape"],
            "totals": _encode_leb128(totals, request_offsets),
            "bucket_tokens": np.full(len(requests), ngram_counts.sum()),
            "bucket_grams": np.full(len(requests), np.count_nonzero(ngram_counts)),
        }
    )


def _encode_leb128(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of counts as LEB128 varints (seven bits per byte). Nearly all fit in one byte."""
    byte_lengths = np.ones(len(counts), np.int64)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        byte_lengths += counts >= 1 << shift
    byte_offsets = np.append(0, np.cumsum(byte_lengths))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = counts > 127
        data[positions] = (counts & 127) | (has_more << 7)
        positions = positions[has_more] + 1
        counts = counts[has_more] >> 7
    return to_binary(data, byte_offsets[offsets])


def _decode_leb128(column: pa.ChunkedArray) -> np.ndarray:
    data, _ = from_binary(column, "u1")
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while len(pending_indices):
        has_more = data[positions - 1] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
        counts[pending_indices] = (counts[pending_indices] << 7) | (
            data[positions] & 127
        )
    return counts
