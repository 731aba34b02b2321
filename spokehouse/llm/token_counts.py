"""Count tokens per document without materializing each document's token ids.

A tokenizer first splits text into pre-tokens and never merges across their boundaries. Each
distinct pre-token in the corpus is therefore encoded once, and a document's count is the sum of
frequency times token count over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import offsets_to_row_indices, row_sums, run_offsets
from spokehouse.llm.frames import (
    doc_id,
    approx_most_frequent,
    row_key,
    store,
    text_or_empty,
)
from spokehouse.llm.pre_tokens import byte_level_pre_tokens, get_special_tokens
from spokehouse.llm.tokenizing import BroadcastTokenizer
from spokehouse.llm.words import Words, iter_blocks
from spokehouse.operators.joins import join_dimension

_PRE_TOKEN_COUNT_SCHEMA = "pre_token string, hash long, occurrences long"
_SUBTOTAL_SCHEMA = """
    doc_id long, row_key long, n_bytes long, common_tokens long,
    rare array<struct<pre_token: string, frequency: long>>
"""


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_rows: int = 300_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`.

    Counts match the `tokenizers` file at `tokenizer_path`, with no special tokens added and no
    truncation. A special token's string within a text counts as one token. The tokenizer must
    either be plain byte-level or drop whitespace.

    The `broadcast_rows` most frequent pre-tokens are broadcast and joined map-side on their 64-bit
    hashes. This removes the hot keys from the shuffle join on the remaining pre-tokens.

    Null and empty texts have 0 bytes and 0 tokens, and long texts are counted in full. Null and
    duplicate ids pass through, with one result per input row. Other columns are ignored.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    pre_tokenize = Words.of
    if not tokenizer.encoder().drops_white_space:
        pre_tokenize = partial(
            byte_level_pre_tokens, special=get_special_tokens(tokenizer.definition)
        )
    texts_df = docs.select(
        doc_id(), row_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_pre_tokens(pre_tokenize(block["text"]))
            for block in iter_blocks(batches)
        )

    vocab_df = store(
        _build_vocabulary(
            texts_df.select("text").mapInArrow(
                count_pre_tokens, _PRE_TOKEN_COUNT_SCHEMA
            ),
            tokenizer,
        )
    )
    common_df = approx_most_frequent(vocab_df, "occurrences", broadcast_rows).select(
        "hash", "n_pieces"
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_df.toArrow())

    def compute_subtotals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_vocab = broadcast_vocab.value.to_pandas().set_index("hash")["n_pieces"]
        return (
            _compute_subtotals(block, pre_tokenize(block["text"]), common_vocab)
            for block in iter_blocks(batches)
        )

    subtotals_df = store(texts_df.mapInArrow(compute_subtotals, _SUBTOTAL_SCHEMA))
    rare_df = subtotals_df.select("row_key", F.inline("rare")).join(
        vocab_df, "pre_token"
    )
    # Duplicate rows share a row key and each adds to its sum, so divide by the number of copies.
    rare_totals_df = (
        subtotals_df.selectExpr("row_key", "1 AS copies", "0 AS pieces")
        .union(rare_df.selectExpr("row_key", "0", "frequency * n_pieces"))
        .groupBy("row_key")
        .agg(F.expr("sum(pieces) DIV sum(copies) AS rare_tokens"))
    )
    return join_dimension(
        subtotals_df.drop("rare"), rare_totals_df, "row_key"
    ).selectExpr("doc_id", "n_bytes", "common_tokens + rare_tokens AS n_tokens")


def _count_pre_tokens(pre_tokens: Words) -> pa.RecordBatch:
    pre_token_ids, hashes, occurrences = pre_tokens.distinct()
    return pa.record_batch(
        {
            "pre_token": pre_tokens.strings(occurrences),
            "hash": hashes.view(np.int64),
            "occurrences": np.bincount(pre_token_ids),
        }
    )


def _build_vocabulary(
    partial_counts: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encoder().encode_each(pre_tokens.to_pylist())[1])

    agg_exprs = F.min("hash").alias("hash"), F.sum("occurrences").alias("occurrences")
    return (
        partial_counts.groupBy("pre_token")
        .agg(*agg_exprs)
        .withColumn("n_pieces", count_pieces("pre_token"))
    )


def _compute_subtotals(
    block: pa.RecordBatch, pre_tokens: Words, common_vocab: pd.Series
) -> pa.RecordBatch:
    """Return each document's token count from `common_vocab` and its rare pre-token frequencies."""
    pre_token_ids, hashes, occurrences = pre_tokens.distinct()
    packed_keys = np.sort(
        offsets_to_row_indices(pre_tokens.offsets) << 32 | pre_token_ids
    )
    runs = run_offsets(packed_keys)
    doc_pre_token_ids = packed_keys.take(runs[:-1]) & 0xFFFFFFFF
    frequencies = np.diff(runs)
    offsets = np.searchsorted(runs, pre_tokens.offsets)
    piece_counts = (
        common_vocab.reindex(hashes.view(np.int64), fill_value=-1)
        .to_numpy()
        .take(doc_pre_token_ids)
    )
    rare_indices = np.flatnonzero(piece_counts < 0)
    rare_batch = pa.record_batch(
        {
            "pre_token": pre_tokens.strings(
                occurrences[doc_pre_token_ids[rare_indices]]
            ),
            "frequency": frequencies[rare_indices],
        }
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            "common_tokens": row_sums(
                frequencies * np.maximum(piece_counts, 0), offsets
            ),
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(offsets), rare_batch.to_struct_array()
            ),
        }
    )
