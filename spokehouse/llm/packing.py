"""Cost-balanced packing of documents into training sequences.

Attention cost is quadratic in document length, so two full sequences can have very different
runtimes, and a training step waits for the slowest one. To balance the load, documents are assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import lengths_to_offsets, row_sums, run_offsets, to_binary
from spokehouse.llm.frames import doc_id, row_key, text_or_empty
from spokehouse.llm.tokenizing import BroadcastTokenizer
from spokehouse.llm.words import ROW_BYTES
from spokehouse.operators.joins import hot_key_salt

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, cost double, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


@dataclass(frozen=True)
class CostModel:
    """Estimated compute cost of a piece with `n` tokens: `linear * n + quadratic * n * n`."""

    linear: float = 1.0
    quadratic: float = 1 / 8192

    def of(self, n_tokens: np.ndarray | int) -> np.ndarray | float:
        return n_tokens * (self.linear + self.quadratic * n_tokens)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 4096,
    cost: CostModel = CostModel(),
    shard_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per sequence.

    Each row has `sequence_id`, `n_tokens`, `cost`, `ids` and an ordered array of `pieces`. Each
    document is encoded as its token ids followed by `end_id`, and every token belongs to exactly
    one piece. `ids` holds little-endian uint32 values, padded to `capacity` unless `n_tokens` is a
    power of two. Documents are partitioned by a seeded hash into shards of about `shard_bytes` of
    text. Shards are packed independently, each leaving less than one sequence of unused capacity.

    Null or empty text is encoded as just `end_id`, and long texts span as many sequences as needed.
    Duplicate rows are all packed, and null ids pass through. Documents of equal length are ordered
    by id and text. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(doc_id(), text_or_empty())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    shard_hash = F.xxhash64(F.lit(seed), row_key(), hot_key_salt(texts, "doc_id"))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_lengths = tokenizer.encoder().encode(shard["text"], end_id)
        assignments = np.array(sorted(assign_to_sequences(doc_lengths, capacity, cost)))
        sequence_idx, offset, doc_idx, start, length = assignments.T
        piece_offsets = run_offsets(sequence_idx)
        n_tokens = row_sums(length, piece_offsets)
        buffer_offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        )
        packed = np.full(buffer_offsets[-1], pad_id, "<u4")
        copy_ranges = np.stack(
            [
                lengths_to_offsets(doc_lengths)[doc_idx] + start,
                buffer_offsets[sequence_idx] + offset,
                length,
            ]
        )
        for source, target, count in copy_ranges.T.tolist():
            packed[target : target + count] = token_ids[source : source + count]
        pieces = pa.record_batch(
            {
                "doc_id": shard["doc_id"].combine_chunks().take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "offset": offset,
            }
        )
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "cost": row_sums(cost.of(length), piece_offsets, np.float64),
                "ids": to_binary(packed, buffer_offsets),
                "pieces": pa.ListArray.from_arrays(
                    piece_offsets, pieces.to_struct_array()
                ),
            }
        )

    shard_id = F.pmod(shard_hash, F.lit(math.ceil(total_bytes / shard_bytes)))
    return (
        texts.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its token `ids` and `ids_crc32` checksum.

    `start` is the piece's token offset within its document, and `offset` within its sequence.
    """
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    token_ids = F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    return pieces.select(
        *("doc_id", "start", "length", F.crc32(token_ids).alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", token_ids.alias("ids")),
    )


def assign_to_sequences(
    doc_lengths: np.ndarray, capacity: int, cost: CostModel
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign documents to the minimum number of sequences.

    Yields (sequence index, offset, document index, start, length) for each piece. Documents longer
    than `capacity` are first split into full dedicated sequences and a remainder. If a document or
    remainder fits in no sequence, it fills the one with the most free space and the rest is
    reassigned.
    """
    n_full_sequences, remainders = np.divmod(doc_lengths, capacity)
    free_space = np.full(math.ceil(remainders.sum() / capacity), capacity)
    costs = np.zeros(len(free_space))
    for doc_idx in np.argsort(-remainders, kind="stable").tolist():
        remaining = int(remainders[doc_idx])
        doc_length = int(doc_lengths[doc_idx])
        while remaining:
            sequence_idx = int(
                np.where(free_space >= remaining, costs, np.inf).argmin()
            )
            if free_space[sequence_idx] < remaining:
                sequence_idx = int(free_space.argmax())
            available = int(free_space[sequence_idx])
            length = min(remaining, available)
            yield sequence_idx, capacity - available, doc_idx, doc_length - remaining, length
            free_space[sequence_idx] -= length
            costs[sequence_idx] += cost.of(length)
            remaining -= length
    sequence_idx = len(free_space)
    for doc_idx in np.flatnonzero(n_full_sequences).tolist():
        for start in range(0, n_full_sequences[doc_idx] * capacity, capacity):
            yield sequence_idx, 0, doc_idx, start, capacity
            sequence_idx += 1
