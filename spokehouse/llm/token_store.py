"""On-disk storage for a tokenized corpus, with Re-Pair compression and random access.

A store is a directory with two Parquet tables, so it works on any file system Spark supports.

- `shards` has one row per run of consecutive documents: their `doc_ids` and `doc_lengths`, and
  the fields of the `Grammar` that encodes their token ids. The shards written by one task form a
  `part`, and `offset` is the shard's token offset within that part.
- `manifest` maps each `part` to its global token offset, `start`. It is written last, so a store
  without a manifest is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import lengths_to_offsets, to_binary
from spokehouse.llm.frames import doc_id, text_or_empty, write_table
from spokehouse.llm.grammar import Grammar
from spokehouse.llm.tokenizing import BroadcastTokenizer
from spokehouse.llm.words import iter_blocks
from spokehouse.operators.joins import hot_key_salt, join_dimension

GRAMMAR_ARRAYS = ("symbols", "rules", "rule_lengths", "marks")
SHARD_SCHEMA = """
    offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>,
    first_rule long, symbols binary, rules binary, rule_lengths binary, marks binary
"""


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_bytes: int = 4 << 20,
    min_gain: float = 0.05,
) -> None:
    """Write each text's token ids followed by `end_id`, in ascending `doc_id` order.

    Each shard covers about `shard_bytes` of text, and its compression stops once a pass saves no
    more than the fraction `min_gain`. Fails rather than overwriting an existing store at `path`.

    A null or empty text is stored as just `end_id`, and long texts are never split across shards.
    Null ids sort first. Rows with duplicate ids are all written, adjacent but in unspecified
    order. Other columns are ignored, and an empty table produces an empty store.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in iter_blocks(batches, shard_bytes):
            ids, lengths = tokenizer.encoder().encode(block["text"], end_id)
            grammar = Grammar.compress(ids, min_gain)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "doc_lengths": [lengths],
                    "first_rule": [grammar.first_rule],
                    **{
                        name: [getattr(grammar, name).tobytes()]
                        for name in GRAMMAR_ARRAYS
                    },
                }
            )
            offset += len(ids)

    texts_df = docs.select(doc_id(), text_or_empty())
    sorted_df = (
        texts_df.withColumn("salt", hot_key_salt(texts_df, "doc_id"))
        .repartitionByRange("doc_id", "salt")
        .sortWithinPartitions("doc_id")
    )
    shards_df = sorted_df.mapInArrow(compress_partition, SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    parts_df = (
        write_table(shards_df, f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    # The unpartitioned window is safe because there is only one row per write task.
    start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    write_table(parts_df.withColumn("start", start), f"{path}/manifest")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every document in a store as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds little-endian unsigned 32-bit
    integers, including the end-of-document id.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            lengths = shard["doc_lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary(grammar.expand(0, offsets[-1]), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_shards(spark, path).mapInArrow(decode_documents, schema)


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids in `[start, stop)`, as one row of `start` and `ids` per overlapping shard.

    Only the rules that overlap the span are expanded. Out-of-range positions are ignored.
    """

    def decode_span(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            shard_start, span_start, span_stop = (
                shard[name].as_py() for name in ("start", "first", "last")
            )
            ids = grammar.expand(span_start - shard_start, span_stop - shard_start)
            yield pa.record_batch({"start": [span_start], "ids": [ids.tobytes()]})

    def filter_overlapping(df: DataFrame) -> DataFrame:
        span_start = F.greatest("start", F.lit(start))
        span_stop = F.least(F.col("start") + F.col("n_ids"), F.lit(stop))
        return df.withColumns({"first": span_start, "last": span_stop}).filter(
            "first < last"
        )

    parts_df = filter_overlapping(spark.read.parquet(f"{path}/manifest"))
    min_part, max_part = parts_df.agg(F.min("part"), F.max("part")).first()
    shards_df = read_shards(spark, path).filter(
        F.col("part").between(min_part, max_part)
    )
    return filter_overlapping(shards_df).mapInArrow(
        decode_span, "start long, ids binary"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's compressed shards, adding each one's global token offset as `start`."""
    manifest_df = spark.read.parquet(f"{path}/manifest").select("part", "start")
    shards_df = join_dimension(
        spark.read.parquet(f"{path}/shards"), manifest_df, "part", "inner"
    )
    return shards_df.withColumn("start", F.col("start") + F.col("offset"))


def _iter_shard_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            arrays = (
                np.frombuffer(shard[name].as_py(), "<u4") for name in GRAMMAR_ARRAYS
            )
            yield shard, Grammar(shard["first_rule"].as_py(), *arrays)
