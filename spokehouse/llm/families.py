"""Partition shingle sets into candidate families so that no similar pair spans two families.

With size bands alone, each set would still be compared with a fixed fraction of the corpus. Prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006) prunes candidates with no false negatives: with all
shingles ordered by ascending frequency, two sets that are 75% similar share a shingle within about
the first quarter of each. A family is a connected component of sets that share prefix shingles.
Most sets have only unique shingles in their prefix and belong to no family, regardless of how much
boilerplate they share.

Shingles that occur in exactly the same sets are equivalent and are aggregated into one `cohort`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    from_binary,
    row_sums,
    run_offsets,
    sort_with_indices,
    is_run_start,
    to_binary,
)
from spokehouse.llm.components import components
from spokehouse.llm.frames import store
from spokehouse.llm.shingles import ShingleSets
from spokehouse.llm.words import iter_blocks
from spokehouse.operators.joins import join_dimension

POSTINGS_PER_BUCKET = 1 << 20
MIN_BUCKET_BITS = 8

# Additional hash bits that identify a shingle within its bucket. Key collisions can only add
# candidates, never drop them.
KEY_BITS = 32

# Added to the ranks of hot shingles so that they sort after all other shingles.
_HOT_FLAG = 1 << 62

_POSTINGS_SCHEMA = "bucket long, keys binary, holders binary"
_SHARED_SHINGLES_SCHEMA = "set_id long, frequency long, cohort long, n_shared long"


def find_candidate_families(
    texts: DataFrame,
    sets: DataFrame,
    hot_shingles: np.ndarray,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the `family` of each `set_id` that may be similar to another set.

    `sets` holds `n_shingles` and `n_confused` (key collisions) for each distinct set in `texts`.
    `hot_shingles` must be sorted by ascending frequency. Their postings are spread across buckets
    to avoid skew.
    """
    n_postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bucket_bits = max((n_postings // POSTINGS_PER_BUCKET).bit_length(), MIN_BUCKET_BITS)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_shingles)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_broadcast.value)
        for block in iter_blocks(batches):
            yield _build_postings(
                ShingleSets.of(block["text"], width).distinct(), hot_index, bucket_bits
            )

    shared_counts = (
        texts.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda key, postings: _shared(postings, key[0].as_py() >> bucket_bits > 0),
            _SHARED_SHINGLES_SCHEMA,
        )
        .groupBy("set_id", "frequency", "cohort")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    # The overlap of two sets is bounded by the shingle count from their rarest shared one onward.
    frequency_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("cohort")
    )
    max_overlap = F.sum("n_shared").over(frequency_desc_window) + F.col("n_confused")
    prefixes = store(
        shared_counts.join(sets.select("set_id", "n_shingles", "n_confused"), "set_id")
        .withColumn("in_prefix", 100 * max_overlap >= percent * F.col("n_shingles"))
        .where("in_prefix")
        .select("set_id", "cohort")
    )
    representatives = prefixes.groupBy("cohort").agg(F.min("set_id").alias("target"))
    edges = join_dimension(
        prefixes, representatives, "cohort", "inner"
    ).withColumnRenamed("set_id", "source")
    return components(edges).toDF("set_id", "family")


def count_key_collisions(sets: ShingleSets) -> np.ndarray:
    """Return an upper bound on the number of shingle key collisions within each set."""
    keys = sets.hashes >> (64 - MIN_BUCKET_BITS - KEY_BITS)
    return row_sums(~is_run_start(keys), sets.offsets, np.int64)


def _build_postings(
    sets: ShingleSets, hot_index: pd.Index, bucket_bits: int
) -> pa.RecordBatch:
    """Build (shingle key, set id) postings, packed into one row per bucket.

    Hot shingles are keyed by rank and assigned to a separate range of buckets by set id.
    """
    set_ids = np.repeat(sets.ids().view(np.uint64), sets.sizes)
    buckets = sets.hashes >> (64 - bucket_bits)
    keys = (sets.hashes >> (64 - bucket_bits - KEY_BITS)).astype("<u4")
    ranks = hot_index.get_indexer(sets.hashes)
    is_hot = ranks >= 0
    keys[is_hot], buckets[is_hot] = ranks[is_hot], (
        set_ids[is_hot] >> (64 - bucket_bits)
    ) + (1 << bucket_bits)
    buckets, order = sort_with_indices(buckets)
    bucket_offsets = run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].view(np.int64),
            "keys": to_binary(keys[order], bucket_offsets),
            "holders": to_binary(set_ids[order], bucket_offsets),
        }
    )


def _shared(postings: pa.Table, is_hot_bucket: bool) -> pa.Table:
    """Count a bucket's shingles per set and cohort, for cohorts shared by at least two sets."""
    keys = from_binary(postings["keys"], "<u4")[0].astype(np.uint64)
    set_ids, _ = from_binary(postings["holders"], "<i8")
    if is_hot_bucket:
        frequencies = cohorts = _HOT_FLAG + keys.view(np.int64)
    else:
        keys, order = sort_with_indices(keys)
        run_lengths = np.diff(run_offsets(keys))
        is_repeated = np.repeat(run_lengths > 1, run_lengths)
        keys = keys[is_repeated]
        set_ids = set_ids[order[is_repeated]]
        # Deduplicate postings, since a set that occurs in several blocks is emitted once per block.
        order = np.lexsort((set_ids, keys))
        order = order[is_run_start(keys[order]) | is_run_start(set_ids[order])]
        set_ids = set_ids[order]
        key_offsets = run_offsets(keys[order])
        run_lengths = np.diff(key_offsets)
        frequencies, cohorts = np.repeat(
            [run_lengths, row_sums(set_ids, key_offsets)], run_lengths, axis=1
        )
    rows = pa.table({"set_id": set_ids, "frequency": frequencies, "cohort": cohorts})
    grouped = rows.filter(frequencies > 1).group_by(
        rows.column_names, use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "n_shared"}
    )
