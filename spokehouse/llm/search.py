"""Exact top-k inner product search, using one M-tree per shard of vectors.

The index is a table of pages. A search cogroups each query block with each shard's pages, so a
task holds one bounded shard and one bounded block. The per-shard top-k results are then merged.
"""

from __future__ import annotations

import math
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import store
from spokehouse.llm.metric_tree import NO_SCORE, Page, BestFirstSearch, bulk_load
from spokehouse.operators.joins import hot_key_salt

PAGE_SCHEMA = """
    shard int, page long, ids array<long>, vectors array<long>, lifts array<double>,
    parent_distances array<double>, radii array<double>, children array<long>
"""
_MATCH_COLUMNS = ["query_id", "query_key", "vec_id", "score"]


def quantize(
    embeddings: DataFrame, scale: int, embedding_col: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and a `vector` with each component `x` quantized to `floor(scale * x)`.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    embedding = F.col(embedding_col).cast("array<double>")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.isnotnull(
        "vec_id"
    )
    vector = F.transform(embedding, lambda x: F.floor(scale * x))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, page_size: int = 256
) -> DataFrame:
    """Build a materialized table of M-tree pages from all rows of `vec_id` and integer `vector`.

    Rows are hash-partitioned by id, so even a heavily duplicated vector spreads evenly over shards.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        pages = bulk_load(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size
        )
        page_records = [
            {name: values.ravel() for name, values in asdict(page).items()}
            for page in pages
        ]
        table = pa.Table.from_pylist(page_records).append_column(
            "page", pa.array(range(len(pages)))
        )
        return table.append_column("shard", pa.repeat(key[0], len(pages)))

    sharded_df, _ = _assign_hash_groups(vectors, "shard", shard_rows)
    return store(sharded_df.groupBy("shard").applyInArrow(build_shard, PAGE_SCHEMA))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 1024
) -> DataFrame:
    """Return each query's top `k` indexed rows by inner product, excluding rows with its own id.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id,
    and a query with fewer than `k` candidates returns them all. Shorter vectors are zero-padded.
    Duplicate indexed rows are ranked separately, whereas queries are deduplicated. The result is
    empty if there are no queries or the index is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_shard(page_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(page_rows) or not len(query_block):
            return pa.table(
                [np.empty(0, np.int64)] * len(_MATCH_COLUMNS), names=_MATCH_COLUMNS
            )
        pages = _deserialize_pages(page_rows)
        query_ids = query_block["vec_id"].to_numpy()
        n_dims = pages[0].vectors.shape[1]
        matches = BestFirstSearch(
            query_ids, _to_matrix(query_block["vector"], n_dims)[:, :n_dims], k
        ).run(pages)
        hits = np.nonzero(matches.scores > NO_SCORE)
        query_keys = query_block.select(["vec_id", "query_key"]).take(hits[0])
        return pa.table(
            [*query_keys.columns, matches.ids[hits], matches.scores[hits]],
            names=_MATCH_COLUMNS,
        )

    distinct_queries_df = store(queries.select("vec_id", "vector").distinct())
    blocks_df, n_blocks = _assign_hash_groups(distinct_queries_df, "block", block_rows)
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    shard_queries_df = blocks_df.select(
        "*", F.xxhash64("vector").alias("query_key"), _explode_range("shard", n_shards)
    )
    candidates_df = (
        index.select("*", _explode_range("block", n_blocks))
        .groupBy("shard", "block")
        .cogroup(shard_queries_df.groupBy("shard", "block"))
        .applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_hash_groups(
    vectors: DataFrame, group_col: str, rows_per_group: int
) -> tuple[DataFrame, int]:
    n_groups = max(math.ceil(vectors.count() / rows_per_group), 1)
    group_id = F.pmod(
        F.xxhash64("vec_id", hot_key_salt(vectors, "vec_id")), F.lit(n_groups)
    )
    return (
        vectors.select("vec_id", "vector", group_id.cast("int").alias(group_col)),
        n_groups,
    )


def _explode_range(output_col: str, count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(output_col)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    if np.linalg.norm(matrix, axis=1).max() >= 2**31:
        raise OverflowError(
            "A vector is too long for its inner products to fit in 64 bits."
        )
    return matrix


def _deserialize_pages(page_rows: pa.Table) -> list[Page]:
    pages = []
    for row in page_rows.sort_by("page").to_struct_array():
        arrays = {
            field.name: row[field.name].values.to_numpy() for field in fields(Page)
        }
        arrays["vectors"] = arrays["vectors"].reshape(len(arrays["ids"]), -1)
        pages.append(Page(**arrays))
    return pages
