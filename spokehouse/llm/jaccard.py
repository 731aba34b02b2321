"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, so exact duplicates add no further work.
2. Sets that may have a match are partitioned into candidate families (see `families`).
3. Each family is split into size bands, so that links only occur within a band or between adjacent
   bands. Each band is split into cells of bounded size, and a pair of cells forms a tile.
4. Within a tile, bitmap signatures give an upper bound on each overlap, and the remaining pairs are
   intersected as sorted arrays (see `shingles`). Each pair belongs to exactly one tile.
5. Each tile returns link counts and a spanning forest instead of the matching pairs.
6. In large groups of near-duplicates, tiles whose result follows from the triangle inequality are
   counted without being materialized (see `zones`).

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm import zones
from spokehouse.llm.arrays import from_binary, run_offsets, to_binary
from spokehouse.llm.components import components
from spokehouse.llm.families import count_key_collisions, find_candidate_families
from spokehouse.llm.frames import (
    doc_id,
    approx_most_frequent,
    row_key,
    store,
    text_or_empty,
)
from spokehouse.llm.shingles import ShingleSets
from spokehouse.llm.words import iter_blocks, map_blocks
from spokehouse.operators.joins import join_dimension

# A block reports a shingle as a hot key candidate if it occurs in at least this many distinct sets.
LOCALLY_FREQUENT = 3

_SUMMARIES = """
    doc_id long, row_key long, set_id long, n_shingles long, n_confused long,
    frequent array<struct<shingle: long, n_sets: long>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles are at least `percent` similar.

    The other fields limit memory use and do not affect the result. A cell holds at most about
    `cell_sets` sets and `cell_shingles` shingles. To avoid skew, up to `max_hot` of the most frequent
    shingles occurring in at least `hot_from` sets are broadcast and spread across tasks.
    """

    width: int = 5
    percent: int = 75
    cell_sets: int = 256
    cell_shingles: int = 1_000_000
    hot_from: int = 1000
    max_hot: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100.")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

        `component_id` is the smallest id in the row's connected component, including its own.
        `n_links` counts the other rows it links to directly. The `percent` threshold is inclusive.

        A text with fewer than `width` words forms one shingle, null or blank texts have no links,
        and long texts are not truncated. Duplicate rows link to each other. Rows with a null id link
        normally but never supply the component id. Other columns are ignored.
        """
        classified = self._classified(docs, count_links=True)
        return classified.select("doc_id", "n_shingles", "component_id", "n_links")

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs` to one row per component, keeping the smallest id and all columns.

        Documents with no words are kept, but are still deduplicated on id and text.
        """
        classified = self._classified(docs, count_links=False)
        canonical_keys = store(
            classified.filter("keeper = row_key").select("row_key").distinct()
        )
        unique_docs = docs.select(
            row_key(), F.struct("*").alias("document")
        ).dropDuplicates(["row_key"])
        return unique_docs.join(canonical_keys, "row_key", "left_semi").select(
            "document.*"
        )

    def _classified(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Assign each row to its duplicate group.

        If `count_links` is false, `n_links` only indicates whether the row has any links.
        """
        texts = docs.select(doc_id(), row_key(), text_or_empty())
        summarize = partial(_summarize_shingle_sets, width=self.width)
        summaries = store(
            texts.mapInArrow(
                lambda batches: map(summarize, iter_blocks(batches)), _SUMMARIES
            )
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_nameless"), "doc_id", "row_key"
        )
        sets = store(
            summaries.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(
                F.min("n_confused").alias("n_confused"),
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first"),
            )
        )
        families = find_candidate_families(
            texts, sets, self._hot_shingles(summaries), self.width, self.percent
        )
        members = self._with_shingles(sets.join(families, "set_id"), texts)
        duplicate_groups = store(
            _resolve_duplicate_groups(sets, store(self._forests(members, count_links)))
        )
        return join_dimension(
            summaries.drop("frequent"), duplicate_groups, "set_id"
        ).withColumns(
            {
                "component_id": F.coalesce("first.doc_id", "doc_id"),
                "keeper": F.coalesce("first.row_key", "row_key"),
                "n_links": F.coalesce("n_links", F.lit(0)),
            }
        )

    def _hot_shingles(self, summaries: DataFrame) -> np.ndarray:
        block_counts = summaries.select(F.inline("frequent"))
        counts = block_counts.groupBy("shingle").agg(F.sum("n_sets").alias("n"))
        hot_counts = approx_most_frequent(
            counts.filter(F.col("n") >= self.hot_from), "n", self.max_hot
        ).toArrow()
        sorted_counts = hot_counts.sort_by(
            [("n", "ascending"), ("shingle", "ascending")]
        )
        return sorted_counts["shingle"].to_numpy().view(np.uint64)

    def _with_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the size `band` and `shingles` to each family member and materialize the result."""
        width = self.width

        def encode_shingles(text_block: pa.Array) -> pa.Array:
            sets = ShingleSets.of(text_block, width)
            return to_binary(sets.hashes, sets.offsets)

        @F.arrow_udf("binary")
        def shingles_udf(text_batch: pa.Array) -> pa.Array:
            return map_blocks(text_batch, encode_shingles)

        # Each band is slightly wider than the maximum size ratio between two linked sets.
        band = F.floor(F.log("n_shingles") / (math.log(100 / self.percent) + 1e-6))
        with_text = members.withColumn("row_key", F.col("first.row_key")).join(
            texts.select("row_key", "text").dropDuplicates(["row_key"]), "row_key"
        )
        columns = ("set_id", "copies", "n_shingles", "family", band.alias("band"))
        return store(with_text.select(*columns, shingles_udf("text").alias("shingles")))

    def _cells_needed(self) -> Column:
        load = F.greatest(
            F.count("*") / self.cell_sets, F.sum("n_shingles") / self.cell_shingles
        )
        return F.ceil(load)

    def _forests(self, members: DataFrame, count_links: bool) -> DataFrame:
        """Return each linked set (`source`), its root (`target`) and link count per tile or core."""
        centres = zones.find_family_centres(members, self._cells_needed(), self.percent)
        if centres.isEmpty():
            return self._tile_forests(members.withColumn("zone", F.lit(zones.BEYOND)))
        # Sets within half of `max_distance` of a centre all link to each other. Sets within
        # `max_distance` of a member all link to that member, which is enough to form one component.
        max_distance = 100 - self.percent
        if count_links:
            assignments = zones.assign_zones(
                members, centres, max_distance / 2, max_distance
            )
        else:
            snapped_centres = zones.snap_centres_to_members(members, centres)
            assignments = zones.assign_zones(
                members, snapped_centres, max_distance, max_distance
            )
        with_zone = members.join(assignments.select("set_id", "zone"), "set_id", "left")
        tile_forests = self._tile_forests(with_zone.fillna({"zone": zones.BEYOND}))
        return tile_forests.union(zones.build_core_forests(assignments))

    def _tile_forests(self, members: DataFrame) -> DataFrame:
        adjacent_bands = (
            Window.partitionBy("family").orderBy("band").rangeBetween(-1, 1)
        )
        bands = store(
            members.groupBy("family", "band", "zone")
            .agg(self._cells_needed().alias("parts"))
            .withColumn(
                "nearby",
                F.collect_list(F.struct("band", "zone", "parts")).over(adjacent_bands),
            )
        )
        cell = F.struct("band", "zone", F.pmod("set_id", "parts").alias("part"))
        tiles = (
            join_dimension(members, bands, ["family", "band", "zone"], "inner")
            .withColumn("near", F.explode("nearby"))
            .filter(zones.needs_comparison("zone", "near.zone"))
            .withColumn(
                "part", F.explode(F.sequence(F.lit(0), F.col("near.parts") - 1))
            )
            .withColumn("other", F.struct("near.band", "near.zone", "part"))
            .select(
                *("family", "set_id", "copies", "shingles"),
                F.least(cell, "other").alias("lower"),
                F.greatest(cell, "other").alias("upper"),
                (cell <= F.col("other")).alias("is_lower"),
            )
        )
        percent = self.percent
        return tiles.groupBy("family", "lower", "upper").applyInArrow(
            lambda tile: _forest(tile, percent),
            "source long, target long, n_links long",
        )


def _summarize_shingle_sets(block: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Summarize each document's set and attach the block's frequent shingles to the last row."""
    sets = ShingleSets.of(block["text"], width)
    shingles = np.sort(sets.distinct().hashes).view(np.int64)
    offsets = run_offsets(shingles)
    counts = pa.record_batch(
        {"shingle": shingles[offsets[:-1]], "n_sets": np.diff(offsets)}
    )
    frequent = counts.filter(np.diff(offsets) >= LOCALLY_FREQUENT).to_struct_array()
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "set_id": sets.ids(),
            "n_shingles": sets.sizes,
            "n_confused": count_key_collisions(sets),
            "frequent": pa.ListArray.from_arrays(
                [0] * len(block) + [len(frequent)], frequent
            ),
        }
    )


def _forest(tile: pa.Table, percent: int) -> pa.Table:
    sets = ShingleSets(*from_binary(tile["shingles"], "<u8"))
    ids, copies, is_lower = (
        tile[name].to_numpy() for name in ("set_id", "copies", "is_lower")
    )
    upper_indices = (
        None if tile["lower"][0] == tile["upper"][0] else np.flatnonzero(~is_lower)
    )
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for node, neighbours in sets.links(
        np.flatnonzero(is_lower), upper_indices, percent
    ):
        n_links[node] += copies[neighbours].sum()
        n_links[neighbours] += copies[node]
        roots[np.isin(roots, roots[neighbours])] = roots[node]
    return pa.table({"source": ids, "target": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _resolve_duplicate_groups(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return `n_links` and the component's canonical row (`first`) per duplicated or linked set."""
    link_counts = forests.groupBy(F.col("source").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    members = store(
        sets.join(link_counts, "set_id", "left")
        .join(components(forests).toDF("set_id", "component"), "set_id", "left")
        .select(
            *("set_id", "first", F.coalesce("component", "set_id").alias("component")),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    canonical_rows = members.groupBy("component").agg(F.min("first").alias("first"))
    return join_dimension(members.drop("first"), canonical_rows, "component", "inner")
