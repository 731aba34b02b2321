"""An M-tree index for maximum inner product search over one shard of integer vectors.

Based on Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in
metric spaces" (1997). An extra coordinate maps all vectors onto a sphere, which reduces maximum
inner product search to nearest neighbor search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spokehouse.llm.arrays import concat_ranges, run_offsets

FAN_OUT = 16

# Pruning bounds are widened by this fraction of the vector norms, well above any rounding error.
TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Page:
    """An M-tree node whose entries store their distance to the parent routing entry.

    Leaf entries are the indexed vectors. Routing entries point to `children`, and every vector in
    an entry's subtree lies within its covering radius. `lifts` holds the extra coordinate.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build the tree top-down by clustering vectors around sampled pivots. Page 0 is the root."""
    squared_norms = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages = []
    page_specs = [(np.arange(len(ids)), np.zeros(points.shape[1]))]
    while len(pages) < len(page_specs):
        entries, parent = page_specs[len(pages)]
        radii = np.zeros(len(entries))
        children = np.empty(0, np.int64)
        if len(entries) > page_size:
            n_groups = min(math.ceil(len(entries) / page_size), FAN_OUT)
            groups = [
                entries[group]
                for group in _partition_points(points[entries], n_groups, rng)
            ]
            entries = np.array(
                [group[_most_central_index(points[group])] for group in groups]
            )
            child_specs = list(zip(groups, points[entries]))
            radii = np.array(
                [
                    _distances(points[group], center).max()
                    for group, center in child_specs
                ]
            )
            children = len(page_specs) + np.arange(len(child_specs))
            page_specs.extend(child_specs)
        extra_coords = points[entries, -1]
        parent_distances = _distances(points[entries], parent)
        pages.append(
            Page(
                ids[entries],
                vectors[entries],
                extra_coords,
                parent_distances,
                radii,
                children,
            )
        )
    return pages


class BestFirstSearch:
    """Best-first top-k search for a batch of queries, excluding self-matches by id.

    `scores` and `ids` hold each query's current top k in rank order. `computed` counts the inner
    products evaluated after pruning.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._query_ids = query_ids
        self._queries = queries

    def run(self, pages: Sequence[Page]) -> BestFirstSearch:
        """Visit pages by ascending lower bound, skipping queries that a page cannot improve."""
        sphere_radius = float(pages[0].parent_distances[0])
        query_norms = np.linalg.norm(self._queries, axis=1)
        squared_norm_sums = query_norms**2 + sphere_radius**2
        slack = TOLERANCE * (query_norms + sphere_radius)
        # Floating-point multiplication is faster, and exact as long as every sum fits in 53 bits.
        queries = self._queries.astype(
            "f8" if query_norms.max() * sphere_radius < 2**52 else "i8"
        )

        query_indices = np.arange(len(queries))
        queue = [(0.0, 0, query_indices, query_norms, np.zeros(len(queries)))]
        while queue:
            _, page_idx, active, query_parent_distances, lower_bounds = heapq.heappop(
                queue
            )
            page = pages[page_idx]
            search_radii = (
                _safe_sqrt(squared_norm_sums[active] - 2.0 * self.scores[active, -1])
                + slack[active]
            )
            entry_bounds = (
                np.abs(query_parent_distances[:, None] - page.parent_distances)
                - page.radii
            )
            is_candidate = (entry_bounds <= search_radii[:, None]) & (
                lower_bounds <= search_radii
            )[:, None]
            has_candidates = is_candidate.any(axis=1)
            entries = np.flatnonzero(is_candidate.any(axis=0))
            active = active[has_candidates]
            search_radii = search_radii[has_candidates]
            scores = queries[active] @ page.vectors[entries].T.astype(queries.dtype)
            self.computed += scores.size
            if not len(page.children):
                self._offer(active, page.ids[entries], scores.astype(np.int64))
                continue
            for entry, distances in zip(
                entries, _safe_sqrt(squared_norm_sums[active] - 2.0 * scores.T)
            ):
                lower_bounds = distances - page.radii[entry]
                if (in_range := lower_bounds <= search_radii).any():
                    queue_item = (
                        page.children[entry],
                        active[in_range],
                        distances[in_range],
                        lower_bounds[in_range],
                    )
                    heapq.heappush(queue, (lower_bounds[in_range].min(), *queue_item))
        return self

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        kth_scores = self.scores[active, -1:]
        kth_ids = self.ids[active, -1:]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        rows, entries = np.nonzero(is_better & (ids != self._query_ids[active, None]))
        updated_queries = np.unique(active[rows])
        query_indices = np.append(np.repeat(updated_queries, k), active[rows])
        scores = np.append(self.scores[updated_queries], scores[rows, entries])
        ids = np.append(self.ids[updated_queries], ids[entries])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k_indices = order[
            concat_ranges(
                run_offsets(query_indices[order])[:-1], np.full(len(updated_queries), k)
            )
        ]
        self.scores[updated_queries] = scores[top_k_indices].reshape(-1, k)
        self.ids[updated_queries] = ids[top_k_indices].reshape(-1, k)


def _partition_points(
    points: np.ndarray, n_groups: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition points by nearest sampled pivot, falling back to an even split on heavy skew."""
    similarities = points @ points[rng.choice(len(points), n_groups, replace=False)].T
    nearest_pivot = similarities.argmax(axis=1)
    if np.bincount(nearest_pivot).max() > 0.9 * len(points):
        return np.array_split(np.argsort(similarities[:, 0], kind="stable"), n_groups)
    return [
        np.flatnonzero(nearest_pivot == pivot) for pivot in np.unique(nearest_pivot)
    ]


def _most_central_index(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - origin, axis=1)


def _safe_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(values, 0))
