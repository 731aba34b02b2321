"""Sorted sets of hashed word shingles, and exact Jaccard matching within one tile of sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    is_run_start,
)
from spokehouse.llm.words import LOWERCASE_TABLE, Words


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted ascending. `offsets` delimits the sets in `hashes`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of distinct `width`-word shingles, lowercasing A-Z.

        A text shorter than `width` words forms a single shingle, and one with no words has none.
        """
        words = Words.of(texts, LOWERCASE_TABLE)
        word_counts = np.diff(words.offsets)
        padding = width - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        rolling_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        hashes = mix64(
            rolling_hashes[
                concat_ranges(
                    lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
                )
            ]
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = is_run_start(hashes)
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets, np.int64))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ids(self) -> np.ndarray:
        """Return a 64-bit hash of each set's contents."""
        return mix64(row_sums(self.hashes, self.offsets)).view(np.int64)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def distinct(self) -> ShingleSets:
        return self.take(np.unique(self.ids(), return_index=True)[1])

    def signatures(self) -> np.ndarray:
        """Return a sparse bitmap per set, capping the width so one outlier does not inflate them all."""
        n_bits = max(
            64, 2 << int(min(self.sizes.max(), 2 * self.sizes.mean())).bit_length()
        )
        bitmaps = np.zeros((len(self.sizes), n_bits), bool)
        bitmaps[offsets_to_row_indices(self.offsets), self.hashes & (n_bits - 1)] = True
        return np.packbits(bitmaps, axis=1).view(np.uint64)

    def links(
        self, left: np.ndarray, right: np.ndarray | None, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `left` sets with their `right` matches at a Jaccard similarity of `threshold_pct` or more.

        If `right` is None, each set is compared with the later sets in `left`. Each bit that differs
        between two signatures implies a shingle in only one set, so the Hamming distance gives an
        upper bound on the overlap. Only pairs that pass this filter are intersected.
        """
        sizes, signatures = self.sizes, self.signatures()

        def filter_candidates(
            probe: int, candidates: np.ndarray, overlaps: np.ndarray
        ) -> np.ndarray:
            return candidates[
                100 * overlaps
                >= threshold_pct * (sizes[probe] + sizes[candidates] - overlaps)
            ]

        for position, probe in enumerate(left):
            candidates = left[position + 1 :] if right is None else right
            candidates = filter_candidates(
                probe, candidates, np.minimum(sizes[probe], sizes[candidates])
            )
            distances = np.bitwise_count(
                signatures[candidates] ^ signatures[probe]
            ).sum(1, np.int64)
            candidates = filter_candidates(
                probe, candidates, (sizes[probe] + sizes[candidates] - distances) // 2
            )
            if len(candidates):
                probe_hashes = self.hashes[
                    self.offsets[probe] : self.offsets[probe + 1]
                ]
                candidate_sets = self.take(candidates)
                is_shared = (
                    probe_hashes.take(
                        np.searchsorted(probe_hashes, candidate_sets.hashes),
                        mode="clip",
                    )
                    == candidate_sets.hashes
                )
                yield probe, filter_candidates(
                    probe,
                    candidates,
                    row_sums(is_shared, candidate_sets.offsets, np.int64),
                )
