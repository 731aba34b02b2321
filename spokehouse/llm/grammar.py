"""Re-Pair compression of one shard of token ids.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000), which repeatedly
replaces a frequent pair of adjacent symbols with a new symbol. Instead of one pair at a time, each
pass replaces every occurrence whose pair is more frequent than the two pairs that overlap it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)

# A rule stores two symbols and a length, so it only saves space when used at least four times.
MIN_PAIR_FREQUENCY = 4

# Decoding starts at the last index entry before the target, at most this many symbols earlier.
SYMBOLS_PER_INDEX_ENTRY = 256

# Two of xxHash's 32-bit primes.
_LEFT = np.uint32(0x9E3779B1)
_RIGHT = np.uint32(0x85EBCA77)


@dataclass(frozen=True)
class Grammar:
    """A sequence of token ids compressed into `symbols` and `rules`.

    Symbols below `first_rule` are token ids (terminals). Symbol `first_rule + r` refers to rule
    `r`, which produces `rules[2 * r]` and `rules[2 * r + 1]` and expands to `rule_lengths[r]` ids.
    `marks` is a sparse index holding the uncompressed offset of every 256th symbol. All four
    arrays hold little-endian unsigned 32-bit integers.
    """

    first_rule: int
    symbols: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, min_gain: float) -> Grammar:
        """Replace pairs until a pass shortens the sequence by a fraction of at most `min_gain`."""
        symbols = ids.astype("<u4")
        first_rule = int(symbols.max(initial=0)) + 1
        rules = np.empty(0, "<u4")
        lengths = np.ones(first_rule, "<u4")
        while len(symbols) > 1:
            positions, rule_indices, pairs = _create_rules(
                symbols, _find_peak_pairs(symbols), len(lengths)
            )
            gain = len(positions) / len(symbols)
            keep_mask = np.ones(len(symbols), bool)
            symbols[positions], keep_mask[positions + 1] = (
                len(lengths) + rule_indices,
                False,
            )
            symbols = symbols.take(np.flatnonzero(keep_mask))
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs[::2]] + lengths[pairs[1::2]]]
            )
            if gain <= min_gain:
                break
        index_offsets = lengths_to_offsets(lengths.take(symbols))[
            :-1:SYMBOLS_PER_INDEX_ENTRY
        ].astype("<u4")
        return cls(first_rule, symbols, rules, lengths[first_rule:], index_offsets)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, using rule lengths to skip rules outside the range."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        start_entry = max(int(np.searchsorted(self.marks, start, "right")) - 1, 0)
        stop_entry = int(np.searchsorted(self.marks, stop))
        symbols = self.symbols[
            start_entry * SYMBOLS_PER_INDEX_ENTRY : stop_entry * SYMBOLS_PER_INDEX_ENTRY
        ]
        ids = np.empty(stop - start, "<u4")
        if not len(ids):
            return ids
        symbol_lengths = lengths.take(symbols)
        positions = lengths_to_offsets(symbol_lengths)[:-1] + (
            int(self.marks[start_entry]) - start
        )
        needs_clipping = positions[0] < 0 or positions[-1] + symbol_lengths[-1] > len(
            ids
        )
        while len(symbols):
            if needs_clipping:
                overlaps = (positions < len(ids)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            # Rule symbols are written too, then overwritten by their first id within the range.
            ids[np.maximum(positions, 0) if needs_clipping else positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.first_rule)
            left, right = (
                self.rules.reshape(-1, 2)
                .take(symbols[nonterminal_indices] - self.first_rule, 0)
                .T
            )
            symbols = np.concatenate([left, right])
            positions = positions[nonterminal_indices]
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return ids


def _find_peak_pairs(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of frequent pairs that are more frequent than both overlapping pairs.

    Pairs are counted by hash. A collision can inflate a count and cause a suboptimal choice, but
    cannot affect correctness because rules are built from the actual pairs.
    """
    hash_bits = max(len(symbols).bit_length() - 1, 10)
    slots = symbols[:-1] * _LEFT
    slots += symbols[1:]
    slots *= _RIGHT
    slots >>= 32 - hash_bits
    slot_indices = slots.astype(np.intp)
    counts = np.zeros(1 << hash_bits, np.uint32)
    np.add.at(counts, slot_indices, np.uint32(1))
    counts = counts.take(slot_indices)
    # Break ties by hash, so a long repeated passage shrinks by a third in every pass.
    outranks_next = counts[:-1] + (slots[:-1] >= slots[1:]) > counts[1:]
    # In a run of one symbol the pair overlaps itself, so skip every second occurrence.
    repeat_positions = np.flatnonzero(slots[:-1] == slots[1:])
    outranks_next[repeat_positions] = (
        concat_ranges(
            0, np.diff(run_offsets(repeat_positions - np.arange(len(repeat_positions))))
        )
        % 2
        == 0
    )
    is_peak = counts >= MIN_PAIR_FREQUENCY
    is_peak[:-1] &= outranks_next
    is_peak[1:] &= ~outranks_next
    return np.flatnonzero(is_peak)


def _create_rules(
    symbols: np.ndarray, positions: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Create a rule for each pair that occurs at least `MIN_PAIR_FREQUENCY` times at `positions`.

    Return the positions to replace, the rule index for each, and the rules' flattened symbol pairs.
    """
    pairs = np.multiply(
        symbols.take(positions), alphabet_size, dtype=np.uint64
    ) + symbols[1:].take(positions)
    pairs, order = sort_with_indices(pairs)
    offsets = run_offsets(pairs)
    frequent_runs = np.flatnonzero(np.diff(offsets) >= MIN_PAIR_FREQUENCY)
    starts = offsets[frequent_runs]
    counts = offsets[frequent_runs + 1] - offsets[frequent_runs]
    rules = (
        np.column_stack(np.divmod(pairs[starts], alphabet_size)).astype("<u4").ravel()
    )
    return (
        positions[order[concat_ranges(starts, counts)]],
        np.repeat(np.arange(len(counts)), counts),
        rules,
    )
