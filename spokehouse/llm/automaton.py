"""An n-gram model represented as a weighted automaton with failure (backoff) arcs.

Based on Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models" (2003). A state is a history seen in training, and has an arc for each token seen after it.
For any other token, its failure arc backs off to the state of the next shorter history.

Smoothing is Witten-Bell interpolation, `P(w | h) = (c(hw) + t P(w | h')) / (c(h) + t)`, so a
failure arc has weight `t / (c(h) + t)`. The number `t` of distinct tokens after `h` is estimated
from `c(h)` by Heaps' law, which keeps every state normalized and requires only n-gram counts. The
empty history is an add-one unigram model with a single entry for all out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from spokehouse.llm.arrays import GOLDEN_RATIO_64, mix64, run_offsets

END_TOKEN = 0
ROOT_STATE = 0

# Traversal is vectorized by splitting a block into lanes of this many tokens, run in lockstep.
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Heaps' law estimate: a history seen `c` times has `scale * c ** exponent` successors."""

    scale: float = 6.0
    exponent: float = 0.8

    def successors(self, counts: np.ndarray) -> np.ndarray:
        return self.scale * counts.astype(np.float64) ** self.exponent


@dataclass(frozen=True)
class NGrams:
    """A token block's n-grams of one order, sorted by hash.

    `ends` holds the end position of each occurrence; the `runs` offsets group these by n-gram.
    """

    hashes: np.ndarray
    ends: np.ndarray
    runs: np.ndarray


@dataclass(frozen=True)
class TokenBlock:
    """Concatenated document token ids, with `END_TOKEN` at the start and after each document."""

    tokens: np.ndarray
    token_hashes: np.ndarray

    def grams(self, order: int) -> NGrams:
        """Return the n-grams within each document, using the preceding `END_TOKEN` as its start."""
        hashed_tokens = self.token_hashes.take(self.tokens)
        hashes = mix64(hashed_tokens)
        in_document = np.arange(len(hashed_tokens)) >= order - 1
        for lag in range(1, order):
            hashes = mix64(hashes * GOLDEN_RATIO_64 + np.roll(hashed_tokens, lag))
            if lag > 1:
                in_document &= np.roll(self.tokens, lag - 1) != END_TOKEN
        ends = np.flatnonzero(in_document)
        ends = ends[np.argsort(hashes[ends])]
        sorted_hashes = hashes[ends]
        runs = run_offsets(sorted_hashes)
        return NGrams(sorted_hashes[runs[:-1]], ends, runs)


class Automaton:
    """The part of a model's automaton that one block can reach. Weights are log10 probabilities."""

    def __init__(
        self,
        tape: TokenBlock,
        counts: Sequence[np.ndarray],
        slots: int,
        smoothing: Smoothing,
    ):
        """Build the automaton for the token block `tape`.

        `counts[n - 1]` holds the corpus counts of `tape.grams(n)`. `slots` is the denominator of
        the unigram model: total token count + vocabulary size + 1.
        """
        self._alphabet = len(tape.token_hashes)
        self._unknown = -np.log10(slots)
        self._history = len(counts) - 1
        columns = zip(*self._levels(tape, counts, slots, smoothing))
        labels, self._weights, self._targets, backoff_states, backoff_weights = map(
            np.concatenate, columns
        )
        self._arcs = pd.Index(mix64(labels.view(np.uint64)))
        self._failures = np.append(ROOT_STATE, backoff_states)
        self._penalties = np.append(0.0, backoff_weights)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token given the tokens before it.

        A state depends only on the last few tokens, so overlapping the lanes by that many tokens
        puts each lane in exactly the state where the previous one ends.
        """
        num_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.full(self._history + num_lanes * LANE_TOKENS, END_TOKEN, np.int64)
        padded[self._history : self._history + len(tokens)] = tokens
        weights = np.empty((self._history + LANE_TOKENS, num_lanes))
        states = np.full(num_lanes, ROOT_STATE, np.int64)
        for step in range(len(weights)):
            weights[step] = self._advance(states, padded[step::LANE_TOKENS][:num_lanes])
        return weights[self._history :].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token, with backoff, and return the log probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = states[pending] * self._alphabet + tokens[pending]
            arcs = self._arcs.get_indexer(mix64(labels.view(np.uint64)))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            at_root = states[pending] == ROOT_STATE
            log_probs[pending[at_root]] += self._unknown
            pending = pending[~at_root]
            log_probs[pending] += self._penalties[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs

    def _levels(
        self,
        tape: TokenBlock,
        counts: Sequence[np.ndarray],
        slots: int,
        smoothing: Smoothing,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each order's arcs (label, weight, target) and new states (backoff state, weight)."""
        # For each token position, the state of the previous-order n-gram that ends there.
        state_at = np.full(len(tape.tokens), ROOT_STATE, np.int32)
        state_counts = np.zeros(1)
        state_probs = np.zeros(1)
        for order, count in enumerate(counts, 1):
            ngrams = tape.grams(order)
            seen = np.flatnonzero(count)
            ends = ngrams.ends[ngrams.runs[seen]]
            count = count[seen].astype(np.float64)
            history = state_at[ends - 1]
            suffix = state_at[ends]
            if order == 1:
                probability = (count + 1) / slots
            else:
                prior = smoothing.successors(state_counts[history])
                probability = (count + prior * state_probs[suffix]) / (
                    state_counts[history] + prior
                )
            labels = history.astype(np.int64) * self._alphabet + tape.tokens[ends]
            if order == len(counts):
                yield labels, np.log10(probability), suffix, suffix[:0], probability[:0]
                return
            states = np.full(len(ngrams.hashes), ROOT_STATE, np.int32)
            states[seen] = len(state_counts) + np.arange(len(seen))
            prior = smoothing.successors(count)
            backoff_weights = np.log10(prior / (count + prior))
            if order > 1:
                # Back off without penalty at document ends, so all documents start in one context.
                backoff_weights[tape.tokens[ends] == END_TOKEN] = 0
            yield labels, np.log10(probability), states[seen], suffix, backoff_weights
            state_at[:] = ROOT_STATE
            state_at[ngrams.ends] = np.repeat(states, np.diff(ngrams.runs))
            state_counts = np.append(state_counts, count)
            state_probs = np.append(state_probs, probability)
