"""A document quality classifier based on subword embeddings.

Follows Joulin et al., "Bag of tricks for efficient text classification" (2016). Words, word
bigrams and character n-grams are hashed to learned embeddings, averaged per document and passed
to a softmax layer. Training uses plain stochastic gradient descent (SGD) on a bounded sample;
scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
    softmax,
    sort_with_indices,
)
from spokehouse.llm.frames import doc_id, store, text_or_empty
from spokehouse.llm.words import Words, iter_blocks, map_blocks

BUCKET_BITS = 19
CHAR_NGRAM_SIZE = 3

# Weights of the word, word bigram and character n-gram features in each word's embedding.
WORD_WEIGHT = 0.05
PAIR_WEIGHT = 1.0
GRAM_WEIGHT = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_examples` texts and `max_bytes` of text."""

    max_examples: int = 4000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a softmax output layer over the labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text. With no words, only the bias applies."""
        # Averaging commutes with the linear output layer, so broadcast just one scalar per bucket.
        broadcast_margins = spark.sparkContext.broadcast(
            self.vectors @ (self.output[1] - self.output[0])
        )
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            margin = HashedFeatures.of(texts).average(broadcast_margins.value) + bias
            return pa.array(
                softmax(np.column_stack([np.zeros(len(margin)), margin]))[:, 1]
            )

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return map_blocks(texts, predict_proba)

        return score_quality(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` and the `predicted` label for each row, based only on its text.

    Null, empty and blank texts all get the same score, and long texts are not truncated. A score
    of exactly 0.5 predicts 1. Null and duplicate ids pass through, and other columns are ignored.
    """
    scored_df = docs.select(
        doc_id(), model.score(docs.sparkSession, text_or_empty()).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession, text_or_empty()) >= min_score)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the 0/1 column `label_col` of `labels`, joined to `docs` on `doc_id`.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels resolve to 0.
    With no training examples, the model scores every text 0.5.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_bags, targets = [], []
        for block in iter_blocks(batches):
            feature_bags.extend(HashedFeatures.of(block["text"]).bags())
            targets.extend(block["label"].to_pylist())
        model_params = vars(_fit_sgd(feature_bags, targets, training))
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in model_params.items()}
        )

    # SGD is sequential, so train on the bounded sample in a single task.
    sample_df = (
        _sample_training_examples(docs, labels, label_col, training)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    model_rows = sample_df.mapInArrow(
        fit_partition, "vectors binary, output binary, bias binary"
    ).collect()
    if not model_rows:
        return _fit_sgd([], [], training)
    vectors, output, bias = (
        np.frombuffer(buffer, np.float32) for buffer in model_rows[0]
    )
    return QualityModel(
        vectors.reshape(-1, training.dimensions), output.reshape(2, -1), bias
    )


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed features for a batch of texts. Word-level features are stored once per distinct word.

    `offsets` delimits each text's word occurrences. For each occurrence, `words` holds its word id
    and `pairs` holds the bucket of the bigram ending there. `spans` holds each word id's offsets
    into `buckets` and `weights`.
    """

    offsets: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    spans: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedFeatures:
        words = Words.of(texts)
        word_ids, hashes, occurrences = words.distinct()
        # Bigrams use the difference of their word hashes, so all repeated-word bigrams share a bucket.
        hash_diffs = np.diff(hashes[word_ids], prepend=np.uint64(0))
        text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]
        hash_diffs[text_starts] = ~hashes[word_ids[text_starts]]

        # Each word gets the character n-grams that end within it or at its trailing space.
        code_points = np.frombuffer(
            words.spelled(occurrences).encode("utf-32-le"), "<u4"
        )
        is_space = code_points == ord(" ")
        buckets = np.empty((len(code_points), CHAR_NGRAM_SIZE), np.int32)
        weights = np.empty(buckets.shape, np.float32)
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        within_word = np.ones(len(code_points), bool)
        for lag in range(CHAR_NGRAM_SIZE):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, lag) + 1
            ) * GOLDEN_RATIO_64
            if lag > 1:
                within_word &= ~np.roll(is_space, lag - 1)
            buckets[:, lag], weights[:, lag] = (
                ngram_hashes >> (64 - BUCKET_BITS),
                GRAM_WEIGHT * within_word,
            )
        # Reuse the space unigram's slot for the whole-word feature.
        buckets[is_space, 0], weights[is_space, 0] = (
            _hash_to_bucket(hashes),
            WORD_WEIGHT,
        )
        spans = CHAR_NGRAM_SIZE * np.append(0, np.flatnonzero(is_space) + 1)
        bigram_buckets = _hash_to_bucket(hash_diffs)
        return cls(
            words.offsets,
            word_ids,
            bigram_buckets,
            spans,
            buckets.ravel(),
            weights.ravel(),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted `bucket_values`, averaged over its words."""
        word_values = row_sums(
            bucket_values.take(self.buckets) * self.weights, self.spans, np.float64
        )
        values = word_values[self.words] + PAIR_WEIGHT * bucket_values.take(self.pairs)
        return row_sums(values, self.offsets) / np.maximum(np.diff(self.offsets), 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and the weights they have in `average`."""
        for start, stop in pairwise(self.offsets):
            word_ids, counts = np.unique(self.words[start:stop], return_counts=True)
            sizes = self.spans[word_ids + 1] - self.spans[word_ids]
            feature_indices = concat_ranges(self.spans[word_ids], sizes)
            bigrams = self.pairs[start:stop]
            weights = self.weights[feature_indices] * np.repeat(counts, sizes)
            weights = np.append(weights, np.full(len(bigrams), PAIR_WEIGHT)) / max(
                len(bigrams), 1
            )
            buckets, order = sort_with_indices(
                np.append(self.buckets[feature_indices], bigrams).astype(np.uint64)
            )
            runs = run_offsets(buckets)
            yield buckets[runs[:-1]].astype(np.int32), row_sums(
                weights[order], runs, np.float32
            )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> (64 - BUCKET_BITS)).astype(np.int32)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Sample full texts with their `label` and seeded sort key `draw`, within the row and byte limits."""
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id")
    sampled_labels_df = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(training.max_examples)
    )
    examples_df = store(
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(sample_key.alias("draw"), "label")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = training.max_bytes
    selected_keys = []
    for key, n_bytes in sorted(
        examples_df.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
            selected_keys.append(f"{key}L")
    return examples_df.filter(f"draw IN ({', '.join(selected_keys) or 'NULL'})")


def _fit_sgd(
    feature_bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    training: TrainingConfig,
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    # Zero-initialise the embeddings so that buckets unseen in training do not affect scores.
    vectors = np.zeros((1 << BUCKET_BITS, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (2, training.dimensions)
    ).astype("f4")
    bias = np.zeros(2, np.float32)
    order = np.resize(
        rng.permutation(len(feature_bags)), training.steps if feature_bags else 0
    )
    for step, example_index in enumerate(order.tolist()):
        buckets, weights = feature_bags[example_index]
        active_vectors = vectors.take(buckets, axis=0)
        hidden = weights @ active_vectors
        error = softmax(output @ hidden + bias)
        error[labels[example_index]] -= 1
        error *= training.learning_rate * (1 - step / len(order))
        vectors[buckets] = active_vectors - np.outer(weights, error @ output)
        output -= np.outer(error, hidden)
        bias -= error
    return QualityModel(vectors, output, bias)
