"""License notice detection using a trained paragraph classifier.

A multinomial logistic regression over binary unigram and bigram features classifies each paragraph
as a license family, `unknown` (a license outside the known families) or `none`. Probabilities are
calibrated by temperature scaling on held-out paragraphs. A family is reported only if it meets both
the probability and template similarity thresholds; otherwise the notice is labeled `unknown`.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm import license_notices as wordings
from spokehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    softmax,
    is_run_start,
)
from spokehouse.llm.frames import doc_id, text_or_empty
from spokehouse.llm.license_notices import NONE, UNKNOWN
from spokehouse.llm.words import Words, map_blocks

CLASSES = (*wordings.LICENSE_NAMES, UNKNOWN, NONE)

# A line ends its paragraph if it is blank or ends a sentence. Other line breaks are soft wraps.
PARAGRAPH_END_PATTERN = r"(^|[.!?])\s*$"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "license": pa.string(),
            "predicted": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LicenseModel:
    """A logistic regression classifier with templates for confirming its predictions.

    `grams` holds the n-gram hash for each row of `weights`. Column `t` of `templates` holds the
    normalized n-gram weights for a template of class `template_classes[t]`.
    """

    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.6
    min_similarity: float = 0.8

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            row_sums(self.weights[features], offsets) + self.bias
        ) / self.temperature

    def notices(self, texts: pa.Array) -> pa.Array:
        """Return the license notices detected in each text, one per matching paragraph."""
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        text_offsets = lines_by_text.offsets.to_numpy()
        is_paragraph_end = np.array(
            pc.match_substring_regex(lines, PARAGRAPH_END_PATTERN)
        )
        is_paragraph_end[text_offsets[1:] - 1] = True
        paragraph_offsets = np.append(0, np.flatnonzero(is_paragraph_end) + 1)
        features, offsets = _extract_features(lines, self.grams, paragraph_offsets)
        probabilities = softmax(self.logits(features, offsets))

        char_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        notices_by_text = [[] for _ in range(len(texts))]
        for paragraph_idx in np.flatnonzero(
            probabilities[:, CLASSES.index(NONE)] < 0.5
        ):
            start_line, end_line = paragraph_offsets[paragraph_idx : paragraph_idx + 2]
            text_idx = np.searchsorted(text_offsets, start_line, "right") - 1
            paragraph_features = features[
                offsets[paragraph_idx] : offsets[paragraph_idx + 1]
            ]
            notices_by_text[text_idx].append(
                {
                    "start": char_offsets[start_line]
                    - char_offsets[text_offsets[text_idx]],
                    "length": char_offsets[end_line] - char_offsets[start_line] - 1,
                    **self._verdict(paragraph_features, probabilities[paragraph_idx]),
                }
            )
        return pa.array(notices_by_text, _NOTICES_TYPE)

    def _verdict(
        self, features: np.ndarray, probabilities: np.ndarray
    ) -> dict[str, object]:
        top_class = probabilities[: CLASSES.index(NONE)].argmax()
        containment = self.templates[features][
            :, self.template_classes == top_class
        ].sum(axis=0)
        similarity = min(float(containment.max(initial=0)), 1.0)
        is_confirmed = (
            probabilities[top_class] >= self.min_probability
            and similarity >= self.min_similarity
        )
        return {
            "license": CLASSES[top_class] if is_confirmed else UNKNOWN,
            "predicted": CLASSES[top_class],
            "probability": float(probabilities[top_class]),
            "similarity": similarity,
        }


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return `doc_id`, `license`, `probability`, `licenses` and `notices` for each row of `docs`.

    Each notice has a `start` and `length` in characters, a `license`, the `predicted` class with
    its `probability`, and the `similarity` to the closest template. `licenses` lists the distinct
    licenses found. `license` comes from the most probable confirmed notice, with ties broken by
    earliest position. It is `unknown` if no notice is confirmed, and `none` with a null
    probability if there are no notices.

    Null or empty texts have no notices, and long texts are not truncated. Null and duplicate ids
    pass through, and other columns are ignored. The scan does not require a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def detect_notices(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, LicenseModel(**broadcast_model.value).notices)

    primary_notice = F.array_max(
        F.transform(
            "notices",
            lambda notice: F.struct(
                (notice["license"] != UNKNOWN).alias("is_confirmed"),
                notice["probability"].alias("probability"),
                (-notice["start"]).alias("earliness"),
                notice["license"].alias("license"),
            ),
        )
    )
    return docs.select(
        doc_id(), detect_notices(text_or_empty()).alias("notices")
    ).select(
        "doc_id",
        F.coalesce(primary_notice["license"], F.lit(NONE)).alias("license"),
        primary_notice["probability"].alias("probability"),
        F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


def train_license_model(
    extra_examples: Iterable[tuple[str, str]] = (),
    *,
    per_class: int = 400,
    epochs: int = 4,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> LicenseModel:
    """Train and calibrate the classifier on `per_class` synthetic notices per license class.

    `extra_examples` adds custom (paragraph, label) pairs, with labels from `CLASSES`. 20% of all
    examples are held out from training to calibrate the temperature.
    """
    paragraphs, class_names = zip(
        *wordings.generate_training_paragraphs(per_class, seed), *extra_examples
    )
    labels = np.array([CLASSES.index(name) for name in class_names])
    fragments = pa.array(
        [
            fragment
            for text in paragraphs
            for fragment in text.split(wordings.PLACEHOLDER_WORD)
        ]
    )
    class_by_template = {
        text: CLASSES.index(family)
        for family in wordings.LICENSE_NAMES
        for text in wordings.templates(family)
    }
    hashes, counts = np.unique(_hash_ngrams(fragments)[0], return_counts=True)
    vocab = np.union1d(
        hashes[counts >= 5], _hash_ngrams(pa.array(class_by_template.keys()))[0]
    )
    features, offsets = _extract_features(pa.array(paragraphs), vocab)

    order = np.random.default_rng(seed).permutation(len(labels))
    holdout_indices = order[: len(order) // 5]
    train_indices = np.tile(order[len(order) // 5 :], epochs)
    weights = np.zeros((len(vocab), len(CLASSES)), np.float32)
    bias = np.zeros(len(CLASSES))
    for step, example_idx in enumerate(train_indices.tolist()):
        example_features = features[offsets[example_idx] : offsets[example_idx + 1]]
        gradient = softmax(weights[example_features].sum(axis=0) + bias)
        gradient[labels[example_idx]] -= 1
        gradient *= learning_rate * (1 - step / len(train_indices))
        weights[example_features] -= gradient
        bias -= gradient

    template_classes = np.array(list(class_by_template.values()))
    model = LicenseModel(
        vocab,
        weights,
        bias,
        _compute_template_weights(list(class_by_template), template_classes, vocab),
        template_classes,
    )
    logits = model.logits(features, offsets)[holdout_indices]
    return replace(
        model, temperature=_calibrate_temperature(logits, labels[holdout_indices])
    )


def _hash_ngrams(
    lines: pa.Array, paragraph_offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return all unigram and bigram hashes with their paragraph indices.

    `paragraph_offsets` groups lines into paragraphs; by default each line is its own paragraph.
    Articles are dropped as stop words.
    """
    words = Words.of(lines, _NORMALIZATION_TABLE)
    paragraph_indices = offsets_to_row_indices(
        words.offsets if paragraph_offsets is None else words.offsets[paragraph_offsets]
    )
    hashes = words.hashes()
    *article_hashes, british_hash, american_hash = Words.of(
        pa.array(["a an the licence license"])
    ).hashes()
    hashes[hashes == british_hash] = american_hash
    keep_mask = ~np.isin(hashes, article_hashes)
    hashes = hashes[keep_mask]
    paragraph_indices = paragraph_indices[keep_mask]
    bigram_starts = np.flatnonzero(paragraph_indices[1:] == paragraph_indices[:-1])
    bigram_hashes = hashes[bigram_starts] * GOLDEN_RATIO_64 + hashes[bigram_starts + 1]
    return np.append(hashes, bigram_hashes), np.append(
        paragraph_indices, paragraph_indices[bigram_starts]
    )


def _extract_features(
    lines: pa.Array, vocab: np.ndarray, paragraph_offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary paragraph-by-n-gram matrix as CSR column indices and row offsets."""
    hashes, paragraph_indices = _hash_ngrams(lines, paragraph_offsets)
    vocab_indices = pd.Index(vocab).get_indexer(hashes)
    flat_indices = np.sort(
        (paragraph_indices * len(vocab) + vocab_indices)[vocab_indices >= 0]
    )
    paragraph_indices, features = np.divmod(
        flat_indices[is_run_start(flat_indices)], len(vocab)
    )
    n_paragraphs = (
        len(lines) if paragraph_offsets is None else len(paragraph_offsets) - 1
    )
    return features, lengths_to_offsets(
        np.bincount(paragraph_indices, minlength=n_paragraphs)
    )


def _compute_template_weights(
    templates: Sequence[str], classes: np.ndarray, vocab: np.ndarray
) -> np.ndarray:
    """Return normalized n-gram weights per template, downweighting those shared by families."""
    features, offsets = _extract_features(pa.array(templates), vocab)
    weights = np.zeros((len(vocab), len(templates)), np.float32)
    for template_idx, (start, stop) in enumerate(pairwise(offsets)):
        weights[features[start:stop], template_idx] = 1
    family_counts = sum(
        weights[:, classes == family].any(axis=1) for family in np.unique(classes)
    )
    weights /= np.sqrt(np.maximum(family_counts, 1))[:, None]
    return weights / weights.sum(axis=0)


def _calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    def log_loss(temperature: float) -> float:
        true_class_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(true_class_probs + 1e-12).mean()

    return float(min(np.geomspace(0.5, 4, 25), key=log_loss))
