from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.llm import quality_classifier, queries
from spokehouse.llm.arrays import softmax
from spokehouse.llm.quality_classifier import (
    HashedFeatures,
    TrainingConfig,
    filter_by_score,
    score_documents,
    train,
)
from spokehouse.sources.scratch import literal_table
from tests.llm import corpus
from tests.support import get_sample_data_dir, get_physical_plan, values

SHORT_TRAINING = TrainingConfig(steps=500)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 3 == 1


def generate_noisy_text(seed):
    # Synthetic, deliberately corrupted test data.
    return corpus.generate_text(seed, 30).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, corpus.generate_text(i, 30) if i % 2 else generate_noisy_text(i))
        for i in range(40)
    ]
    rows += [(40, None), (None, "no id"), rows[0]]
    label_rows = [(i, i % 2) for i in range(41)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (99, 1),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    return train(docs, labels(spark, label_rows), training=SHORT_TRAINING)


def test_predicts_held_out_labels_without_label_leakage(spark, tmp_path):
    scores = queries.quality_scores(spark, get_sample_data_dir("sf0.01"))
    assert scores.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert "Exchange" not in get_physical_plan(scores)
    rows = scores.collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in corpus.read_sample_table("sf0.01", "labels").to_pylist()
    }
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95

    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*true_labels], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    texts = corpus.read_sample_table("sf0.01", "documents").select(["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    corpus.assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), rows)


def test_edge_case_scores_match_softmax_of_mean_embedding(spark, model):
    rows = corpus.make_edge_case_rows()
    scores = score_documents(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)), model
    )
    for row, actual in zip(rows, scores.collect(), strict=True):
        ((buckets, weights),) = HashedFeatures.of(
            pa.array([row[1]], pa.string())
        ).bags()
        expected = softmax(
            model.output @ (weights @ model.vectors[buckets]) + model.bias
        )[1]
        assert actual == (
            row[0],
            pytest.approx(expected, abs=1e-4),
            int(actual.score >= 0.5),
        )


def test_classifies_unseen_words_by_character_features(spark, model):
    rows = [
        (1, "wfedcba wabcdef"),
        (2, "WFEDCBA!! WABCDEF!!"),
        (3, f"w1 {generate_noisy_text(77) * 500}"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    filtered_df = filter_by_score(docs, model)
    assert (filtered_df.dtypes, values(filtered_df, "doc_id")) == (docs.dtypes, [1])


def test_training_sample_respects_row_and_byte_limits_without_truncating_text(spark):
    docs = corpus.documents(
        spark, [(i, "x" * (5000 if i % 10 == 0 else 100)) for i in range(60)]
    )
    labels_df = labels(spark, [(i, 1) for i in range(200)])
    row_limited_df = quality_classifier._sample_training_examples(
        docs, labels_df, "quality", TrainingConfig(max_examples=25)
    )
    byte_limited_df = quality_classifier._sample_training_examples(
        docs, labels_df, "quality", TrainingConfig(max_bytes=1050)
    )
    assert (row_limited_df.count(), values(byte_limited_df, "text")) == (
        25,
        ["x" * 100] * 10,
    )


def test_empty_training_set_gives_score_of_one_half(spark):
    empty_df = corpus.documents(spark, [])
    untrained_model = train(empty_df, labels(spark, []))
    assert score_documents(empty_df, untrained_model).isEmpty()
    corpus.assert_rows_equal(
        score_documents(corpus.documents(spark, [(1, "a")]), untrained_model),
        [(1, 0.5, 1)],
    )
