from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries
from spokehouse.llm.automaton import Smoothing
from spokehouse.llm.language_model import score_corpus
from tests.llm import corpus
from tests.support import get_sample_data_dir

END_TOKEN = " "


class RecursiveModel:
    """Reference n-gram model that evaluates the recursive formula directly, without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.grams[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.grams if not history]

    def events(self, text):
        tokens = (END_TOKEN, *corpus.split_lowercase_words(text), END_TOKEN)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.grams[history, token]
        history_count = self.histories[history]
        if not history:
            return (count + 1) / (history_count + len(self.vocabulary) + 1)
        backoff_prob = self.probability(history[1:], token)
        prior = Smoothing().scale * history_count ** Smoothing().exponent
        return (
            (count + prior * backoff_prob) / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def row(self, text):
        ngrams = self.events(text)
        n_known = sum(self.grams[(), token] > 0 for _, token in ngrams)
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            self.histories[()],
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def expected_scores(rows, is_held_out, order):
    model = RecursiveModel([row[1] for row in rows if not is_held_out(row[0])], order)
    return [(row[0], is_held_out(row[0]), *model.row(row[1])) for row in rows]


def test_reference_probabilities_sum_to_one_for_any_history():
    model = RecursiveModel(
        [corpus.generate_text(seed, 30, vocabulary=6) for seed in range(9)], order=3
    )
    for history in [
        (),
        (END_TOKEN,),
        ("w1",),
        (END_TOKEN, "w2"),
        ("w1", "w2"),
        ("new", "w2"),
        ("w2", "new"),
    ]:
        total = sum(
            model.probability(history, token) for token in [*model.vocabulary, "new"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_matches_reference_across_chunks_and_buckets(spark, order):
    rows = corpus.make_edge_case_rows() + [
        (100 + i, corpus.generate_text(i, 300, vocabulary=12)) for i in range(30)
    ]
    rows.append((200, "again " * 20_000))
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    held_out = F.col("doc_id") % 3 == 0
    scores = score_corpus(
        docs, held_out, order=order, tape_bytes=5000, bucket_tokens=9000
    )
    corpus.assert_rows_equal(
        scores, expected_scores(rows, lambda i: i is not None and i % 3 == 0, order)
    )


def test_sample_documents_match_reference_model(spark):
    scores = queries.language_model_scores(spark, get_sample_data_dir("sf0.001"))
    assert scores.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double,perplexity:double>"
    )
    rows = corpus.read_sample_documents("sf0.001")
    corpus.assert_rows_equal(
        scores, expected_scores(rows, lambda i: zlib.crc32(b"%d" % i) % 7 == 2, 3)
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [corpus.generate_text(seed, 6) for seed in range(40)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(30)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    docs = corpus.documents(spark, enumerate([shuffled_text, *texts]))
    shuffled, original = sorted(
        score_corpus(docs, F.col("doc_id") < 2).filter("held_out").collect()
    )
    assert shuffled.base_score == pytest.approx(original.base_score)
    assert shuffled.score < original.base_score < original.score


def test_empty_training_set(spark):
    scores = score_corpus(corpus.documents(spark, [(1, "a b")]), F.lit(True))
    corpus.assert_rows_equal(scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_empty_table(spark):
    assert score_corpus(corpus.documents(spark, []), F.lit(False)).isEmpty()
