"""Queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import recipes, search
from spokehouse.llm.frames import read_table
from spokehouse.llm.host_rules import evaluate_documents
from spokehouse.llm.jaccard import JaccardJoin
from spokehouse.llm.language_model import score_corpus
from spokehouse.llm.licenses import scan_licenses, train_license_model
from spokehouse.llm.mixing import sample_mixture
from spokehouse.llm.quality_classifier import score_documents
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.token_store import read_documents, write_token_store
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from spokehouse.sources.scratch import scratch_dir


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Count bytes and byte-level tokens per document, flagging those over `limit` tokens."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(recipes.BYTE_VOCABULARY),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    scores_df = score_documents(
        _read_documents(spark, data_dir), recipes.train_quality_model(spark, data_dir)
    )
    held_out = recipes.is_quality_holdout().alias("held_out")
    return scores_df.select("doc_id", held_out, "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    return score_corpus(
        _read_documents(spark, data_dir), held_out=recipes.in_fold(2, 7)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` matches, excluding itself, for each embedding with an id divisible by 20."""
    vectors_df = search.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return search.top_k(
        search.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the cost-balanced training sequences."""
    return recipes.pack_training_pieces(_read_documents(spark, data_dir)).drop("ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and verdict, using `source` as the host."""
    return evaluate_documents(_read_documents(spark, data_dir), host="source")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and return each one's offset and checksum."""
    store_path = scratch_dir(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(recipes.WORD_VOCABULARY)
    write_token_store(
        _read_documents(spark, data_dir), store_path, tokenizer_path, end_id=1
    )
    return (
        read_documents(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def weighted_mixture(
    spark: SparkSession, data_dir: str, max_epochs: int = 2
) -> DataFrame:
    """Sample a corpus-sized mixture of the documents according to the target weights."""
    levels = recipes.build_mixture_levels()
    return sample_mixture(
        _read_documents(spark, data_dir), levels, max_epochs=max_epochs
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at 75% Jaccard similarity of five-word shingles."""
    return JaccardJoin().groups(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, all its declared licenses and its notices as JSON."""
    findings_df = scan_licenses(_read_documents(spark, data_dir), train_license_model())
    serialized_cols = {
        "licenses": F.array_join("licenses", ","),
        "notices": F.to_json("notices"),
    }
    return findings_df.withColumns(serialized_cols)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
