"""Shared settings for the built-in corpus jobs: folds, vocabularies and target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import quality_classifier
from spokehouse.llm.frames import read_table
from spokehouse.llm.mixing import MixtureLevel, lookup
from spokehouse.llm.packing import pack_sequences, explode_pieces
from spokehouse.llm.tokenizing import resolve_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Unlisted sources default to the web domain. Sources are weighted equally within a language.
DOMAIN_OF_SOURCE = {
    **dict.fromkeys(["src1", "src2", "src3"], "books"),
    **dict.fromkeys(["src4", "src5", "src6", "src7", "src8"], "news"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.25, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the domain, language and source hierarchy with its target weights."""
    return [
        MixtureLevel(lookup(F.col("source"), DOMAIN_OF_SOURCE, "web"), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Check whether a document is in the third held out from quality model training."""
    return in_fold(1, 3)


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the `documents` and `labels` tables in `data_dir`."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return quality_classifier.train(read_table(spark, data_dir, "documents"), labels_df)


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return the pieces with their token ids."""
    return explode_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2, capacity=4096
        )
    )
