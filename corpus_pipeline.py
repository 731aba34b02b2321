"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written to Parquet before the next
one starts. Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import recipes
from spokehouse.llm.frames import read_table, store, write_table
from spokehouse.llm.host_rules import filter_by_rules
from spokehouse.llm.jaccard import JaccardJoin
from spokehouse.llm.mixing import sample_mixture
from spokehouse.llm.quality_classifier import filter_by_score
from spokehouse.session import build_session

# Upsampling would reintroduce duplicates, so downsample to this fraction to meet the weights.
MIXTURE_CORPUS_FRACTION = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or from a source that fails the rules.

    Null and empty texts are dropped. A null source is never blocked, and duplicate rows are kept
    or dropped together.
    """
    return filter_by_rules(docs, host="source")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier rejects. Null text is scored as an empty string.

    The model is trained on the labelled documents in `sf_dir`, which are unfiltered and so still
    include the lowest-quality examples.
    """
    return filter_by_score(docs, recipes.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts without words are not clustered and are retained. Duplicate rows are kept at most once.
    """
    return JaccardJoin().keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weights.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    levels = recipes.build_mixture_levels()
    return sample_mixture(
        docs, levels, corpus_share=MIXTURE_CORPUS_FRACTION, annotate=False
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk with its position and token ids.

    Null or empty text yields only the end token. Long text is split into multiple chunks.
    """
    return recipes.pack_training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result.

    Each stage is written to `output_dir/<stage name>`, or to the shared directory by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        docs = (
            write_table(stage_output, f"{output_dir}/{name}")
            if output_dir
            else store(stage_output)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet table per stage"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.folder, args.output)


if __name__ == "__main__":
    main()
