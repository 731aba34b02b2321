"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.scratch import scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows can be megabytes in size, and readers buffer an entire row group in memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back.

    Spark deletes the shuffle files as soon as the write finishes, so a multi-step job only needs
    enough local disk for its largest step.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory so that it survives executor loss."""
    return write_table(df, scratch_dir(df.sparkSession, "corpus"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Hash id and text into a 64-bit key that distinguishes documents with null or duplicate ids."""
    return F.xxhash64(doc_id(), text_or_empty()).alias("row_key")


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    The optimizer may inline a plain column into a lambda, which recomputes it for every element.
    """
    return F.transform(F.array(value), func)[0]


def approx_most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest positive `count_col`, without a global sort.

    The cutoff falls on a boundary between at most 512 log-scale bins, so fewer rows may be returned.
    """
    log_bin = F.floor(8 * F.log2(count_col))
    for bin_index, n_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return counts.filter(log_bin > bin_index)
    return counts
