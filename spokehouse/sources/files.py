"""File utilities that work on any Hadoop-compatible file system.

Delete and rename operations are intentionally omitted.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

LARGE_FILE_BYTES = 256 << 20


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(glob)
    )
    # Fetch a single "{path,path}" string, since thousands of separate Py4J calls take seconds.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    matched_paths = re.split(r",(?=[\w+.-]+:/)", listing) if listing else []
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        if text:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes, based on its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_partition_count(df: DataFrame, partition_bytes: int) -> int:
    """Return a partition count targeting `partition_bytes` of input each, at least one per core."""
    # Cap Spark's estimate, which is unbounded after a join or when there are no input files.
    size_bytes = min(estimate_size_bytes(df), len(df.inputFiles()) * LARGE_FILE_BYTES)
    return max(
        size_bytes // partition_bytes, df.sparkSession.sparkContext.defaultParallelism
    )
