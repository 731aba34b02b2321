"""Test corpora and simple reference implementations of the logic shared by the operators."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokehouse.llm.tokenizing import resolve_tokenizer_path
from tests.support import get_sample_data_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "n_tokens",
        "score",
        "kept",
        "host",
        "row_key",
        "document",
        "carried",
        "path",
        "epoch",
    ),
    *("set_id", "shard", "salt", "pre_token", "held_out", "first", "notices", "_salt"),
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


# Synthetic test data, including the deliberately corrupted texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "It's   spaced\n\n\n oddly , isn't it ?  ",
    "ÉCOLE école İstanbul ΟΔΟΣ straße é J̌ 漢字かな 😀👍🏽 ١٢٣ Ⅻ",
    "no break em\u0085next line\x1cfile \x00 nul \x01 \x01x one",
    "<|endoftext|> inside<|endoftext|><|startoftext|>a text <|ENDOFTEXT|> <|endoftext",
    "new letters a\U0001e4d0b \U00031350's 1\U0001e4f1  \n x",
    "x" * 3000,
    "a b c d e " * 30,
    "same line\nother # $ line\nsame line\n\n \n \nsame line\r\nsame line",
    generate_text(1, 30_000),
)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, nulls in each column, a duplicate row and a duplicate ID."""
    rows = [(i, text, "en", f"src{i % 3}") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (50, generate_text(2, 40), "de", "src1")
    return [
        *rows,
        *(duplicate, duplicate, (50, generate_text(3, 40), "de", "src1")),
        *(
            (None, generate_text(4, 40), "fr", "src2"),
            (-7, generate_text(5, 40), None, None),
        ),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optionally `lang` and `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_table(scale_factor: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{get_sample_data_dir(scale_factor)}/{table_name}.parquet")


def read_sample_documents(scale_factor: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in read_sample_table(scale_factor, "documents").to_pylist()
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> list:
            return [
                (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
            ]

        return sorted(map(tuple, rows), key=sort_key)

    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected)
    ]
    assert sort_rows(df.collect()) == expected_rows


def assert_matches_sql(df: DataFrame, sql: str, **tables: pa.Table) -> None:
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(sql)
    spark_type_names = {"integer": "int", "varchar": "string"}
    types = [spark_type_names.get(dtype.id, dtype.id) for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(df, expected.fetchall())
