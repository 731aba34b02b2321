"""Read CSV files with an explicit schema.

The dialect is RFC 4180: comma-separated, optionally quoted, with quotes escaped by doubling.
Spark splits the fields, but they are cast here because Spark's own conversion is too lenient for
a raw layer: it reads the decimal `2,75` as 275.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spokehouse.functions.cleaning import sql_string_literal
from spokehouse.operators.joins import join_dimension
from spokehouse.operators.projection import project_rename
from spokehouse.sources.scratch import materialize

DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
MAX_FIELDS = 2048

# The regex a value must match to be cast to each type.
TYPE_PATTERNS = {
    LongType: r"[+-]?\d+",
    DecimalType: r"[+-]?(\d+\.?\d*|\.\d+)",
    DateType: r"\d{4}-\d\d-\d\d",
    TimestampNTZType: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a directory of CSV files with headers losslessly, failing on any schema mismatch.

    An empty field is null and `""` is an empty string. Quoted values may span lines, so each file
    is read by a single task. Split large tables into many files, all with the same line ending.
    """
    # When it auto-detects the line separator, Spark normalizes line breaks inside quoted values.
    header = spark.read.text(folder, lineSep="\n").first()
    if header is None:
        raise ValueError(
            f"{folder} holds no CSV file; even an empty table needs its header."
        )
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    raw_df = spark.read.csv(
        folder,
        _string_schema(schema.names),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=line_sep,
        # Spark reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
        nullValue=uuid.uuid4().hex,
        **DIALECT,
    )
    return project_rename(
        raw_df, {field.name: _cast_or_raise(field) for field in schema}
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as `file_name`, `line_no` (1-based) and `line_text`.

    Large files are read in parallel splits. Each split's line numbers are offset by the line
    counts of the preceding splits in the same file.
    """
    # Materialize, since a second scan could be split differently if the executor count changes.
    lines = materialize(
        spark.read.text(folder, lineSep="\n").select(
            F.col("_metadata.file_name").alias("file_name", metadata={}),
            F.col("_metadata.file_block_start").alias("split", metadata={}),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            "file_name", "split", (cumulative_lines - F.col("last")).alias("offset")
        )
    )
    joined_df = join_dimension(
        lines, materialize(split_offsets), ["file_name", "split"]
    )
    line_no = F.col("position") + F.col("offset")
    # Spark percent-encodes file names. Escape plus signs so they are not decoded as spaces.
    file_name = F.expr("url_decode(replace(file_name, '+', '%2B')) AS file_name")
    return joined_df.select(file_name, line_no.alias("line_no"), "line_text")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one record per line, skipping each file's header and empty lines.

    Adds the columns of `schema` and `reason`, which is null for a valid line and otherwise
    describes the parse error. Empty fields, quoted or not, become null.
    """
    typed_fields = [field for field in schema if type(field.dataType) in TYPE_PATTERNS]
    cast_df = _split_fields(lines, schema.names).withColumns(
        {f"_{field.name}": F.expr(_cast_or_null(field)) for field in typed_fields}
    )
    reason = F.when(F.isnotnull("_malformed"), "wrong number of fields")
    for name in (field.name for field in typed_fields):
        cast_failed = F.expr(f"`{name}` IS NOT NULL AND `_{name}` IS NULL")
        reason = reason.when(cast_failed, f"unreadable {name}")
    cast_columns = {field.name: F.col(f"_{field.name}") for field in typed_fields}
    parsed_df = cast_df.withColumns({**cast_columns, "reason": reason})
    return parsed_df.select(*lines.columns, *schema.names, "reason")


def _split_fields(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Split each record into string columns, setting `_malformed` if the field count is wrong."""
    text = F.col("line_text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    # Spark fails the job if a record exceeds `maxColumns`, so parse a short placeholder instead.
    delimiter_count = F.regexp_count(
        F.regexp_replace(text, '(?<![^,])("[^"]*")++', ""), F.lit(",")
    )
    has_too_many_fields = (F.octet_length(text) >= MAX_FIELDS) & (
        delimiter_count >= len(column_names)
    )
    fields = F.from_csv(
        F.when(has_too_many_fields, ",").otherwise(record),
        _string_schema([*column_names, "_malformed"]).toDDL(),
        {
            **DIALECT,
            "maxColumns": str(MAX_FIELDS),
            "columnNameOfCorruptRecord": "_malformed",
        },
    )
    records = lines.filter((F.col("line_no") > 1) & ~text.isin("", "\r"))
    # Expand with a generator so that predicate pushdown does not repeat `from_csv` for each field.
    return records.select(*lines.columns, F.inline(F.array(fields)))


def _string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _cast_or_null(field: StructField) -> str:
    column, dtype = f"`{field.name}`", field.dataType
    if isinstance(dtype, StringType):
        return column
    pattern = sql_string_literal(rf"\A{TYPE_PATTERNS[type(dtype)]}\z")
    return f"IF({column} RLIKE {pattern}, try_cast({column} AS {dtype.simpleString()}), NULL)"


def _cast_or_raise(field: StructField) -> str:
    column = f"`{field.name}`"
    dtype = field.dataType
    cast_expr = _cast_or_null(field)
    if isinstance(dtype, StringType):
        return cast_expr
    if isinstance(dtype, DecimalType):
        excess_scale_pattern = sql_string_literal(rf"\.\d{{{dtype.scale}}}0*[1-9]")
        cast_expr = f"IF({column} RLIKE {excess_scale_pattern}, NULL, {cast_expr})"
    message = sql_string_literal(f"{field.name} does not fit {dtype.simpleString()}: ")
    return f"coalesce({cast_expr}, IF({column} IS NULL, NULL, raise_error({message} || {column})))"
