"""Cleaning rules that standardize raw values for the Silver layer.

Each rule takes a column name and returns a SQL expression string rather than a `Column`, because
six Silver relations are persistent catalog views, which can only be defined in SQL. One definition
then serves both `CREATE VIEW` and `DataFrame.selectExpr`. Wrap a rule in `F.expr` to get a `Column`.

The rules are deliberately minimal. Nothing is trimmed or inferred, so dirty values stay visible
to the quality checks instead of being silently corrected.
"""

from __future__ import annotations

# Source system values for "yes" and "no promotion".
YES = "sí"
NO_PROMOTION = "NINGUNA"

# Matches a date with an optional time component.
TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?"
DATE_PATTERN = rf"\A *\d\d\d\d-\d\d-\d\d([ T]{TIME_PATTERN})?\s*\z"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_upper(column: str) -> str:
    """Uppercase an id or label so that joins and grouping are case-insensitive."""
    return f"upper({column})"


def normalize_lower(column: str) -> str:
    """Lowercase an email address."""
    return f"lower({column})"


def flag_to_boolean(column: str, yes: str = YES) -> str:
    """Map `yes` (case-insensitive) to true and everything else, including null, to false."""
    return f"(lower({column}) <=> {sql_string_literal(yes)})"


def sentinel_to_null(column: str, sentinel: str = NO_PROMOTION) -> str:
    """Uppercase a code and replace the sentinel value with null."""
    return f"nullif(upper({column}), {sql_string_literal(sentinel)})"


def is_not_sentinel(column: str, sentinel: str = NO_PROMOTION) -> str:
    """Return a predicate matching codes that are neither null nor the sentinel value."""
    return f"upper({column}) <> {sql_string_literal(sentinel)}"


def mask_card(column: str) -> str:
    """Keep only the last four characters of a card number, ignoring hyphens."""
    return f"right(replace({column}, '-', ''), 4)"


def round_decimal(column: str, whole_units: bool = False) -> str:
    """Round half away from zero to cents, or to dollars with `whole_units`, as DECIMAL(18, 2)."""
    value = f"CAST({column} AS DECIMAL(18, 0))" if whole_units else column
    return f"CAST({value} AS DECIMAL(18, 2))"


def cast_integer(column: str) -> str:
    """Round half away from zero to the nearest integer. A plain cast would truncate."""
    return f"CAST(CAST({column} AS DECIMAL(38, 0)) AS BIGINT)"


def cast_double(column: str) -> str:
    """Cast to double precision, which coordinates need to preserve six decimal places."""
    return f"CAST({column} AS DOUBLE)"


def cast_timestamp(column: str) -> str:
    """Cast to TIMESTAMP_NTZ so the value is independent of the session time zone."""
    return f"CAST({column} AS TIMESTAMP_NTZ)"


def try_cast_date(column: str) -> str:
    """Parse a `YYYY-MM-DD` string as a date, dropping any time. Invalid input yields null.

    The format is validated first because Spark's cast parses `2022` as 1 January and ignores
    trailing text after a date.
    """
    return f"IF({column} RLIKE {sql_string_literal(DATE_PATTERN)}, try_cast({column} AS DATE), NULL)"


def cast_date(column: str) -> str:
    """Parse like `try_cast_date`, but fail the job on malformed input regardless of ANSI mode."""
    message = sql_string_literal(f"Unreadable date in {column}: ")
    error_expr = f"IF({column} IS NULL, NULL, raise_error({message} || {column}))"
    return f"coalesce({try_cast_date(column)}, {error_expr})"
