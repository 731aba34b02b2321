"""Data quality checks: not-null, uniqueness, accepted values and referential integrity.

The checks in a suite are evaluated together. Each table is scanned once for nulls, and the value
checks of all small tables share one shuffle. Each key of a large table is aggregated separately,
from its own column and in its native type, so low-cardinality values are not looked up among
millions of ids. Parent and child rows are unioned and counted in one aggregation instead of being
joined, so a skewed key takes no more memory than any other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cleaning import sql_string_literal
from spokehouse.models.registry import CURSOR_COLUMNS
from spokehouse.operators.joins import fits_broadcast
from spokehouse.operators.projection import union_all
from spokehouse.session import run_concurrently
from spokehouse.sources.files import estimate_partition_count
from spokehouse.sources.scratch import literal_table

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

PASS, WARN, ERROR = "pass", "warn", "error"

Reader = Callable[[str], DataFrame]

# Target bytes of an event table per shuffle partition when counting its ids.
ID_PARTITION_BYTES = 16 << 20

# Types whose values are equal if and only if their string representations are equal.
_PLAIN_TYPES = {"string", "int", "bigint", "date"}


@dataclass(frozen=True)
class Check:
    """A quality rule for one column. Comparisons are exact, and only `not_null` fails on nulls."""

    table: str
    column: str
    kind: str
    severity: str = ERROR
    accepted: tuple[str | int, ...] = ()
    parent: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES, RELATIONSHIPS):
            raise ValueError(f"Unknown kind of check: {self.kind!r}")
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"Severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )
        if bool(self.accepted) != (self.kind == ACCEPTED_VALUES):
            raise ValueError(
                f"{self.name}: `accepted` goes with {ACCEPTED_VALUES} and only that"
            )
        if bool(self.parent) != (self.kind == RELATIONSHIPS):
            raise ValueError(
                f"{self.name}: `parent` goes with {RELATIONSHIPS} and only that"
            )

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.kind}"

    @property
    def row_failure(self) -> str | None:
        """SQL predicate matching failing rows, or None if this is not a row-level check."""
        if self.kind == NOT_NULL:
            return f"`{self.column}` IS NULL"
        if self.kind == ACCEPTED_VALUES:
            literals = (
                sql_string_literal(v) if isinstance(v, str) else str(v)
                for v in self.accepted
            )
            return f"`{self.column}` NOT IN ({', '.join(literals)})"
        return None


@dataclass(frozen=True)
class GateResult:
    """Counts of the checks in a report that passed, warned and errored."""

    passed: int
    warned: int
    errored: int

    @classmethod
    def of(cls, statuses: Iterable[str]) -> GateResult:
        counts = Counter(statuses)
        return cls(counts[PASS], counts[WARN], counts[ERROR])

    @property
    def outcome(self) -> str:
        return ERROR if self.errored else WARN if self.warned else PASS


@dataclass(frozen=True)
class IdCount:
    """A two-step aggregation that counts an event table's ids and the foreign keys to them.

    Attributes:
        name: Identifier built from the names of the counted columns.
        values: Returns one row per row of `tables`, with the id as `value`.
        suspects: Aggregates those rows and keeps the duplicate or orphaned ids.
    """

    name: str
    tables: tuple[str, ...]
    values: Callable[[Reader], DataFrame]
    suspects: Callable[[DataFrame], DataFrame]

    def over(self, read: Reader) -> DataFrame:
        return self.suspects(self.values(read))


IdCounter = Callable[[IdCount], DataFrame]


def outcome(errors: Column, warnings: Column) -> Column:
    """Return the column expression equivalent of `GateResult.outcome`."""
    return F.when(errors > 0, ERROR).when(warnings > 0, WARN).otherwise(PASS)


def with_severities(
    checks: Sequence[Check], overrides: Mapping[str, str]
) -> list[Check]:
    """Override severities using glob patterns on `table.column.kind`, such as `{"raw_*": "warn"}`.

    The last matching pattern takes precedence.
    """
    updated_checks = list(checks)
    for pattern, severity in overrides.items():
        updated_checks = [
            (
                replace(check, severity=severity)
                if fnmatchcase(check.name, pattern)
                else check
            )
            for check in updated_checks
        ]
    return updated_checks


def quality_report(
    read: Reader, checks: Sequence[Check], count_ids: IdCounter | None = None
) -> DataFrame:
    """Return one row per check with its `failures` and `status`; `read` loads a table by name.

    `not_null` and `relationships` count failing rows; `unique` and `accepted_values` count
    distinct failing values. `count_ids` overrides how the ids of large event tables are counted.
    """
    violations_df = _find_violations(read, checks, count_ids)
    counts_df = violations_df.groupBy("check").agg(
        F.count("*").alias("values"), F.sum("occurrences").alias("rows")
    )
    uses_row_count = F.col("kind").isin(NOT_NULL, RELATIONSHIPS)
    failures = F.zeroifnull(
        F.when(uses_row_count, F.col("rows")).otherwise(F.col("values"))
    )
    status = F.when(failures == 0, PASS).otherwise(F.col("severity"))
    return (
        _build_check_metadata(violations_df, checks)
        .join(counts_df, "check", "left")
        .withColumns({"failures": failures, "status": status})
        .drop("check", "values", "rows")
    )


def evaluate_quality_gate(report_df: DataFrame) -> GateResult:
    """Count checks by status in a quality report, which has one row per declared check."""
    return GateResult.of(row.status for row in report_df.select("status").collect())


def find_failing_values(read: Reader, checks: Sequence[Check]) -> DataFrame:
    """Return each value that fails a check, cast to string, with its row count."""
    violations_df = _find_violations(read, checks)
    return violations_df.join(
        _build_check_metadata(violations_df, checks), "check"
    ).drop("check")


def null_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row of `df` once per null `required` column, identified by `column_name`."""
    # The filter is pushed down to the scan, so Parquet statistics can skip row groups without nulls.
    invalid_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in required))
    null_columns_sql = ", ".join(
        f"IF(`{name}` IS NULL, {sql_string_literal(name)}, NULL)" for name in required
    )
    return (
        invalid_df.withColumn("column_name", F.expr(f"array({null_columns_sql})"))
        .withColumn("column_name", F.explode("column_name"))
        .filter(F.isnotnull("column_name"))
    )


def _build_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return literal_table(
        df.sparkSession,
        [
            (check.name, check.table, check.column, check.kind, check.severity)
            for check in checks
        ],
        "check string, table_name string, column_name string, kind string, severity string",
    )


def _find_violations(
    read: Reader, checks: Sequence[Check], count_ids: IdCounter | None = None
) -> DataFrame:
    """Return one row per `check` name and failing `value`, with its `occurrences`."""
    if not checks or len({check.name for check in checks}) < len(checks):
        raise ValueError(
            "Give at least one check, and at most one of a kind per column."
        )
    read = cache(read)
    null_checks = [check for check in checks if check.kind == NOT_NULL]
    value_checks = [check for check in checks if check.kind != NOT_NULL]
    find_values = partial(
        _find_value_violations,
        count_ids=count_ids or (lambda id_count: id_count.over(read)),
    )
    groups = ((_find_null_violations, null_checks), (find_values, value_checks))
    return union_all(find(read, group) for find, group in groups if group)


def _find_null_violations(read: Reader, checks: Sequence[Check]) -> DataFrame:
    required_by_table = defaultdict(list)
    for check in checks:
        required_by_table[check.table].append(check.column)
    nulls_df = union_all(
        null_rows(read(table), columns).select(
            F.lit(table).alias("table_name"), "column_name"
        )
        for table, columns in required_by_table.items()
    )
    return (
        nulls_df.groupBy("table_name", "column_name")
        .count()
        .select(
            F.concat_ws(".", "table_name", "column_name", F.lit(NOT_NULL)).alias(
                "check"
            ),
            F.lit(None).cast("string").alias("value"),
            F.col("count").alias("occurrences"),
        )
    )


@dataclass(frozen=True)
class _CountedColumn:
    """A column whose values are counted, and the check, if any, evaluated from those counts.

    Columns compared with each other share a `domain`. The domain's key column has `number` 0, and
    the foreign keys that reference it are numbered from 1.
    """

    domain: int
    number: int
    table: str
    value: str
    check: Check | None

    @property
    def cell(self) -> str:
        return f"({self.domain}, {self.number}, CAST({self.value} AS STRING))"

    @property
    def finding(self) -> str:
        count_column = f"rows_{self.number}"
        failure_condition = (
            f"rows_0 = 0 AND {count_column} > 0" if self.number else "rows_0 > 1"
        )
        violation_sql = f"struct({sql_string_literal(self.check.name)} AS check, value, {count_column} AS occurrences)"
        return (
            f"IF(domain = {self.domain} AND {failure_condition}, {violation_sql}, NULL)"
        )


def _iter_counted_columns(checks: Sequence[Check]) -> Iterator[_CountedColumn]:
    unique_checks = {
        (check.table, check.column): check for check in checks if check.kind == UNIQUE
    }
    keys = sorted({*unique_checks, *(check.parent for check in checks if check.parent)})
    for domain, (table, column) in enumerate(keys):
        yield _CountedColumn(
            domain, 0, table, f"`{column}`", unique_checks.get((table, column))
        )
        child_checks = [check for check in checks if check.parent == (table, column)]
        for number, child_check in enumerate(child_checks, start=1):
            yield _CountedColumn(
                domain,
                number,
                child_check.table,
                f"`{child_check.column}`",
                child_check,
            )
    # Values outside the accepted list are counted as orphans in a domain with no key column.
    for domain, check in enumerate(
        [check for check in checks if check.accepted], start=len(keys)
    ):
        invalid_value_sql = f"IF({check.row_failure}, `{check.column}`, NULL)"
        yield _CountedColumn(domain, 1, check.table, invalid_value_sql, check)


def _find_value_violations(
    read: Reader, checks: Sequence[Check], count_ids: IdCounter
) -> DataFrame:
    slots = list(_iter_counted_columns(checks))
    large_tables = {
        table
        for table in {slot.table for slot in slots}
        if not fits_broadcast(read(table))
    }
    large_domains = sorted(
        {slot.domain for slot in slots if slot.table in large_tables}
    )
    violation_dfs = run_concurrently(
        read(slots[0].table).sparkSession,
        lambda domain: _find_domain_violations(
            read, [s for s in slots if s.domain == domain], count_ids
        ),
        large_domains,
    )
    if small_domain_slots := [
        slot for slot in slots if slot.domain not in large_domains
    ]:
        violation_dfs.append(_find_multi_domain_violations(read, small_domain_slots))
    return union_all(violation_dfs)


def _find_multi_domain_violations(
    read: Reader, slots: Sequence[_CountedColumn]
) -> DataFrame:
    structs_by_table = defaultdict(list)
    for slot in slots:
        structs_by_table[slot.table].append(slot.cell)
    values_df = union_all(
        read(table).selectExpr(
            f"inline(array({', '.join(structs)})) AS (domain, slot, value)"
        )
        for table, structs in structs_by_table.items()
    )
    return _evaluate_value_counts(
        _count_candidate_violations(values_df, slots, "domain", "value"), slots
    )


def _find_domain_violations(
    read: Reader, slots: Sequence[_CountedColumn], count_ids: IdCounter
) -> DataFrame:
    key_slot = slots[0]
    tables = tuple(sorted({slot.table for slot in slots}))
    read_values = partial(_read_domain_values, slots=slots)
    if (
        key_slot.table in CURSOR_COLUMNS
        and key_slot.value == f"`{read(key_slot.table).columns[0]}`"
    ):
        # Event ids are nearly unique, so partial aggregation before the shuffle would waste memory.
        num_partitions = estimate_partition_count(
            read(key_slot.table), ID_PARTITION_BYTES
        )
        id_count = IdCount(
            "-".join(f"{slot.table}.{slot.value.strip('`')}" for slot in slots),
            tables,
            read_values,
            lambda df: _count_candidate_violations(
                df.repartition(num_partitions, "value"), slots, "value"
            ),
        )
        counts_df = count_ids(id_count)
    else:
        counts_df = _count_candidate_violations(read_values(read), slots, "value")
    normalized_columns = {
        "value": F.col("value").cast("string"),
        "domain": F.lit(key_slot.domain),
    }
    return _evaluate_value_counts(counts_df.withColumns(normalized_columns), slots)


def _read_domain_values(read: Reader, slots: Sequence[_CountedColumn]) -> DataFrame:
    value_dfs = [
        read(slot.table).selectExpr(f"{slot.value} AS value", f"{slot.number} AS slot")
        for slot in slots
    ]
    value_types = {df.dtypes[0][1] for df in value_dfs}
    if len(value_types) > 1 or not value_types <= _PLAIN_TYPES:
        value_dfs = [
            df.withColumn("value", F.col("value").cast("string")) for df in value_dfs
        ]
    return union_all(value_dfs)


def _count_candidate_violations(
    values_df: DataFrame, slots: Sequence[_CountedColumn], *keys: str
) -> DataFrame:
    """Return per-slot row counts for values that do not occur exactly once in their key column."""
    slot_numbers = range(max(slot.number for slot in slots) + 1)
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"count_if(slot = {number}) AS rows_{number}")
                for number in slot_numbers
            ]
        )
        .filter("rows_0 <> 1")
    )


def _evaluate_value_counts(
    counts: DataFrame, slots: Sequence[_CountedColumn]
) -> DataFrame:
    violations_sql = ", ".join(slot.finding for slot in slots if slot.check)
    return counts.selectExpr(f"inline(array({violations_sql}))").filter(
        "check IS NOT NULL"
    )
