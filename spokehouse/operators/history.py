"""Type 2 slowly changing dimensions (SCD2), built by comparing columns between snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import time_literal

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


@dataclass(frozen=True)
class Scd2Spec:
    """The business key of an SCD2 dimension and the tracked columns that trigger a new version.

    Snapshots must have one row per non-null key and `run_at`, with the entity's attributes. Each
    key's window partition therefore has at most one row per run, regardless of source duplicates.
    """

    key: str
    tracked: tuple[str, ...]

    # Merge-on-read query over stored `changes`: a version's closed row supersedes its open row.
    RULE: ClassVar[str] = """
        SELECT * FROM {stored} WHERE valid_to IS NOT NULL
        UNION ALL
        SELECT * FROM {stored} AS opened
        WHERE valid_to IS NULL AND NOT EXISTS (
            SELECT 1 FROM {stored} AS closed
            WHERE closed.scd_id = opened.scd_id AND closed.valid_to IS NOT NULL)
    """

    def versions(self, snapshots_df: DataFrame) -> DataFrame:
        """Build the SCD2 history from any number of snapshots in a single shuffle.

        A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). It keeps its
        initial untracked values, and stays open if its key is missing from later snapshots.
        """
        window = Window.partitionBy(self.key).orderBy("run_at")
        state = F.struct(*self.tracked)
        run_at = F.col("run_at")
        return (
            snapshots_df.withColumn(
                "_unchanged", state.eqNullSafe(F.lag(state).over(window))
            )
            .filter(~F.col("_unchanged"))
            .select(
                *snapshots_df.drop("run_at").columns,
                F.md5(F.concat_ws("|", self.key, run_at.cast("string"))).alias(
                    "scd_id"
                ),
                run_at.alias("updated_at"),
                run_at.alias("valid_from"),
                F.lead(run_at).over(window).alias("valid_to"),
            )
        )

    def changes(
        self, history_df: DataFrame, snapshots_df: DataFrame, last_run: datetime
    ) -> DataFrame:
        """Return the versions opened or closed by runs after `last_run`.

        `history_df` may or may not include earlier changes. Only its open versions are read.
        """
        open_df = history_df.filter(F.isnull("valid_to")).withColumn(
            "run_at", F.col("valid_from")
        )
        versions_df = self.versions(
            open_df.drop(*HISTORY_COLUMNS).unionByName(snapshots_df)
        )
        return versions_df.filter(
            F.coalesce("valid_to", "valid_from") > time_literal(last_run)
        )

    def column_changes(self, history_df: DataFrame) -> DataFrame:
        """Return one row per version and tracked column that differs from the previous version."""
        window = Window.partitionBy(self.key).orderBy("valid_from")

        def build_change_struct(name: str) -> Column:
            return F.struct(
                F.lit(name).alias("column_name"),
                F.col("_before")[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )

        return (
            history_df.withColumn(
                "_before", F.lag(F.struct(*self.tracked)).over(window)
            )
            .filter(F.isnotnull("_before"))
            .select(
                self.key,
                F.col("valid_from").alias("changed_at"),
                F.inline(F.array(*map(build_change_struct, self.tracked))),
            )
            .filter(~F.equal_null("old_value", "new_value"))
        )
