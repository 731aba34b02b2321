"""Table maintenance: small-file compaction and PII erasure.

Both operations rewrite tables and return the folders that are no longer referenced. The library
never deletes files, so you must remove these folders to reclaim storage and purge any PII in them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import flag_matches
from spokehouse.plans.snapshot import REJECTED_MEMBERS
from spokehouse.plans.warehouse import Warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import DEFAULT_FILE_BYTES

_RAW_PII_COLUMNS = ("nombre_cliente", "email_cliente", "numero_tarjeta")
_CLEANED_PII_COLUMNS = ("customer_name", "customer_email", "card_last4")

# PII columns for every table that can contain an account's name, email or card number.
PII_COLUMNS = {
    **dict.fromkeys(["raw_users", "user_exports"], _RAW_PII_COLUMNS),
    **dict.fromkeys(["stg_users", "dim_user", REJECTED_MEMBERS], _CLEANED_PII_COLUMNS),
}


def compact_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> list[str]:
    """Compact each table into files of about `target_file_bytes` without changing its rows."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).compact(target_file_bytes),
        {*table_names},
    )
    return _list_unused_folders(warehouse, table_names)


def find_closed_accounts(user_exports: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return the uppercased `user_id`s present in `user_exports` but missing from `raw_users`."""
    exported_ids, current_ids = (_ids(df) for df in (user_exports, raw_users))
    return exported_ids.join(current_ids, "user_id", "left_anti")


def erase_accounts(warehouse: Warehouse, accounts: DataFrame) -> list[str]:
    """Set the name, email and card columns to null in every stored row for the given `user_id`s.

    Ids are matched case-insensitively. All rows, ids and versions are preserved, so fact table
    joins still work. Each table commits independently, and an interrupted erasure can be rerun.
    """
    user_ids = materialize(_ids(accounts))
    existing_tables = [name for name in PII_COLUMNS if warehouse.stores(name)]

    def erase_pii(name: str) -> None:
        df = warehouse.read(name)
        redacted_columns = {
            c: F.when(~F.col("is_erased"), F.col(c)) for c in PII_COLUMNS[name]
        }
        warehouse.replace(
            name,
            flag_erased(df, user_ids).withColumns(redacted_columns).select(df.columns),
        )

    run_concurrently(warehouse.spark, erase_pii, existing_tables)
    return _list_unused_folders(warehouse, existing_tables)


def flag_erased(df: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Add an `is_erased` column that is true when the uppercased `user_id` is in `user_ids`."""
    with_join_key = df.withColumn("_account", F.upper("user_id"))
    return flag_matches(
        with_join_key, user_ids.toDF("_account"), "_account", "is_erased"
    ).drop("_account")


def _ids(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.upper("user_id").alias("user_id")).dropna().distinct()


def _list_unused_folders(warehouse: Warehouse, table_names: Iterable[str]) -> list[str]:
    return [
        folder
        for name in table_names
        for folder in warehouse.table(name).unused_folders()
    ]
