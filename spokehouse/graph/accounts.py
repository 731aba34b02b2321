"""Entity resolution for accounts that likely belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.graph.components import connected_components
from spokehouse.operators.joins import join_dimension


def link_accounts(raw_users: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or cards.

    Accounts sharing a credential are linked to the one with the smallest ID rather than pairwise,
    so the edge count grows linearly. Raw accounts are used because full card numbers exist only in
    Bronze. Card numbers are never written to the scratch directory or returned.
    """
    email = F.lower(F.trim("email_cliente"))
    card = F.translate("numero_tarjeta", "- ", "")
    credentials = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        # An all-zero card number is the placeholder for "no card".
        F.when(card.rlike("[^0]"), F.concat(F.lit("card:"), card)),
    )
    accounts = raw_users.filter(F.isnotnull("user_id")).withColumn(
        "source", F.upper("user_id")
    )
    account_credentials = accounts.select(
        "source", F.explode(credentials).alias("credential")
    ).dropna()
    shared_credentials = (
        account_credentials.groupBy("credential")
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter(F.col("target") != F.col("last"))
    )
    components = connected_components(
        join_dimension(account_credentials, shared_credentials, "credential", "inner")
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select(F.col("source").alias("node"))
        .distinct()
        .join(join_dimension(components, groups, "component"), "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
