"""Registry of Silver and Gold relations with their inputs, transformations and materializations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import gold, silver
from spokehouse.sources.schemas import SCHEMAS, read_source

VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"
SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class Model:
    """Build configuration for a relation.

    Attributes:
        define: Maps input DataFrames to a DataFrame or, for a view, input names to SQL.
        cursor: The high-water mark column of an incremental table.
        feed_cursor: The cursor's name in the first input, if the model joins that input to others.
        has_amounts: Whether `define` accepts the `whole_units` option.
        join_key: SQL expression for the first input's join key, the same in every input.
    """

    kind: str
    inputs: tuple[str, ...]
    define: Callable = gold.as_in_silver
    cursor: str | None = None
    feed_cursor: str | None = None
    has_amounts: bool = False
    join_key: str | None = None

    def definition(self, whole_units: bool = False) -> Callable:
        return (
            partial(self.define, whole_units=whole_units)
            if self.has_amounts
            else self.define
        )


# Relations are listed in dependency order.
SILVER_MODELS = {
    "stg_bikes": Model(VIEW, ("raw_bikes",), silver.bikes_view, has_amounts=True),
    "stg_dates": Model(VIEW, ("raw_dates",), silver.dates_view),
    "stg_weather": Model(VIEW, ("raw_weather",), silver.weather_view),
    "stg_promotions": Model(VIEW, ("raw_rides",), silver.promotions_view),
    "stg_zones": Model(VIEW, ("raw_stations",), silver.zones_view),
    "stg_stations": Model(VIEW, ("raw_stations", "stg_zones"), silver.stations_view),
    "stg_users": Model(TABLE, ("raw_users",), silver.stg_users),
    "stg_memberships": Model(
        TABLE, ("raw_memberships",), silver.stg_memberships, has_amounts=True
    ),
    "stg_rides": Model(
        INCREMENTAL,
        ("raw_rides",),
        silver.stg_rides,
        cursor="started_at",
        has_amounts=True,
    ),
    "stg_payments": Model(
        INCREMENTAL,
        ("raw_payments", "raw_rides"),
        silver.stg_payments,
        cursor="payment_date",
        feed_cursor="fecha_pago",
        has_amounts=True,
        join_key=silver.PAYMENT_ATTEMPT_COLUMNS["ride_id"],
    ),
}

MART_MODELS = {
    "dim_bike": Model(TABLE, ("stg_bikes",)),
    "dim_date": Model(TABLE, ("stg_dates",)),
    "dim_weather": Model(TABLE, ("stg_weather",)),
    "dim_promotion": Model(TABLE, ("stg_promotions",)),
    "dim_station": Model(TABLE, ("stg_stations", "stg_zones"), gold.dim_station),
    "fct_rides": Model(INCREMENTAL, ("stg_rides",), cursor="started_at"),
    "fct_payments": Model(INCREMENTAL, ("stg_payments",), cursor="payment_date"),
}

MODELS = {**SILVER_MODELS, **MART_MODELS}

# dim_user cannot be rebuilt from its inputs alone, so `spokehouse.plans.snapshot` maintains it.
RELATION_KINDS = {
    **{name: model.kind for name, model in MODELS.items()},
    "dim_user": SNAPSHOT,
}
SNAPSHOT_INPUTS = ("stg_users", "stg_memberships")

# Direct dependencies of each relation, in build order.
LINEAGE = {
    **{name: model.inputs for name, model in MODELS.items()},
    "dim_user": SNAPSHOT_INPUTS,
}

# Incremental cursor column of each event table, across all three layers.
CURSOR_COLUMNS = {
    "raw_rides": "started_at",
    "raw_payments": "fecha_pago",
    **{name: model.cursor for name, model in MODELS.items() if model.cursor},
}


def select_relations(
    *selectors: str, upstream: bool = False, downstream: bool = False
) -> list[str]:
    """Select relations by name or by group (`silver`, `marts` or `gold`), in build order.

    `upstream` includes their dependencies, and `downstream` includes their dependents.
    """
    groups = {
        "silver": SILVER_MODELS,
        "marts": MART_MODELS,
        "gold": [*MART_MODELS, "dim_user"],
    }
    selected = {
        name for selector in selectors for name in groups.get(selector, [selector])
    }
    if unknown := selected - {*LINEAGE, *SCHEMAS}:
        raise ValueError(f"Unknown relations: {', '.join(sorted(unknown))}")
    upstream_names = set(selected)
    downstream_names = set(selected)
    for name in reversed(LINEAGE):
        if upstream and name in upstream_names:
            upstream_names.update(LINEAGE[name])
    for name in LINEAGE:
        if downstream and downstream_names.intersection(LINEAGE[name]):
            downstream_names.add(name)
    return [name for name in LINEAGE if name in upstream_names | downstream_names]


def with_upstream(*names: str) -> list[str]:
    """Return the named models and their upstream models, in build order."""
    return [name for name in select_relations(*names, upstream=True) if name in MODELS]


def with_downstream(*names: str) -> list[str]:
    """Return the named models and all models downstream of the named relations, in build order."""
    return [
        name for name in select_relations(*names, downstream=True) if name in MODELS
    ]


@dataclass(frozen=True)
class DataFolder:
    """Reads raw tables from a folder and computes initial-load relations without storing them."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.path, name)
        model = MODELS[name]
        inputs = {source: self.read(source) for source in model.inputs}
        if model.kind == VIEW:
            return self.spark.sql(
                model.define(*[f"{{{source}}}" for source in inputs]), **inputs
            )
        return model.define(*inputs.values())

    def rides(self) -> DataFrame:
        return silver.clean_rides(self.read("raw_rides"))

    def payments(self) -> DataFrame:
        return silver.clean_payments(self.read("raw_payments"))

    def stations(self) -> DataFrame:
        return silver.clean_stations(self.read("raw_stations"))
