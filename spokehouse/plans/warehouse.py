"""Storage locations and catalog registration for the relations in a warehouse environment."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.registry import CURSOR_COLUMNS, MODELS, RELATION_KINDS, VIEW
from spokehouse.models.silver import stable_zones_view
from spokehouse.sources import catalog, files
from spokehouse.sources.schemas import (
    BRONZE_SCHEMAS,
    SCHEMAS,
    read_rides_from,
    read_source,
    source_path,
)
from spokehouse.sources.scratch import scratch_dir
from spokehouse.sources.tables import ParquetTable

# A relation's name prefix determines its layer, and each layer has one schema.
LAYER_BY_PREFIX = {
    "raw": "bronze",
    "stg": "silver",
    "dim": "gold",
    "fct": "gold",
    "rpt": "gold",
}
LAYER_SCHEMAS = {"bronze": "RAW", "silver": "STAGING", "gold": "MARTS"}

# Once this table exists in an environment, zone ids stay stable across builds.
ZONE_KEYS_TABLE = "zone_keys"


def get_layer(relation: str) -> str | None:
    """Return the relation's medallion layer, or None for metadata tables such as check results."""
    return (
        "bronze"
        if relation in SCHEMAS
        else LAYER_BY_PREFIX.get(relation.partition("_")[0])
    )


def _normalize_identifier(name: str) -> str:
    cleaned = name.strip().upper()
    if not re.fullmatch(r"[A-Z][A-Z0-9_]*", cleaned):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores."
        )
    return cleaned


@dataclass(frozen=True)
class Destination:
    """A logical database and schema, such as DEV_GOLD_DB and MARTS. Both are optional."""

    database: str | None = None
    schema: str | None = None

    def over(self, fallback: Destination) -> Destination:
        """Return a copy with names trimmed and upper-cased, using `fallback` for unset fields."""
        pairs = zip(astuple(self), astuple(fallback), strict=True)
        return Destination(
            *(
                _normalize_identifier(name) if name else default
                for name, default in pairs
            )
        )


class Warehouse:
    """One environment's relations, stored as Parquet under `root` and registered in the catalog.

    Storage is the source of truth and catalog entries only reference it, so a session without a
    persistent metastore can resume from a previous one. Spark has a single database level, so
    DEV_GOLD_DB.MARTS is registered as `dev_gold_db__marts`.

    Args:
        environment: For example `dev` or `pro`. Environments are isolated, even under one root.
        root: The base directory for all environments.
        bronze_dir: A directory of externally managed raw tables, used in place as a read-only
            Bronze layer. If omitted, Bronze is stored under `root`.
        whole_units: Store amounts, distances and speeds as whole numbers instead of two decimals.
        default: Destination for relations with no layer. Defaults to `<ENVIRONMENT>_OPS_DB.PUBLIC`.
        routes: Per-relation overrides of the layer's database or schema.
        catalog_prefix: Prefix for database names, so that several roots can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        environment: str,
        root: str,
        *,
        bronze_dir: str | None = None,
        whole_units: bool = False,
        default: Destination = Destination(),
        routes: Mapping[str, Destination] | None = None,
        catalog_prefix: str = "",
    ):
        self.spark = spark
        self.environment = _normalize_identifier(environment)
        self.root = files.qualify_path(spark, root)
        self.bronze_dir = bronze_dir and files.qualify_path(spark, bronze_dir)
        self.whole_units = whole_units
        self.catalog_prefix = catalog_prefix
        self._default = default.over(
            Destination(f"{self.environment}_OPS_DB", "PUBLIC")
        )
        self._routes = {
            name: dest.over(self._usual(name)) for name, dest in (routes or {}).items()
        }
        self._tables: dict[str, ParquetTable] = {}
        self._mirrored: dict[str, int] = {}
        self._catalog_lock = threading.RLock()

    @classmethod
    def scratch(
        cls, spark: SparkSession, environment: str = "dev", **options
    ) -> Warehouse:
        """Create an empty, isolated warehouse in the session's shared scratch directory."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        root = scratch_dir(spark, "warehouse")
        return cls(spark, environment, root, catalog_prefix=prefix, **options)

    def destination(self, name: str) -> Destination:
        """Resolve a relation's destination from its route, then its layer, then the default."""
        return self._routes.get(name) or self._usual(name)

    def table(self, name: str) -> ParquetTable:
        """Return a relation's table, which may not exist yet. Each commit updates the catalog."""
        if self._is_external(name):
            raise ValueError(
                f"{name} is read from {self.bronze_dir} and cannot be written."
            )
        dest = self.destination(name)
        path = f"{self.root}/{dest.database.lower()}/{dest.schema.lower()}/{name}"
        table = ParquetTable(
            self.spark,
            path,
            SCHEMAS.get(name),
            lambda: self._register(name),
            CURSOR_COLUMNS.get(name),
        )
        return self._tables.setdefault(name, table)

    def stores(self, name: str) -> bool:
        """Return whether a table has been written under this warehouse's root."""
        return not self._is_external(name) and self.table(name).exists()

    def read(self, name: str, after: date | None = None) -> DataFrame:
        """Read a table's current snapshot, or a view that reflects the latest Bronze data.

        If `after` is set, event tables skip files known to contain no later cursor values.
        """
        if self._is_external(name):
            if after and name == "raw_rides":
                return read_rides_from(self.spark, self.bronze_dir, after.date())
            return read_source(self.spark, self.bronze_dir, name)
        if RELATION_KINDS.get(name) != VIEW:
            return (
                self.table(name).read_after(after) if after else self.table(name).read()
            )
        view = self.sql_name(name)
        # Spark caches file listings, and an external system may have added files since.
        for source in filter(self._is_external, MODELS[name].inputs):
            self.spark.catalog.refreshTable(self._qualified(source))
        return self.spark.table(view)

    def sql_name(self, name: str) -> str:
        """Return a relation's qualified SQL name, registering it in the catalog if needed."""
        with self._catalog_lock:
            if not self.spark.catalog.tableExists(self._qualified(name)):
                if RELATION_KINDS.get(name) == VIEW:
                    self.publish_view(name)
                else:
                    self._register(name)
        return self._qualified(name)

    def publish_view(self, name: str) -> None:
        """Define a Silver view over the current Bronze tables."""
        model = MODELS[name]
        with self._catalog_lock:
            for source in BRONZE_SCHEMAS.keys() & model.inputs:
                self._register(source)
            inputs = [self.sql_name(source) for source in model.inputs]
            if name == "stg_zones" and self.stores(ZONE_KEYS_TABLE):
                query = stable_zones_view(*inputs, self.sql_name(ZONE_KEYS_TABLE))
            else:
                query = model.definition(self.whole_units)(*inputs)
            self._create_database(name)
            catalog.define_view(self.spark, self._qualified(name), query)

    def replace(self, name: str, df: DataFrame, label: str = "") -> None:
        """Create or fully overwrite a table."""
        self.table(name).replace(df, label)

    def append(self, name: str, df: DataFrame, label: str = "") -> None:
        """Append to a table, creating it if needed."""
        self.table(name).append(df, label)

    def _usual(self, name: str) -> Destination:
        layer = get_layer(name)
        if layer is None:
            return self._default
        return Destination(
            f"{self.environment}_{layer.upper()}_DB", LAYER_SCHEMAS[layer]
        )

    def _is_external(self, name: str) -> bool:
        return bool(self.bronze_dir) and name in BRONZE_SCHEMAS

    def _database(self, name: str) -> str:
        dest = self.destination(name)
        return f"{self.catalog_prefix}{dest.database}__{dest.schema}".lower()

    def _create_database(self, name: str) -> None:
        # Table data is stored outside the database location, so dropping the database preserves it.
        database = self._database(name)
        catalog.create_database(
            self.spark, f"`{database}`", f"{self.root}/_catalog/{database}"
        )

    def _qualified(self, name: str) -> str:
        return f"`{self._database(name)}`.`{name}`"

    def _register(self, name: str) -> None:
        target = self._qualified(name)
        with self._catalog_lock:
            if not self.spark.catalog.tableExists(target):
                self._create_database(name)
                self._mirrored[name] = 0
            if self._is_external(name):
                location = source_path(self.bronze_dir, name)
                catalog.define_table(self.spark, target, SCHEMAS[name], location)
            else:
                table = self.table(name)
                last_synced = self._mirrored.get(name, 0)
                self._mirrored[name] = catalog.sync_catalog_entry(
                    table, self._database(name), name, last_synced
                )
