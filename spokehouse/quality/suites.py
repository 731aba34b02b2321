"""Quality check suites for each layer: 96 checks on Bronze, 107 on Silver and 81 on Gold."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fnmatch import filter as matching

from spokehouse.functions.cleaning import YES
from spokehouse.models import silver
from spokehouse.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    Check,
    with_severities,
)
from spokehouse.sources.schemas import BRONZE_SCHEMAS

# Accepted values from the source system. Silver and Gold store them in upper case.
FLAGS = (YES, "no")
QUARTERS = (1, 2, 3, 4)
MEMBER_TYPES = ("member", "casual")
PLANS = ("basic", "pro", "premium")
PAYMENT_STATUSES = ("completed", "pending", "failed")
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "paypal",
    "apple_pay",
    "google_pay",
    "wallet_app",
)
TRIP_SEGMENTS = (
    "micro (<5 min)",
    "corto (5-15 min)",
    "medio (15-30 min)",
    "largo (30-60 min)",
    "muy largo (>60 min)",
)

# Nullable raw columns. All others are required.
OPTIONAL_RAW_COLUMNS = {
    "raw_rides": (
        "hora_inicio",
        "hora_fin",
        "velocidad_kmh",
        "categoria_duracion",
        "is_trayecto_rentable",
        "ruta_id",
        "fecha_fin",
        "loaded_at",
    ),
    "raw_payments": ("loaded_at",),
    "raw_users": ("membership_id", "segmento_edad"),
}


def build_table_checks(
    table: str,
    columns: Iterable[str],
    optional: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted: Mapping[str, tuple] | None = None,
    parents: Mapping[str, tuple[str, str]] | None = None,
) -> list[Check]:
    """Build a table's checks. Each of `columns` gets a not-null check unless it is in `optional`."""
    return [
        *(
            Check(table, column, NOT_NULL)
            for column in columns
            if column not in optional
        ),
        *(Check(table, column, UNIQUE) for column in unique),
        *(
            Check(table, c, ACCEPTED_VALUES, accepted=v)
            for c, v in (accepted or {}).items()
        ),
        *(
            Check(table, c, RELATIONSHIPS, parent=key)
            for c, key in (parents or {}).items()
        ),
    ]


def select(
    checks: Iterable[Check], table: str | None = None, kind: str | None = None
) -> list[Check]:
    """Filter checks by table, kind or both."""
    return [c for c in checks if table in (None, c.table) and kind in (None, c.kind)]


def _upper(values: Sequence[str]) -> tuple[str, ...]:
    return tuple(value.upper() for value in values)


def _build_raw_checks(table: str, **rules) -> list[Check]:
    optional = OPTIONAL_RAW_COLUMNS.get(table, ())
    return build_table_checks(table, BRONZE_SCHEMAS[table].names, optional, **rules)


BRONZE_CHECKS = [
    *_build_raw_checks(
        "raw_rides",
        unique=["ride_id"],
        accepted={"segmento_viaje": TRIP_SEGMENTS, "es_ida_vuelta": FLAGS},
        parents={
            "user_id": ("raw_users", "user_id"),
            "rideable_type": ("raw_bikes", "rideable_type"),
        },
    ),
    *_build_raw_checks(
        "raw_payments",
        unique=["payment_id"],
        accepted={
            "payment_method": PAYMENT_METHODS,
            "payment_status": PAYMENT_STATUSES,
        },
        parents={"ride_id": ("raw_rides", "ride_id")},
    ),
    *_build_raw_checks(
        "raw_users",
        unique=["user_id", "email_cliente"],
        accepted={"member_type": MEMBER_TYPES},
        parents={"membership_id": ("raw_memberships", "membership_id")},
    ),
    *_build_raw_checks(
        "raw_memberships",
        unique=["membership_id"],
        parents={"user_id": ("raw_users", "user_id")},
    ),
    *_build_raw_checks("raw_stations", unique=["station_id"]),
    *_build_raw_checks(
        "raw_bikes",
        unique=["rideable_type"],
        accepted={"bici_es_electrica": FLAGS, "bici_tiene_muelle": FLAGS},
    ),
    *_build_raw_checks("raw_weather", unique=["weather_id"]),
    *_build_raw_checks(
        "raw_dates",
        unique=["fecha"],
        accepted={"trimestre": QUARTERS, "es_fin_semana": FLAGS, "es_hora_pico": FLAGS},
    ),
]


def _build_star_checks(
    bikes: str,
    dates: str,
    weather: str,
    promotions: str,
    stations: str,
    rides: str,
    payments: str,
) -> list[Check]:
    """Build the checks shared by Silver and Gold, given the layer's table names."""
    # Gold also references the Silver users table, because dim_user contains only members.
    user_key = ("stg_users", "user_id")
    checks = [
        *build_table_checks(bikes, silver.bike_columns(), unique=["bike_type_id"]),
        *build_table_checks(
            dates, silver.DATE, unique=["date_id"], accepted={"quarter": QUARTERS}
        ),
        *build_table_checks(weather, silver.WEATHER_COLUMNS, unique=["weather_id"]),
        *build_table_checks(
            promotions, silver.PROMOTION_COLUMNS, unique=["promo_code"]
        ),
        *build_table_checks(
            rides,
            silver.ride_columns(),
            optional=["promo_code"],
            unique=["ride_id"],
            parents={
                "user_id": user_key,
                "bike_type_id": (bikes, "bike_type_id"),
                "start_station_id": (stations, "station_id"),
                "end_station_id": (stations, "station_id"),
                "start_date": (dates, "date_id"),
                "weather_id": (weather, "weather_id"),
                "payment_id": (payments, "payment_id"),
                "promo_code": (promotions, "promo_code"),
            },
        ),
        *build_table_checks(
            payments,
            silver.PAYMENT_COLUMNS,
            unique=["payment_id"],
            accepted={
                "payment_method": _upper(PAYMENT_METHODS),
                "payment_status": _upper(PAYMENT_STATUSES),
            },
            parents={"ride_id": (rides, "ride_id"), "user_id": user_key},
        ),
    ]
    # The calendar is delivered one year at a time, so rides beyond its range must not fail a build.
    return with_severities(checks, {f"{rides}.start_date.{RELATIONSHIPS}": WARN})


SILVER_CHECKS = [
    *_build_star_checks(
        bikes="stg_bikes",
        dates="stg_dates",
        weather="stg_weather",
        promotions="stg_promotions",
        stations="stg_stations",
        rides="stg_rides",
        payments="stg_payments",
    ),
    *build_table_checks(
        "stg_zones", ["zone_id", *silver.ZONE_COLUMNS], unique=["zone_id", "zone_name"]
    ),
    *build_table_checks(
        "stg_stations",
        [*silver.STATION_COLUMNS, "zone_id"],
        unique=["station_id"],
        parents={"zone_id": ("stg_zones", "zone_id")},
    ),
    *build_table_checks(
        "stg_users",
        silver.USER_COLUMNS,
        optional=["membership_id"],
        unique=["user_id", "customer_email"],
        accepted={"member_type": _upper(MEMBER_TYPES)},
        parents={"membership_id": ("stg_memberships", "membership_id")},
    ),
    *build_table_checks(
        "stg_memberships",
        silver.membership_columns(),
        optional=["membership_id"],
        accepted={"plan_type": _upper(PLANS)},
        parents={"user_id": ("stg_users", "user_id")},
    ),
]

GOLD_CHECKS = [
    *_build_star_checks(
        bikes="dim_bike",
        dates="dim_date",
        weather="dim_weather",
        promotions="dim_promotion",
        stations="dim_station",
        rides="fct_rides",
        payments="fct_payments",
    ),
    *build_table_checks(
        "dim_station",
        [*silver.STATION_COLUMNS, "zone_id", *silver.ZONE_COLUMNS],
        unique=["station_id"],
    ),
]

SUITES = {"bronze": BRONZE_CHECKS, "silver": SILVER_CHECKS, "gold": GOLD_CHECKS}


def get_suites_with_severities(overrides: Mapping[str, str]) -> dict[str, list[Check]]:
    """Apply severity overrides to each layer's suite. Raise ValueError if a pattern matches no check."""
    check_names = [check.name for suite in SUITES.values() for check in suite]
    if unmatched := [
        pattern for pattern in overrides if not matching(check_names, pattern)
    ]:
        raise ValueError(f"No check is named like {', '.join(unmatched)}")
    return {layer: with_severities(suite, overrides) for layer, suite in SUITES.items()}
