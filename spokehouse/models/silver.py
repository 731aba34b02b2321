"""Silver layer: rename raw columns to English, cast types and normalize values.

No metrics are derived here. Speeds, segments, prices and calendar attributes arrive precomputed
and are only cleaned. Duplicate and null keys are preserved for the data quality checks to detect.

The first half of the module maps each Silver column to its cleaning expression. The second half
defines the relations: DataFrame transformations for the four materialized tables, and functions
that build SQL from input names for the six views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.functions.cleaning import (
    cast_date,
    cast_double,
    cast_integer,
    cast_timestamp,
    flag_to_boolean,
    is_not_sentinel,
    mask_card,
    normalize_lower,
    normalize_upper,
    round_decimal,
    sentinel_to_null,
)
from spokehouse.operators.projection import (
    Columns,
    distinct_catalog_query,
    project_rename,
    projection_query,
    surrogate_key,
)


def ride_columns(whole_units: bool = False) -> Columns:
    """Return the column expressions for `stg_rides` and `fct_rides`."""
    return {
        "ride_id": normalize_upper("ride_id"),
        "user_id": normalize_upper("user_id"),
        "bike_type_id": normalize_upper("rideable_type"),
        "start_station_id": "start_station_id",
        "end_station_id": "end_station_id",
        "start_date": cast_date("fecha_inicio"),
        "weather_id": "weather_id",
        "payment_id": normalize_upper("payment_id"),
        "promo_code": sentinel_to_null("codigo_promo"),
        "started_at": cast_timestamp("started_at"),
        "ended_at": cast_timestamp("ended_at"),
        "start_hour": "hora_inicio",
        "end_hour": "hora_fin",
        "ride_length_mins": "ride_length_mins",
        "distance_km": round_decimal("distancia_km", whole_units),
        "speed_kmh": round_decimal("velocidad_kmh", whole_units),
        "trip_segment": normalize_upper("segmento_viaje"),
        "duration_category": normalize_upper("categoria_duracion"),
        "is_round_trip": flag_to_boolean("es_ida_vuelta"),
        "is_profitable": flag_to_boolean("is_trayecto_rentable"),
    }


def membership_columns(whole_units: bool = False) -> Columns:
    """Return the column expressions for `stg_memberships`."""
    return {
        "membership_id": normalize_upper("membership_id"),
        "user_id": normalize_upper("user_id"),
        "plan_type": normalize_upper("tipo_plan"),
        "monthly_price_usd": round_decimal("precio_mensual_usd", whole_units),
        "discount_pct": "descuento_pct",
    }


def bike_columns(whole_units: bool = False) -> Columns:
    """Return the column expressions for `stg_bikes` and `dim_bike`."""
    return {
        "bike_type_id": normalize_upper("rideable_type"),
        "bike_type_name": normalize_upper("nombre_tipo_bici"),
        "is_electric": flag_to_boolean("bici_es_electrica"),
        "has_dock": flag_to_boolean("bici_tiene_muelle"),
        "unlock_price_usd": round_decimal("precio_desbloqueo_usd", whole_units),
        "price_per_min_usd": round_decimal("precio_por_minuto_usd", whole_units),
    }


# Maps the five ride price columns from Silver name to raw name.
PRICE_SOURCE_COLUMNS = {
    "gross_price_usd": "precio_bruto_usd",
    "promo_discount_usd": "descuento_promo_usd",
    "plan_discount_usd": "descuento_plan_usd",
    "total_discount_usd": "descuento_total_usd",
    "net_price_usd": "precio_neto_usd",
}

PAYMENT_ATTEMPT_COLUMNS = {
    "payment_id": normalize_upper("payment_id"),
    "ride_id": normalize_upper("ride_id"),
    "payment_method": normalize_upper("payment_method"),
    "payment_status": normalize_upper("payment_status"),
    "payment_date": "fecha_pago",
    "amount_usd": "importe_usd",
    "loaded_at": "loaded_at",
}

PAYMENT_COLUMNS = (
    "payment_id",
    "ride_id",
    "user_id",
    "payment_method",
    "payment_status",
    "payment_date",
    *PRICE_SOURCE_COLUMNS,
)

COMPLETED = "COMPLETED"
PENDING = "PENDING"
FAILED = "FAILED"

USER_COLUMNS = {
    "user_id": normalize_upper("user_id"),
    "membership_id": normalize_upper("membership_id"),
    "customer_name": "nombre_cliente",
    "customer_email": normalize_lower("email_cliente"),
    "customer_age": "edad_cliente",
    "age_segment": normalize_upper("segmento_edad"),
    "customer_gender": normalize_upper("genero_cliente"),
    "registration_city": normalize_upper("ciudad_registro"),
    "customer_country": normalize_upper("pais_cliente"),
    "registration_date": cast_date("fecha_registro"),
    "member_type": normalize_upper("member_type"),
    "card_last4": mask_card("numero_tarjeta"),
    "card_type": normalize_upper("tipo_tarjeta"),
}

DATE = {
    "date_id": cast_date("fecha"),
    "year": "anio",
    "month_number": "mes_numero",
    "month_name": normalize_upper("nombre_mes"),
    "quarter": "trimestre",
    "weekday_number": "dia_semana_numero",
    "weekday_name": normalize_upper("nombre_dia"),
    "is_weekend": flag_to_boolean("es_fin_semana"),
    "hour": "hora",
    "time_slot": normalize_upper("franja_horaria"),
    "shift": normalize_upper("turno"),
    "is_peak_hour": flag_to_boolean("es_hora_pico"),
}

WEATHER_COLUMNS = {
    "weather_id": "weather_id",
    "season_year": normalize_upper("estacion_anio"),
    "temp_category": normalize_upper("categoria_temp"),
    "avg_temp_c": cast_integer("temp_media_c"),
}

PROMOTION_COLUMNS = {
    "promo_code": normalize_upper("codigo_promo"),
    "promo_discount_pct": "descuento_promo_pct",
}

ZONE_COLUMNS = {
    "zone_name": normalize_upper("zona"),
    "quadrant": normalize_upper("cuadrante"),
}

STATION_COLUMNS = {
    "station_id": "station_id",
    "station_name": normalize_upper("station_name"),
    "latitude": cast_double("lat"),
    "longitude": cast_double("lng"),
}


def price_columns(whole_units: bool = False) -> Columns:
    """Return the expressions for a payment's price columns, sourced from its raw ride."""
    return {
        name: round_decimal(raw, whole_units)
        for name, raw in PRICE_SOURCE_COLUMNS.items()
    }


# Maps each raw table to all Silver columns sourced from it.
CLEANED_COLUMNS_BY_SOURCE = {
    "raw_rides": {**ride_columns(), **price_columns()},
    "raw_payments": PAYMENT_ATTEMPT_COLUMNS,
    "raw_users": USER_COLUMNS,
    "raw_memberships": membership_columns(),
    "raw_stations": {**STATION_COLUMNS, **ZONE_COLUMNS},
    "raw_bikes": bike_columns(),
    "raw_weather": WEATHER_COLUMNS,
    "raw_dates": DATE,
}


def clean_rides(raw_rides: DataFrame, whole_units: bool = False) -> DataFrame:
    """Clean all raw rides, keeping their prices and load timestamp."""
    columns = {
        **ride_columns(whole_units),
        **price_columns(whole_units),
        "loaded_at": "loaded_at",
    }
    return project_rename(raw_rides, columns)


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Clean all raw payment attempts, keeping the amount charged and load timestamp."""
    return project_rename(raw_payments, PAYMENT_ATTEMPT_COLUMNS)


def clean_stations(raw_stations: DataFrame) -> DataFrame:
    """Clean all raw stations and their zone columns, including stations without a zone."""
    return project_rename(raw_stations, {**STATION_COLUMNS, **ZONE_COLUMNS})


def stg_rides(raw_rides: DataFrame, whole_units: bool = False) -> DataFrame:
    """Stage the operational ride columns. Prices are staged in `stg_payments`."""
    return project_rename(raw_rides, ride_columns(whole_units))


def stg_payments(
    raw_payments: DataFrame, raw_rides: DataFrame, whole_units: bool = False
) -> DataFrame:
    """Enrich each payment with its ride's user and prices, dropping unmatched payments.

    Both sides are joined directly, so adaptive query execution (AQE) can split a skewed ride ID
    on either side.
    """
    fares_df = clean_rides(raw_rides, whole_units).select(
        "ride_id", "user_id", *PRICE_SOURCE_COLUMNS
    )
    return (
        clean_payments(raw_payments).join(fares_df, "ride_id").select(*PAYMENT_COLUMNS)
    )


def _export_time_column(raw_df: DataFrame) -> Columns:
    return {"exported_at": "exported_at"} if "exported_at" in raw_df.columns else {}


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Stage users with masked card numbers, keeping `exported_at` for archived exports."""
    return project_rename(raw_users, {**USER_COLUMNS, **_export_time_column(raw_users)})


def stg_memberships(raw_memberships: DataFrame, whole_units: bool = False) -> DataFrame:
    """Stage membership plans, fees and discounts, keeping `exported_at` for archived exports."""
    columns = {
        **membership_columns(whole_units),
        **_export_time_column(raw_memberships),
    }
    return project_rename(raw_memberships, columns)


def bikes_view(raw_bikes: str, whole_units: bool = False) -> str:
    """Return SQL for bike types and their pricing."""
    return projection_query(raw_bikes, bike_columns(whole_units))


def dates_view(raw_dates: str) -> str:
    """Return SQL for the source calendar. Its hour columns describe one arbitrary hour per day."""
    return projection_query(raw_dates, DATE)


def weather_view(raw_weather: str) -> str:
    """Return SQL for seasons and temperature bands, with the mean temperature in whole degrees."""
    return projection_query(raw_weather, WEATHER_COLUMNS)


def promotions_view(raw_rides: str) -> str:
    """Return SQL for distinct ride promotions. A code with two discount rates appears twice."""
    return distinct_catalog_query(
        raw_rides, PROMOTION_COLUMNS, where=is_not_sentinel("codigo_promo")
    )


def zones_view(raw_stations: str) -> str:
    """Return SQL for distinct zones, with IDs in name order. A new zone can change existing IDs."""
    zones_sql = distinct_catalog_query(raw_stations, ZONE_COLUMNS)
    return (
        f"SELECT {surrogate_key(list(ZONE_COLUMNS))} AS zone_id, * FROM ({zones_sql})"
    )


def new_zone_keys_query(raw_stations: str, zone_keys: str) -> str:
    """Return SQL assigning the next IDs, in name order, to zones missing from `zone_keys`."""
    new_zones_sql = f"{distinct_catalog_query(raw_stations, ZONE_COLUMNS)} EXCEPT SELECT {', '.join(ZONE_COLUMNS)}"
    max_id = f"(SELECT coalesce(max(zone_id), 0) FROM {zone_keys})"
    zone_id = f"{max_id} + {surrogate_key(list(ZONE_COLUMNS))}"
    return f"SELECT {zone_id} AS zone_id, * FROM ({new_zones_sql} FROM {zone_keys})"


def stable_zones_view(raw_stations: str, zone_keys: str) -> str:
    """Return SQL for the zones in `raw_stations`, with stable surrogate keys from `zone_keys`."""
    join_condition = " AND ".join(
        f"{name} <=> {expr}" for name, expr in ZONE_COLUMNS.items()
    )
    return f"SELECT * FROM {zone_keys} SEMI JOIN {raw_stations} ON {join_condition}"


def stations_view(raw_stations: str, stg_zones: str) -> str:
    """Return SQL for stations with their zone ID.

    The join key is the zone name alone, so a zone spanning two quadrants duplicates its stations.
    """
    return projection_query(
        f"{raw_stations} JOIN {stg_zones} ON {ZONE_COLUMNS['zone_name']} = zone_name",
        {**STATION_COLUMNS, "zone_id": "zone_id"},
    )
