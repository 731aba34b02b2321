"""DuckDB reference queries for the inspection jobs."""

from __future__ import annotations

from spokehouse.models.expected_sql import with_model_ctes, union_all_sql
from spokehouse.plans.expected_sql import THREE_RUN_CUTOFFS, runs


def _rule_profile_sql(rule: str, **columns_by_table: str) -> str:
    return union_all_sql(
        f"""SELECT '{table}' table_name, '{column}' column_name, ({rule})::VARCHAR clean_value,
            count(DISTINCT [x]) spellings, count(*) row_count
        FROM (SELECT {column} x FROM {table}) GROUP BY 3"""
        for table, column_names in columns_by_table.items()
        for column in column_names.split()
    )


UPPER_CASED_VALUES = _rule_profile_sql(
    "upper(x)",
    raw_rides="ride_id user_id rideable_type payment_id segmento_viaje categoria_duracion",
    raw_payments="payment_id ride_id payment_method payment_status",
    raw_users="""user_id membership_id segmento_edad genero_cliente ciudad_registro pais_cliente
        member_type tipo_tarjeta""",
    raw_memberships="membership_id user_id tipo_plan",
    raw_stations="station_name zona cuadrante",
    raw_bikes="rideable_type nombre_tipo_bici",
    raw_weather="estacion_anio categoria_temp",
    raw_dates="nombre_mes nombre_dia franja_horaria turno",
)

LOWER_CASED_EMAILS = _rule_profile_sql("lower(x)", raw_users="email_cliente")

DECODED_FLAGS = _rule_profile_sql(
    "coalesce(lower(x) = 'sí', false)",
    raw_rides="es_ida_vuelta is_trayecto_rentable",
    raw_bikes="bici_es_electrica bici_tiene_muelle",
    raw_dates="es_fin_semana es_hora_pico",
)

CLEANED_PROMO_CODES = _rule_profile_sql(
    "nullif(upper(x), 'NINGUNA')", raw_rides="codigo_promo"
)

MASKED_CARDS = _rule_profile_sql("replace(x, '-', '')[-4:]", raw_users="numero_tarjeta")

ROUNDED_AMOUNTS = _rule_profile_sql(
    "x::DECIMAL(18, 2)",
    raw_rides="""distancia_km velocidad_kmh precio_bruto_usd descuento_promo_usd descuento_plan_usd
        descuento_total_usd precio_neto_usd""",
    raw_memberships="precio_mensual_usd",
    raw_bikes="precio_desbloqueo_usd precio_por_minuto_usd",
)

PARSED_DATES = _rule_profile_sql(
    "trim(x)[:10]::DATE",
    raw_rides="fecha_inicio",
    raw_users="fecha_registro",
    raw_dates="fecha",
)

JOIN_FANOUT = with_model_ctes(
    union_all_sql(
        f"""SELECT '{relation}' relation, matches, count(*) input_rows,
            sum(matches)::BIGINT output_rows
        FROM (SELECT (SELECT count(*) FROM {right} b WHERE {condition}) matches FROM {left} a)
        GROUP BY matches"""
        for relation, left, right, condition in (
            ("stg_payments", "attempts", "rides", "a.ride_id = b.ride_id"),
            (
                "stg_stations",
                "raw_stations",
                "stg_zones",
                "upper(a.zona) = b.zone_name",
            ),
            ("dim_station", "stg_stations", "stg_zones", "a.zone_id = b.zone_id"),
            (
                "dim_user",
                "stg_users",
                "stg_memberships",
                "a.membership_id = b.membership_id",
            ),
        )
    )
)

_TWO_RUNS = runs(("2023-01-01", "infinity"))
PENDING_RIDES = with_model_ctes(
    "FROM stg_rides_2 EXCEPT ALL FROM stg_rides_1", **_TWO_RUNS
)
PENDING_PAYMENTS = with_model_ctes(
    "FROM stg_payments_2 EXCEPT ALL FROM stg_payments_1", **_TWO_RUNS
)

INCREMENTAL_DRIFT = with_model_ctes(
    union_all_sql(
        f"""SELECT '{fact}' relation,
            (SELECT count(*) FROM (FROM {fact}_3 INTERSECT ALL FROM {fact})) matching_rows,
            (SELECT count(*) FROM (FROM {fact}_3 EXCEPT ALL FROM {fact})) surplus_rows,
            (SELECT count(*) FROM (FROM {fact} EXCEPT ALL FROM {fact}_3)) missing_rows"""
        for fact in ("fct_rides", "fct_payments")
    ),
    **runs(THREE_RUN_CUTOFFS),
)
