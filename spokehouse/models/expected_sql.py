"""DuckDB SQL reference implementations of the models over the raw tables.

Each package has a module with this name. Its queries favour readability over scalability and
share no code with the jobs; the tests compare every job's output against them.
"""

from __future__ import annotations

_TRACKED_COLUMNS = """(membership_id, customer_email, customer_gender, registration_city, customer_country,
    member_type, card_last4, card_type, plan_type, monthly_price_usd, discount_pct)"""

_ACCOUNT_COLUMNS = """upper(user_id) user_id, upper(membership_id) membership_id,
    nombre_cliente customer_name, lower(email_cliente) customer_email, edad_cliente customer_age,
    upper(segmento_edad) age_segment, upper(genero_cliente) customer_gender,
    upper(ciudad_registro) registration_city, upper(pais_cliente) customer_country,
    trim(fecha_registro)[:10]::DATE registration_date, upper(member_type) member_type,
    replace(numero_tarjeta, '-', '')[-4:] card_last4, upper(tipo_tarjeta) card_type"""

_MEMBERSHIP_COLUMNS = """upper(membership_id) membership_id, upper(user_id) user_id, upper(tipo_plan) plan_type,
    precio_mensual_usd::DECIMAL(18, 2) monthly_price_usd, descuento_pct discount_pct"""


def user_history_sql(source: str) -> str:
    """Return SQL for the user history, treating each `exported_at` in `source` as a snapshot."""
    return f"""
    SELECT * EXCLUDE exported_at, md5(user_id || '|' || exported_at) scd_id,
        exported_at updated_at, exported_at valid_from,
        lead(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) valid_to
    FROM (
        FROM (FROM {source} QUALIFY count(user_id) OVER (PARTITION BY user_id, exported_at) = 1)
        QUALIFY {_TRACKED_COLUMNS} IS DISTINCT FROM
            lag({_TRACKED_COLUMNS}) OVER (PARTITION BY user_id ORDER BY exported_at))"""


_MODEL_CTES = f"""
rides AS (
    SELECT upper(ride_id) ride_id, upper(user_id) user_id, upper(rideable_type) bike_type_id,
        start_station_id, end_station_id, trim(fecha_inicio)[:10]::DATE start_date, weather_id,
        upper(payment_id) payment_id, nullif(upper(codigo_promo), 'NINGUNA') promo_code,
        started_at, ended_at, hora_inicio start_hour, hora_fin end_hour, ride_length_mins,
        distancia_km::DECIMAL(18, 2) distance_km, velocidad_kmh::DECIMAL(18, 2) speed_kmh,
        upper(segmento_viaje) trip_segment, upper(categoria_duracion) duration_category,
        coalesce(lower(es_ida_vuelta) = 'sí', false) is_round_trip,
        coalesce(lower(is_trayecto_rentable) = 'sí', false) is_profitable, loaded_at
    FROM raw_rides),
attempts AS (
    SELECT upper(payment_id) payment_id, upper(ride_id) ride_id,
        upper(payment_method) payment_method, upper(payment_status) payment_status,
        fecha_pago payment_date, importe_usd amount_usd, loaded_at
    FROM raw_payments),
pairs AS (
    SELECT a.payment_id, a.ride_id, upper(user_id) user_id, payment_method, payment_status,
        payment_date, precio_bruto_usd::DECIMAL(18, 2) gross_price_usd,
        descuento_promo_usd::DECIMAL(18, 2) promo_discount_usd,
        descuento_plan_usd::DECIMAL(18, 2) plan_discount_usd,
        descuento_total_usd::DECIMAL(18, 2) total_discount_usd,
        precio_neto_usd::DECIMAL(18, 2) net_price_usd,
        greatest(a.loaded_at, r.loaded_at) loaded_at
    FROM attempts a JOIN raw_rides r ON a.ride_id = upper(r.ride_id)),
stg_rides AS (SELECT * EXCLUDE loaded_at FROM rides),
stg_payments AS (SELECT * EXCLUDE loaded_at FROM pairs),
completed AS (FROM stg_payments WHERE payment_status = 'COMPLETED'),
stg_users AS (SELECT {_ACCOUNT_COLUMNS} FROM raw_users),
stg_memberships AS (SELECT {_MEMBERSHIP_COLUMNS} FROM raw_memberships),
stg_bikes AS (
    SELECT upper(rideable_type) bike_type_id, upper(nombre_tipo_bici) bike_type_name,
        coalesce(lower(bici_es_electrica) = 'sí', false) is_electric,
        coalesce(lower(bici_tiene_muelle) = 'sí', false) has_dock,
        precio_desbloqueo_usd::DECIMAL(18, 2) unlock_price_usd,
        precio_por_minuto_usd::DECIMAL(18, 2) price_per_min_usd
    FROM raw_bikes),
stg_dates AS (
    SELECT trim(fecha)[:10]::DATE date_id, anio "year", mes_numero month_number,
        upper(nombre_mes) month_name, trimestre "quarter", dia_semana_numero weekday_number,
        upper(nombre_dia) weekday_name, coalesce(lower(es_fin_semana) = 'sí', false) is_weekend,
        hora "hour", upper(franja_horaria) time_slot, upper(turno) shift,
        coalesce(lower(es_hora_pico) = 'sí', false) is_peak_hour
    FROM raw_dates),
stg_weather AS (
    SELECT weather_id, upper(estacion_anio) season_year, upper(categoria_temp) temp_category,
        round(temp_media_c)::BIGINT avg_temp_c
    FROM raw_weather),
stg_promotions AS (
    SELECT upper(codigo_promo) promo_code, descuento_promo_pct promo_discount_pct
    FROM raw_rides WHERE promo_code <> 'NINGUNA' GROUP BY 1, 2),
stg_zones AS (
    SELECT rank() OVER (ORDER BY zone_name NULLS LAST, quadrant NULLS LAST) zone_id, *
    FROM (SELECT upper(zona) zone_name, upper(cuadrante) quadrant FROM raw_stations GROUP BY ALL)),
dim_station AS (
    SELECT station_id, upper(station_name) station_name, lat::DOUBLE latitude,
        lng::DOUBLE longitude, stg_zones.*
    FROM raw_stations JOIN stg_zones ON zone_name = upper(zona)),
stg_stations AS (SELECT * EXCLUDE (zone_name, quadrant) FROM dim_station),
dim_bike AS (FROM stg_bikes),
dim_date AS (FROM stg_dates),
dim_weather AS (FROM stg_weather),
dim_promotion AS (FROM stg_promotions),
fct_rides AS (FROM stg_rides),
fct_payments AS (FROM stg_payments),
dim_user AS (
    SELECT u.*, m.* EXCLUDE (membership_id, user_id),
        md5(u.user_id || '|2023-02-01 00:00:00') scd_id, TIMESTAMP '2023-02-01' updated_at,
        updated_at valid_from, NULL::TIMESTAMP valid_to
    FROM stg_users u JOIN stg_memberships m ON u.membership_id = m.membership_id
    QUALIFY count(u.user_id) OVER (PARTITION BY u.user_id) = 1),
exported_users AS (SELECT {_ACCOUNT_COLUMNS}, exported_at FROM user_exports),
exported_plans AS (SELECT {_MEMBERSHIP_COLUMNS}, exported_at FROM membership_exports),
snapshot_source AS (
    SELECT u.* EXCLUDE exported_at, m.* EXCLUDE (membership_id, user_id)
    FROM exported_users u JOIN exported_plans m
        ON u.membership_id = m.membership_id AND u.exported_at = m.exported_at),
history AS ({user_history_sql("snapshot_source")})
"""


def with_model_ctes(query: str, **steps: str) -> str:
    """Prefix `query` with the model CTEs, followed by the additional CTEs in `steps`."""
    extra_ctes = "".join(f", {name} AS ({step})\n" for name, step in steps.items())
    return f"WITH RECURSIVE {_MODEL_CTES}{extra_ctes}{query}"


def union_all_sql(queries) -> str:
    """Combine `queries` with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)
