"""DuckDB SQL for the expected output of the quality jobs, with one simple query per check."""

from __future__ import annotations

from spokehouse.models.expected_sql import with_model_ctes, union_all_sql

_FLAG_VALUES = "'sí', 'no'"
_QUARTER_VALUES = "1, 2, 3, 4"
_MEMBER_TYPE_VALUES = "'member', 'casual'"
_PAYMENT_STATUS_VALUES = "'completed', 'pending', 'failed'"
_PAYMENT_METHOD_VALUES = (
    "'credit_card', 'debit_card', 'paypal', 'apple_pay', 'google_pay', 'wallet_app'"
)
TRIP_SEGMENT_VALUES = """'micro (<5 min)', 'corto (5-15 min)', 'medio (15-30 min)', 'largo (30-60 min)',
    'muy largo (>60 min)'"""

REQUIRED_RIDE_COLUMNS = """* EXCLUDE (loaded_at, ruta_id, fecha_fin, hora_inicio, hora_fin,
    velocidad_kmh, categoria_duracion, is_trayecto_rentable)"""

_RAW_KEYS = (
    "raw_rides.ride_id",
    "raw_payments.payment_id",
    "raw_users.user_id",
    "raw_users.email_cliente",
    "raw_memberships.membership_id",
    "raw_stations.station_id",
    "raw_bikes.rideable_type",
    "raw_weather.weather_id",
    "raw_dates.fecha",
)

_RAW_ACCEPTED_VALUES = {
    "raw_bikes.bici_es_electrica": _FLAG_VALUES,
    "raw_bikes.bici_tiene_muelle": _FLAG_VALUES,
    "raw_dates.es_fin_semana": _FLAG_VALUES,
    "raw_dates.es_hora_pico": _FLAG_VALUES,
    "raw_dates.trimestre": _QUARTER_VALUES,
    "raw_rides.es_ida_vuelta": _FLAG_VALUES,
    "raw_rides.segmento_viaje": TRIP_SEGMENT_VALUES,
    "raw_users.member_type": _MEMBER_TYPE_VALUES,
    "raw_payments.payment_status": _PAYMENT_STATUS_VALUES,
    "raw_payments.payment_method": _PAYMENT_METHOD_VALUES,
}


def _value_counts_sql(checked: str, condition: str) -> str:
    table, column = checked.split(".")
    return f"""
        SELECT '{table}' table_name, '{column}' column_name, {column}::VARCHAR "value",
            count(*) occurrences
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING {condition}"""


def _duplicates_sql(checked: str) -> str:
    return _value_counts_sql(checked, "count(*) > 1")


def _invalid_values_sql(checked: str, accepted_sql: str) -> str:
    return _value_counts_sql(checked, f"{checked} NOT IN ({accepted_sql})")


def _orphan_keys_sql(checked: str, parent: str) -> str:
    return _invalid_values_sql(
        checked, f"SELECT {parent} FROM {parent.split('.')[0]} WHERE {parent} NOTNULL"
    )


def _quality_report_sql(
    required: dict, unique_keys: tuple, accepted: dict, foreign_keys: dict
) -> str:
    def failure_count_sql(
        checked: str, kind: str, count_expr: str, violations_sql: str
    ) -> str:
        table, column = checked.split(".")
        return f"SELECT '{table}', '{column}', '{kind}', coalesce({count_expr}, 0) FROM ({violations_sql})"

    count_queries = [
        *(
            f"""SELECT '{table}', name, 'not_null', "value" FROM (
                UNPIVOT (SELECT count(*) - count(COLUMNS({columns})) FROM {table}) ON COLUMNS(*))"""
            for table, columns in required.items()
        ),
        *(
            failure_count_sql(key, "unique", "count(*)", _duplicates_sql(key))
            for key in unique_keys
        ),
        *(
            failure_count_sql(
                c, "accepted_values", "count(*)", _invalid_values_sql(c, v)
            )
            for c, v in accepted.items()
        ),
        *(
            failure_count_sql(
                child,
                "relationships",
                "sum(occurrences)",
                _orphan_keys_sql(child, parent),
            )
            for child, parent in foreign_keys.items()
        ),
    ]
    return f"""
        SELECT table_name, column_name, kind,
            if(column_name = 'start_date' AND kind = 'relationships', 'warn', 'error') severity,
            n::BIGINT failures, if(n = 0, 'pass', severity) status
        FROM ({union_all_sql(count_queries)}) counts(table_name, column_name, kind, n)"""


_SILVER_RIDE_FOREIGN_KEYS = {
    "stg_rides.user_id": "stg_users.user_id",
    "stg_rides.bike_type_id": "stg_bikes.bike_type_id",
    "stg_rides.start_station_id": "stg_stations.station_id",
    "stg_rides.end_station_id": "stg_stations.station_id",
    "stg_rides.start_date": "stg_dates.date_id",
    "stg_rides.weather_id": "stg_weather.weather_id",
    "stg_rides.payment_id": "stg_payments.payment_id",
    "stg_rides.promo_code": "stg_promotions.promo_code",
}

LAYER_REPORTS = {
    "bronze": _quality_report_sql(
        {
            "raw_rides": REQUIRED_RIDE_COLUMNS,
            "raw_payments": "* EXCLUDE loaded_at",
            "raw_users": "* EXCLUDE (membership_id, segmento_edad)",
            **{
                f"raw_{t}": "*"
                for t in ("memberships", "stations", "bikes", "weather", "dates")
            },
        },
        _RAW_KEYS,
        _RAW_ACCEPTED_VALUES,
        {
            "raw_memberships.user_id": "raw_users.user_id",
            "raw_rides.user_id": "raw_users.user_id",
            "raw_users.membership_id": "raw_memberships.membership_id",
            "raw_payments.ride_id": "raw_rides.ride_id",
            "raw_rides.rideable_type": "raw_bikes.rideable_type",
        },
    ),
    "silver": _quality_report_sql(
        {
            "stg_rides": "* EXCLUDE promo_code",
            "stg_users": "* EXCLUDE membership_id",
            "stg_memberships": "* EXCLUDE membership_id",
            **{f"stg_{t}": "*" for t in ("payments", "bikes", "dates", "weather")},
            **{f"stg_{t}": "*" for t in ("promotions", "zones", "stations")},
        },
        (
            *dict.fromkeys(_SILVER_RIDE_FOREIGN_KEYS.values()),
            "stg_rides.ride_id",
            "stg_zones.zone_id",
            "stg_zones.zone_name",
            "stg_users.customer_email",
        ),
        {
            "stg_memberships.plan_type": "'BASIC', 'PRO', 'PREMIUM'",
            "stg_dates.quarter": _QUARTER_VALUES,
            "stg_users.member_type": _MEMBER_TYPE_VALUES.upper(),
            "stg_payments.payment_method": _PAYMENT_METHOD_VALUES.upper(),
            "stg_payments.payment_status": _PAYMENT_STATUS_VALUES.upper(),
        },
        {
            **_SILVER_RIDE_FOREIGN_KEYS,
            "stg_memberships.user_id": "stg_users.user_id",
            "stg_payments.user_id": "stg_users.user_id",
            "stg_payments.ride_id": "stg_rides.ride_id",
            "stg_users.membership_id": "stg_memberships.membership_id",
            "stg_stations.zone_id": "stg_zones.zone_id",
        },
    ),
    "gold": _quality_report_sql(
        {
            "fct_rides": "* EXCLUDE promo_code",
            "fct_payments": "*",
            **{
                f"dim_{t}": "*"
                for t in ("bike", "date", "weather", "promotion", "station")
            },
        },
        (
            "fct_rides.ride_id",
            "fct_payments.payment_id",
            "dim_bike.bike_type_id",
            "dim_date.date_id",
            "dim_weather.weather_id",
            "dim_promotion.promo_code",
            "dim_station.station_id",
        ),
        {
            "dim_date.quarter": _QUARTER_VALUES,
            "fct_payments.payment_method": _PAYMENT_METHOD_VALUES.upper(),
            "fct_payments.payment_status": _PAYMENT_STATUS_VALUES.upper(),
        },
        {
            "fct_payments.user_id": "stg_users.user_id",
            "fct_payments.ride_id": "fct_rides.ride_id",
            "fct_rides.user_id": "stg_users.user_id",
            "fct_rides.bike_type_id": "dim_bike.bike_type_id",
            "fct_rides.start_station_id": "dim_station.station_id",
            "fct_rides.end_station_id": "dim_station.station_id",
            "fct_rides.start_date": "dim_date.date_id",
            "fct_rides.weather_id": "dim_weather.weather_id",
            "fct_rides.payment_id": "fct_payments.payment_id",
            "fct_rides.promo_code": "dim_promotion.promo_code",
        },
    ),
}

QUALITY_REPORT_BRONZE = LAYER_REPORTS["bronze"]
QUALITY_REPORT_SILVER = with_model_ctes(LAYER_REPORTS["silver"])
QUALITY_REPORT_GOLD = with_model_ctes(LAYER_REPORTS["gold"])

_RECENT_REPORT = _quality_report_sql(
    {"new_rides": REQUIRED_RIDE_COLUMNS, "new_payments": "* EXCLUDE loaded_at"},
    ("any_rides.ride_id", "any_payments.payment_id"),
    {
        "new_rides.es_ida_vuelta": _FLAG_VALUES,
        "new_rides.segmento_viaje": TRIP_SEGMENT_VALUES,
        "new_payments.payment_status": _PAYMENT_STATUS_VALUES,
        "new_payments.payment_method": _PAYMENT_METHOD_VALUES,
    },
    {
        "new_rides.user_id": "raw_users.user_id",
        "new_rides.rideable_type": "raw_bikes.rideable_type",
        "new_payments.ride_id": "raw_rides.ride_id",
    },
)

QUALITY_REPORT_RECENT = f"""
    WITH new_rides AS (FROM raw_rides WHERE loaded_at >= '2023-01-01'),
    new_payments AS (FROM raw_payments WHERE loaded_at >= '2023-01-01'),
    any_rides AS (FROM raw_rides SEMI JOIN new_rides USING (ride_id)),
    any_payments AS (FROM raw_payments SEMI JOIN new_payments USING (payment_id))
    SELECT * REPLACE ('raw' || table_name[4:] AS table_name) FROM ({_RECENT_REPORT})"""

QUALITY_BY_TABLE = with_model_ctes(f"""
    SELECT table_name, count(*) FILTER (status = 'pass') passed,
        count(*) FILTER (status = 'warn') warned, count(*) FILTER (status = 'error') errored,
        arg_max(status, list_position(['pass', 'warn', 'error'], status)) outcome
    FROM ({union_all_sql(LAYER_REPORTS.values())}) GROUP BY table_name""")

CHECK_NOT_NULL = union_all_sql(
    f"""
    SELECT '{table}' table_name, name column_name, record_id, loaded_at FROM (
        UNPIVOT (SELECT {key} record_id, loaded_at, COLUMNS({required}) IS NULL FROM {table})
        ON COLUMNS(* EXCLUDE (record_id, loaded_at)))
    WHERE "value" """
    for table, key, required in (
        ("raw_rides", "ride_id", REQUIRED_RIDE_COLUMNS),
        ("raw_payments", "payment_id", "* EXCLUDE loaded_at"),
    )
)

CHECK_UNIQUE = union_all_sql(map(_duplicates_sql, _RAW_KEYS))

CHECK_ACCEPTED_VALUES = union_all_sql(
    _invalid_values_sql(*rule) for rule in _RAW_ACCEPTED_VALUES.items()
)

CHECK_RELATIONSHIPS = with_model_ctes(
    f"""
    SELECT column_name, "value", occurrences child_rows,
        if(column_name = 'start_date', 'warn', 'error') severity
    FROM ({union_all_sql(_orphan_keys_sql(*foreign_key) for foreign_key in _SILVER_RIDE_FOREIGN_KEYS.items())})"""
)

_LATEST_TIMESTAMPS = union_all_sql(
    f"SELECT '{table}' table_name, '{c}' column_name, max({c})::TIMESTAMP newest FROM {table}"
    for table, c in (
        ("raw_rides", "loaded_at"),
        ("raw_rides", "started_at"),
        ("raw_payments", "loaded_at"),
        ("raw_payments", "fecha_pago"),
        ("user_exports", "exported_at"),
        ("membership_exports", "exported_at"),
    )
)

SOURCE_FRESHNESS = f"""
    SELECT *, date_sub('second', newest, TIMESTAMP '2023-02-05') age_seconds,
        CASE WHEN newest IS NULL OR age_seconds > 604800 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END status
    FROM ({_LATEST_TIMESTAMPS})"""

RIDES_QUARANTINE = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () n, raw_rides ride FROM raw_rides),
    failures AS (
        SELECT n, name || ':not_null' failure FROM (
            UNPIVOT (SELECT n, COLUMNS(* EXCLUDE n) IS NULL FROM (
                SELECT {REQUIRED_RIDE_COLUMNS} FROM (SELECT n, ride.* FROM numbered)))
            ON COLUMNS(* EXCLUDE n))
        WHERE "value"
        UNION ALL SELECT n, 'ride_id:unique' FROM numbered
            QUALIFY count(ride.ride_id) OVER (PARTITION BY ride.ride_id) > 1
        UNION ALL SELECT n, 'es_ida_vuelta:accepted_values' FROM numbered
            WHERE ride.es_ida_vuelta NOT IN ({_FLAG_VALUES})
        UNION ALL SELECT n, 'segmento_viaje:accepted_values' FROM numbered
            WHERE ride.segmento_viaje NOT IN ({TRIP_SEGMENT_VALUES})
        UNION ALL SELECT n, 'user_id:relationships' FROM numbered
            ANTI JOIN raw_users ON ride.user_id = user_id WHERE ride.user_id NOTNULL
        UNION ALL SELECT n, 'rideable_type:relationships' FROM numbered
            ANTI JOIN raw_bikes ON ride.rideable_type = rideable_type
            WHERE ride.rideable_type NOTNULL)
    SELECT any_value(ride.ride_id) ride_id, any_value(ride.loaded_at) loaded_at,
        string_agg(failure, ',' ORDER BY failure) failed_checks, count(*) failure_count
    FROM numbered JOIN failures USING (n) GROUP BY n"""
