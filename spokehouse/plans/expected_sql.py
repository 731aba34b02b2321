"""Expected results for initial loads and replays, as DuckDB SQL simulating each run in order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from spokehouse.models.expected_sql import (
    with_model_ctes,
    union_all_sql,
    user_history_sql,
)
from spokehouse.quality.expected_sql import LAYER_REPORTS
from spokehouse.sources.schemas import RIDE_RECORD

THREE_RUN_CUTOFFS = ("2022-07-01", "2023-01-01", "infinity")

# Feed name -> (CTE with its cleaned rows and their load time, cursor column).
FEEDS = {"rides": ("rides", "started_at"), "payments": ("pairs", "payment_date")}

_RELATIONS = (
    ("silver", "stg_bikes", "view"),
    ("silver", "stg_dates", "view"),
    ("silver", "stg_weather", "view"),
    ("silver", "stg_promotions", "view"),
    ("silver", "stg_zones", "view"),
    ("silver", "stg_stations", "view"),
    ("silver", "stg_users", "table"),
    ("silver", "stg_memberships", "table"),
    ("silver", "stg_rides", "incremental"),
    ("silver", "stg_payments", "incremental"),
    ("gold", "dim_bike", "table"),
    ("gold", "dim_date", "table"),
    ("gold", "dim_weather", "table"),
    ("gold", "dim_promotion", "table"),
    ("gold", "dim_station", "table"),
    ("gold", "fct_rides", "incremental"),
    ("gold", "fct_payments", "incremental"),
    ("gold", "dim_user", "snapshot"),
)


def incremental_predicate(target_table: str, cursor: str) -> str:
    """Return the SQL predicate selecting the source rows to append to `target_table`."""
    high_water_mark = f"SELECT coalesce(max({cursor}), '-infinity') FROM {target_table}"
    return f"(NOT EXISTS (FROM {target_table}) OR coalesce({cursor} > ({high_water_mark}), false))"


def runs(cutoffs: Sequence[str], gold_misses: int = 0) -> dict[str, str]:
    """Build a CTE for each table's state after each run, such as `stg_rides_2`."""
    ctes = {}
    for feed, (cleaned_cte, cursor) in FEEDS.items():
        silver, gold = f"stg_{feed}", f"fct_{feed}"
        ctes[f"{silver}_0"] = ctes[f"{gold}_0"] = f"FROM {silver} WHERE false"
        for run, cutoff in enumerate(cutoffs, start=1):
            source_queries = {
                silver: f"SELECT * EXCLUDE loaded_at FROM {cleaned_cte} WHERE loaded_at < '{cutoff}'",
                gold: f"FROM {silver}_{run} WHERE {run} <> {gold_misses}",
            }
            for table, query in source_queries.items():
                previous_cte = f"{table}_{run - 1}"
                ctes[f"{table}_{run}"] = (
                    f"FROM {previous_cte} UNION ALL FROM ({query}) WHERE {incremental_predicate(previous_cte, cursor)}"
                )
    return ctes


def column_profile_sql(relations: Iterable[str], label: str = "relation") -> str:
    """Build a query for the row, null and distinct counts of every column."""
    return union_all_sql(f"""
        SELECT '{name}' {label}, name column_name, n[1] row_count, n[1] - n[2] null_count,
            n[3] distinct_count
        FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {name})
              ON COLUMNS(*) INTO NAME name VALUE n)""" for name in relations)


STG_RIDES = with_model_ctes("FROM stg_rides")
STG_PAYMENTS = with_model_ctes("FROM stg_payments")
STG_USERS = with_model_ctes("FROM stg_users")
STG_MEMBERSHIPS = with_model_ctes("FROM stg_memberships")
STG_BIKES = with_model_ctes("FROM stg_bikes")
STG_DATES = with_model_ctes("FROM stg_dates")
STG_WEATHER = with_model_ctes("FROM stg_weather")
STG_PROMOTIONS = with_model_ctes("FROM stg_promotions")
STG_ZONES = with_model_ctes("FROM stg_zones")
STG_STATIONS = with_model_ctes("FROM stg_stations")
DIM_BIKE = with_model_ctes("FROM dim_bike")
DIM_DATE = with_model_ctes("FROM dim_date")
DIM_WEATHER = with_model_ctes("FROM dim_weather")
DIM_PROMOTION = with_model_ctes("FROM dim_promotion")
DIM_STATION = with_model_ctes("FROM dim_station")
DIM_USER_FIRST_RUN = with_model_ctes("FROM dim_user")
DIM_USER_SNAPSHOT = with_model_ctes("FROM history")
DIM_USER = with_model_ctes(
    user_history_sql("all_runs"),
    all_runs="""
        FROM snapshot_source WHERE exported_at < '2023-02-01'
        UNION ALL SELECT * EXCLUDE (scd_id, updated_at, valid_to) FROM dim_user""",
)
FCT_RIDES = with_model_ctes("FROM fct_rides_3", **runs(THREE_RUN_CUTOFFS))
FCT_PAYMENTS = with_model_ctes("FROM fct_payments_3", **runs(THREE_RUN_CUTOFFS))

SILVER_LAYER_RUN = with_model_ctes(
    column_profile_sql(name for layer, name, _ in _RELATIONS if layer == "silver")
)

GOLD_LAYER_RUN = with_model_ctes(
    column_profile_sql(
        name for layer, name, _ in _RELATIONS if layer == "gold" and name != "dim_user"
    )
)

WAREHOUSE_FULL_BUILD = with_model_ctes(
    union_all_sql(
        f"""SELECT '{layer}' layer, '{name}' relation, '{kind}' kind, count(*) row_count,
            count(DISTINCT #1) key_count FROM {name}"""
        for layer, name, kind in _RELATIONS
    )
)

WAREHOUSE_GATED_BUILD = with_model_ctes(
    """
    SELECT policy, layer,
        CASE WHEN blocked THEN 'skipped' WHEN e > 0 THEN 'error' WHEN w > 0 THEN 'warn'
            ELSE 'pass' END outcome,
        if(blocked, 0, p) passed, if(blocked, 0, w) warned, if(blocked, 0, e) errored
    FROM (SELECT *,
              EXISTS (FROM gates b WHERE b.policy = g.policy AND b.n < g.n AND b.e > 0) blocked
          FROM gates g)""",
    results=union_all_sql(
        f"SELECT {n} n, '{layer}' layer, status FROM ({report})"
        for n, (layer, report) in enumerate(LAYER_REPORTS.items(), start=1)
    ),
    gates="""
        SELECT policy, n, layer, count(*) FILTER (status = 'pass') p,
            count(*) FILTER (status = 'error' AND n > lowered) e, count(*) - p - e w
        FROM results,
            (VALUES ('declared', 0), ('bronze_warn', 1), ('all_warn', 3)) v(policy, lowered)
        GROUP BY policy, n, layer""",
)

GOLD_CATCH_UP = with_model_ctes(
    union_all_sql(
        f"""SELECT {run}::BIGINT run_no, '{feed}' feed,
            (SELECT count(*) FROM stg_{feed}_{run}) silver_rows, count(*) gold_rows,
            (SELECT max({cursor}) FROM stg_{feed}_{run})::TIMESTAMP silver_mark,
            max({cursor})::TIMESTAMP gold_mark FROM fct_{feed}_{run}"""
        for feed, (_, cursor) in FEEDS.items()
        for run in (1, 2, 3)
    ),
    **runs(THREE_RUN_CUTOFFS, gold_misses=2),
)


def _recovery_report_sql(after_query_template: str) -> str:
    return with_model_ctes(
        union_all_sql(
            f"""SELECT 'fct_{feed}' relation, date_trunc('month', {cursor})::DATE "month",
                count(*) FILTER (NOT is_after) rows_before, count(*) FILTER (is_after) rows_after,
                rows_after - rows_before rows_recovered
            FROM (SELECT *, false is_after FROM fct_{feed}_3
                  UNION ALL SELECT *, true FROM ({after_query_template.format(feed=feed, cursor=cursor)}))
            GROUP BY 2"""
            for feed, (_, cursor) in FEEDS.items()
        ),
        **runs(THREE_RUN_CUTOFFS),
    )


WAREHOUSE_FULL_REFRESH = _recovery_report_sql("FROM stg_{feed}")

_IS_RECENT = (
    "({cursor} >= (SELECT max({cursor}) - INTERVAL 120 DAYS FROM fct_{feed}_3))"
)

LATE_EVENT_RECOVERY = _recovery_report_sql(
    f"FROM stg_{{feed}} WHERE {_IS_RECENT} "
    f"UNION ALL FROM fct_{{feed}}_3 WHERE {_IS_RECENT} IS NOT TRUE"
)

_UNMATCHED_DATE_COUNT = """count(start_date) FILTER (
    start_date NOT IN (SELECT date_id FROM stg_dates WHERE date_id NOTNULL))"""

WAREHOUSE_INCREMENTAL_BUILD = with_model_ctes(
    """
    SELECT run::BIGINT run_no, relation,
        n - lag(n, 1, 0) OVER (PARTITION BY relation ORDER BY run) rows_added, n row_count, mark,
        calendar_warnings
    FROM states s(run, relation, n, mark, calendar_warnings)""",
    **runs(("2023-01-01", "infinity", "infinity")),
    states=union_all_sql(
        [
            *(
                f"""SELECT {run}, '{prefix}_{feed}', count(*), max({cursor})::TIMESTAMP,
                    {_UNMATCHED_DATE_COUNT if feed == "rides" else "NULL"} FROM {prefix}_{feed}_{run}"""
                for feed, (_, cursor) in FEEDS.items()
                for prefix in ("stg", "fct")
                for run in (1, 2, 3)
            ),
            "SELECT unnest([1, 2, 3]), 'dim_user', (SELECT count(*) FROM dim_user), NULL, NULL",
        ]
    ),
)

ENVIRONMENT_PUBLISH = with_model_ctes(
    union_all_sql(
        f"""SELECT '{environment}_{layer}_DB' database_name, '{schema}' schema_name,
            '{prefix}_{feed}' relation, count(*) row_count
        FROM {f"raw_{feed}" if prefix == "raw" else cleaned_cte} WHERE loaded_at < '{cutoff}'"""
        for environment, cutoff in (("DEV", "2022-07-01"), ("PRO", "infinity"))
        for layer, schema, prefix in (
            ("BRONZE", "RAW", "raw"),
            ("SILVER", "STAGING", "stg"),
            ("GOLD", "MARTS", "fct"),
        )
        for feed, (cleaned_cte, _) in FEEDS.items()
    )
)

VIEW_AND_TABLE_REFRESH = """
    SELECT DISTINCT stage, relation, upper(codigo_promo) promo_code,
        descuento_promo_pct promo_discount_pct
    FROM raw_rides JOIN (VALUES
        ('published', 'stg_promotions', '2022-07-01'), ('published', 'dim_promotion', '2022-07-01'),
        ('arrived', 'stg_promotions', 'infinity'), ('arrived', 'dim_promotion', '2022-07-01'),
        ('rebuilt', 'stg_promotions', 'infinity'), ('rebuilt', 'dim_promotion', 'infinity')
    ) readings(stage, relation, cutoff) ON loaded_at < cutoff::TIMESTAMP
    WHERE promo_code <> 'NINGUNA'"""

_CSV_TYPE_PATTERNS = {
    "string": ("VARCHAR", "(?s).*"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "decimal(18,4)": ("DECIMAL(18, 4)", r"[+-]?\d*\.?\d*"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
}
_CSV_FIELDS = [
    (
        f"fields[{position}]",
        field.name,
        *_CSV_TYPE_PATTERNS[field.dataType.simpleString()],
    )
    for position, field in enumerate(RIDE_RECORD, start=1)
]
_CSV_VALUES = ", ".join(
    f"TRY_CAST({expr} AS {sql_type}) {name}" for expr, name, sql_type, _ in _CSV_FIELDS
)
_CSV_IS_VALID = " AND ".join(
    f"({expr} IS NULL OR {expr} ~ '{pattern}' AND TRY_CAST({expr} AS {sql_type}) NOTNULL)"
    for expr, _, sql_type, pattern in _CSV_FIELDS
)

BRONZE_CSV_LOAD = rf"""
    SELECT file_name, line_no, {_CSV_VALUES}
    FROM (
        SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN
            regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',',
                               '("(?:[^"]|"")*"|[^,]*),', 1)] fields
        FROM ride_csv_lines WHERE line_no > 1)
    WHERE len(fields) = 28 AND {_CSV_IS_VALID}"""

CSV_TO_GOLD_RIDES = with_model_ctes(
    f"""
    SELECT trim(fecha_inicio)[:10]::DATE start_date, count(*) row_count,
        count(file_name) rows_added, sum(ride_length_mins)::BIGINT total_minutes,
        sum(distancia_km::DECIMAL(18, 2))::DECIMAL(28, 2) total_km
    FROM (FROM raw_rides UNION ALL BY NAME FROM landed WHERE {incremental_predicate("rides", "started_at")})
    GROUP BY ALL""",
    landed=BRONZE_CSV_LOAD,
)

RIDES_UPSERT = """
    SELECT upper(ride_id) ride_id, started_at, loaded_at, distancia_km::DECIMAL(18, 2) distance_km,
        precio_neto_usd::DECIMAL(18, 2) net_price_usd,
        count(*) OVER (PARTITION BY upper(ride_id)) deliveries
    FROM raw_rides WHERE ride_id NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upper(ride_id)
        ORDER BY loaded_at DESC, precio_neto_usd, distancia_km, started_at)"""

_DESTINATIONS = {
    "silver": ("DEV_SILVER_DB", "STAGING"),
    "gold": ("DEV_GOLD_DB", "MARTS"),
    "stg_users": ("DEV_SILVER_DB", "PRIVATE"),
    "stg_zones": ("DEV_SILVER_DB", "GEO"),
    "stg_payments": ("DEV_FINANCE_DB", "STAGING"),
    "fct_payments": ("DEV_FINANCE_DB", "LEDGER"),
}
_MODEL_CHECKS = union_all_sql([LAYER_REPORTS["silver"], LAYER_REPORTS["gold"]])

WAREHOUSE_MODEL_ROUTING = with_model_ctes(
    union_all_sql(
        f"""SELECT '{database}' database_name, '{schema}' schema_name, '{name}' relation,
            count(*) row_count, count(DISTINCT #1) key_count,
            (SELECT count(*) FROM failing WHERE table_name = '{name}') failed_checks FROM {name}"""
        for layer, name, _ in _RELATIONS
        for database, schema in [_DESTINATIONS.get(name, _DESTINATIONS[layer])]
    ),
    failing=f"FROM ({_MODEL_CHECKS}) WHERE failures > 0",
)

_DEPENDENCIES = {
    "stg_stations": ["stg_zones"],
    "dim_station": ["stg_zones", "stg_stations"],
    "dim_user": ["stg_users", "stg_memberships"],
    "dim_weather": ["stg_weather"],
    **{f"dim_{name}": [f"stg_{name}s"] for name in ("bike", "date", "promotion")},
    **{f"fct_{feed}": [f"stg_{feed}"] for feed in FEEDS},
}


def _is_skipped(run: int, name: str) -> str:
    outcomes = [
        f"(SELECT outcome FROM gate_{run}_{upstream})"
        for upstream in _DEPENDENCIES.get(name, ())
    ]
    return f"list_has_any([{', '.join(outcomes)}], ['error', 'skipped'])"


def _selected_build_sql() -> str:
    """Build a query simulating three quality-gated runs, with CTEs such as `gate_2_fct_rides`."""
    ctes = runs(("2023-01-01", "infinity"))
    result_queries = []
    ctes["dim_promotion_1"] = """
        SELECT DISTINCT upper(codigo_promo) promo_code, descuento_promo_pct promo_discount_pct
        FROM raw_rides WHERE promo_code <> 'NINGUNA' AND loaded_at < '2023-01-01'"""
    ctes["dim_promotion_2"] = "FROM stg_promotions"
    latest_ctes = {cte.removesuffix("_1"): cte for cte in ctes if cte.endswith("_1")}
    for run, suffix, error_status in (
        (1, "rides", "error"),
        (2, "", "error"),
        (3, "rides", ""),
    ):
        for layer in ("silver", "gold"):
            names = [
                name
                for model_layer, name, _ in _RELATIONS
                if model_layer == layer and name.endswith(suffix)
            ]
            skip_conditions = {name: _is_skipped(run, name) for name in names}
            for name in latest_ctes.keys() & names:
                ctes[f"held_{run}_{name}"] = f"""
                    FROM {latest_ctes[name]} WHERE {skip_conditions[name]}
                    UNION ALL FROM {name}_2 WHERE NOT {skip_conditions[name]}"""
                latest_ctes[name] = f"held_{run}_{name}"
            cte_overrides = ", ".join(
                f"{name} AS (FROM {cte})" for name, cte in latest_ctes.items()
            )
            ctes[f"report_{run}_{layer}"] = (
                f"WITH {cte_overrides} FROM ({LAYER_REPORTS[layer]})"
            )
            for name in names:
                ctes[f"gate_{run}_{name}"] = f"""
                    SELECT count(*) FILTER (status = 'pass') passed,
                        count(*) FILTER (status = '{error_status}') errored,
                        count(*) - passed - errored warned,
                        CASE WHEN {skip_conditions[name]} THEN 'skipped' WHEN errored THEN 'error'
                            WHEN warned THEN 'warn' ELSE 'pass' END outcome
                    FROM report_{run}_{layer}
                    WHERE table_name = '{name}' AND NOT {skip_conditions[name]}"""
                result_queries.append(f"""
                    SELECT {run}::BIGINT run_no, '{name}' relation, outcome, passed, warned,
                        errored, (SELECT count(*) FROM {latest_ctes.get(name, name)}) row_count
                    FROM gate_{run}_{name}""")
    return with_model_ctes(union_all_sql(result_queries), **ctes)


WAREHOUSE_SELECTED_BUILD = _selected_build_sql()

# The file count cannot be derived from a table's rows, so that column is omitted.
WAREHOUSE_COMPACTION = with_model_ctes(
    union_all_sql(
        f"""SELECT '{prefix}_{feed}' relation, '{stage}' stage, count(*) row_count,
            count(DISTINCT #1) key_count, max({FEEDS[feed][1]})::TIMESTAMP mark,
            sum({measure})::DECIMAL(28, 2) total FROM {prefix}_{feed}_{run}"""
        for feed, measure in (("rides", "distance_km"), ("payments", "net_price_usd"))
        for prefix in ("stg", "fct")
        for stage, run in (("before", 2), ("after", 2), ("final", 3))
    ),
    **runs(THREE_RUN_CUTOFFS),
)

STABLE_ZONE_KEYS = """
    WITH builds AS (
        SELECT exported_at, row_number() OVER (ORDER BY exported_at) build_no
        FROM (SELECT exported_at FROM station_exports UNION SELECT 'infinity'::TIMESTAMP)),
    present AS (
        SELECT build_no, upper(zona) zone_name, upper(cuadrante) quadrant, count(*) station_rows,
            rank() OVER (PARTITION BY build_no ORDER BY zone_name, quadrant) plain_zone_id
        FROM (FROM station_exports UNION ALL SELECT *, 'infinity'::TIMESTAMP FROM raw_stations)
            JOIN builds USING (exported_at)
        GROUP BY 1, 2, 3),
    zones AS (
        SELECT zone_name, quadrant, min(build_no) first_build_no,
            rank() OVER (ORDER BY first_build_no, zone_name, quadrant) zone_id
        FROM present GROUP BY 1, 2)
    SELECT b.build_no, zone_id, z.zone_name, z.quadrant, first_build_no,
        coalesce(station_rows, 0) station_rows, plain_zone_id
    FROM builds b JOIN zones z ON first_build_no <= b.build_no
        LEFT JOIN present p ON p.build_no = b.build_no
            AND (p.zone_name, p.quadrant) IS NOT DISTINCT FROM (z.zone_name, z.quadrant)"""

CLOSED_ACCOUNT_ERASURE = with_model_ctes(
    """
    SELECT relation, user_id, recorded_at, valid_to,
        EXISTS (FROM closed WHERE closed.user_id = recorded.user_id) is_erased,
        if(user_id IN (FROM closed), 0, list_count(personal)) personal_values
    FROM recorded""",
    closed="""
        SELECT upper(user_id) user_id FROM user_exports WHERE user_id NOTNULL
        EXCEPT SELECT upper(user_id) FROM raw_users""",
    recorded="""
        SELECT 'dim_user' relation, user_id, valid_from recorded_at, valid_to,
            [customer_name, customer_email, card_last4] personal FROM history
        UNION ALL SELECT 'user_exports', upper(user_id), exported_at, NULL,
            [nombre_cliente, email_cliente, numero_tarjeta] FROM user_exports""",
)
