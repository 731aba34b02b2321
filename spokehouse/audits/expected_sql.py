"""Reference DuckDB SQL for the audits, which simulates every run and compares all pairs."""

from __future__ import annotations

from spokehouse.models.expected_sql import with_model_ctes, union_all_sql
from spokehouse.plans.expected_sql import THREE_RUN_CUTOFFS, incremental_predicate, runs


def _first_run_and_watermark_sql(table: str, cursor_col: str) -> str:
    watermarks_sql = ", ".join(
        f"(SELECT max({cursor_col}) FROM {table}_{run})" for run in range(3)
    )
    missed_runs_sql = " + ".join(
        f"(loaded_at >= '{cutoff}')::BIGINT" for cutoff in THREE_RUN_CUTOFFS
    )
    return f"1 + {missed_runs_sql} run_no, [{watermarks_sql}][run_no] mark"


def _is_ever_loaded_sql(table: str, cursor_col: str, eligible_at_sql: str) -> str:
    return " OR ".join(
        f"{eligible_at_sql} < '{cutoff}' AND {incremental_predicate(f'{table}_{run}', cursor_col)}"
        for run, cutoff in enumerate(THREE_RUN_CUTOFFS)
    )


LOST_RIDES_AUDIT = with_model_ctes(
    f"""
    SELECT *,
        CASE WHEN started_at IS NULL THEN 'no_time' WHEN started_at = mark THEN 'tied'
            ELSE 'late' END reason,
        EXISTS (FROM fct_rides_3 f WHERE f.ride_id = lost.ride_id) id_in_fact
    FROM (SELECT ride_id, started_at, loaded_at, {_first_run_and_watermark_sql("stg_rides", "started_at")}
          FROM rides WHERE NOT ({_is_ever_loaded_sql("stg_rides", "started_at", "loaded_at")})) lost""",
    **runs(THREE_RUN_CUTOFFS),
)

_PAYMENT_IS_LOADED = _is_ever_loaded_sql(
    "stg_payments", "payment_date", "greatest(loaded_at, ride_at)"
)

LOST_PAYMENTS_AUDIT = with_model_ctes(
    f"""
    SELECT * EXCLUDE ride_at,
        CASE WHEN ride_at = 'infinity' THEN 'no_ride'
            WHEN ride_at >= {list(THREE_RUN_CUTOFFS)}[run_no]::TIMESTAMP THEN 'ride_late'
            WHEN payment_date IS NULL THEN 'no_date' WHEN payment_date = mark THEN 'tied'
            ELSE 'late' END reason
    FROM (SELECT payment_id, ride_id, payment_date, amount_usd, ride_at,
              {_first_run_and_watermark_sql("stg_payments", "payment_date")}
          FROM awaiting
          WHERE NOT ({_PAYMENT_IS_LOADED}))""",
    **runs(THREE_RUN_CUTOFFS),
    awaiting="""
        SELECT *, (SELECT coalesce(min(r.loaded_at), 'infinity') FROM rides r
                   WHERE r.ride_id = a.ride_id) ride_at
        FROM attempts a""",
)

DELIVERY_LAG = union_all_sql(
    f"""
    SELECT '{feed}' feed, r.loaded_at::DATE load_date, count(*) row_count,
        count(*) FILTER ({cursor_col} <= mark) behind_rows, max(lag_days) max_lag_days,
        list(lag_days ORDER BY lag_days)[(99 * count(*) + 99) // 100] p99_lag_days
    FROM (SELECT *, loaded_at::DATE - {cursor_col}::DATE lag_days FROM raw_{feed}) r
    ASOF LEFT JOIN (
        SELECT loaded_at, max(max({cursor_col})) OVER (ORDER BY loaded_at) mark
        FROM raw_{feed} GROUP BY loaded_at) m ON r.loaded_at > m.loaded_at
    WHERE {cursor_col} NOTNULL GROUP BY load_date"""
    for feed, cursor_col in (("rides", "started_at"), ("payments", "fecha_pago"))
)

PAYMENT_RECONCILIATION = with_model_ctes(
    """
    SELECT ride_id,
        CASE WHEN b.ride_id IS NULL THEN 'no_ride' WHEN a.ride_id IS NULL THEN 'no_payment'
            WHEN n IS NULL THEN 'unpaid' WHEN n > 1 THEN 'multiple_charges'
            WHEN billed_usd IS DISTINCT FROM coalesce(amount, 0) THEN 'amount_differs' END issue,
        billed_usd, coalesce(amount, 0)::DECIMAL(28, 2) collected_usd, coalesce(n, 0) charges
    FROM billed b FULL JOIN (SELECT DISTINCT ride_id FROM attempts) a USING (ride_id)
    LEFT JOIN charged USING (ride_id)
    WHERE ride_id NOTNULL AND issue NOTNULL""",
    billed="""
        SELECT upper(ride_id) ride_id,
            first(precio_neto_usd ORDER BY loaded_at DESC, precio_neto_usd)::DECIMAL(18, 2)
                billed_usd
        FROM raw_rides GROUP BY 1""",
    charged="""
        SELECT ride_id, count(*) n, sum(cents) amount
        FROM (SELECT DISTINCT ride_id, payment_id, amount_usd::DECIMAL(18, 2) cents
              FROM attempts WHERE payment_status = 'COMPLETED')
        GROUP BY ride_id""",
)

FARE_AUDIT = """
    WITH priced AS (
        SELECT *, precio_bruto_usd::DECIMAL(28, 4) gross FROM raw_rides LEFT JOIN (
            SELECT upper(rideable_type) bike, min(precio_desbloqueo_usd) fee,
                min(precio_por_minuto_usd)::DECIMAL(28, 4) rate
            FROM raw_bikes GROUP BY 1) ON bike = upper(rideable_type))
    FROM (SELECT upper(ride_id) ride_id, unnest(['gross', 'promo', 'total', 'net']) "rule",
              unnest([precio_bruto_usd, descuento_promo_usd, descuento_total_usd,
                      precio_neto_usd]) stated_usd,
              unnest([fee + rate * ride_length_mins,
                      (gross * descuento_promo_pct * 0.01)::DECIMAL(38, 4),
                      descuento_promo_usd + descuento_plan_usd,
                      gross - descuento_total_usd])::DECIMAL(38, 4) expected_usd
          FROM priced)
    WHERE abs(stated_usd - expected_usd) > 0.01"""

WHOLE_UNIT_ROUNDING_GAP = """
    SELECT "month", measure, coalesce(sum(round(price, 2)), 0)::DECIMAL(28, 2) cents_usd,
        coalesce(sum(round(price)), 0)::DECIMAL(28, 2) whole_usd,
        (whole_usd - cents_usd)::DECIMAL(28, 2) gap_usd,
        count(*) FILTER (round(price) = 0 AND round(price, 2) <> 0) zeroed
    FROM (SELECT date_trunc('month', fecha_pago)::DATE "month",
              unnest(['gross', 'promo', 'plan', 'total', 'net']) measure,
              unnest([precio_bruto_usd, descuento_promo_usd, descuento_plan_usd,
                      descuento_total_usd, precio_neto_usd]) price
          FROM raw_payments p JOIN raw_rides r ON upper(p.ride_id) = upper(r.ride_id))
    GROUP BY "month", measure"""

RIDE_CONSISTENCY_AUDIT = """
    SELECT load_month, "rule", count(is_broken) checked, count(*) FILTER (is_broken) broken
    FROM (SELECT date_trunc('month', loaded_at)::DATE load_month,
              unnest(['time_order', 'length', 'start_hour', 'start_date', 'round_trip']) "rule",
              unnest([ended_at < started_at,
                      abs(ride_length_mins * 60 - epoch(ended_at - started_at)) > 60,
                      hora_inicio <> hour(started_at),
                      fecha_inicio[:10] <> strftime(started_at, '%Y-%m-%d'),
                      (start_station_id = end_station_id) <> (lower(es_ida_vuelta) = 'sí')
              ]) is_broken
          FROM raw_rides)
    GROUP BY ALL"""

MEMBERSHIP_LINK_AUDIT = with_model_ctes("""
    SELECT 'member_without_plan' issue, user_id, membership_id FROM stg_users
        WHERE member_type = 'MEMBER' AND membership_id IS NULL
    UNION SELECT 'casual_with_plan', user_id, membership_id FROM stg_users
        WHERE member_type = 'CASUAL' AND membership_id NOTNULL
    UNION SELECT 'missing_membership', user_id, membership_id FROM stg_users
        ANTI JOIN stg_memberships USING (membership_id) WHERE membership_id NOTNULL
    UNION SELECT 'other_owner', user_id, membership_id FROM stg_users
        SEMI JOIN stg_memberships listed USING (membership_id)
        ANTI JOIN stg_memberships owned USING (membership_id, user_id)
    UNION SELECT 'unclaimed', user_id, membership_id FROM stg_memberships
        ANTI JOIN stg_users USING (membership_id, user_id)""")

OVERLAPPING_RIDES = with_model_ctes(
    """
    SELECT a.*, count(*) - 1 overlap_count
    FROM spans a JOIN spans b
        ON a.user_id = b.user_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
    GROUP BY ALL HAVING count(*) > 1""",
    spans="""
        SELECT DISTINCT user_id, ride_id, started_at, ended_at FROM rides
        WHERE ride_id NOTNULL AND ended_at > started_at""",
)

CALENDAR_GAPS = with_model_ctes("""
    SELECT trim(fecha_inicio)[:10]::DATE date_id, count(*) rides,
        sum(round(precio_neto_usd, 2))::DECIMAL(28, 2) net_billed_usd
    FROM raw_rides
    WHERE date_id NOTNULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id NOTNULL)
    GROUP BY 1""")
