"""DuckDB reference queries for the expected output of the member jobs."""

from __future__ import annotations

from spokehouse.models.expected_sql import with_model_ctes, union_all_sql

SNAPSHOT_CHANGE_SET = with_model_ctes(
    """
    SELECT c.run_at, c.user_id,
        CASE WHEN count(s.user_id) > 1 THEN 'rejected'
            WHEN count(s.user_id) = 0 THEN 'absent'
            WHEN count(h.user_id) = 0 THEN 'inserted'
            WHEN bool_or(h.valid_to = c.run_at) THEN 'changed'
            WHEN bool_or((s.customer_name, s.customer_age, s.age_segment, s.registration_date)
                IS DISTINCT FROM
                (h.customer_name, h.customer_age, h.age_segment, h.registration_date))
                THEN 'untracked_only'
            ELSE 'unchanged' END "action",
        count(s.user_id) source_rows
    FROM concerned c
    LEFT JOIN snapshot_source s ON s.user_id = c.user_id AND s.exported_at = c.run_at
    LEFT JOIN history h ON h.user_id = c.user_id AND h.valid_from < c.run_at
        AND coalesce(h.valid_to, 'infinity') >= c.run_at
    GROUP BY c.run_at, c.user_id""",
    concerned="""
        SELECT exported_at run_at, user_id FROM snapshot_source WHERE user_id NOTNULL
        UNION SELECT exported_at, user_id
        FROM history
        JOIN (SELECT DISTINCT exported_at FROM user_exports) ON valid_from < exported_at""",
)

DIM_USER_COLUMN_CHANGES = with_model_ctes(
    union_all_sql(
        f"""SELECT b.user_id, b.valid_from changed_at, '{column}' column_name,
            a.{column}::VARCHAR old_value, b.{column}::VARCHAR new_value
        FROM history a JOIN history b ON a.user_id = b.user_id AND a.valid_to = b.valid_from
        WHERE a.{column} IS DISTINCT FROM b.{column}"""
        for column in (
            "membership_id",
            "customer_email",
            "customer_gender",
            "registration_city",
            "customer_country",
            "member_type",
            "card_last4",
            "card_type",
            "plan_type",
            "monthly_price_usd",
            "discount_pct",
        )
    )
)

USER_FULL_HISTORY = with_model_ctes(
    """
    SELECT s.user_id, valid_from, e.exported_at valid_to, s.membership_id, s.member_type,
        s.plan_type,
        CASE WHEN a.user_id NOTNULL THEN 'changed' WHEN e.n NOTNULL THEN 'gone' END end_reason
    FROM stretches s
    LEFT JOIN exports e ON e.n = s.last_n + 1
    LEFT JOIN accounts a ON a.user_id = s.user_id AND a.exported_at = e.exported_at""",
    exports="""
        SELECT exported_at, rank() OVER (ORDER BY exported_at) n
        FROM user_exports GROUP BY exported_at""",
    accounts="""
        SELECT user_id, exported_at, min(membership_id) membership_id, min(member_type) member_type
        FROM exported_users WHERE user_id NOTNULL GROUP BY ALL""",
    states="""
        SELECT a.*, n, min(plan_type) plan_type FROM accounts a
        JOIN exports e ON e.exported_at = a.exported_at
        LEFT JOIN exported_plans p
            ON p.membership_id = a.membership_id AND p.exported_at = a.exported_at
        GROUP BY ALL""",
    stretches="""
        SELECT user_id, membership_id, member_type, plan_type, island,
            min(exported_at) valid_from, max(n) last_n
        FROM (SELECT *, n - row_number() OVER (
                  PARTITION BY user_id, membership_id, member_type, plan_type ORDER BY n) island
              FROM states)
        GROUP BY ALL""",
)

MEMBERSHIP_HISTORY = with_model_ctes(
    """
    SELECT * EXCLUDE (exported_at, terms), md5(membership_id || '|' || exported_at) scd_id,
        exported_at updated_at, exported_at valid_from,
        lead(exported_at) OVER (PARTITION BY membership_id ORDER BY exported_at) valid_to
    FROM (FROM listed_once QUALIFY terms IS DISTINCT FROM
              lag(terms) OVER (PARTITION BY membership_id ORDER BY exported_at))""",
    listed_once="""
        SELECT *, (user_id, plan_type, monthly_price_usd, discount_pct) terms FROM exported_plans
        QUALIFY count(membership_id) OVER (PARTITION BY membership_id, exported_at) = 1""",
)

PLAN_TRANSITIONS = """
    WITH exports AS (
        SELECT exported_at, lag(exported_at) OVER (ORDER BY exported_at) previous
        FROM membership_exports GROUP BY exported_at QUALIFY previous NOTNULL),
    held AS (
        SELECT exported_at held_at, upper(user_id) user_id, upper(tipo_plan) plan,
            precio_mensual_usd::DECIMAL(18, 2) price
        FROM membership_exports WHERE user_id NOTNULL AND tipo_plan NOTNULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY exported_at, upper(user_id) ORDER BY precio_mensual_usd DESC, plan))
    SELECT exported_at, a.plan from_plan, b.plan to_plan, count(*) user_count,
        coalesce(sum(a.price), 0)::DECIMAL(28, 2) revenue_before_usd,
        coalesce(sum(b.price), 0)::DECIMAL(28, 2) revenue_after_usd
    FROM (FROM exports JOIN held ON held_at = previous) a
    FULL JOIN (FROM exports JOIN held ON held_at = exported_at) b USING (exported_at, user_id)
    GROUP BY ALL"""

STAR_USER_AS_OF = with_model_ctes(
    """
    SELECT ride_id, r.user_id, started_at, valid_from, membership_id, plan_type, discount_pct,
        registration_city
    FROM rides r ASOF LEFT JOIN history h ON r.user_id = h.user_id AND started_at >= valid_from"""
)

REVENUE_BY_PLAN_AS_OF = with_model_ctes("""
    SELECT date_trunc('month', payment_date)::DATE "month", h.plan_type plan_then,
        o.plan_type plan_now, count(*) payments, count(DISTINCT c.user_id) payers,
        sum(plan_discount_usd)::DECIMAL(28, 2) plan_discount_usd,
        sum(net_price_usd)::DECIMAL(28, 2) net_revenue_usd
    FROM completed c
    ASOF LEFT JOIN history h ON c.user_id = h.user_id AND payment_date::TIMESTAMP >= h.valid_from
    LEFT JOIN history o ON c.user_id = o.user_id AND o.valid_to IS NULL
    GROUP BY ALL""")

MEMBERSHIP_BREAK_EVEN = with_model_ctes(
    """
    SELECT "month", plan_type, count(*) members, count(*) FILTER (rides = 0) idle_members,
        count(*) FILTER (saving > fee) members_ahead, sum(fee)::DECIMAL(28, 2) fees_usd,
        sum(saving)::DECIMAL(28, 2) savings_usd
    FROM member_months GROUP BY ALL""",
    member_months="""
        SELECT "month", h.user_id, plan_type, coalesce(monthly_price_usd, 0) fee,
            count(started_at) rides, coalesce(sum(descuento_plan_usd::DECIMAL(18, 2)), 0) saving
        FROM (SELECT make_date(2022, range, 1) "month" FROM range(1, 13))
        JOIN history h ON valid_from <= "month" AND "month" < coalesce(valid_to, 'infinity')
        LEFT JOIN raw_rides r
            ON upper(r.user_id) = h.user_id AND date_trunc('month', started_at) = "month"
        GROUP BY ALL""",
)

DIM_USER_COVERAGE = with_model_ctes(
    """
    SELECT user_id,
        CASE WHEN versions = 0 THEN if(accounts > 0, 'unversioned', 'unknown')
            WHEN EXISTS (FROM stg_users u JOIN history h USING (user_id, membership_id)
                         WHERE u.user_id = k.user_id AND valid_to IS NULL) THEN 'current'
            WHEN EXISTS (FROM stg_users u WHERE u.user_id = k.user_id AND membership_id NOTNULL)
                THEN 'other_membership'
            WHEN accounts > 0 THEN 'now_casual' ELSE 'deleted' END status,
        versions, (SELECT count(*) FROM rides r WHERE r.user_id = k.user_id) rides,
        (SELECT count(*) FROM uncovered r WHERE r.user_id = k.user_id) uncovered_rides
    FROM known k""",
    known="""
        SELECT user_id, (SELECT count(*) FROM history h WHERE h.user_id = i.user_id) versions,
            (SELECT count(*) FROM stg_users u WHERE u.user_id = i.user_id) accounts
        FROM (SELECT user_id FROM history UNION SELECT user_id FROM stg_users
              UNION SELECT user_id FROM rides) i
        WHERE user_id NOTNULL""",
    uncovered="""
        FROM rides r ANTI JOIN history h ON r.user_id = h.user_id AND valid_from <= started_at""",
)
