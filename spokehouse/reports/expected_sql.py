"""DuckDB reference queries for the exact reports, written to join before aggregating."""

from __future__ import annotations

from spokehouse.models.expected_sql import with_model_ctes

STAR_REVENUE = with_model_ctes("""
    SELECT "year", month_number, zone_name, bike_type_id, count(*) rides,
        sum(net_price_usd)::DECIMAL(28, 2) net_revenue_usd
    FROM completed JOIN fct_rides USING (ride_id) JOIN dim_bike USING (bike_type_id)
    JOIN dim_date ON date_id = start_date JOIN dim_station ON station_id = start_station_id
    GROUP BY ALL""")

STAR_RIDES = with_model_ctes("""
    SELECT a.zone_name start_zone, b.zone_name end_zone, season_year, temp_category, p.promo_code,
        promo_discount_pct, count(*) rides, sum(ride_length_mins)::BIGINT total_minutes,
        sum(distance_km)::DECIMAL(28, 2) total_km
    FROM fct_rides r JOIN dim_weather USING (weather_id)
    JOIN dim_station a ON a.station_id = start_station_id
    JOIN dim_station b ON b.station_id = end_station_id
    LEFT JOIN dim_promotion p ON p.promo_code = r.promo_code
    GROUP BY ALL""")

STAR_WIDE_EXTRACT = with_model_ctes("""
    SELECT upper(r.ride_id) ride_id, started_at,
        (SELECT min(upper(zona)) FROM raw_stations WHERE station_id = start_station_id) start_zone,
        (SELECT min(upper(zona)) FROM raw_stations WHERE station_id = end_station_id) end_zone,
        (SELECT min(bike_type_name) FROM dim_bike WHERE bike_type_id = upper(rideable_type))
            bike_type_name,
        (SELECT min(temp_category) FROM dim_weather w WHERE w.weather_id = r.weather_id)
            temp_category,
        (SELECT min(member_type) FROM stg_users u WHERE u.user_id = upper(r.user_id)) member_type,
        (SELECT min(age_segment) FROM stg_users u WHERE u.user_id = upper(r.user_id)) age_segment,
        precio_neto_usd::DECIMAL(18, 2) net_price_usd,
        (SELECT count(DISTINCT a.payment_id) FROM attempts a WHERE a.ride_id = upper(r.ride_id))
            payment_attempts,
        EXISTS (FROM attempts a WHERE a.ride_id = upper(r.ride_id) AND payment_status = 'COMPLETED')
            is_paid
    FROM raw_rides r""")

REVENUE_ROLLUP = with_model_ctes("""
    SELECT (3 - bit_count(grouping("year", month_number, payment_method)))::BIGINT depth,
        "year", month_number, payment_method, count(*) payments,
        sum(gross_price_usd)::DECIMAL(28, 2) gross_usd,
        sum(promo_discount_usd)::DECIMAL(28, 2) promo_discount_usd,
        sum(plan_discount_usd)::DECIMAL(28, 2) plan_discount_usd,
        sum(net_price_usd)::DECIMAL(28, 2) net_revenue_usd
    FROM (SELECT *, year(payment_date) "year", month(payment_date) month_number FROM completed)
    GROUP BY ROLLUP ("year", month_number, payment_method) HAVING count(*) > 0""")

DAILY_REVENUE_TREND = with_model_ctes(
    """
    SELECT payment_date, payments, net net_revenue_usd,
        (sum(net) OVER (ORDER BY payment_date ROWS 6 PRECEDING))::DECIMAL(28, 2) trailing_7d_usd,
        (sum(net) OVER (PARTITION BY year(payment_date) ORDER BY payment_date))::DECIMAL(28, 2)
            year_to_date_usd,
        (net - lag(net, 7) OVER (ORDER BY payment_date))::DECIMAL(28, 2) week_change_usd
    FROM daily""",
    daily="""
        SELECT payment_date, count(ride_id) payments,
            coalesce(sum(net_price_usd), 0)::DECIMAL(28, 2) net
        FROM (SELECT unnest(generate_series(min(payment_date), max(payment_date),
                                            INTERVAL 1 DAY))::DATE payment_date
              FROM completed)
        LEFT JOIN completed USING (payment_date) GROUP BY ALL""",
)

PAYMENT_METHOD_OUTCOMES = with_model_ctes("""
    SELECT date_trunc('month', payment_date)::DATE "month", payment_method, count(*) attempts,
        count(*) FILTER (payment_status = 'COMPLETED') completed,
        count(*) FILTER (payment_status = 'PENDING') pending,
        count(*) FILTER (payment_status = 'FAILED') failed,
        count(*) FILTER (payment_status = 'FAILED' AND EXISTS (
            FROM attempts b WHERE b.ride_id = a.ride_id AND b.payment_status = 'COMPLETED'
                AND b.payment_date - a.payment_date BETWEEN 0 AND 7)) recovered,
        failed / count(*) failure_rate
    FROM (SELECT DISTINCT * EXCLUDE (amount_usd, loaded_at) FROM attempts) a
    GROUP BY 1, 2""")

PROMOTION_RESULTS = with_model_ctes(
    """
    SELECT u.*, count(user_id) new_riders, count(*) FILTER (came_back) returned_riders
    FROM promotions u LEFT JOIN debuts d ON u.promo_code IS NOT DISTINCT FROM d.promo_code
    GROUP BY ALL""",
    promotions="""
        SELECT nullif(upper(codigo_promo), 'NINGUNA') promo_code, count(*) rides,
            count(DISTINCT upper(user_id)) riders,
            sum(round(descuento_promo_usd, 2))::DECIMAL(28, 2) promo_discount_usd,
            sum(round(precio_neto_usd, 2))::DECIMAL(28, 2) net_billed_usd
        FROM raw_rides GROUP BY 1""",
    debuts="""
        SELECT user_id, promo_code, EXISTS (
            FROM rides r WHERE r.user_id = f.user_id AND r.started_at > f.started_at
                AND r.started_at <= f.started_at + INTERVAL 720 HOURS) came_back
        FROM (FROM rides WHERE user_id NOTNULL AND started_at NOTNULL
              QUALIFY 1 = row_number() OVER (
                  PARTITION BY user_id ORDER BY started_at, promo_code)) f""",
)

HOURLY_DEMAND = with_model_ctes("""
    SELECT member_type, isodow(started_at) weekday_number, start_hour, count(*) rides,
        count(*) / sum(count(*)) OVER (PARTITION BY member_type) "share",
        avg(ride_length_mins) avg_minutes
    FROM rides LEFT JOIN (SELECT user_id, min(member_type) member_type FROM stg_users GROUP BY 1)
        USING (user_id)
    WHERE started_at NOTNULL GROUP BY 1, 2, 3""")

WEATHER_DEMAND = with_model_ctes("""
    SELECT season_year, temp_category, bike_type_id, count(*) rides,
        count(DISTINCT started_at::DATE) "days", count(*) / nullif("days", 0) rides_per_day,
        median(ride_length_mins) median_minutes, avg(is_profitable::INT) profitable_share
    FROM rides JOIN dim_weather USING (weather_id) GROUP BY 1, 2, 3""")

TOP_ROUTES = """
    WITH places AS (
        SELECT station_id, radians(min(lat)) y, radians(first(lng ORDER BY lat, lng)) x
        FROM raw_stations WHERE lat NOTNULL AND lng NOTNULL GROUP BY 1),
    routes AS (
        SELECT start_station_id,
            rank() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id)
                route_rank,
            end_station_id, count(*) rides,
            count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) "share"
        FROM raw_rides WHERE start_station_id <> end_station_id
        GROUP BY start_station_id, end_station_id)
    SELECT routes.*, 2 * 6371 * asin(sqrt(
        sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2)) straight_km
    FROM routes LEFT JOIN places a ON a.station_id = start_station_id
    LEFT JOIN places b ON b.station_id = end_station_id
    WHERE route_rank <= 5"""

STATION_DAILY_FLOW = """
    WITH moves AS (
        SELECT start_station_id station_id, started_at instant, -1 step FROM raw_rides
        UNION ALL SELECT end_station_id, ended_at, 1 FROM raw_rides)
    SELECT station_id, instant::DATE flow_date, count(*) FILTER (step < 0) departures,
        count(*) FILTER (step > 0) arrivals, sum(step)::BIGINT net_flow,
        greatest(-min(balance), 0)::BIGINT bikes_needed,
        greatest(max(balance), 0)::BIGINT docks_needed
    FROM (SELECT *, sum(step) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) balance
          FROM moves WHERE station_id NOTNULL AND instant NOTNULL)
    GROUP BY ALL"""

PEAK_CONCURRENT_RIDES = with_model_ctes(
    """
    SELECT bike_type_id, midnight::DATE ride_date, max(in_use)::BIGINT peak_rides,
        first(instant ORDER BY in_use DESC, instant) peak_at
    FROM (SELECT *, sum(step) OVER (PARTITION BY bike_type_id, midnight ORDER BY instant) in_use
          FROM (SELECT bike_type_id, midnight, unnest([1, -1]) step,
                    unnest([greatest(started_at, midnight), ended_at]) instant
                FROM ride_days))
    GROUP BY ALL""",
    ride_days="""
        SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) midnight
        FROM rides WHERE ended_at > started_at""",
)

RIDER_DEMOGRAPHICS_CUBE = with_model_ctes(
    """
    SELECT grouping(age_segment, customer_gender, registration_city) rolled_up, age_segment,
        customer_gender, registration_city, count(*) rides, count(DISTINCT user_id) riders,
        sum(ride_length_mins)::BIGINT total_minutes
    FROM rides JOIN (
        SELECT user_id, min(COLUMNS(['age_segment', 'customer_gender', 'registration_city']))
        FROM stg_users GROUP BY 1) USING (user_id)
    GROUP BY CUBE (age_segment, customer_gender, registration_city) HAVING count(*) > 0"""
)

RIDE_CHAINS = with_model_ctes(
    """
    SELECT user_id, min(started_at) journey_start, max(ended_at) journey_end, count(*) legs,
        sum(distance_km)::DECIMAL(28, 2) total_km
    FROM (SELECT *, count(*) FILTER (started_at > reach + INTERVAL 15 MINUTES)
              OVER (PARTITION BY user_id ORDER BY started_at) journey
          FROM legs)
    GROUP BY user_id, journey""",
    legs="""
        SELECT *, max(ended_at) OVER (PARTITION BY user_id ORDER BY started_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) reach
        FROM rides WHERE user_id NOTNULL AND ended_at >= started_at""",
)

COHORT_RETENTION = """
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) cohort_size
        FROM (SELECT upper(user_id) account,
                  date_trunc('month', min(TRY_CAST(trim(fecha_registro)[:10] AS DATE)))::DATE
                      cohort_month
              FROM raw_users WHERE user_id NOTNULL GROUP BY 1))
    SELECT cohort_month, date_diff('month', cohort_month, started_at) months_since, cohort_size,
        count(DISTINCT account) active_users, active_users / cohort_size retention
    FROM cohorts JOIN raw_rides ON upper(user_id) = account AND started_at >= cohort_month
    GROUP BY 1, 2, 3"""

RIDER_VALUE = with_model_ctes("""
    SELECT *,
        1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER () recency_score,
        1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () frequency_score,
        1 + 5 * (rank() OVER (ORDER BY net_spend_usd) - 1) // count(*) OVER () spend_score
    FROM (SELECT user_id, max(payment_date) last_paid, count(*) payments,
              coalesce(sum(net_price_usd), 0)::DECIMAL(28, 2) net_spend_usd
          FROM completed WHERE user_id NOTNULL AND payment_date NOTNULL GROUP BY 1)""")

# Exact baselines for the sketch-based reports.

EXACT_ACTIVE_RIDERS = with_model_ctes(
    """
    SELECT ride_date, window_days, count(*) rides, count(DISTINCT user_id) riders
    FROM (SELECT DISTINCT "day" ride_date, unnest([1, 7, 30]) window_days FROM outings)
    JOIN outings ON "day" <= ride_date AND "day" > ride_date - window_days
    GROUP BY ALL""",
    outings='SELECT user_id, started_at::DATE "day" FROM rides WHERE user_id NOTNULL',
)

SORTED_RIDE_MEASURES = """
    SELECT "month", bike_type_id, measure, list(reading ORDER BY reading) readings
    FROM (SELECT date_trunc('month', started_at)::DATE "month", upper(rideable_type) bike_type_id,
              unnest(['minutes', 'km', 'kmh']) measure,
              unnest([ride_length_mins, distancia_km, velocidad_kmh])::DOUBLE reading
          FROM raw_rides)
    WHERE reading NOTNULL GROUP BY ALL"""
