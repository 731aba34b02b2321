"""Recursive DuckDB reference queries for the graph jobs that have a single exact result."""

from __future__ import annotations

LINKED_ACCOUNTS = """
    WITH RECURSIVE accounts AS (
        SELECT upper(user_id) user_id, nullif(lower(trim(email_cliente, ' ')), '') email,
            regexp_replace(numero_tarjeta, '[- ]', '', 'g') card
        FROM raw_users WHERE user_id NOTNULL),
    links AS (
        SELECT a.user_id here, b.user_id there FROM accounts a JOIN accounts b USING (email)
        UNION SELECT a.user_id, b.user_id FROM accounts a JOIN accounts b USING (card)
            WHERE trim(card, '0') <> ''),
    reach(user_id, other) AS (
        SELECT user_id, user_id FROM accounts
        UNION SELECT user_id, there FROM reach JOIN links ON here = other)
    SELECT user_id, min(other) group_id, count(*) group_size FROM reach GROUP BY user_id"""

STATION_TRAVEL_TIMES = """
    WITH RECURSIVE links AS (
        SELECT start_station_id a, end_station_id b, quantile_disc(ride_length_mins, 0.5) direct
        FROM raw_rides WHERE a <> b AND ride_length_mins >= 1 GROUP BY ALL),
    paths(a, b, best) USING KEY (a, b) AS (
        SELECT a, b, [direct, 1] FROM links
        UNION ALL
        SELECT found.* FROM (
            SELECT p.a, l.b, min([best[1] + direct, best[2] + 1]) best
            FROM paths p JOIN links l ON l.a = p.b AND l.b <> p.a GROUP BY ALL) found
        ANTI JOIN recurring.paths known
            ON known.a = found.a AND known.b = found.b AND known.best <= found.best)
    SELECT a from_station_id, b to_station_id, best[1] "minutes", best[2] hops,
        direct direct_minutes
    FROM paths LEFT JOIN links USING (a, b)"""
