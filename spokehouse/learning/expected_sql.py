"""DuckDB reference SQL for forecast actuals and baselines. Predictions are tested on accuracy."""

from __future__ import annotations

ACTUALS_AND_BASELINE = """
    WITH departures AS (
        SELECT start_station_id station_id, started_at::DATE "day" FROM raw_rides
        WHERE station_id NOTNULL AND "day" NOTNULL)
    SELECT station_id, DATE '2022-12-01' + range::INT forecast_date,
        count(*) FILTER ("day" = DATE '2022-12-01' + range::INT) actual_rides,
        count(*) FILTER ("day" < '2022-12-01')
            / (SELECT DATE '2022-12-01' - min("day") FROM departures) baseline_rides
    FROM departures, range(14) GROUP BY 1, 2 HAVING min("day") < '2022-12-01'"""
