"""Test every audit and exact report on a small dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from spokehouse.jobs import discover_jobs
from tests.samples import make_clean_tables, membership, payment, ride, station, user
from tests.support import write_data_folder

# Ana rides twice on Wednesday 1 June 2022, five minutes apart, and again a week later. Bo rides
# once, overlapping Ana's first ride, and the payment succeeds on the second attempt.
WEEK_TABLES = make_clean_tables() | {
    "raw_users": [
        user("ana", fecha_registro="2022-05-20"),
        user("bo", member_type="casual"),
    ],
    "raw_stations": [station(1), station(2, "puerto", lat="32.4")],
    "raw_rides": [
        ride(
            "a1",
            "2022-06-01 10:00",
            user_id="ana",
            end_station_id=2,
            codigo_promo="hola",
        ),
        ride(
            "a2",
            "2022-06-01 10:15",
            user_id="ana",
            start_station_id=2,
            precio_neto_usd="4",
        ),
        ride(
            "a3",
            "2022-06-08 10:00",
            user_id="ana",
            ride_length_mins=30,
            precio_neto_usd="1",
        ),
        ride(
            "b1",
            "2022-06-01 10:05",
            user_id="bo",
            end_station_id=2,
            is_trayecto_rentable="sí",
        ),
    ],
    "raw_payments": [
        *(payment("a1"), payment("a2"), payment("a3", "2022-06-08")),
        payment("b1", payment_id="declined", payment_status="failed"),
        payment("b1", "2022-06-02", payment_method="apple_pay"),
    ],
}

LOADED_IN_AUGUST = {"loaded_at": "2022-08-01"}
LATE_ARRIVING_TABLES = {
    "raw_rides": [
        ride("a"),
        ride("a", **LOADED_IN_AUGUST),
        ride("b", "2022-05-31 10:00", **LOADED_IN_AUGUST),
        ride("c", None, **LOADED_IN_AUGUST),
        ride("d", "2022-07-31 10:00", **LOADED_IN_AUGUST),
    ],
    "raw_payments": [
        payment("a"),
        payment("a", **LOADED_IN_AUGUST),
        payment("b"),
        payment("x", None),
    ],
}

# Maps each job to its input tables and expected rows, in any order. A dash represents null.
EXAMPLES = {
    "star_revenue": (
        WEEK_TABLES,
        "2022, 6, CENTRO, CITY, 2, 5; 2022, 6, PUERTO, CITY, 1, 4",
    ),
    "star_rides": (
        WEEK_TABLES,
        """CENTRO, PUERTO, OTOÑO, FRÍO, HOLA, 0, 1, 10, 2.01;
        CENTRO, PUERTO, OTOÑO, FRÍO, -, -, 1, 10, 2.01;
        PUERTO, CENTRO, OTOÑO, FRÍO, -, -, 1, 10, 2.01;
        CENTRO, CENTRO, OTOÑO, FRÍO, -, -, 1, 30, 2.01""",
    ),
    "star_wide_extract": (
        WEEK_TABLES
        | {
            "raw_rides": [
                WEEK_TABLES["raw_rides"][3],
                ride("z", None, start_station_id=9),
            ]
        },
        """B1, 06-01 10:05, CENTRO, PUERTO, URBANA, FRÍO, CASUAL, ADULTO, 2.5, 2, True;
        Z, -, -, CENTRO, URBANA, FRÍO, -, -, 2.5, 0, False""",
    ),
    "revenue_rollup": (
        WEEK_TABLES,
        """3, 2022, 6, PAYPAL, 3, 7.5, 0, 0, 7.5; 3, 2022, 6, APPLE_PAY, 1, 2.5, 0, 0, 2.5;
        2, 2022, 6, -, 4, 10, 0, 0, 10; 1, 2022, -, -, 4, 10, 0, 0, 10;
        0, -, -, -, 4, 10, 0, 0, 10""",
    ),
    "daily_revenue_trend": (
        WEEK_TABLES,
        """06-01, 2, 6.5, 6.5, 6.5, -; 06-02, 1, 2.5, 9, 9, -; 06-03, 0, 0, 9, 9, -;
        06-04, 0, 0, 9, 9, -; 06-05, 0, 0, 9, 9, -; 06-06, 0, 0, 9, 9, -; 06-07, 0, 0, 9, 9, -;
        06-08, 1, 1, 3.5, 10, -5.5""",
    ),
    "payment_method_outcomes": (
        WEEK_TABLES,
        "06-01, PAYPAL, 4, 3, 0, 1, 1, 0.25; 06-01, APPLE_PAY, 1, 1, 0, 0, 0, 0",
    ),
    "promotion_results": (
        WEEK_TABLES,
        "HOLA, 1, 1, 0, 2.5, 1, 1; -, 3, 2, 0, 7.5, 1, 0",
    ),
    "hourly_demand": (
        WEEK_TABLES,
        "MEMBER, 3, 10, 3, 1, 16.667; CASUAL, 3, 10, 1, 1, 10",
    ),
    "weather_demand": (WEEK_TABLES, "OTOÑO, FRÍO, CITY, 4, 2, 2, 10, 0.25"),
    "top_routes": (WEEK_TABLES, "1, 1, 2, 2, 1, 111.195; 2, 1, 1, 1, 1, 111.195"),
    "station_daily_flow": (
        WEEK_TABLES,
        "1, 06-01, 2, 1, -1, 2, 0; 2, 06-01, 1, 2, 1, 0, 1; 1, 06-08, 1, 1, 0, 1, 0",
    ),
    "peak_concurrent_rides": (
        WEEK_TABLES,
        "CITY, 06-01, 2, 06-01 10:05; CITY, 06-08, 1, 06-08 10:00",
    ),
    "rider_demographics_cube": (
        WEEK_TABLES,
        """0, ADULTO, OTRO, VILLA, 4, 2, 60; 1, ADULTO, OTRO, -, 4, 2, 60;
        2, ADULTO, -, VILLA, 4, 2, 60; 3, ADULTO, -, -, 4, 2, 60; 4, -, OTRO, VILLA, 4, 2, 60;
        5, -, OTRO, -, 4, 2, 60; 6, -, -, VILLA, 4, 2, 60; 7, -, -, -, 4, 2, 60""",
    ),
    "ride_chains": (
        WEEK_TABLES,
        """ANA, 06-01 10:00, 06-01 10:25, 2, 4.02; ANA, 06-08 10:00, 06-08 10:10, 1, 2.01;
        BO, 06-01 10:05, 06-01 10:15, 1, 2.01""",
    ),
    "cohort_retention": (WEEK_TABLES, "05-01, 1, 1, 1, 1; 2021-05-01, 13, 1, 1, 1"),
    "rider_value": (
        WEEK_TABLES,
        "ANA, 06-08, 3, 7.5, 3, 3, 3; BO, 06-02, 1, 2.5, 1, 1, 1",
    ),
    "calendar_gaps": (WEEK_TABLES, "06-08, 1, 1"),
    "lost_rides_audit": (
        LATE_ARRIVING_TABLES,
        """A, 06-01 10:00, 08-01 00:00, 2, 06-01 10:00, tied, True;
        B, 05-31 10:00, 08-01 00:00, 2, 06-01 10:00, late, False;
        C, -, 08-01 00:00, 2, 06-01 10:00, no_time, False""",
    ),
    "lost_payments_audit": (
        LATE_ARRIVING_TABLES,
        """P-A, A, 06-01, 2.5, 2, 06-01, tied; P-B, B, 06-01, 2.5, 1, -, ride_late;
        P-X, X, -, 2.5, 1, -, no_ride""",
    ),
    "delivery_lag": (
        LATE_ARRIVING_TABLES,
        """rides, 06-02, 1, 0, 1, 1; rides, 08-01, 3, 2, 62, 62;
        payments, 06-02, 2, 0, 1, 1; payments, 08-01, 1, 1, 61, 61""",
    ),
    "payment_reconciliation": (
        {
            "raw_rides": [
                ride(ride_id) for ride_id in ("fine", "free", "owing", "twice", "short")
            ],
            "raw_payments": [
                *(payment("fine"), payment("fine"), payment("stray")),
                *(payment("twice"), payment("twice", payment_id="again")),
                *(
                    payment("owing", payment_status="pending"),
                    payment("short", importe_usd="2"),
                ),
            ],
        },
        """FREE, no_payment, 2.5, 0, 0; OWING, unpaid, 2.5, 0, 0; STRAY, no_ride, -, 2.5, 1;
        TWICE, multiple_charges, 2.5, 5, 2; SHORT, amount_differs, 2.5, 2, 1""",
    ),
    "fare_audit": (
        WEEK_TABLES,
        "A2, net, 4, 2.495; A3, net, 1, 2.495; A3, gross, 2.495, 5.495",
    ),
    "whole_unit_rounding_gap": (
        {
            "raw_rides": [ride(descuento_plan_usd="0.25")],
            "raw_payments": [payment(), payment()],
        },
        """06-01, gross, 5, 4, -1, 0; 06-01, net, 5, 4, -1, 0; 06-01, plan, 0.5, 0, -0.5, 2;
        06-01, promo, 0, 0, 0, 0; 06-01, total, 0, 0, 0, 0""",
    ),
    "ride_consistency_audit": (
        WEEK_TABLES,
        """06-01, time_order, 4, 0; 06-01, length, 4, 1; 06-01, start_hour, 4, 0;
        06-01, start_date, 4, 0; 06-01, round_trip, 4, 3""",
    ),
    "membership_link_audit": (
        {
            "raw_users": [
                *(
                    user("a"),
                    user("b", membership_id=None),
                    user("c", member_type="casual"),
                ),
                user("d", membership_id="m-a"),
            ],
            "raw_memberships": [membership("a"), membership("b")],
        },
        """member_without_plan, B, -; unclaimed, B, M-B; casual_with_plan, C, M-C;
        missing_membership, C, M-C; other_owner, D, M-A""",
    ),
    "overlapping_rides": (
        {
            "raw_rides": [
                ride(f"r{minute}", f"2022-06-01 10:{minute}") for minute in (10, 15, 20)
            ]
        },
        """U1, R10, 06-01 10:10, 06-01 10:20, 1; U1, R15, 06-01 10:15, 06-01 10:25, 2;
        U1, R20, 06-01 10:20, 06-01 10:30, 1""",
    ),
}


def spelled(value: object) -> str:
    """Format a value to match EXAMPLES, omitting the year 2022 and rounding to three decimals."""
    match value:
        case None:
            return "-"
        case datetime():
            return f"{value:%F %R}".removeprefix("2022-")
        case date():
            return str(value).removeprefix("2022-")
        case Decimal() | float():
            return f"{round(float(value), 3):g}"
        case _:
            return str(value)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_worked_example(spark, tmp_path, job):
    tables, expected = EXAMPLES[job]
    rows = discover_jobs()[job](spark, write_data_folder(tmp_path, **tables)).collect()
    actual = [", ".join(map(spelled, row)) for row in rows]
    assert sorted(actual) == sorted(row.strip() for row in expected.split(";"))
