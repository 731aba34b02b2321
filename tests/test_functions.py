from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokehouse.functions import cleaning, clock
from spokehouse.functions.measures import haversine_km
from spokehouse.functions.ordering import first_row_aggs, descending_time_key
from spokehouse.sources.scratch import literal_table
from tests.support import setting, values

ROUND_TO_WHOLE_UNITS = partial(cleaning.round_decimal, whole_units=True)

# Each case is (cleaning rule, {raw input: expected output}). The card numbers are synthetic.
CLEANING_CASES = [
    (cleaning.normalize_upper, {"mañana ": "MAÑANA ", "": "", None: None}),
    (cleaning.normalize_lower, {" A@Mail.Example": " a@mail.example"}),
    (
        cleaning.flag_to_boolean,
        {
            "sí": True,
            "SÍ": True,
            "si": False,
            "si\u0301": False,
            " sí": False,
            None: False,
        },
    ),
    (
        cleaning.sentinel_to_null,
        {"ninguna": None, "NINGUNA ": "NINGUNA ", "otoño5": "OTOÑO5"},
    ),
    (cleaning.is_not_sentinel, {"Ninguna": False, "": True, None: None}),
    (
        cleaning.mask_card,
        {"0000-0000-0042": "0042", "12-3": "123", "00 12 34": "2 34", None: None},
    ),
    (
        cleaning.round_decimal,
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), None: None},
    ),
    (ROUND_TO_WHOLE_UNITS, {"0.15": 0, "2.495": 2, "2.5": 3, "-2.5": -3}),
    (cleaning.cast_integer, {"12.4": 12, "12.5": 13, "-2.5": -3}),
    (cleaning.cast_double, {"-41.690752": -41.690752}),
    (cleaning.cast_timestamp, {"2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30)}),
    (cleaning.cast_date, {" 2022-03-01 10:00:00": date(2022, 3, 1), None: None}),
    (
        cleaning.try_cast_date,
        {"2022": None, "2022-02-30": None, "31/12/2022": None, "": None},
    ),
    (
        cleaning.try_cast_date,
        {"2022-01-05T9:30": date(2022, 1, 5), "2022-01-05 25:00": None},
    ),
]


@pytest.mark.parametrize(("rule", "expected"), CLEANING_CASES)
def test_cleaning_rule(spark, rule, expected):
    input_df = literal_table(spark, [(text,) for text in expected], "x string")
    assert dict(input_df.selectExpr("x", rule("x")).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text", ["31/12/2022", "2022-01-05 junk", "2022-01-05Tno", "2022-01-5 x"]
)
def test_cast_date_raises_on_malformed_input(spark, ansi, text):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = literal_table(spark, [(text,)], "fecha string")
        with pytest.raises(PySparkException, match=f"Unreadable date in fecha: {text}"):
            input_df.selectExpr(cleaning.cast_date("fecha")).collect()


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ back'slash"
    assert spark.sql(f"SELECT {cleaning.sql_string_literal(text)}").first()[0] == text


def test_time_functions_ignore_dst_gap(spark):
    start = clock.time_literal(datetime(2022, 3, 13, 1, 45))
    end = clock.time_literal(datetime(2022, 3, 13, 2, 30, 0, 500_000))
    result_df = spark.range(1).select(
        clock.seconds_between(start, end),
        F.unix_micros(clock.as_utc_timestamp(end))
        - F.unix_micros(clock.as_utc_timestamp(start)),
        clock.truncate_to_hour(end),
        clock.iso_weekday(end),
    )
    assert values(result_df) == [
        (Decimal("2700.5"), 2_700_500_000, datetime(2022, 3, 13, 2), 7)
    ]


def test_first_row_aggs_sorts_nulls_last_and_takes_values_from_same_row(spark):
    day = date(2022, 1, 2)
    rows = [
        (None, 1, "a"),
        (date(2022, 1, 1), 1, "b"),
        (day, None, "c"),
        (day, 5, None),
    ]
    df = literal_table(spark, rows, "day date, price int, note string")
    first_row_df = df.agg(
        *first_row_aggs([descending_time_key("day"), "price"], ["price", "note"])
    )
    assert values(first_row_df) == [(5, None)]


@pytest.mark.parametrize(
    ("latitude", "longitude", "km"),
    [(0, 0, 0), (90, 0, 10007.543), (0, 180, 20015.087)],
)
def test_haversine_distance(spark, latitude, longitude, km):
    def make_point(*coordinates):
        return F.struct(*map(F.lit, coordinates)).cast(
            "struct<latitude double, longitude double>"
        )

    distance_df = spark.range(1).select(
        haversine_km(make_point(0, 0), make_point(latitude, longitude))
    )
    assert distance_df.first()[0] == pytest.approx(km)
