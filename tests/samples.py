"""Raw sample rows for tests. All names, emails and card numbers are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from spokehouse.sources.schemas import RIDE_RECORD


def ride(
    ride_id: str | None = "r1", started_at: str | None = "2022-06-01 10:00", **changes
) -> dict:
    """Return a raw ride row with optional overrides. The defaults pass every quality check."""
    return {
        "ride_id": ride_id,
        "user_id": "u1",
        "rideable_type": "city",
        "start_station_id": 1,
        "end_station_id": 1,
        "fecha_inicio": started_at and started_at[:10],
        "weather_id": 1,
        "payment_id": f"p-{ride_id}",
        "started_at": started_at,
        "ended_at": started_at
        and datetime.fromisoformat(started_at) + timedelta(minutes=10),
        "ride_length_mins": 10,
        "distancia_km": "2.005",
        "segmento_viaje": "corto (5-15 min)",
        "es_ida_vuelta": "sí",
        "codigo_promo": "NINGUNA",
        "descuento_promo_pct": 0,
        "descuento_promo_usd": "0",
        "precio_bruto_usd": "2.495",
        "descuento_plan_usd": "0",
        "descuento_total_usd": "0",
        "precio_neto_usd": "2.495",
        "hora_inicio": 10,
        "hora_fin": 10,
        "velocidad_kmh": "12",
        "categoria_duracion": "habitual",
        "is_trayecto_rentable": "no",
        "loaded_at": "2022-06-02",
        **changes,
    }


def payment(
    ride_id: str | None = "r1", fecha_pago: str | None = "2022-06-01", **changes
) -> dict:
    return {
        "payment_id": f"p-{ride_id}",
        "ride_id": ride_id,
        "payment_method": "paypal",
        "payment_status": "completed",
        "fecha_pago": fecha_pago,
        "importe_usd": "2.5",
        "loaded_at": "2022-06-02",
        **changes,
    }


def user(user_id: str | None = "u1", **changes) -> dict:
    return {
        "user_id": user_id,
        "membership_id": f"m-{user_id}",
        "nombre_cliente": "Nadie Ninguno",
        "email_cliente": f"{user_id}@mail.example",
        "edad_cliente": 30,
        "segmento_edad": "adulto",
        "genero_cliente": "otro",
        "ciudad_registro": "Villa",
        "pais_cliente": "País",
        "fecha_registro": "2021-05-04",
        "member_type": "member",
        "numero_tarjeta": "0000-1111-2222-0042",
        "tipo_tarjeta": "débito",
        **changes,
    }


def membership(user_id: str | None = "u1", **changes) -> dict:
    return {
        "membership_id": f"m-{user_id}",
        "user_id": user_id,
        "tipo_plan": "basic",
        "precio_mensual_usd": "9.995",
        "descuento_pct": 10,
        **changes,
    }


def station(station_id: int | None = 1, zona: str | None = "centro", **changes) -> dict:
    location = {"lat": "31.4", "lng": "-41.7", "barrio": "bajo", "cuadrante": "n"}
    return {
        "station_id": station_id,
        "station_name": "Plaza",
        "zona": zona,
        **location,
        **changes,
    }


def make_clean_tables() -> dict[str, list[dict]]:
    """Return the minimal Bronze dataset that passes all 284 quality checks."""
    return {
        "raw_rides": [ride()],
        "raw_payments": [payment()],
        "raw_users": [user()],
        "raw_memberships": [membership()],
        "raw_stations": [station()],
        "raw_bikes": [
            {
                "rideable_type": "city",
                "nombre_tipo_bici": "Urbana",
                "bici_es_electrica": "no",
                "bici_tiene_muelle": "sí",
                "precio_desbloqueo_usd": "0.995",
                "precio_por_minuto_usd": "0.15",
            }
        ],
        "raw_weather": [
            {
                "weather_id": 1,
                "estacion_anio": "otoño",
                "categoria_temp": "frío",
                "temp_media_c": "-2.5",
            }
        ],
        "raw_dates": [
            {
                "fecha": "2022-06-01",
                "anio": 2022,
                "mes_numero": 6,
                "nombre_mes": "junio",
                "trimestre": 2,
                "dia_semana_numero": 3,
                "nombre_dia": "miércoles",
                "es_fin_semana": "no",
                "hora": 10,
                "franja_horaria": "matinal",
                "turno": "mañana",
                "es_hora_pico": "no",
            }
        ],
    }


def make_ride_csv_line(**changes: str) -> str:
    """Return a ride as a CSV line. Overrides are written verbatim, without quoting or escaping."""
    fields = {**ride("r1", "2023-02-01 10:00:00"), **changes}
    return ",".join(str(fields.get(name, "")) for name in RIDE_RECORD.names)


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate deliberately corrupted tables, using low-cardinality values to force collisions.

    Keys are duplicated and vary in case, any column may be null, and rides are skewed so that one
    user has a third of them. Timestamps cover ties, adjacent intervals, midnight crossings, exact
    cutoff boundaries and DST transitions.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int) -> str:
        key = f"{prefix}{rng.randrange(cardinality)}"
        return choice([key] * 12 + [key.upper()] * 6 + [key + " ", ""])

    def random_amount() -> str:
        return choice(
            ["0", "0.005", "0.4949", "0.5", "1.005", "2.495", "2.4951", "2.5", "-2.505"]
        )

    def random_flag() -> str:
        return choice(["sí", "sí", "no", "SÍ", "si", " sí", "si\u0301", ""])

    def random_date_string(timestamp: datetime) -> str:
        return choice(
            [
                f"{timestamp:%F}",
                f"{timestamp:%F}",
                f"{timestamp:%F %T}",
                f" {timestamp:%F} ",
            ]
        )

    def add_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        audit_columns = ("loaded_at", "exported_at")
        rows = [
            {c: row[c] for c in row if c in audit_columns or rng.random() > 0.06}
            for row in rows
        ]
        return rows + rng.sample(rows, len(rows) // 10)

    days = [
        "2022-01-01",
        "2022-03-13",
        "2022-06-01",
        "2022-07-01",
        "2022-10-01",
        "2022-11-06",
    ]
    days = list(
        map(datetime.fromisoformat, [*days, "2022-12-02", "2023-01-01", "2023-01-31"])
    )

    def random_timestamp() -> datetime:
        minutes = choice([-30, -15, 0, 15, 30, 45, 105, 120, 135, 150, 1440])
        return choice(days) + timedelta(
            minutes=minutes, microseconds=choice([0, 0, 0, 1])
        )

    def random_load_time(event_time: datetime) -> datetime:
        lagged_times = [
            event_time.replace(minute=0) + timedelta(days=lag) for lag in (0, 1, 30)
        ]
        return choice([choice(days), *lagged_times])

    def random_ride() -> dict:
        start = random_timestamp()
        minutes = choice([-15, 0, 15, 15, 15, 30, 60, 4320])
        measure_columns = [
            name for name in RIDE_RECORD.names if name.endswith(("_usd", "_km", "_kmh"))
        ]
        return ride(random_key("r", 250)) | {
            "user_id": choice(["u0", random_key("u", 32), random_key("u", 32)]),
            "rideable_type": random_key("añil", 4),
            "start_station_id": rng.randrange(12),
            "end_station_id": rng.randrange(14),
            "fecha_inicio": random_date_string(
                choice([start, start, random_timestamp()])
            ),
            "weather_id": rng.randrange(4),
            "payment_id": random_key("p", 250),
            "started_at": start,
            "ended_at": start
            + timedelta(minutes=minutes, microseconds=choice([0, 0, 0, 1])),
            "ride_length_mins": minutes + choice([-2, -1, 0, 0, 1]),
            "segmento_viaje": choice(
                ["corto (5-15 min)", "Corto (5-15 min)", "micro (<5 min)"]
            ),
            "es_ida_vuelta": random_flag(),
            "is_trayecto_rentable": random_flag(),
            "codigo_promo": choice(
                ["NINGUNA", "ninguna", "NINGUNA ", random_key("otoño", 3)]
            ),
            "descuento_promo_pct": choice([0, 15]),
            "hora_inicio": choice([start.hour, 2]),
            "loaded_at": random_load_time(start),
            **{name: random_amount() for name in measure_columns},
        }

    def random_payment() -> dict:
        paid_at = choice(days) + timedelta(days=choice([-1, 0, 0, 7, 8]))
        return payment(random_key("r", 270), f"{paid_at:%F}") | {
            "payment_id": random_key("p", 250),
            "payment_method": choice(["paypal", "PayPal", "efectivo"]),
            "payment_status": choice(
                ["completed", "COMPLETED", "failed", "pending", "completed "]
            ),
            "importe_usd": random_amount(),
            "loaded_at": random_load_time(paid_at),
        }

    def maybe_override(override: object, default: object) -> object:
        return override if rng.random() < 0.12 else default

    def random_users(**audit_fields: str) -> list[dict]:
        cards = [
            "0000-0000",
            "- ",
            "12-3",
            "1 23",
            "0000 0000 12 34",
            "u1@mail.example",
        ]
        return [
            user(f"u{n}", **audit_fields)
            | {
                "user_id": maybe_override(random_key("u", 30), f"u{n}"),
                "membership_id": maybe_override(random_key("m-u", 33), f"m-u{n}"),
                "nombre_cliente": maybe_override('O\'Nadie, "El Rápido"\n🚲', "Nadie"),
                "email_cliente": maybe_override(
                    f" {random_key('u', 30)}@mail.example", f"u{n}@mail.example"
                ),
                "edad_cliente": maybe_override(31, 30),
                "genero_cliente": maybe_override("X", "otro"),
                "fecha_registro": maybe_override(
                    random_date_string(random_timestamp()), f"{days[n % 4]:%F}"
                ),
                "member_type": maybe_override("Casual", "member"),
                "numero_tarjeta": maybe_override(choice(cards), f"0000-{n:04}"),
            }
            for n in rng.sample(range(30), 26)
        ]

    def random_memberships(**audit_fields: str) -> list[dict]:
        return [
            membership(f"u{n}", **audit_fields)
            | {
                "user_id": maybe_override(random_key("u", 30), f"u{n}"),
                "tipo_plan": maybe_override(
                    choice(["PRO", "estudiante", "Basic"]), "basic"
                ),
                "precio_mensual_usd": maybe_override(random_amount(), "2.495"),
            }
            for n in rng.sample(range(30), 27)
        ]

    clean_rows = {name: rows[0] for name, rows in make_clean_tables().items()}
    export_times = [
        "2022-01-01",
        "2022-03-13 02:15",
        "2022-06-01",
        "2022-10-01",
        "2023-01-01",
    ]
    csv_lines = [
        "\ufeffheader",
        make_ride_csv_line(),
        make_ride_csv_line() + "\r",
        "",
        "\r",
        make_ride_csv_line(
            ride_id='"a,""b"""', user_id='""', codigo_promo=" x ", distancia_km='"3"'
        ),
        make_ride_csv_line(started_at="2022-03-13 02:30:00", fecha_inicio=""),
        make_ride_csv_line(started_at=""),
        make_ride_csv_line(distancia_km='"2,75"'),
        make_ride_csv_line(ride_length_mins="doce"),
        make_ride_csv_line(ended_at="2023-02-30 10:00:00"),
        make_ride_csv_line(started_at="01/02/2023 10:00"),
        make_ride_csv_line() + ",",
        make_ride_csv_line()[:-1],
    ]
    return {
        "raw_rides": add_nulls_and_duplicates([random_ride() for _ in range(400)]),
        "raw_payments": add_nulls_and_duplicates(
            [random_payment() for _ in range(400)]
        ),
        "raw_users": add_nulls_and_duplicates(random_users()),
        "raw_memberships": add_nulls_and_duplicates(random_memberships()),
        "user_exports": add_nulls_and_duplicates(
            [row for t in export_times for row in random_users(exported_at=t)]
        ),
        "membership_exports": add_nulls_and_duplicates(
            [
                row
                for t in [*export_times, "2022-12-01"]
                for row in random_memberships(exported_at=t)
            ]
        ),
        "raw_stations": add_nulls_and_duplicates(
            [
                station(
                    n % 11,
                    random_key("peña", 4),
                    cuadrante=choice("nNs"),
                    lat=random_amount(),
                    lng=random_amount(),
                )
                for n in range(14)
            ]
        ),
        "raw_bikes": add_nulls_and_duplicates(
            [
                clean_rows["raw_bikes"]
                | {
                    "rideable_type": random_key("añil", 3),
                    "bici_tiene_muelle": random_flag(),
                }
                | {
                    "precio_desbloqueo_usd": random_amount(),
                    "precio_por_minuto_usd": random_amount(),
                }
                for _ in range(6)
            ]
        ),
        "raw_weather": add_nulls_and_duplicates(
            [
                clean_rows["raw_weather"]
                | {"weather_id": n % 3, "categoria_temp": random_key("frío", 2)}
                for n in range(5)
            ]
        ),
        "raw_dates": add_nulls_and_duplicates(
            [
                clean_rows["raw_dates"]
                | {
                    "fecha": random_date_string(day),
                    "mes_numero": day.month,
                    "trimestre": choice([1, 5]),
                }
                for day in days[:7] * 2
            ]
        ),
        "ride_csv_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name in ("a.csv", "b.csv")
            for line_no, text in enumerate(csv_lines, start=1)
        ],
        "station_exports": add_nulls_and_duplicates(
            [
                station(
                    n,
                    random_key("peña", 6),
                    cuadrante=choice("nNs"),
                    exported_at=export_time,
                )
                for export_time in export_times[:3]
                for n in range(8)
            ]
        ),
    }
