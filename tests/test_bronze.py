"""Tests for CSV ingestion into Bronze. The malformed lines and values are synthetic."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest

from spokehouse.plans.bronze import (
    REJECTED_LINES_TABLE,
    land_sources,
    load_ride_lines,
    read_rides_with_lineage,
)
from spokehouse.sources.csv_files import read_lines
from spokehouse.sources.schemas import BRONZE_SCHEMAS
from tests.samples import make_dirty_tables, make_ride_csv_line, ride
from tests.support import make_arrow_table, raw, setting, values

NOW = datetime(2023, 3, 1)
WEATHER_HEADER = "weather_id,estacion_anio,categoria_temp,temp_media_c"
CSV_EDGE_CASES = ["", " ", " a ", '"', '""', "a,b", "#x", "null", "🚲\t"]
CSV_EDGE_CASES += ["a\nb", "a\r\nb", "\r", "\\", '\\"', '\0"']


def write_source_file(folder, table_name, text):
    (folder / table_name).mkdir(parents=True)
    (folder / table_name / "part.csv").write_bytes(text.encode())
    return str(folder)


def make_csv_lines_df(spark, **files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    return raw(spark, "ride_csv_lines", *rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingestion_preserves_source_values(spark, warehouse, tmp_path, line_end):
    tables = make_dirty_tables()
    text_columns = ("user_id", "nombre_cliente", "tipo_tarjeta")
    tables["raw_users"] += [
        {},
        *(dict.fromkeys(text_columns, text) for text in CSV_EDGE_CASES),
    ]
    for name, schema in BRONZE_SCHEMAS.items():
        (tmp_path / name).mkdir()
        with open(
            tmp_path / name / "part.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, schema.names, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end
            )
            writer.writeheader()
            writer.writerows(make_arrow_table(name, tables[name]).to_pylist())
    land_sources(warehouse, str(tmp_path))
    land_sources(warehouse, str(tmp_path), ["raw_users"])
    for name in BRONZE_SCHEMAS:
        assert values(warehouse.read(name)) == values(raw(spark, name, *tables[name]))


@pytest.mark.parametrize(
    "text",
    [
        "weather_id,categoria_temp,estacion_anio,temp_media_c\n2,a,b,1.5",
        f'{WEATHER_HEADER}\n2,a,b,"1,5"',
        f"{WEATHER_HEADER}\n2,a,b,1.55",
        f"{WEATHER_HEADER}\n2,a,b,123456",
        f"{WEATHER_HEADER}\ndos,a,b,1.5",
        f"{WEATHER_HEADER}\n2,a,b",
        f"{WEATHER_HEADER}\n2,a,b,1.5,extra",
    ],
)
def test_schema_mismatch_aborts_ingestion_of_all_tables(warehouse, tmp_path, text):
    write_source_file(
        tmp_path, "raw_bikes", ",".join(BRONZE_SCHEMAS["raw_bikes"].names)
    )
    folder = write_source_file(tmp_path, "raw_weather", text)
    with pytest.raises(Exception, match="does not fit|FAILED_READ_FILE"):
        land_sources(warehouse, folder, ["raw_bikes", "raw_weather"])
    assert not warehouse.table("raw_bikes").exists()


def test_empty_source_folder_raises_instead_of_truncating_table(warehouse, tmp_path):
    (tmp_path / "raw_weather").mkdir()
    with pytest.raises(ValueError, match="holds no CSV file"):
        land_sources(warehouse, str(tmp_path), ["raw_weather"])


def test_byte_order_mark_is_stripped_from_header(warehouse, tmp_path):
    folder = write_source_file(
        tmp_path, "raw_weather", f"\ufeff{WEATHER_HEADER}\r\n2,a,b,1.50\r\n"
    )
    land_sources(warehouse, folder, ["raw_weather"])
    assert values(warehouse.read("raw_weather")) == [(2, "a", "b", 1.5)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 900)]
    files = {"big.csv": large_file_lines, "s+m all%.csv": ["x"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert values(read_lines(spark, str(tmp_path))) == [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ]


def test_each_line_is_skipped_loaded_or_rejected_with_a_reason(spark, warehouse):
    lines = [
        make_ride_csv_line(ride_id='"a,""b"""', user_id='""', fecha_fin=" x\r") + "\r",
        "\r",
        " ",
        make_ride_csv_line() + ",",
        make_ride_csv_line(distancia_km='"2,75"'),
        make_ride_csv_line(weather_id="1.5"),
        make_ride_csv_line(ended_at="2023-02-30 10:00:00"),
        make_ride_csv_line(started_at="2023-02-01"),
        make_ride_csv_line(ride_id="#2", ruta_id=f'"{"," * 30_000}"'),
        "," * 30_000,
    ]
    load_ride_lines(warehouse, make_csv_lines_df(spark, a=lines), NOW)
    assert values(
        warehouse.read("raw_rides"), "ride_id", "user_id", "fecha_fin", "loaded_at"
    ) == [
        ("#2", "u1", None, NOW),
        ('a,"b"', None, " x\r", NOW),
    ]
    assert values(
        warehouse.read(REJECTED_LINES_TABLE).drop("file_hash", "file_lines")
    ) == [
        ("a", 4, " ", "wrong number of fields"),
        ("a", 5, lines[3], "wrong number of fields"),
        ("a", 6, lines[4], "unreadable distancia_km"),
        ("a", 7, lines[5], "unreadable weather_id"),
        ("a", 8, lines[6], "unreadable ended_at"),
        ("a", 9, lines[7], "unreadable started_at"),
        ("a", 11, lines[9], "wrong number of fields"),
    ]


def test_load_is_idempotent_after_failure_between_writes(spark, warehouse, monkeypatch):
    files = {
        "a": [make_ride_csv_line(), make_ride_csv_line(), "junk"],
        "all_junk": ["junk"],
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.table("raw_rides"), "commit", lambda batch: 1 / 0)
        load_ride_lines(warehouse, make_csv_lines_df(spark, **files), NOW)
    load_ride_lines(warehouse, make_csv_lines_df(spark, **files), NOW)
    load_ride_lines(
        warehouse, make_csv_lines_df(spark, **files, b=[make_ride_csv_line()]), NOW
    )
    assert values(read_rides_with_lineage(warehouse), "file_name") == ["a", "a", "b"]
    assert values(warehouse.read(REJECTED_LINES_TABLE), "file_name") == [
        "a",
        "all_junk",
    ]


def test_reused_file_name_with_different_content_loads_as_new_file(spark, warehouse):
    for day in ("monday", "tuesday", "monday"):
        load_ride_lines(
            warehouse,
            make_csv_lines_df(spark, rides=[make_ride_csv_line(ride_id=day), day]),
            NOW,
        )
    assert values(warehouse.read("raw_rides"), "ride_id") == ["monday", "tuesday"]
    assert values(warehouse.read(REJECTED_LINES_TABLE), "line_text") == [
        "monday",
        "tuesday",
    ]


def test_appended_file_loads_only_new_lines(spark, warehouse, monkeypatch):
    monkeypatch.setattr("spokehouse.plans.bronze.LINES_PER_BLOCK", 3)
    lines = [
        make_ride_csv_line(ride_id="a"),
        "junk",
        *(make_ride_csv_line(ride_id=key) for key in "bab"),
        "more junk",
    ]
    edited_lines = [make_ride_csv_line(ride_id="c"), *lines[1:4]]
    load_ride_lines(
        warehouse, make_csv_lines_df(spark, grown=lines[:3], edited=lines[:3]), NOW
    )
    for _ in range(2):
        load_ride_lines(
            warehouse, make_csv_lines_df(spark, grown=lines, edited=edited_lines), NOW
        )
    assert values(read_rides_with_lineage(warehouse), "file_name", "ride_id") == [
        *(("edited", key) for key in "aabbc"),
        *(("grown", key) for key in "aabb"),
    ]
    rejected = values(warehouse.read(REJECTED_LINES_TABLE), "file_name", "line_no")
    assert rejected == [("edited", 3), ("edited", 3), ("grown", 3), ("grown", 7)]


def test_compaction_preserves_file_load_history(spark, warehouse):
    warehouse.append("raw_rides", raw(spark, "raw_rides", ride("earlier")))
    for _ in range(2):
        load_ride_lines(
            warehouse, make_csv_lines_df(spark, a=[make_ride_csv_line()]), NOW
        )
        warehouse.table("raw_rides").compact()
    assert len(warehouse.table("raw_rides").batches()) == 1
    assert values(spark.table(warehouse.sql_name("raw_rides")), "ride_id") == [
        "earlier",
        "r1",
    ]
