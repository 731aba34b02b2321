"""Explicit schemas for the raw tables. The library never infers a source's schema.

Every column is nullable and no key is enforced, so that bad rows reach the quality checks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
AMOUNT = DecimalType(18, 4)
DEGREES = DecimalType(9, 6)
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType(schema.fields + _build_schema(**columns).fields)


RIDE_RECORD = _build_schema(
    ride_id=STRING,
    user_id=STRING,
    rideable_type=STRING,
    start_station_id=LONG,
    end_station_id=LONG,
    fecha_inicio=STRING,
    weather_id=LONG,
    payment_id=STRING,
    started_at=TIME,
    ended_at=TIME,
    ride_length_mins=LONG,
    distancia_km=AMOUNT,
    segmento_viaje=STRING,
    es_ida_vuelta=STRING,
    codigo_promo=STRING,
    descuento_promo_pct=LONG,
    descuento_promo_usd=AMOUNT,
    precio_bruto_usd=AMOUNT,
    descuento_plan_usd=AMOUNT,
    descuento_total_usd=AMOUNT,
    precio_neto_usd=AMOUNT,
    hora_inicio=LONG,
    hora_fin=LONG,
    velocidad_kmh=AMOUNT,
    categoria_duracion=STRING,
    is_trayecto_rentable=STRING,
    ruta_id=STRING,
    fecha_fin=STRING,
)

BRONZE_SCHEMAS = {
    "raw_rides": _extend_schema(RIDE_RECORD, loaded_at=TIME),
    "raw_payments": _build_schema(
        payment_id=STRING,
        ride_id=STRING,
        payment_method=STRING,
        payment_status=STRING,
        fecha_pago=DateType(),
        importe_usd=AMOUNT,
        loaded_at=TIME,
    ),
    "raw_users": _build_schema(
        user_id=STRING,
        membership_id=STRING,
        nombre_cliente=STRING,
        email_cliente=STRING,
        edad_cliente=LONG,
        segmento_edad=STRING,
        genero_cliente=STRING,
        ciudad_registro=STRING,
        pais_cliente=STRING,
        fecha_registro=STRING,
        member_type=STRING,
        numero_tarjeta=STRING,
        tipo_tarjeta=STRING,
    ),
    "raw_memberships": _build_schema(
        membership_id=STRING,
        user_id=STRING,
        tipo_plan=STRING,
        precio_mensual_usd=AMOUNT,
        descuento_pct=LONG,
    ),
    "raw_stations": _build_schema(
        station_id=LONG,
        station_name=STRING,
        lat=DEGREES,
        lng=DEGREES,
        barrio=STRING,
        cuadrante=STRING,
        zona=STRING,
    ),
    "raw_bikes": _build_schema(
        rideable_type=STRING,
        nombre_tipo_bici=STRING,
        bici_es_electrica=STRING,
        bici_tiene_muelle=STRING,
        precio_desbloqueo_usd=AMOUNT,
        precio_por_minuto_usd=AMOUNT,
    ),
    "raw_weather": _build_schema(
        weather_id=LONG,
        estacion_anio=STRING,
        categoria_temp=STRING,
        temp_media_c=DecimalType(5, 1),
    ),
    "raw_dates": _build_schema(
        fecha=STRING,
        anio=LONG,
        mes_numero=LONG,
        nombre_mes=STRING,
        trimestre=LONG,
        dia_semana_numero=LONG,
        nombre_dia=STRING,
        es_fin_semana=STRING,
        hora=LONG,
        franja_horaria=STRING,
        turno=STRING,
        es_hora_pico=STRING,
    ),
}

SCHEMAS = {
    **BRONZE_SCHEMAS,
    "user_exports": _extend_schema(BRONZE_SCHEMAS["raw_users"], exported_at=TIME),
    "membership_exports": _extend_schema(
        BRONZE_SCHEMAS["raw_memberships"], exported_at=TIME
    ),
    "station_exports": _extend_schema(BRONZE_SCHEMAS["raw_stations"], exported_at=TIME),
    "ride_csv_lines": _build_schema(file_name=STRING, line_no=LONG, line_text=STRING),
}

# Spark pushes Parquet filters down for DATE but not TIMESTAMP_NTZ. An externally managed Bronze
# table may therefore add this column, the date of `started_at`, and be partitioned or sorted by it.
RIDE_DAY_COLUMN = "started_on"


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in `data_dir`, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from `data_dir` using its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))
    return df.drop(RIDE_DAY_COLUMN) if name == "raw_rides" else df


def read_rides_from(spark: SparkSession, data_dir: str, start_date: date) -> DataFrame:
    """Read the raw rides whose `started_on` is null or is on or after `start_date`."""
    schema = _extend_schema(SCHEMAS["raw_rides"], **{RIDE_DAY_COLUMN: DateType()})
    df = spark.read.schema(schema).parquet(source_path(data_dir, "raw_rides"))
    return df.filter(
        f"{RIDE_DAY_COLUMN} IS NULL OR {RIDE_DAY_COLUMN} >= DATE '{start_date}'"
    ).drop(RIDE_DAY_COLUMN)
