"""Column contract of the monthly extract and of the archived index document."""

from __future__ import annotations

from pyspark.sql import types as T

# Workbook header → extract column, in the extract's fixed order.
CONTRACT_HEADERS: tuple[tuple[str, str], ...] = (
    ("MES", "month"),
    ("CONFIG_VEHICULO", "vehicle_config"),
    ("CODMUNICIPIOORIGEN", "origin_code"),
    ("MUNICIPIOORIGEN", "origin_name"),
    ("CODMUNICIPIODESTINO", "dest_code"),
    ("MUNICIPIODESTINO", "dest_name"),
    ("CODMERCANCIA", "cargo_code"),
    ("MERCANCIA", "cargo_name"),
    ("VIAJESTOTALES", "trips"),
    ("KILOGRAMOS", "kg"),
    ("KILOMETROS", "km"),
    ("VALORESPAGADOS", "paid"),
    ("VIAJESVALORCERO", "zero_value_trips"),
    ("VIAJESLIQUIDOS", "liquid_trips"),
    ("GALONES", "gallons"),
    ("KILOMETROSREGRESO", "return_km"),
    ("KILOGRAMOSREGRESO", "return_kg"),
)

REQUIRED_HEADERS: tuple[str, ...] = tuple(h for h, _ in CONTRACT_HEADERS)

# The seven measures that must hold numbers and never be negative.
MEASURE_HEADERS: tuple[str, ...] = (
    "VIAJESTOTALES", "KILOGRAMOS", "KILOMETROS", "VALORESPAGADOS",
    "VIAJESVALORCERO", "VIAJESLIQUIDOS", "GALONES",
)

MONTH_HEADER = "MES"
LABEL_HEADER = "MERCANCIA"

EXTRACT_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("vehicle_config", T.StringType()),
    T.StructField("origin_code", T.LongType()),
    T.StructField("origin_name", T.StringType()),
    T.StructField("dest_code", T.LongType()),
    T.StructField("dest_name", T.StringType()),
    T.StructField("cargo_code", T.StringType()),
    T.StructField("cargo_name", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("kg", T.DoubleType()),
    T.StructField("km", T.DoubleType()),
    T.StructField("paid", T.DoubleType()),
    T.StructField("zero_value_trips", T.LongType()),
    T.StructField("liquid_trips", T.LongType()),
    T.StructField("gallons", T.DoubleType()),
    T.StructField("return_km", T.DoubleType()),
    T.StructField("return_kg", T.DoubleType()),
])

EXTRACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in EXTRACT_SCHEMA.fields)

HEADER_TO_COLUMN = dict(CONTRACT_HEADERS)

WORKBOOK_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

CORRIDOR_FIELDS = T.StructType([
    T.StructField("flete_ton_km", T.DoubleType()),
    T.StructField("variacion_pct", T.DoubleType()),
    T.StructField("residuo_pct", T.DoubleType()),
    T.StructField("viajes", T.LongType()),
    T.StructField("z_sombra", T.DoubleType()),
    T.StructField("densidad", T.DoubleType()),
])

# The archived index document; the accent in the detection key is part of it.
INDEX_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("mes_analizado", T.StringType()),
    T.StructField("meses_disponibles", T.LongType()),
    T.StructField("corredores_excluidos_por_volatilidad", T.ArrayType(T.StringType())),
    T.StructField("factor_comun_pct", T.DoubleType()),
    T.StructField("detección", T.StringType()),
    T.StructField("corredores", T.MapType(T.StringType(), CORRIDOR_FIELDS)),
])

CORRIDOR_ARROW = " → "
