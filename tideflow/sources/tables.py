"""Reading the project's tables and their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order and types of the typed ping table (13 columns, ids and flags as doubles).
PING_SCHEMA = T.StructType(
    [
        T.StructField("car_id", T.DoubleType()),
        T.StructField("is_alarm", T.DoubleType()),
        T.StructField("is_empty", T.DoubleType()),
        T.StructField("top_light", T.DoubleType()),
        T.StructField("elevated", T.DoubleType()),
        T.StructField("is_brake", T.DoubleType()),
        T.StructField("receive_time", T.TimestampNTZType()),
        T.StructField("gps_time", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("direction", T.DoubleType()),
        T.StructField("satellite", T.DoubleType()),
    ]
)
PING_COLUMNS = [f.name for f in PING_SCHEMA.fields]

RINGS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("objectid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
        T.StructField("rings", RINGS_TYPE),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_SCHEMAS = {
    "gps_pings": PING_SCHEMA,
    "districts": DISTRICT_SCHEMA,
    "ping_lines": LINE_SCHEMA,
    "ping_csv_lines": LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gps_pings")


def read_districts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "districts")
