"""Read the input tables and check the crash table's schema.

Every table is a Parquet dataset named after the table inside a data folder,
for example ``<data_dir>/crashes.parquet``. Reads are lazy: Catalyst prunes the
columns and pushes the filters of whatever query uses them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRASHES = "crashes"
TRIPS = "trips"
GEOCODE_RESPONSES = "geocode_responses"
ROUTE_RESPONSES = "route_responses"
ROUTE_VERTICES = "route_vertices"

# Columns every crash snapshot must carry, with their types; others pass through.
REQUIRED_CRASH_COLUMNS = {
    "crash_id": T.LongType(),
    "STATENAME": T.StringType(),
    "YEAR": T.IntegerType(),
    "LATITUDE": T.DoubleType(),
    "LONGITUDE": T.DoubleType(),
    "ped_age": T.DoubleType(),
    "factor_label": T.StringType(),
    "factor_color": T.StringType(),
    "narrative": T.StringType(),
}

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("buffer_m", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)


class SchemaError(ValueError):
    """A required column is missing or has another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def check_crash_schema(crashes: DataFrame) -> DataFrame:
    """Raise SchemaError unless every required crash column has its type."""
    fields = {f.name: f.dataType for f in crashes.schema.fields}
    problems = []
    for name, dtype in REQUIRED_CRASH_COLUMNS.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaError("crash table: " + "; ".join(problems))
    return crashes


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_crash_schema(read_table(spark, data_dir, CRASHES))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS)


def read_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEOCODE_RESPONSES)


def read_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROUTE_RESPONSES)


def read_route_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROUTE_VERTICES)
