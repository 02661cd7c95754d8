"""Input tables and their declared schemas.

Every reader applies an explicit ``StructType`` so that a load never depends on
schema inference and a type drift in the files fails fast at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The phone-catalogue staging feed: 22 columns in delivery order.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("brand_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("five_g_or_not", T.IntegerType()),
        T.StructField("processor_brand", T.StringType()),
        T.StructField("num_cores", T.IntegerType()),
        T.StructField("processor_speed", T.DoubleType()),
        T.StructField("battery_capacity", T.IntegerType()),
        T.StructField("fast_charging_available", T.IntegerType()),
        T.StructField("fast_charging", T.IntegerType()),
        T.StructField("ram_capacity", T.IntegerType()),
        T.StructField("internal_memory", T.IntegerType()),
        T.StructField("screen_size", T.DoubleType()),
        T.StructField("refresh_rate", T.IntegerType()),
        T.StructField("num_rear_cameras", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("primary_camera_rear", T.IntegerType()),
        T.StructField("primary_camera_front", T.IntegerType()),
        T.StructField("extended_memory_available", T.IntegerType()),
        T.StructField("resolution_height", T.IntegerType()),
        T.StructField("resolution_width", T.IntegerType()),
    ]
)

STAGING_COLUMNS: list[str] = [f.name for f in STAGING_SCHEMA.fields]

# Columns copied into the fact table as measures; every other staging column
# is an attribute that some dimension holds.
MEASURE_COLUMNS: list[str] = ["price", "avg_rating", "five_g_or_not"]
ATTRIBUTE_COLUMNS: list[str] = [c for c in STAGING_COLUMNS if c not in MEASURE_COLUMNS]

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("joining_date", T.DateType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``smartphones`` staging table with its 22 declared columns."""
    return _read(spark, table_path(data_dir, "smartphones"), STAGING_SCHEMA)


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``employees`` table: id, name, department_id, salary, joining_date."""
    return _read(spark, table_path(data_dir, "employees"), EMPLOYEES_SCHEMA)


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``departments`` table: id, name, location."""
    return _read(spark, table_path(data_dir, "departments"), DEPARTMENTS_SCHEMA)
