"""Builders for small, made-up staging feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimwright.sources.tables import STAGING_COLUMNS, STAGING_SCHEMA

# A complete listing; tests override single values.
BASE = {
    "brand_name": "Acme",
    "model": "A1",
    "price": 20000,
    "avg_rating": 7.5,
    "five_g_or_not": 1,
    "processor_brand": "chipco",
    "num_cores": 8,
    "processor_speed": 2.2,
    "battery_capacity": 5000,
    "fast_charging_available": 1,
    "fast_charging": 33,
    "ram_capacity": 8,
    "internal_memory": 128,
    "screen_size": 6.5,
    "refresh_rate": 120,
    "num_rear_cameras": 3,
    "os": "android",
    "primary_camera_rear": 50,
    "primary_camera_front": 16,
    "extended_memory_available": 1,
    "resolution_height": 2400,
    "resolution_width": 1080,
}


def phone(**overrides) -> tuple:
    row = dict(BASE, **overrides)
    return tuple(row[c] for c in STAGING_COLUMNS)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STAGING_SCHEMA)
