"""Readers for the stored Parquet tables of the data model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstream.session import use_utc

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
]
FARE_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare",
]
CAR_COLUMNS = [
    "id", "car_id", "event_time", "lon", "lat", "consumption", "speed", "throttle", "engine_load",
]

TABLES = (
    "taxi_rides", "taxi_fares", "car_events", "trades", "customer_versions", "dispatch_requests",
    "filter_rules", "shape_items", "shape_rules", "feed_lines",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the data model from ``base`` (a folder of ``<name>.parquet`` files)."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def rides(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_rides")


def fares(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_fares")


def car_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "car_events")


def feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The lines of one text feed (``rides``, ``fares``, ``trips``, ``trip_fares``, ``cars``)."""
    from pyspark.sql import functions as F

    return read_table(spark, base, "feed_lines").filter(F.col("feed") == name)
