"""Tumbling and sliding window aggregates over event time.

Windows are ``[start, end)``, aligned to the epoch; empty windows emit nothing. All of them
are plain ``groupBy(window(...))`` aggregates, so Spark combines partial sums before the
shuffle and the same code runs on a watermarked stream in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators.money import cents, from_cents


def hourly_tips(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sum of tips per driver and tumbling window of fare time; every fare row counts."""
    return (
        fares.groupBy(F.window("start_time", size).alias("w"), "driver_id")
        .agg(F.sum(cents("tip")).alias("_tips"))
        .select(F.col("w.end").alias("window_end"), "driver_id", from_cents("_tips").alias("tips"))
    )


def hourly_top_driver(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """The one driver with the most tips per window; ties go to the smaller driver id."""
    per_driver = fares.groupBy(F.window("start_time", size).alias("w"), "driver_id").agg(
        F.sum(cents("tip")).alias("_tips")
    )
    best = per_driver.groupBy("w").agg(
        F.max_by(F.struct("driver_id", "_tips"), F.struct(F.col("_tips"), -F.col("driver_id"))).alias("b")
    )
    return best.select(
        F.col("w.end").alias("window_end"), F.col("b.driver_id").alias("driver_id"), from_cents("b._tips").alias("tips")
    )


def rides_per_hour(rides: DataFrame, size: str = "1 hour") -> DataFrame:
    """Count of ride starts and ends per tumbling window of event time."""
    return (
        rides.groupBy(F.window(ride_event_time(), size).alias("w"), "is_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "is_start", "n")
    )


def popular_places(
    rides: DataFrame, size: str = "15 minutes", slide: str = "5 minutes", threshold: int = 20,
    strict: bool = False, geofence: bool = True,
) -> DataFrame:
    """Sliding count of ride events per (grid cell, START/END); cells at or over ``threshold``.

    The position is the pickup for START and the drop-off for END. With ``strict`` the count
    must exceed the threshold. Cells are reported by their centre. On a stream watermarked on
    ``event_time`` each window is emitted once, when it closes.
    """
    df = rides.filter(geo.trip_in_box()) if geofence else rides
    df = df.withColumn("cell", geo.cell_id(geo.event_lon(), geo.event_lat())).filter(F.col("cell").isNotNull())
    # A stream carries its watermarked ``event_time`` column; a table may derive it.
    t = F.col("event_time") if "event_time" in df.columns else ride_event_time()
    counts = df.groupBy(F.window(t, size, slide).alias("w"), "cell", "is_start").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    keep = (F.col("cnt") > threshold) if strict else (F.col("cnt") >= threshold)
    return counts.filter(keep).select(
        geo.cell_centre_lon("cell").alias("lon"),
        geo.cell_centre_lat("cell").alias("lat"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "is_start",
        "cnt",
        "cell",
    )


def window_counts(events: DataFrame, key: str, time_col: str = "event_time", size: str = "1 second") -> DataFrame:
    """Count of rows per key and tumbling window."""
    return (
        events.groupBy(F.window(time_col, size).alias("w"), key)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.end").alias("window_end"), key, "n")
    )
