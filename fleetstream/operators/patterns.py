"""Timeouts and sequence patterns over ride events and car telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.timecols import time_diff_ms
from fleetstream.operators.rides import dedupe_ride_events

START_COLUMNS = ["ride_id", "start_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]


def long_ride_alerts(rides: DataFrame, timeout: str = "2 hours") -> DataFrame:
    """STARTs with no END of the same ride at or before start + ``timeout``.

    An END before its START counts as in time; an END alone gives nothing.
    """
    starts = rides.filter(F.col("is_start")).dropDuplicates(["ride_id"]).select(*START_COLUMNS)
    ends = rides.filter(~F.col("is_start")).select(F.col("ride_id").alias("e_ride"), F.col("end_time").alias("e_end"))
    cond = (starts.ride_id == ends.e_ride) & (ends.e_end <= starts.start_time + F.expr(f"INTERVAL {timeout}"))
    return starts.join(ends, cond, "left_anti")


def long_rides_pattern(rides: DataFrame, within: str = "2 hours") -> DataFrame:
    """Each START marked ``matched`` when its END follows within ``within`` (end excluded), else ``timed_out``."""
    ev = dedupe_ride_events(rides, ["ride_id", "is_start", "start_time", "end_time", "taxi_id", "driver_id"])
    s = ev.filter(F.col("is_start")).select("ride_id", "start_time", "taxi_id", "driver_id")
    e = ev.filter(~F.col("is_start")).select(
        F.col("ride_id"), F.col("end_time").alias("e_end"), time_diff_ms("start_time", "end_time").alias("duration_ms")
    )
    j = s.join(e, "ride_id", "left")
    ok = (F.col("e_end") >= F.col("start_time")) & (F.col("e_end") < F.col("start_time") + F.expr(f"INTERVAL {within}"))
    status = F.when(F.coalesce(ok, F.lit(False)), F.lit("matched")).otherwise(F.lit("timed_out"))
    return j.select("ride_id", status.alias("status"), "start_time", "taxi_id", "driver_id", "duration_ms")
