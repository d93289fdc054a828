"""Jobs that run as Structured Streaming queries over the stored tables, read as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import scratch_path
from fleetstream.sources import tables
from fleetstream.streaming import control, jobs, live
from fleetstream.streaming.runner import stream_parquet


def land_ride_feed(spark: SparkSession, base: str) -> DataFrame:
    """Land the ride feed from a stream of feed files into a date-partitioned table."""
    run = scratch_path(spark, "land_ride_feed")
    lines = stream_parquet(spark, tables.table_path(base, "feed_lines")).filter(F.col("feed") == "rides").select("line_id", "line")
    out, quarantine = os.path.join(run, "landed"), os.path.join(run, "quarantine")
    jobs.land_ride_feed(lines, out, quarantine, os.path.join(run, "checkpoint"))
    return spark.read.parquet(out).select(*jobs.LANDED_COLUMNS)


def latest_ride_table(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the per-taxi latest-event table from the ride stream and return its final state."""
    run = scratch_path(spark, "latest_ride_table")
    rides = stream_parquet(spark, tables.table_path(base, "taxi_rides"))
    table = os.path.join(run, "table")
    jobs.maintain_latest_rides(rides, table, os.path.join(run, "checkpoint"))
    return jobs.latest_table(spark, table)


def resumable_long_ride_alerts(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Alerts on rides with no END within two hours, written exactly once from a checkpointed file stream.

    Called again with the same ``out`` and ``checkpoint``, it goes on where it stopped, whatever stopped it.
    """
    run = scratch_path(spark, "long_ride_alerts")
    out, checkpoint = out or os.path.join(run, "out"), checkpoint or os.path.join(run, "checkpoint")
    rides = stream_parquet(spark, tables.table_path(base, "taxi_rides"))
    jobs.run_with_restarts(lambda: live.follow_long_rides(rides, out, checkpoint))
    return live.long_ride_alerts(spark, out, ended=True)


def driving_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each car's driving sessions from its telemetry as a stream, those still open at its end included."""
    run = scratch_path(spark, "driving_sessions")
    cars = stream_parquet(spark, tables.table_path(base, "car_events"))
    live.follow_driving_sessions(cars, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return live.driving_sessions(spark, os.path.join(run, "out"), ended=True)


def late_event_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Late readings per second of arrival from the telemetry stream."""
    run = scratch_path(spark, "late_event_counts")
    cars = stream_parquet(spark, tables.table_path(base, "car_events"))
    live.follow_late_events(cars, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return live.late_event_counts(spark, os.path.join(run, "out"), ended=True)


def nearest_taxi_updates_stream(spark: SparkSession, base: str) -> DataFrame:
    """The answers to all location requests after the whole ride stream."""
    run = scratch_path(spark, "nearest_taxis")
    rides = stream_parquet(spark, tables.table_path(base, "taxi_rides"))
    requests = tables.read_table(spark, base, "dispatch_requests")
    live.follow_nearest_taxis(rides, requests, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return live.nearest_taxis(spark, os.path.join(run, "out"))


def dynamic_ride_filter_stream(spark: SparkSession, base: str) -> DataFrame:
    """The replaceable ride filter with events and rules as streams: everything that the rules let pass."""
    run = scratch_path(spark, "ride_filter")
    rides, rules = (stream_parquet(spark, tables.table_path(base, t)) for t in ("taxi_rides", "filter_rules"))
    control.follow_ride_filter(rides, rules, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return control.filtered_rides(spark, os.path.join(run, "out"))


def shape_pair_rules_stream(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of shapes from a stream of items and a stream of rules."""
    run = scratch_path(spark, "pair_rules")
    items, rules = (stream_parquet(spark, tables.table_path(base, t)) for t in ("shape_items", "shape_rules"))
    control.follow_pair_rules(items, rules, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return control.paired_items(spark, os.path.join(run, "out"))


def resumable_travel_time_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Online prediction as a checkpointed stream: model state and read position survive restarts."""
    run = scratch_path(spark, "travel_time_prediction")
    rides = stream_parquet(spark, tables.table_path(base, "taxi_rides"))
    out, state = os.path.join(run, "predictions"), os.path.join(run, "model")
    jobs.run_with_restarts(lambda: jobs.run_prediction(rides, out, state, os.path.join(run, "checkpoint")))
    return jobs.predictions(spark, out)


LATEST_RIDE_TABLE_SQL = """
SELECT taxi_id, ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, driver_id
FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
             row_number() OVER (PARTITION BY taxi_id ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END DESC,
                                is_start, ride_id, arrival_time) AS rn
      FROM taxi_rides) r
WHERE rn = 1
"""


def _resumable_alerts_sql() -> str:
    from fleetstream.functions import geo_sql as g

    return f"""
WITH c AS (SELECT * FROM taxi_rides WHERE {g.trip_in_box()})
SELECT DISTINCT ON (ride_id) ride_id, start_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM c s
WHERE is_start AND NOT EXISTS (
  SELECT 1 FROM c e WHERE NOT e.is_start AND e.ride_id = s.ride_id AND e.end_time <= s.start_time + INTERVAL 2 HOUR)
ORDER BY ride_id
"""


RESUMABLE_LONG_RIDE_ALERTS_SQL = _resumable_alerts_sql()
