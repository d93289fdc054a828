"""Long-ride timeouts and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators import patterns
from fleetstream.sources import tables

LONG_RIDE_ALERTS_SQL = """
SELECT DISTINCT ON (ride_id) ride_id, start_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM taxi_rides s
WHERE is_start AND NOT EXISTS (
  SELECT 1 FROM taxi_rides e WHERE NOT e.is_start AND e.ride_id = s.ride_id AND e.end_time <= s.start_time + INTERVAL 2 HOUR)
ORDER BY ride_id
"""

LONG_RIDES_PATTERN_SQL = """
WITH s AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start ORDER BY ride_id, arrival_time),
     e AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start ORDER BY ride_id, arrival_time)
SELECT s.ride_id,
       CASE WHEN e.end_time >= s.start_time AND e.end_time < s.start_time + INTERVAL 2 HOUR THEN 'matched' ELSE 'timed_out' END AS status,
       s.start_time, s.taxi_id, s.driver_id, epoch_ms(e.end_time) - epoch_ms(e.start_time) AS duration_ms
FROM s LEFT JOIN e USING (ride_id)
"""


def long_ride_alerts(spark: SparkSession, base: str, timeout: str = "2 hours") -> DataFrame:
    return patterns.long_ride_alerts(tables.rides(spark, base), timeout)


def long_rides_pattern(spark: SparkSession, base: str, within: str = "2 hours") -> DataFrame:
    return patterns.long_rides_pattern(tables.rides(spark, base), within)
