"""Jobs for planning: where pickups crowd, what demand to expect, and what drivers are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions import geo_sql as g
from fleetstream.operators import pickups, statements
from fleetstream.session import Scratch, scratch_path
from fleetstream.sources import tables


def pickup_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The places where at least one pickup in a hundred happens within 100 m."""
    return pickups.pickup_hotspots(tables.rides(spark, base), Scratch(spark, "hotspots"))


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return pickups.demand_forecast(tables.rides(spark, base))


def driver_statements(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each driver's daily statements, stored under ``path``; a call with an earlier ``path`` adds only the days that are new."""
    path = path or scratch_path(spark, "statements")
    statements.issue_statements(tables.fares(spark, base), path)
    return statements.driver_statements(spark, path)


def _cents(column: str) -> str:
    return f"CAST(CASE WHEN {column} IS NULL OR isnan({column}) THEN 0 ELSE round(CAST({column} AS DOUBLE) * 100) END AS BIGINT)"


# A fare counts from its arrival until the next one of its ride arrives.
DRIVER_STATEMENTS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (ride_id, arrival_time) ride_id, arrival_time, driver_id,
                  {_cents('tip')} AS tips, {_cents('tolls')} AS tolls, {_cents('total_fare')} AS total FROM taxi_fares),
n AS (SELECT f.*, (SELECT min(arrival_time) FROM f x WHERE x.ride_id = f.ride_id AND x.arrival_time > f.arrival_time) AS until FROM f),
b AS (SELECT driver_id, arrival_time AS t, 1 AS added, 0 AS replaced, tips, tolls, total FROM n
      UNION ALL SELECT driver_id, until, 0, 1, -tips, -tolls, -total FROM n WHERE until IS NOT NULL),
d AS (SELECT driver_id, CAST(make_timestamp(epoch_us(t)) AS DATE) AS day, sum(added) AS added, sum(replaced) AS replaced,
             sum(tips) AS tips, sum(tolls) AS tolls, sum(total) AS total FROM b GROUP BY 1, 2)
SELECT driver_id, day, CAST(added AS BIGINT) AS added, CAST(replaced AS BIGINT) AS replaced, tips / 100.0 AS tips, tolls / 100.0 AS tolls, total / 100.0 AS total,
       sum(total) OVER (PARTITION BY driver_id ORDER BY day) / 100.0 AS balance
FROM d
"""

CITY_PICKUPS_SQL = f"""
SELECT ride_id, start_time, CAST(start_lon AS DOUBLE) AS lon, CAST(start_lat AS DOUBLE) AS lat
FROM (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start ORDER BY ride_id, arrival_time) s
WHERE {g.in_box('start_lon', 'start_lat')}
"""
