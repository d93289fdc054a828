"""Jobs over grid cells: routes, traffic counts and trailing arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions import geo_sql as g
from fleetstream.operators import cells
from fleetstream.sources import tables

_ENDS_IN_BOX = f"(SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start AND {g.trip_in_box()} ORDER BY ride_id, arrival_time)"

ROUTE_CELLS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT ride_id, CAST({g.grid_x('start_lon')} AS INTEGER) AS px, CAST({g.grid_y('start_lat')} AS INTEGER) AS py,
         CAST({g.grid_x('end_lon')} AS INTEGER) AS dx, CAST({g.grid_y('end_lat')} AS INTEGER) AS dy
  FROM {_ENDS_IN_BOX} r
), t AS (
  SELECT ride_id,
         CASE WHEN px <= dx THEN px ELSE dx END AS x1, CASE WHEN px <= dx THEN py ELSE dy END AS y1,
         CASE WHEN px <= dx THEN dx ELSE px END AS x2, CASE WHEN px <= dx THEN dy ELSE py END AS y2
  FROM e
), ts AS (SELECT *, CAST(y2 - y1 AS DOUBLE) / (CAST(x2 - x1 AS DOUBLE) + 1e-8) AS s FROM t),
walk(ride_id, step, x, y, x1, y1, x2, y2, s) AS (
  SELECT ride_id, 0, x1, y1, x1, y1, x2, y2, s FROM ts
  UNION ALL
  SELECT ride_id, step + 1,
    CASE WHEN s > 0 THEN (CASE WHEN abs((x - x1 + 0.5) * s + y1 - 0.5 - y) < 0.05 THEN x + 1
                               WHEN (x - x1 + 0.5) * s + y1 - 0.5 < y THEN x + 1 ELSE x END)
         ELSE (CASE WHEN abs((x - x1 + 0.5) * s + y1 + 0.5 - y) < 0.05 THEN x + 1
                    WHEN (x - x1 + 0.5) * s + y1 + 0.5 > y THEN x + 1 ELSE x END) END,
    CASE WHEN s > 0 THEN (CASE WHEN abs((x - x1 + 0.5) * s + y1 - 0.5 - y) < 0.05 THEN y + 1
                               WHEN (x - x1 + 0.5) * s + y1 - 0.5 < y THEN y ELSE y + 1 END)
         ELSE (CASE WHEN abs((x - x1 + 0.5) * s + y1 + 0.5 - y) < 0.05 THEN y - 1
                    WHEN (x - x1 + 0.5) * s + y1 + 0.5 > y THEN y ELSE y - 1 END) END,
    x1, y1, x2, y2, s
  FROM walk WHERE (x < x2 OR y <> y2) AND step < 2 * ((x2 - x1) + abs(y2 - y1)) + 2
)
SELECT ride_id, CAST(step AS INTEGER) AS step, CAST(x + 250 * y AS INTEGER) AS cell FROM walk
"""

CELL_TRAFFIC_COUNTS_SQL = f"""
SELECT cell, count(DISTINCT ride_id) AS n FROM ({ROUTE_CELLS_SQL}) r GROUP BY cell
"""

TRAILING_ARRIVALS_SQL = f"""
SELECT CAST(cell AS VARCHAR) AS cell, event_time, n FROM (
  SELECT cell, end_time AS event_time,
         count(*) OVER (PARTITION BY cell ORDER BY end_time RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n
  FROM (SELECT *, {g.cell('end_lon', 'end_lat')} AS cell FROM taxi_rides WHERE NOT is_start) e
  WHERE cell IS NOT NULL
) c WHERE cell = 50801
"""


def route_cells(spark: SparkSession, base: str) -> DataFrame:
    return cells.route_cells(tables.rides(spark, base))


def cell_traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    return cells.cell_traffic_counts(cells.route_cells(tables.rides(spark, base)))


def trailing_arrivals(spark: SparkSession, base: str, cell: int | None = 50801) -> DataFrame:
    return cells.trailing_arrivals(tables.rides(spark, base), cell)
