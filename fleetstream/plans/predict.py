"""Travel-time model and online prediction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions import geo_sql as g
from fleetstream.operators import predict
from fleetstream.sources import tables

_KEYED = f"""
SELECT *, {g.cell('end_lon', 'end_lat')} AS cell,
       {g.sector(g.direction('start_lon', 'start_lat', 'end_lon', 'end_lat'))} AS sector,
       {g.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS x,
       (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS y
"""

TRAVEL_TIME_MODEL_SQL = f"""
WITH e AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start AND {g.trip_in_box()} ORDER BY ride_id, arrival_time),
k AS ({_KEYED} FROM e)
SELECT cell, sector, count(*) AS n,
       CASE WHEN count(*) >= 2 AND sum(x * x) <> 0 THEN sum(x * y) / sum(x * x) END AS slope
FROM k GROUP BY cell, sector
"""

TRAVEL_TIME_PREDICTION_SQL = f"""
WITH e AS (SELECT DISTINCT ON (ride_id, is_start) * FROM taxi_rides WHERE {g.trip_in_box()} ORDER BY ride_id, is_start, arrival_time),
k AS ({_KEYED}, {g.EVENT_TIME} AS event_time FROM e),
r AS (SELECT *,
        sum(CASE WHEN NOT is_start THEN x * y ELSE 0 END) OVER w AS sxy,
        sum(CASE WHEN NOT is_start THEN x * x ELSE 0 END) OVER w AS sxx,
        sum(CASE WHEN NOT is_start THEN 1 ELSE 0 END) OVER w AS n
      FROM k
      WINDOW w AS (PARTITION BY cell, sector ORDER BY event_time, is_start DESC, ride_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ride_id, CASE WHEN coalesce(n, 0) >= 2 AND sxx <> 0 THEN CAST(trunc(x * sxy / sxx) AS INTEGER) ELSE -1 END AS minutes
FROM r WHERE is_start
"""


def travel_time_model(spark: SparkSession, base: str) -> DataFrame:
    return predict.travel_time_model(tables.rides(spark, base))


def travel_time_prediction(spark: SparkSession, base: str) -> DataFrame:
    return predict.travel_time_prediction(tables.rides(spark, base))


def travel_time_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return predict.travel_time_accuracy(tables.rides(spark, base))


TRAVEL_TIME_ACCURACY_SQL = f"""
WITH p AS ({TRAVEL_TIME_PREDICTION_SQL}),
s AS (SELECT DISTINCT ON (ride_id) ride_id, start_time FROM taxi_rides WHERE is_start AND {g.trip_in_box()} ORDER BY ride_id, arrival_time),
e AS (SELECT DISTINCT ON (ride_id) ride_id, (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS actual FROM taxi_rides WHERE NOT is_start ORDER BY ride_id, arrival_time),
d AS (SELECT CAST(start_time AS DATE) AS day, CASE WHEN minutes <> -1 THEN minutes - actual END AS error FROM p JOIN s USING (ride_id) LEFT JOIN e USING (ride_id))
SELECT day, count(*) AS rides, count(error) AS scored, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error FROM d GROUP BY day
"""
