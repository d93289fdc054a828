"""Jobs over ride events: cleansing, cells, geometry, counts, latest events and hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions import geo_sql as g
from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators import rides as ops
from fleetstream.operators import windows
from fleetstream.operators.late import drop_late, flag_late
from fleetstream.sources import tables
from fleetstream.streaming.runner import run_to_files, stream_parquet

RIDE_COLS = ", ".join(tables.RIDE_COLUMNS)

RIDE_CLEANSING_SQL = f"SELECT * FROM taxi_rides WHERE {g.trip_in_box()}"

ASSIGN_GRID_CELLS_SQL = f"""
SELECT ride_id, is_start, event_time, arrival_time, cell,
       CASE WHEN cell IS NULL THEN NULL ELSE {g.centre_lon('cell')} END AS cell_lon,
       CASE WHEN cell IS NULL THEN NULL ELSE {g.centre_lat('cell')} END AS cell_lat
FROM (SELECT ride_id, is_start, {g.EVENT_TIME} AS event_time, arrival_time,
             {g.cell(g.EVENT_LON, g.EVENT_LAT)} AS cell FROM taxi_rides) c
"""

_ENDS = "(SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start ORDER BY ride_id, arrival_time)"
_BAD = "(start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat))"

TRIP_GEOMETRY_SQL = f"""
SELECT ride_id,
       CASE WHEN {_BAD} THEN NULL ELSE {g.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} END AS distance_km,
       CASE WHEN {_BAD} THEN NULL ELSE {g.direction('start_lon', 'start_lat', 'end_lon', 'end_lat')} END AS direction,
       CASE WHEN {_BAD} THEN NULL ELSE {g.sector(g.direction('start_lon', 'start_lat', 'end_lon', 'end_lat'))} END AS sector
FROM {_ENDS} e
"""

TRIP_DURATIONS_SQL = f"""
SELECT ride_id, epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
       (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS minutes
FROM {_ENDS} e
"""

RIDE_COUNTS_SQL = "SELECT driver_id, count(*) AS n FROM taxi_rides GROUP BY driver_id"

LATEST_RIDE_PER_TAXI_SQL = f"""
SELECT taxi_id, ride_id, is_start, event_time, start_time, end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, driver_id
FROM (SELECT *, {g.EVENT_TIME} AS event_time,
             row_number() OVER (PARTITION BY taxi_id ORDER BY {g.EVENT_TIME} DESC, is_start, ride_id, arrival_time) AS rn
      FROM taxi_rides) r
WHERE rn = 1
"""

DURATION_BY_PASSENGERS_SQL = """
SELECT passenger_cnt, avg(epoch_ms(end_time) - epoch_ms(start_time)) AS avg_ms
FROM taxi_rides WHERE NOT is_start GROUP BY passenger_cnt
"""

RIDES_PER_HOUR_SQL = f"""
SELECT to_timestamp(floor(epoch({g.EVENT_TIME}) / 3600) * 3600) AS window_start, is_start, count(*) AS n
FROM taxi_rides GROUP BY 1, 2
"""

DEDUPE_RIDE_EVENTS_SQL = "SELECT DISTINCT ON (ride_id, is_start) * FROM taxi_rides ORDER BY ride_id, is_start, arrival_time"

DEDUPE_FARES_SQL = "SELECT DISTINCT ON (ride_id) * FROM taxi_fares ORDER BY ride_id, arrival_time DESC"

LATE_EVENTS_SQL = f"""
SELECT ride_id, is_start, event_time, arrival_time,
       coalesce(event_time <= seen - INTERVAL 60 SECOND, false) AS is_late
FROM ({g.seen_before(f'(SELECT *, {g.EVENT_TIME} AS event_time FROM taxi_rides)', 'event_time')}) s
"""


def _popular_sql(op: str, with_start: bool) -> str:
    start = "window_start, " if with_start else ""
    return f"""
WITH seen AS ({g.seen_before(f'(SELECT *, {g.EVENT_TIME} AS event_time FROM taxi_rides)', 'event_time')}),
kept AS (SELECT * FROM seen WHERE (seen IS NULL OR event_time >= seen - INTERVAL 60 SECOND) AND {g.trip_in_box()}),
celled AS (SELECT *, {g.cell(g.EVENT_LON, g.EVENT_LAT)} AS cell FROM kept),
win AS (SELECT *, to_timestamp((floor(epoch(event_time) / 300) - o) * 300) AS window_start
        FROM celled, (SELECT unnest([0, 1, 2]) AS o) offs),
counted AS (SELECT window_start, cell, is_start, count(*) AS cnt FROM win GROUP BY ALL)
SELECT {g.centre_lon('cell')} AS lon, {g.centre_lat('cell')} AS lat, {start}
       window_start + INTERVAL 15 MINUTE AS window_end, is_start, cnt
FROM counted WHERE cnt {op} 20
"""


POPULAR_PLACES_SQL = _popular_sql(">=", False)
POPULAR_PLACES_STRICT_SQL = _popular_sql(">", True)

POPULAR_PLACES_SQL_SQL = POPULAR_PLACES_STRICT_SQL


def ride_cleansing(spark: SparkSession, base: str) -> DataFrame:
    """Stream the ride table through the city-box filter into an append-only file sink."""
    stream = stream_parquet(spark, tables.table_path(base, "taxi_rides"))
    return run_to_files(spark, ops.cleanse_rides(stream), "ride_cleansing")


def assign_grid_cells(spark: SparkSession, base: str) -> DataFrame:
    return ops.assign_grid_cells(tables.rides(spark, base))


def trip_geometry(spark: SparkSession, base: str) -> DataFrame:
    return ops.trip_geometry(tables.rides(spark, base))


def trip_durations(spark: SparkSession, base: str) -> DataFrame:
    return ops.trip_durations(tables.rides(spark, base))


def ride_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.ride_counts(tables.rides(spark, base))


def latest_ride_per_taxi(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return ops.latest_ride_per_taxi(tables.rides(spark, base), as_of)


def duration_by_passengers(spark: SparkSession, base: str) -> DataFrame:
    return ops.duration_by_passengers(tables.rides(spark, base))


def rides_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return windows.rides_per_hour(tables.rides(spark, base))


def dedupe_ride_events(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedupe_ride_events(tables.rides(spark, base))


def dedupe_fares(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedupe_fares(tables.fares(spark, base))


def late_events(spark: SparkSession, base: str, delay: str = "60 seconds") -> DataFrame:
    """Each ride event flagged when it arrives at or behind the bounded-disorder watermark."""
    df = tables.rides(spark, base).withColumn("event_time", ride_event_time())
    df = flag_late(df, "arrival_time", F.col("event_time"), delay, inclusive=True)
    return df.select("ride_id", "is_start", "event_time", "arrival_time", "is_late")


def on_time_rides(rides: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Ride events a stream with this disorder bound keeps: event time not below the watermark."""
    return drop_late(rides, "arrival_time", ride_event_time(), delay, inclusive=False)


def popular_places(spark: SparkSession, base: str, threshold: int = 20) -> DataFrame:
    """Hot spots: cells with at least ``threshold`` starts or ends per 15-minute sliding window."""
    kept = on_time_rides(tables.rides(spark, base))
    return windows.popular_places(kept, threshold=threshold).select("lon", "lat", "window_end", "is_start", "cnt")


def popular_places_to_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Hot spots as search documents of four strings, with an id stable across runs."""
    from fleetstream.sources.sinks import place_documents

    kept = on_time_rides(tables.rides(spark, base))
    return place_documents(windows.popular_places(kept))
