"""Jobs over connected-car telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions import geo_sql as g
from fleetstream.operators import telemetry as tel
from fleetstream.operators import windows
from fleetstream.operators.ordered import max_before_arrival
from fleetstream.session import stored
from fleetstream.sources import feeds, tables

_STYLE = "CASE WHEN e < 2.5 THEN 'calm' WHEN e < 5 THEN 'busy' ELSE 'crazy' END"
_SUMMARY = "min(event_time) AS start_time, CAST(count(*) AS INTEGER) AS length, CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(CAST(throttle AS DOUBLE)) AS e"


def _segments_sql(need_prev: bool) -> str:
    prev = "AND n.prev_stop IS NOT NULL" if need_prev else ""
    return f"""
WITH t AS (SELECT car_id, event_time, bool_or(speed = 0) AS stop_here FROM car_events GROUP BY 1, 2),
n AS (SELECT *,
        min(CASE WHEN stop_here THEN event_time END) OVER (PARTITION BY car_id ORDER BY event_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_stop,
        max(CASE WHEN stop_here THEN event_time END) OVER (PARTITION BY car_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_stop
      FROM t),
s AS (SELECT c.car_id, {_SUMMARY}
      FROM car_events c JOIN n USING (car_id, event_time)
      WHERE c.speed <> 0 AND NOT n.stop_here AND n.next_stop IS NOT NULL {prev}
      GROUP BY c.car_id, n.next_stop)
SELECT car_id, start_time, length, max_speed, e AS erraticness, {_STYLE} AS style FROM s
"""


DRIVING_SEGMENTS_SQL = _segments_sql(False)
SEGMENTS_BETWEEN_STOPS_SQL = _segments_sql(True)


def _sessions_sql(kept: str) -> str:
    return f"""
WITH k AS ({kept}),
m AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) IS NULL
                      OR event_time - lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) > INTERVAL 15 SECOND
                     THEN 1 ELSE 0 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY car_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM m),
a AS (SELECT car_id, {_SUMMARY} FROM s GROUP BY car_id, sid)
SELECT car_id, start_time, length, max_speed, e AS erraticness, {_STYLE} AS style FROM a
"""


_CARS_SEEN = g.seen_before("car_events", "event_time")
DRIVING_SESSIONS_SQL = _sessions_sql(f"SELECT * FROM ({_CARS_SEEN}) x WHERE seen IS NULL OR event_time >= seen - INTERVAL 30 SECOND")

CAR_EVENT_SORT_SQL = f"""
SELECT id, car_id, event_time, lon, lat, consumption, speed, throttle, engine_load,
       row_number() OVER (PARTITION BY car_id ORDER BY event_time, id) AS seq
FROM ({_CARS_SEEN}) x WHERE seen IS NULL OR event_time > seen - INTERVAL 30 SECOND
"""

SORT_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, id) AS seq, id, car_id, event_time, speed, throttle
FROM ({_CARS_SEEN}) x WHERE seen IS NULL OR event_time > seen - INTERVAL 1 SECOND
"""

SORT_EVENTS_WITH_LATE_OUTPUT_SQL = f"""
WITH f AS (SELECT *, coalesce(event_time <= seen - INTERVAL 500 MILLISECOND, false) AS late FROM ({_CARS_SEEN}) x)
SELECT id, car_id, event_time, arrival_time, 'sorted' AS status, row_number() OVER (ORDER BY event_time, id) AS seq
FROM f WHERE NOT late
UNION ALL
SELECT id, car_id, event_time, arrival_time, 'late', NULL FROM f WHERE late
"""

_WIN_END = "to_timestamp(floor(epoch(event_time)) + 1)"
CAR_WINDOW_COUNTS_SQL = f"""
SELECT {_WIN_END} AS window_end, car_id, count(*) AS n
FROM ({_CARS_SEEN}) x WHERE seen IS NULL OR seen < {_WIN_END} GROUP BY 1, 2
"""

LATE_EVENT_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(arrival_time)) + 1) AS arrival_window_end, count(*) AS n
FROM ({_CARS_SEEN}) x WHERE seen >= {_WIN_END} GROUP BY 1
"""


def _cars(spark: SparkSession, base: str) -> DataFrame:
    return tables.car_events(spark, base)


def driving_segments(spark: SparkSession, base: str) -> DataFrame:
    return tel.driving_segments(_cars(spark, base))


def segments_between_stops(spark: SparkSession, base: str) -> DataFrame:
    return tel.segments_between_stops(_cars(spark, base))


def driving_sessions(spark: SparkSession, base: str, gap: str = "15 seconds", delay: str = "30 seconds") -> DataFrame:
    """Sessions of the readings a stream with a 30 s disorder bound keeps."""
    return tel.driving_sessions(tel.on_time_cars(_cars(spark, base), delay=delay), gap)


def car_feed_sessions(spark: SparkSession, base: str, gap: str = "15 seconds", delay: str = "30 seconds") -> DataFrame:
    """Sessions from the raw telemetry feed, read in line order; invalid lines are skipped."""
    lines = tables.feed(spark, base, "cars").select("line_id", "line")
    cars = stored(feeds.valid(feeds.parse_car_events(lines), feeds.CAR_OUT), "car_feed")
    kept = tel.on_time_cars(cars, arrival="line_id", delay=delay)
    return tel.driving_sessions(kept, gap)


def car_event_sort(spark: SparkSession, base: str, delay: str = "30 seconds") -> DataFrame:
    cols = ["id", "car_id", "event_time", "lon", "lat", "consumption", "speed", "throttle", "engine_load", "seq"]
    return tel.car_event_sort(_cars(spark, base), delay)[0].select(*cols)


def sort_events(spark: SparkSession, base: str, delay: str = "1 second") -> DataFrame:
    numbered, _ = tel.sort_events(_cars(spark, base), delay)
    return numbered.select("seq", "id", "car_id", "event_time", "speed", "throttle")


def sort_events_with_late_output(spark: SparkSession, base: str, delay: str = "500 milliseconds") -> DataFrame:
    return tel.sort_with_late_output(_cars(spark, base), delay)


def car_window_counts(spark: SparkSession, base: str, size: str = "1 second") -> DataFrame:
    flagged = tel.window_late_split(_cars(spark, base), size)
    return windows.window_counts(flagged.filter(~F.col("is_late")), "car_id", size=size)


def late_event_counts(spark: SparkSession, base: str, size: str = "1 second") -> DataFrame:
    return tel.late_event_counts(tel.window_late_split(_cars(spark, base), size), size)


def car_feed_seen(spark: SparkSession, base: str) -> DataFrame:
    lines = tables.feed(spark, base, "cars").select("line_id", "line")
    cars = feeds.valid(feeds.parse_car_events(lines), feeds.CAR_OUT)
    return max_before_arrival(cars, "line_id", F.col("event_time"), "seen")


def _car_feed_sessions_sql() -> str:
    from fleetstream.plans.feeds import INGEST_CAR_EVENTS_SQL

    seen = (f"SELECT c.*, max(event_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen "
            f"FROM ({INGEST_CAR_EVENTS_SQL}) c")
    return _sessions_sql(f"SELECT * FROM ({seen}) x WHERE seen IS NULL OR event_time >= seen - INTERVAL 30 SECOND")


CAR_FEED_SESSIONS_SQL = _car_feed_sessions_sql()
