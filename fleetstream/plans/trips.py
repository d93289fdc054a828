"""Jobs over whole trips: the trip ledger, taxi utilization and profitable areas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstream.functions import geo_sql as g
from fleetstream.operators import occupancy
from fleetstream.session import scratch_path
from fleetstream.sources import tables
from fleetstream.streaming.ledger import TripLedger
from fleetstream.streaming.runner import stream_parquet

_FIRST_EVENTS = "SELECT DISTINCT ON (ride_id, is_start) * FROM taxi_rides ORDER BY ride_id, is_start, arrival_time"
_LAST_FARES = "SELECT DISTINCT ON (ride_id) * FROM taxi_fares ORDER BY ride_id, arrival_time DESC"


def trip_ledger(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """One record per ride, merged from the ride and fare streams into a stored table.

    ``run`` is the folder of the table and its checkpoints; a call with the folder of an earlier one goes on from there.
    """
    run = run or scratch_path(spark, "trip_ledger")
    ledger = TripLedger(spark, os.path.join(run, "ledger"))
    for kind in ("rides", "fares"):
        ledger.follow(stream_parquet(spark, tables.table_path(base, f"taxi_{kind}")), kind, os.path.join(run, "checkpoints", kind))
    ledger.compact()
    return ledger.read()


TRIP_LEDGER_SQL = f"""
WITH e AS ({_FIRST_EVENTS}), s AS (SELECT * FROM e WHERE is_start), d AS (SELECT * FROM e WHERE NOT is_start), f AS ({_LAST_FARES}),
i AS (SELECT ride_id FROM taxi_rides UNION SELECT ride_id FROM taxi_fares)
SELECT i.ride_id, s.ride_id IS NOT NULL AS has_start, d.ride_id IS NOT NULL AS has_end, f.ride_id IS NOT NULL AS has_fare,
       {", ".join(f"coalesce(s.{c}, d.{c}, f.{c}) AS {c}" for c in ("taxi_id", "driver_id", "start_time"))}, d.end_time,
       {", ".join(f"CASE WHEN s.ride_id IS NOT NULL THEN s.{c} ELSE d.{c} END AS {c}" for c in ("start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"))},
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM i LEFT JOIN s ON s.ride_id = i.ride_id LEFT JOIN d ON d.ride_id = i.ride_id LEFT JOIN f ON f.ride_id = i.ride_id
"""


def taxi_utilization(spark: SparkSession, base: str) -> DataFrame:
    return occupancy.taxi_utilization(tables.rides(spark, base))


# Every moment at which a ride starts or ends parts the hour into stretches that are occupied as a whole or not at all.
TAXI_UTILIZATION_SQL = """
WITH r AS (SELECT DISTINCT taxi_id, ride_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b FROM taxi_rides WHERE NOT is_start AND end_time > start_time),
p AS (SELECT taxi_id, ride_id, h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b
      FROM (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM r)),
m AS (SELECT taxi_id, h, a AS t FROM p UNION SELECT taxi_id, h, b FROM p),
s AS (SELECT *, lead(t) OVER (PARTITION BY taxi_id, h ORDER BY t) AS u FROM m),
o AS (SELECT taxi_id, h, sum(u - t) // 1000 AS ms FROM s
      WHERE u IS NOT NULL AND EXISTS (SELECT 1 FROM p WHERE p.taxi_id = s.taxi_id AND p.h = s.h AND p.a <= s.t AND p.b >= s.u) GROUP BY 1, 2)
SELECT taxi_id, make_timestamp(CAST(h * 3600000000 AS BIGINT)) AS hour_start, CAST(ms AS BIGINT) AS occupied_ms, ms / 3600000.0 AS share, rides
FROM o JOIN (SELECT taxi_id, h, count(DISTINCT ride_id) AS rides FROM p GROUP BY 1, 2) USING (taxi_id, h)
"""


def profitable_areas(spark: SparkSession, base: str) -> DataFrame:
    return occupancy.profitable_areas(tables.rides(spark, base), tables.fares(spark, base))


PROFITABLE_AREAS_SQL = f"""
WITH e AS (SELECT *, {g.EVENT_TIME} AS event_time FROM ({_FIRST_EVENTS})), f AS ({_LAST_FARES}),
q AS (SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time) + k * INTERVAL 15 MINUTE AS t FROM e, range(1, 3) r(k)),
earned AS (SELECT t, {g.cell('start_lon', 'start_lat')} AS cell, median(CAST(total_fare AS DOUBLE)) AS earned
           FROM q JOIN e ON NOT is_start AND end_time >= t - INTERVAL 15 MINUTE AND end_time < t JOIN f USING (ride_id)
           WHERE total_fare IS NOT NULL AND {g.in_box('start_lon', 'start_lat')} GROUP BY 1, 2),
v AS (SELECT *, lead(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time, is_start DESC, ride_id DESC) AS until FROM e),
waiting AS (SELECT t, {g.cell('end_lon', 'end_lat')} AS cell, count(*) AS empty_taxis
            FROM q JOIN v ON NOT is_start AND end_time < t AND end_time >= t - INTERVAL 30 MINUTE AND (until IS NULL OR until >= t)
            WHERE {g.in_box('end_lon', 'end_lat')} GROUP BY 1, 2)
SELECT t, cell, earned, empty_taxis, earned / empty_taxis AS profitability FROM earned JOIN waiting USING (t, cell)
"""
