"""Rides and fares as SQL tables with the grid and time functions registered, and the SQL jobs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions import geo_sql as g
from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators.late import drop_late
from fleetstream.session import stored
from fleetstream.sources import feeds, tables

RIDES_VIEW, FARES_VIEW = "TaxiRides", "TaxiFares"
ON_TIME_RIDES_VIEW = "TaxiRidesOnTime"

FUNCTIONS = {
    "is_in_nyc": f"(lon FLOAT, lat FLOAT) RETURNS BOOLEAN RETURN {g.in_box('lon', 'lat')}",
    "to_cell_id": f"(lon FLOAT, lat FLOAT) RETURNS INT RETURN {g.cell('lon', 'lat')}",
    "to_area_id": f"(lon FLOAT, lat FLOAT) RETURNS INT RETURN {g.cell('lon', 'lat')}",
    "to_coords": f"(cell INT) RETURNS STRUCT<lon: FLOAT, lat: FLOAT> RETURN named_struct('lon', {g.centre_lon('cell')}, 'lat', {g.centre_lat('cell')})",
    "time_diff_ms": "(a TIMESTAMP, b TIMESTAMP) RETURNS BIGINT RETURN unix_millis(b) - unix_millis(a)",
}

RIDE_TABLE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat",
                      "passenger_cnt", "event_time"]
FARE_TABLE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "payment_type", "tip", "tolls", "total_fare", "event_time"]


def register_functions(spark: SparkSession) -> None:
    """Register ``is_in_nyc``, ``to_cell_id`` (alias ``to_area_id``), ``to_coords`` and ``time_diff_ms``.

    ``time_diff_ms(a, b)`` is ``b - a`` in milliseconds; the shorter name belongs to a Spark
    built-in for TIME values, which temporary functions cannot shadow.
    """
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")


def ride_table(rides: DataFrame, max_delay: str = "0 seconds") -> DataFrame:
    t = rides.withColumn("event_time", ride_event_time()).select(*RIDE_TABLE_COLUMNS)
    return t.withWatermark("event_time", max_delay)


def fare_table(fares: DataFrame, max_delay: str = "0 seconds") -> DataFrame:
    t = fares.withColumn("event_time", F.col("start_time")).select(*FARE_TABLE_COLUMNS)
    return t.withWatermark("event_time", max_delay)


def sql_tables(spark: SparkSession, rides: DataFrame, fares: DataFrame, max_delay: str = "0 seconds") -> DataFrame:
    """Register the ride and fare tables (batch or streaming) and the functions; return the ride table."""
    register_functions(spark)
    ride_table(rides, max_delay).createOrReplaceTempView(RIDES_VIEW)
    fare_table(fares, max_delay).createOrReplaceTempView(FARES_VIEW)
    return spark.table(RIDES_VIEW)


FARES_IN_AREA_QUERY = f"""
SELECT f.ride_id, f.driver_id, f.total_fare
FROM {RIDES_VIEW} r JOIN {FARES_VIEW} f ON r.ride_id = f.ride_id
WHERE is_in_nyc(r.start_lon, r.start_lat) AND is_in_nyc(r.end_lon, r.end_lat)
"""

POPULAR_PLACES_QUERY = """
SELECT to_coords(cell).lon AS lon, to_coords(cell).lat AS lat, w.start AS window_start, w.end AS window_end, is_start, cnt
FROM (
  SELECT window(event_time, '15 minutes', '5 minutes') AS w, to_cell_id(
           CASE WHEN is_start THEN start_lon ELSE end_lon END, CASE WHEN is_start THEN start_lat ELSE end_lat END) AS cell,
         is_start, count(*) AS cnt
  FROM {view}
  WHERE is_in_nyc(start_lon, start_lat) AND is_in_nyc(end_lon, end_lat)
  GROUP BY 1, 2, 3
) c
WHERE cnt > {threshold}
"""

SQL_TABLES_SQL = f"""
SELECT ride_id, taxi_id, driver_id, is_start, start_lon, start_lat, end_lon, end_lat, passenger_cnt, {g.EVENT_TIME} AS event_time
FROM taxi_rides
"""

FARES_IN_AREA_SQL = f"""
SELECT f.ride_id, f.driver_id, f.total_fare FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id
WHERE {g.in_box('r.start_lon', 'r.start_lat')} AND {g.in_box('r.end_lon', 'r.end_lat')}
"""


def sql_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return sql_tables(spark, tables.rides(spark, base), tables.fares(spark, base))


def fares_in_area(spark: SparkSession, base: str) -> DataFrame:
    sql_tables(spark, tables.rides(spark, base), tables.fares(spark, base))
    return spark.sql(FARES_IN_AREA_QUERY)


def popular_places_sql(spark: SparkSession, base: str, threshold: int = 20, delay: str = "60 seconds") -> DataFrame:
    """The hot-spot count as SQL over the registered ride table (counts above ``threshold``).

    Rows that arrive behind the disorder bound are left out of the table first, as the
    streaming table would leave them out.
    """
    rides = tables.rides(spark, base)
    kept = drop_late(rides, "arrival_time", ride_event_time(), delay)
    sql_tables(spark, rides, tables.fares(spark, base))
    ride_table(kept).createOrReplaceTempView(ON_TIME_RIDES_VIEW)
    return spark.sql(POPULAR_PLACES_QUERY.format(view=ON_TIME_RIDES_VIEW, threshold=threshold))


def popular_places_from_topic(spark: SparkSession, base: str, threshold: int = 20, delay: str = "60 seconds") -> DataFrame:
    """Hot spots from ride messages (the ride feed's lines in order), with no geofence.

    Messages that do not decode are skipped; the disorder bound applies in message order.
    """
    lines = tables.feed(spark, base, "rides").select("line_id", "line")
    return places_from_messages(lines, threshold, delay).select("lon", "lat", "window_end", "is_start", "cnt")


def places_from_messages(messages: DataFrame, threshold: int = 20, delay: str = "60 seconds") -> DataFrame:
    """Decode stored ride messages (``line_id`` for order, ``line`` text) and count hot spots.

    ``streaming.live.follow_places`` does the same for messages as they come, such as those of ``read_topic``.
    """
    from fleetstream.operators.windows import popular_places

    rides = stored(feeds.valid(feeds.parse_rides(messages), feeds.RIDE_OUT), "ride_messages")
    kept = drop_late(rides, "line_id", ride_event_time(), delay)
    return popular_places(kept, threshold=threshold, geofence=False)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "cleansedRides") -> DataFrame:
    """Ride messages from a Kafka topic from the earliest offset, as (``line_id``, ``line``)."""
    raw = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic).option("startingOffsets", "earliest").load()
    )
    # Offsets repeat across partitions. The time a message was appended orders them all; where several
    # share a millisecond, the offset's last digits keep the order within a partition.
    order = F.unix_millis("timestamp") * 100_000 + F.col("offset") % 100_000
    return raw.select(order.alias("line_id"), F.col("value").cast("string").alias("line"))


def _from_topic_sql() -> str:
    from fleetstream.plans.feeds import INGEST_RIDES_SQL

    ev = f"SELECT r.*, {g.EVENT_TIME} AS event_time FROM ({INGEST_RIDES_SQL}) r"
    seen = f"SELECT e.*, max(event_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ({ev}) e"
    return f"""
WITH kept AS (SELECT * FROM ({seen}) s WHERE seen IS NULL OR event_time >= seen - INTERVAL 60 SECOND),
celled AS (SELECT *, {g.cell(g.EVENT_LON, g.EVENT_LAT)} AS cell FROM kept),
win AS (SELECT *, to_timestamp((floor(epoch(event_time) / 300) - o) * 300) AS window_start
        FROM celled, (SELECT unnest([0, 1, 2]) AS o) offs),
counted AS (SELECT window_start, cell, is_start, count(*) AS cnt FROM win WHERE cell IS NOT NULL GROUP BY ALL)
SELECT {g.centre_lon('cell')} AS lon, {g.centre_lat('cell')} AS lat, window_start + INTERVAL 15 MINUTE AS window_end, is_start, cnt
FROM counted WHERE cnt >= 20
"""


POPULAR_PLACES_FROM_TOPIC_SQL = _from_topic_sql()
