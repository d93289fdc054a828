"""Row-level ride jobs: cleansing, de-duplication, grid cells, geometry and simple counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import ride_event_time, time_diff_ms


def cleanse_rides(rides: DataFrame) -> DataFrame:
    """Keep ride events whose pickup and drop-off both lie in the city box."""
    return rides.filter(geo.trip_in_box())


def _first_by(df: DataFrame, keys: list[str], cols: list[str], order, latest: bool = False) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    return df.groupBy(*keys).agg(pick(F.struct(*cols), order).alias("_r")).select("_r.*")


def dedupe_ride_events(rides: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (ride_id, is_start): the earliest arrival of each event.

    ``cols`` limits the columns carried (the keys are always kept).
    """
    keep = list(cols or rides.columns)
    keep = [c for c in ("ride_id", "is_start") if c not in keep] + keep
    return _first_by(rides, ["ride_id", "is_start"], keep, F.col("arrival_time"))


def dedupe_fares(fares: DataFrame) -> DataFrame:
    """One fare per ride: the latest arrival, since a later fare replaces an earlier one."""
    cols = [c for c in fares.columns]
    return _first_by(fares, ["ride_id"], cols, F.col("arrival_time"), latest=True)


def first_fare_per_ride(fares: DataFrame) -> DataFrame:
    """One fare per ride: the earliest arrival."""
    return _first_by(fares, ["ride_id"], list(fares.columns), F.col("arrival_time"))


def finished_rides(rides: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """END rows, one per ride (repeats are equal apart from arrival time; the earliest arrival wins).

    ``cols`` limits the columns carried, so the scan reads only those.
    """
    ends = rides.filter(~F.col("is_start"))
    keep = [c for c in (cols or ends.columns) if c != "arrival_time"]
    if "ride_id" not in keep:
        keep = ["ride_id", *keep]
    if "arrival_time" not in ends.columns:
        return ends.select(*keep).dropDuplicates(["ride_id"])
    return _first_by(ends, ["ride_id"], keep, F.col("arrival_time"))


def assign_grid_cells(rides: DataFrame) -> DataFrame:
    """Grid cell and cell centre of each event: pickup for START, drop-off for END."""
    cell = geo.cell_id(geo.event_lon(), geo.event_lat())
    return rides.select(
        "ride_id", "is_start", ride_event_time().alias("event_time"), "arrival_time", cell.alias("cell")
    ).withColumns({"cell_lon": geo.cell_centre_lon("cell"), "cell_lat": geo.cell_centre_lat("cell")})


def trip_geometry(rides: DataFrame, radians: bool = False) -> DataFrame:
    """Straight-line distance, heading and 45-degree sector of each finished trip."""
    ends = finished_rides(rides, ["ride_id", "start_lon", "start_lat", "end_lon", "end_lat"])
    d = geo.direction("start_lon", "start_lat", "end_lon", "end_lat", radians)
    return ends.select(
        "ride_id",
        geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat", radians).alias("distance_km"),
        d.alias("direction"),
    ).withColumn("sector", geo.sector("direction"))


def trip_durations(rides: DataFrame) -> DataFrame:
    """Signed duration of each finished ride in milliseconds and minutes."""
    ends = finished_rides(rides, ["ride_id", "start_time", "end_time"])
    ms = time_diff_ms("start_time", "end_time")
    return ends.select("ride_id", ms.alias("duration_ms")).withColumn("minutes", F.col("duration_ms") / 60000.0)


def ride_counts(rides: DataFrame) -> DataFrame:
    """Number of ride events per driver; a finished ride counts twice."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))


def latest_ride_per_taxi(rides: DataFrame, as_of=None) -> DataFrame:
    """Each taxi's newest event by event time; END beats START at equal times, then the smaller
    ride id, then the earlier arrival (an equal event arriving later never replaces it)."""
    df = rides.withColumn("event_time", ride_event_time())
    if as_of is not None:
        df = df.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    cols = ["ride_id", "is_start", "event_time", "start_time", "end_time", "start_lon", "start_lat",
            "end_lon", "end_lat", "passenger_cnt", "driver_id"]
    rank = F.struct(F.col("event_time"), ~F.col("is_start"), -F.col("ride_id"), -F.unix_micros("arrival_time"))
    return df.groupBy("taxi_id").agg(F.max_by(F.struct(*cols), rank).alias("_r")).select("taxi_id", "_r.*")


def duration_by_passengers(rides: DataFrame) -> DataFrame:
    """Mean signed duration of END rows by party size; null forms its own group."""
    ends = rides.filter(~F.col("is_start"))
    return ends.groupBy("passenger_cnt").agg(F.avg(time_diff_ms("start_time", "end_time")).alias("avg_ms"))


__all__ = [
    "cleanse_rides", "dedupe_ride_events", "dedupe_fares", "first_fare_per_ride",
    "finished_rides", "assign_grid_cells", "trip_geometry", "trip_durations", "ride_counts",
    "latest_ride_per_taxi", "duration_by_passengers",
]
