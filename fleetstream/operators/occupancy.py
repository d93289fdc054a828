"""How busy taxis are, and where waiting for a passenger pays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators.ordered import COARSE_TIME_SHIFT, FINE_TIME_SHIFT, running_before
from fleetstream.operators.rides import dedupe_ride_events

HOUR_US = 3_600_000_000
QUARTER_US = HOUR_US // 4


def taxi_utilization(rides: DataFrame) -> DataFrame:
    """The part of each hour in which a taxi carried passengers, by its finished rides.

    A ride counts in every hour it touches with the time that falls there; where rides of one taxi
    overlap, the time counts once. Rides that do not end after they start are left out.
    """
    ends = rides.filter(~F.col("is_start") & (F.col("end_time") > F.col("start_time")))
    spans = ends.select("taxi_id", "ride_id", F.unix_micros("start_time").alias("a"), F.unix_micros("end_time").alias("b"))
    hours = F.sequence(F.floor(F.col("a") / HOUR_US), F.floor((F.col("b") - 1) / HOUR_US))
    pieces = spans.withColumn("hour", F.explode(hours)).select(
        "taxi_id", "hour", "ride_id", F.greatest("a", F.col("hour") * HOUR_US).alias("low"), F.least("b", (F.col("hour") + 1) * HOUR_US).alias("high")
    )
    stretches = pieces.groupBy("taxi_id", "hour", "low").agg(F.max("high").alias("high"))
    fine, coarse = F.shiftright("low", FINE_TIME_SHIFT), F.shiftright("low", COARSE_TIME_SHIFT)
    stretches = running_before(stretches, ["taxi_id", "hour"], [F.col("low")], fine, coarse, {"reached": ("max", F.col("high"))})
    # What an earlier ride has covered already does not count again.
    fresh = F.greatest(F.lit(0), F.col("high") - F.greatest("low", "reached"))
    occupied = stretches.groupBy("taxi_id", "hour").agg(F.floor(F.sum(fresh) / 1000).alias("occupied_ms"))
    counts = pieces.groupBy("taxi_id", "hour").agg(F.countDistinct("ride_id").alias("rides"))
    return occupied.join(counts, ["taxi_id", "hour"]).select(
        "taxi_id", F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"), "occupied_ms",
        (F.col("occupied_ms") / 3_600_000.0).alias("share"), "rides",
    )


def _next_quarter(time: F.Column) -> F.Column:
    """The first quarter hour after ``time``, as a number."""
    return F.floor(F.unix_micros(time) / QUARTER_US) + 1


def _city_cell(lon: str, lat: str) -> F.Column:
    return F.when(geo.in_box(lon, lat), geo.cell_id(lon, lat))


def profitable_areas(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """For each quarter hour and grid cell: the median fare of trips from it per empty taxi in it.

    The median is taken over rides that ended in the quarter hour before and started in the cell. A
    taxi is empty there if its latest event is a drop-off in the cell at most half an hour ago. That
    event lies within the half hour, so each event only takes part at the two quarter hours after it
    and no taxi's whole history is looked at. Cells that lack either figure are left out.
    """
    events = dedupe_ride_events(rides, ["ride_id", "is_start", "taxi_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat"])
    paid = fares.groupBy("ride_id").agg(F.max_by("total_fare", "arrival_time").cast("double").alias("total_fare"))
    ends = events.filter(~F.col("is_start"))
    trips = ends.select("ride_id", _next_quarter(F.col("end_time")).alias("quarter"), _city_cell("start_lon", "start_lat").alias("cell"))
    earned = (
        trips.filter("cell is not null").join(paid.filter("total_fare is not null"), "ride_id")
        .groupBy("quarter", "cell").agg(F.median("total_fare").alias("earned"))
    )
    time = ride_event_time()
    later = F.struct(time, ~F.col("is_start"), -F.col("ride_id"))
    quarters = F.array(_next_quarter(time), _next_quarter(time) + 1)
    waiting = F.when(~F.col("is_start"), _city_cell("end_lon", "end_lat"))
    latest = (
        events.select("taxi_id", F.explode(quarters).alias("quarter"), later.alias("order"), waiting.alias("cell"))
        .groupBy("taxi_id", "quarter").agg(F.max(F.struct("order", "cell")).alias("latest"))
    )
    empty = latest.select("quarter", "latest.cell").filter("cell is not null").groupBy("quarter", "cell").agg(F.count("*").alias("empty_taxis"))
    return earned.join(empty, ["quarter", "cell"]).select(
        F.timestamp_micros(F.col("quarter") * QUARTER_US).alias("t"), "cell", "earned", "empty_taxis", (F.col("earned") / F.col("empty_taxis")).alias("profitability")
    )
