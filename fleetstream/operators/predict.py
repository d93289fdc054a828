"""Travel-time prediction: a no-intercept regression of minutes on distance per
(destination cell, direction sector), learned online from finished rides.

The model of a key is three running numbers, ``sum(x*y)``, ``sum(x*x)`` and ``n``, so the
batch form is a running sum over earlier END events (bounded per key, see :mod:`.ordered`)
and the streaming form keeps those three numbers as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import ride_event_time, time_diff_ms
from fleetstream.operators.ordered import running_before, time_buckets
from fleetstream.operators.rides import dedupe_ride_events, finished_rides


def with_model_key(rides: DataFrame) -> DataFrame:
    """Add the model key (end cell, sector) and the distance ``x`` of each ride event."""
    d = geo.direction("start_lon", "start_lat", "end_lon", "end_lat")
    return rides.withColumns({
        "cell": geo.cell_id("end_lon", "end_lat"),
        "sector": geo.sector(d),
        "x": geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat"),
    })


def minutes_y() -> F.Column:
    return time_diff_ms("start_time", "end_time") / 60000.0


def travel_time_model(rides: DataFrame) -> DataFrame:
    """The final model: per key the sample count and slope ``sum(xy) / sum(xx)``."""
    cols = ["ride_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat"]
    ends = with_model_key(finished_rides(rides.filter(geo.trip_in_box()), cols))
    ends = ends.withColumn("y", minutes_y())
    m = ends.groupBy("cell", "sector").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx"))
    return m.select("cell", "sector", "n", slope.alias("slope"))


def predict_value(x: F.Column, sxy: F.Column, sxx: F.Column, n: F.Column) -> F.Column:
    """``trunc(x * sxy / sxx)``, or -1 when fewer than two samples or ``sxx`` is 0."""
    ok = (n >= 2) & (sxx != 0)
    return F.when(ok, (x * sxy / sxx).cast("int")).otherwise(F.lit(-1))


def travel_time_prediction(rides: DataFrame) -> DataFrame:
    """Predicted minutes for each START from the ENDs of its key before it.

    Events are taken by (event time, START first, ride id), so no ride is predicted from
    its own outcome.
    """
    cols = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat"]
    ev = with_model_key(dedupe_ride_events(rides.filter(geo.trip_in_box()), cols))
    ev = ev.withColumns({"event_time": ride_event_time(), "y": minutes_y()})
    train = ~F.col("is_start")
    fine, coarse = time_buckets(F.col("event_time"))
    ev = running_before(
        ev, ["cell", "sector"], [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id")], fine, coarse,
        {
            "sxy": ("sum", F.when(train, F.col("x") * F.col("y")).otherwise(F.lit(0.0))),
            "sxx": ("sum", F.when(train, F.col("x") * F.col("x")).otherwise(F.lit(0.0))),
            "n": ("sum", F.when(train, F.lit(1)).otherwise(F.lit(0))),
        },
    )
    starts = ev.filter(F.col("is_start"))
    return starts.select("ride_id", predict_value(F.col("x"), F.col("sxy"), F.col("sxx"), F.col("n")).alias("minutes"))


def travel_time_accuracy(rides: DataFrame) -> DataFrame:
    """Per day of pickup: how many rides were predicted, and how far predictions were from the real minutes.

    Rides without an END or without a prediction count in ``rides`` only. A positive ``mean_error``
    means that predictions were too long.
    """
    events = ["ride_id", "is_start", "start_time", "end_time"]
    starts = dedupe_ride_events(rides.filter(F.col("is_start") & geo.trip_in_box()), events).select("ride_id", F.to_date("start_time").alias("day"))
    ends = dedupe_ride_events(rides.filter(~F.col("is_start")), events).select("ride_id", minutes_y().alias("actual"))
    both = travel_time_prediction(rides).join(starts, "ride_id").join(ends, "ride_id", "left")
    error = F.when(F.col("minutes") != -1, F.col("minutes") - F.col("actual"))
    return both.withColumn("error", error).groupBy("day").agg(
        F.count("*").alias("rides"), F.count("error").alias("scored"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error")
    )
