"""Boundary cases of the formulas and command handling, on built rows."""

import datetime as dt
import math

from fleetstream.functions import geo
from fleetstream.operators import rides as ride_ops

T0 = dt.datetime(2025, 3, 3)


def test_degrees_fed_to_cos_by_default_and_radians_on_request(spark):
    df = spark.createDataFrame([(-73.99, 40.75, -73.98, 40.76)], "a float, b float, c float, d float")
    row = df.select(geo.distance_km("a", "b", "c", "d").alias("deg"), geo.distance_km("a", "b", "c", "d", radians=True).alias("rad")).first()
    lat2 = float(spark.createDataFrame([(40.76,)], "x float").first().x)
    dlat = float(spark.createDataFrame([(40.75,)], "x float").first().x) - lat2
    dlon = float(spark.createDataFrame([(-73.99,)], "x float").first().x) - float(spark.createDataFrame([(-73.98,)], "x float").first().x)
    assert math.isclose(row.deg, 110.25 * math.sqrt(dlat**2 + (dlon * math.cos(lat2)) ** 2), rel_tol=1e-6)
    assert math.isclose(row.rad, 110.25 * math.sqrt(dlat**2 + (dlon * math.cos(math.radians(lat2))) ** 2), rel_tol=1e-6)
    assert row.deg != row.rad


def test_box_rejects_nan_null_and_float_edges(spark):
    df = spark.createDataFrame([(float("nan"), 40.7), (None, 40.7), (-74.05, 40.7), (-73.7, 40.7), (-73.9, 40.5), (-73.9, 41.0)],
                               "lon float, lat float")
    got = [r.ok for r in df.select(geo.in_box("lon", "lat").alias("ok")).collect()]
    # As FLOAT, both longitude bounds widen to values just outside the box; 40.5 and 41.0 are exact.
    assert got == [False, False, False, False, True, True]


def test_latest_event_end_beats_start_at_equal_times(spark):
    schema = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
              "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp")
    t = T0 + dt.timedelta(minutes=5)
    rows = [(2, True, t, dt.datetime(1970, 1, 1), 0.0, 0.0, 0.0, 0.0, 1, 1, 1, t),
            (1, False, T0, t, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, t + dt.timedelta(seconds=1))]
    got = ride_ops.latest_ride_per_taxi(spark.createDataFrame(rows, schema)).first()
    assert (got.ride_id, got.is_start) == (1, False)
