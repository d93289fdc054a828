"""Small worked cases for the windowed, joined and request-driven operators."""

import datetime as dt

from fleetstream.functions import geo
from fleetstream.operators import  windows

T0 = dt.datetime(2000, 1, 1)
PENN = (-73.9947, 40.750626)
MOMA = (-73.9776, 40.7614)
RIDE_SCHEMA = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
               "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp")
DUMMY_END = dt.datetime(1970, 1, 1)


def _m(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _ride(rid, is_start, start, end, a, b, taxi=1):
    own = start if is_start else end
    return (rid, is_start, start, end if not is_start else DUMMY_END, *a, *b, 1, taxi, rid, own)


def test_cells_of_known_places(spark):
    df = spark.createDataFrame([PENN, MOMA], "lon float, lat float").select(
        geo.cell_id("lon", "lat").alias("c")).withColumns({"x": geo.cell_centre_lon("c"), "y": geo.cell_centre_lat("c")})
    rows = df.collect()
    assert [r.c for r in rows] == [49789, 47551]
    assert abs(rows[0].x - PENN[0]) < 1e-4 and abs(rows[0].y - PENN[1]) < 1e-6
    assert abs(rows[1].x - (-73.9779)) < 1e-4 and abs(rows[1].y - 40.761875) < 1e-6


def test_popular_places_sliding_counts(spark):
    rows = [_ride(i, True, _m(m), None, PENN, PENN) for i, m in [(1, 0), (2, 6), (3, 14)]]
    rows += [_ride(i, False, _m(m), _m(15), PENN, MOMA) for i, m in [(1, 0), (2, 6), (3, 14)]]
    out = windows.popular_places(spark.createDataFrame(rows, RIDE_SCHEMA), threshold=2).collect()
    got = sorted((r.is_start, (r.window_end - T0).total_seconds() / 60, r.cnt) for r in out)
    assert got == [(False, 20, 3), (False, 25, 3), (False, 30, 3), (True, 10, 2), (True, 15, 3), (True, 20, 2)]


def _fares(spark, ids, arrivals=None):
    arrivals = arrivals or [T0] * len(ids)
    return spark.createDataFrame(
        [(i, 1, i, T0, "CARD", 0.0, 0.0, 0.0, a) for i, a in zip(ids, arrivals)],
        "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, tolls float, total_fare float, arrival_time timestamp",
    )


def _starts(spark, ids):
    return spark.createDataFrame([(i, True, T0, DUMMY_END, 0.0, 0.0, 0.0, 0.0, 1, 1, i, T0) for i in ids], RIDE_SCHEMA)


def _ms(v):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def _rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id long, issued_at timestamp, predicate string")
