"""The grid-square nearest-taxi search against a brute-force answer on built rows,
including far requests, repeated positions and ties."""

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetstream.operators.nearest import nearest_taxi, nearest_taxi_updates

T0 = dt.datetime(2025, 3, 3)
RIDE_SCHEMA = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
               "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp")
REQ_SCHEMA = "query_id long, issued_at timestamp, kind string, lon float, lat float, minutes int, command string"


def _km(qlon, qlat, lon, lat):
    import math

    import numpy as np

    f = np.float32
    dlat = float(f(qlat) - f(lat))
    dlon = float(f(qlon) - f(lon)) * math.cos(float(f(lat)))
    return 110.25 * math.sqrt(dlat * dlat + dlon * dlon)


def _data(spark, seed, n=400, span=600):
    rnd = random.Random(seed)
    spots = [(-73.9857, 40.7484), (-73.9776, 40.7614), (-73.78, 40.64), (0.0, 0.0)]
    rides, ends = [], []
    for i in range(n):
        lon, lat = rnd.choice(spots) if rnd.random() < 0.3 else (rnd.uniform(-74.05, -73.7), rnd.uniform(40.5, 41.0))
        t = T0 + dt.timedelta(seconds=rnd.randint(0, span * 60))
        taxi = rnd.randint(1, 20)
        rides.append((i, False, t - dt.timedelta(minutes=10), t, -73.9, 40.7, lon, lat, 1, taxi, taxi, t))
        ends.append((i, taxi, t, lon, lat))
    reqs = []
    for q in range(40):
        lon, lat = (0.0, 40.7) if q % 10 == 0 else (rnd.uniform(-74.1, -73.6), rnd.uniform(40.4, 41.1))
        reqs.append((q, T0 + dt.timedelta(seconds=rnd.randint(0, (span + 20) * 60)), "nearest", lon, lat, None, None))
    return spark.createDataFrame(rides, RIDE_SCHEMA), spark.createDataFrame(reqs, REQ_SCHEMA), ends, reqs


def test_nearest_matches_brute_force(spark):
    for seed in (1, 2):
        rides, reqs, ends, req_rows = _data(spark, seed)
        got = {r.query_id: (r.taxi_id, r.ride_id, round(r.km, 9)) for r in nearest_taxi(spark, rides, reqs).collect()}
        want = {}
        for q, at, _, qlon, qlat, _, _ in req_rows:
            cands = [(_km(qlon, qlat, lon, lat), t, taxi, rid) for rid, taxi, t, lon, lat in ends if t >= at]
            if cands:
                km, _, taxi, rid = min(cands)
                want[q] = (taxi, rid, round(km, 9))
        assert got == want


def test_crowded_ends_are_not_stored_once_per_request(spark, monkeypatch):
    """Made-up ENDs and requests that all lie within one street corner."""
    place = lambda seed: [(F.lit(start) + F.rand(seed + i) * 0.002).cast("float") for i, start in enumerate((-73.98, 40.75))]
    lon, lat = place(1)
    rides = spark.range(2000).select(
        F.col("id").alias("ride_id"), F.col("id").alias("taxi_id"), F.lit(False).alias("is_start"), F.lit(T0).alias("end_time"), lon.alias("end_lon"), lat.alias("end_lat"))
    lon, lat = place(7)
    asked = spark.range(100).select(F.col("id").alias("query_id"), F.lit("nearest").alias("kind"), F.lit(T0).alias("issued_at"), lon.alias("lon"), lat.alias("lat"))
    written, write = [], DataFrameWriter.parquet

    def counted(self, path, *args, **options):
        write(self, path, *args, **options)
        written.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    assert nearest_taxi(spark, rides, asked).count() == 100
    assert sum(written) < 20_000


@pytest.mark.parametrize("n,span", [(400, 600), (3000, 30)])
def test_updates_match_brute_force(spark, n, span):
    rides, reqs, ends, req_rows = _data(spark, 3, n, span)
    got = sorted((r.query_id, r.seq, r.ride_id) for r in nearest_taxi_updates(rides, reqs).collect())
    want = []
    for q, at, _, qlon, qlat, _, _ in req_rows:
        if qlon == 0:
            continue
        cands = sorted((t, rid, _km(qlon, qlat, lon, lat)) for rid, taxi, t, lon, lat in ends
                       if at <= t < at + dt.timedelta(minutes=15))
        best, seq = None, 0
        for t, rid, km in cands:
            if best is None or km < best:
                best, seq = km, seq + 1
                want.append((q, seq, rid))
    assert got == sorted(want)
