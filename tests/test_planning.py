"""Hotspots, forecasts and statements against brute force, and the laws they keep."""

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetstream.operators import pickups, statements
from fleetstream.plans import planning
from fleetstream.session import Scratch
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def brute_hotspots(points: pd.DataFrame) -> list[tuple]:
    """Hotspots found by comparing every pickup with every other."""
    lon, lat, ids = (points[c].to_numpy() for c in ("lon", "lat", "ride_id"))
    near = lambda i: 110.25 * np.sqrt((lat[i] - lat) ** 2 + (0.7576 * (lon[i] - lon)) ** 2) <= 0.1
    dense = np.array([near(i).sum() * 100 >= len(ids) for i in range(len(ids))], bool)
    left, found = set(np.flatnonzero(dense)), []
    while left:
        spot, todo = [], [left.pop()]
        while todo:
            i = todo.pop()
            spot.append(i)
            new = left & set(np.flatnonzero(near(i) & dense))
            left -= new
            todo += new
        found.append((ids[spot].min(), len(spot), len(spot) / len(ids), lon[spot].mean(), lat[spot].mean()))
    return sorted(found)


def assert_hotspots(found, points):
    rows, want = sorted(map(tuple, found.select("first_ride_id", "pickups", "share", "lon", "lat").collect())), brute_hotspots(points)
    assert len(rows) == len(want) and np.allclose(np.array(rows, float), np.array(want, float), rtol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hotspots(spark, folder):
    assert_hotspots(planning.pickup_hotspots(spark, data_dir(folder)), duck(data_dir(folder), planning.CITY_PICKUPS_SQL))


def test_hotspots_of_long_and_thin_shapes(spark):
    """Made-up pickups: two streets, loose ones all over, and many at one point."""
    rng = np.random.default_rng(5)
    street = np.linspace(0, 0.02, 900)
    lon = np.concatenate([-73.98 + street, -73.95 + 0 * street, rng.uniform(-74, -73.8, 300), np.full(60, -73.9)])
    lat = np.concatenate([40.7 + street / 2, 40.75 + street, rng.uniform(40.6, 40.9, 300), np.full(60, 40.65)])
    when = dt.datetime(2025, 3, 3)
    points = pd.DataFrame({"ride_id": rng.permutation(len(lon)), "start_lon": lon.astype("float32"), "start_lat": lat.astype("float32")})
    rides = spark.createDataFrame(points).withColumns({"is_start": F.lit(True), "start_time": F.lit(when), "arrival_time": F.lit(when)})
    found = pickups.pickup_hotspots(rides.unionByName(rides.limit(50)), Scratch(spark, "hotspots"))
    assert found.count() >= 2
    assert_hotspots(found, points.astype({"start_lon": float, "start_lat": float}).rename(columns={"start_lon": "lon", "start_lat": "lat"}))
    assert pickups.pickup_hotspots(rides.limit(0), Scratch(spark, "hotspots")).count() == 0


def test_dense_points_equal_brute_force():
    """Made-up pickups around one corner, some of them at one point."""
    rng = np.random.default_rng(3)
    place = lambda centre: rng.normal(centre, 0.001, 3000).astype("float32").astype(float)
    points = pd.DataFrame({"lon": place(-73.98), "lat": place(40.75)}).drop_duplicates()
    points["n"], points["open"] = rng.integers(1, 4, len(points)), rng.random(len(points)) < 0.7
    lon, lat, n = (points[c].to_numpy() for c in ("lon", "lat", "n"))
    within = np.array([n[110.25 * np.sqrt((lat[i] - lat) ** 2 + (0.7576 * (lon[i] - lon)) ** 2) <= 0.1].sum() for i in range(len(n))])
    for least in np.quantile(within, [0.2, 0.5, 0.9]):
        assert (pickups._open_and_dense(points, 0.1, least) == (points["open"] & (within >= least))).all()


def test_no_copies_of_points_pass_through_the_driver(spark, monkeypatch):
    rides, plans = spark.read.parquet(f"{data_dir('sf0.01')}/taxi_rides.parquet"), []
    collect = type(rides).collect
    monkeypatch.setattr(type(rides), "collect", lambda self: plans.append(self._jdf.queryExecution().sparkPlan().toString()) or collect(self))
    pickups.pickup_hotspots(rides, Scratch(spark, "hotspots"))
    joins = [plan for plan in plans if "Join" in plan]
    assert joins and not any("Broadcast" in plan for plan in joins)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast(spark, folder):
    got = planning.demand_forecast(spark, data_dir(folder)).toPandas()
    taken = duck(data_dir(folder), planning.CITY_PICKUPS_SQL)
    taken["zone"] = np.floor((74.05 - taken.lon.abs()) / 0.014) + 25 * np.floor((41 - taken.lat) / 0.0125)
    taken["start_time"] = taken.start_time.dt.tz_convert("UTC").dt.tz_localize(None)
    taken["day"], taken["hour_start"] = taken.start_time.dt.floor("D"), taken.start_time.dt.floor("h")
    days, since = sorted(taken.day.unique()), taken.groupby("zone").day.min()
    counts = taken.groupby(["zone", "hour_start"]).size().to_dict()
    want = {(z, d + pd.Timedelta(hours=h)): k for z, first in since.items() for k, d in enumerate(days) if k >= 7 and d > first for h in range(24)}
    assert {(r.zone, r.hour_start) for r in got.itertuples()} == set(want) and len(got) == len(want)
    assert all(r.rides == counts.get((r.zone, r.hour_start), 0) for r in got.itertuples())
    before = lambda r: counts.get((r.zone, days[want[r.zone, r.hour_start] - 1] + pd.Timedelta(hours=r.hour_start.hour)), 0)
    repeated = np.array([before(r) for r in got.itertuples()])
    assert np.isfinite(got.forecast).all() and (got.forecast >= 0).all()
    ratio = ((got.forecast - got.rides) ** 2).sum() / ((repeated - got.rides) ** 2).sum()
    print("squared error against repeating the day before:", ratio)
    assert ratio <= 0.7


def test_later_pickups_change_no_forecast(spark):
    rides = spark.read.parquet(f"{data_dir('sf0.01')}/taxi_rides.parquet")
    day = F.lit("2025-03-14").cast("timestamp")
    upto = lambda rows: {(r.zone, r.hour_start): r.forecast for r in pickups.demand_forecast(rows).filter(F.col("hour_start") < day).collect()}
    whole, part = upto(rides), upto(rides.filter(F.col("start_time") < day))
    assert whole and whole == pytest.approx(part)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements(spark, folder):
    assert_same(planning.driver_statements(spark, data_dir(folder)), data_dir(folder), planning.DRIVER_STATEMENTS_SQL)


def test_statements_issued_day_by_day_stay_as_they_are(spark):
    base, path = data_dir("sf0.01"), tempfile.mkdtemp(prefix="statements-")
    fares = spark.read.parquet(f"{base}/taxi_fares.parquet")
    seen = []
    for day in (dt.date(2025, 3, 5), dt.date(2025, 3, 6), dt.date(2025, 3, 6), None):
        arrived = fares if day is None else fares.filter(F.to_date("arrival_time") <= F.lit(day))
        statements.issue_statements(arrived, path, day)
        now = {tuple(row) for row in statements.driver_statements(spark, path).collect()}
        assert now >= set(seen)
        seen = now
    assert_same(statements.driver_statements(spark, path), base, planning.DRIVER_STATEMENTS_SQL)
