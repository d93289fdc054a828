import datetime as dt

from pyspark.sql import functions as F

from fleetstream.operators import windows
from fleetstream.plans import tips
from tests.conftest import data_dir
from tests.oracle import assert_same

T0 = dt.datetime(2000, 1, 1)


def _fares(spark, rows):
    data = [(0, 0, d, T0 + dt.timedelta(minutes=m), "CARD", float(tip), 0.0, 0.0) for d, m, tip in rows]
    return spark.createDataFrame(
        data, "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, tolls float, total_fare float"
    )


def _as_minutes(rows):
    return sorted(((r.window_end - T0).total_seconds() / 60, r.driver_id, r.tips) for r in rows)


def test_top_driver_single_fare(spark):
    out = windows.hourly_top_driver(_fares(spark, [(1, 0, 1)])).collect()
    assert _as_minutes(out) == [(60, 1, 1.0)]


def test_top_driver_two_hours(spark):
    out = windows.hourly_top_driver(_fares(spark, [(1, 0, 1), (1, 15, 5), (1, 90, 10)])).collect()
    assert _as_minutes(out) == [(60, 1, 6.0), (120, 1, 10.0)]


def test_top_driver_competition(spark):
    out = windows.hourly_top_driver(_fares(spark, [(1, 0, 1), (1, 15, 5), (1, 90, 10), (2, 90, 20)])).collect()
    assert _as_minutes(out) == [(60, 1, 6.0), (120, 2, 20.0)]


def test_top_driver_tie_goes_to_smaller_id(spark):
    out = windows.hourly_top_driver(_fares(spark, [(7, 0, 2), (3, 5, 2)])).collect()
    assert _as_minutes(out) == [(60, 3, 2.0)]


def test_hourly_tips_matches_sql(spark):
    base = data_dir()
    assert_same(tips.hourly_tips(spark, base), base, tips.HOURLY_TIPS_SQL)


def test_hourly_top_driver_matches_sql(spark):
    base = data_dir()
    assert_same(tips.hourly_top_driver(spark, base), base, tips.HOURLY_TOP_DRIVER_SQL)


def test_hourly_tips_law(spark):
    base = data_dir()
    df = tips.hourly_tips(spark, base)
    total = df.agg(F.sum("tips")).first()[0]
    want = spark.read.parquet(f"{base}/taxi_fares.parquet").agg(F.sum(F.coalesce("tip", F.lit(0.0)))).first()[0]
    assert abs(total - want) < 1e-6
