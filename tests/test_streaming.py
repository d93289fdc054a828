"""Streaming forms against their batch forms, including stops and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetstream.operators import patterns, predict, rides as ride_ops
from fleetstream.streaming import jobs, live
from fleetstream.streaming.runner import drain, stream_parquet
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _split_by_time(df, col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``folder``, ordered by ``col``."""
    bounds = df.approxQuantile(col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.filter(F.col(col) >= lo)
        if hi is not None:
            part = part.filter(F.col(col) < hi)
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_prediction_stream_with_restart_equals_batch(spark):
    base = data_dir()
    rides = spark.read.parquet(f"{base}/taxi_rides.parquet")
    src = tempfile.mkdtemp(prefix="pred-src-")
    staged = rides.withColumn("_us", F.unix_micros(F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))).cast("double"))
    parts = tempfile.mkdtemp(prefix="pred-parts-")
    _split_by_time(staged, "_us", 3, parts)
    run = tempfile.mkdtemp(prefix="pred-run-")
    out, state, ckpt = (os.path.join(run, n) for n in ("out", "state", "ckpt"))
    for i in range(3):
        os.rename(os.path.join(parts, f"part-{i}"), os.path.join(src, f"part-{i}"))
        stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
        jobs.run_prediction(stream.drop("_us"), out, state, ckpt)
    got = spark_rows(jobs.predictions(spark, out), ["ride_id", "minutes"])
    want = spark_rows(predict.travel_time_prediction(rides), ["ride_id", "minutes"])
    assert got == want


def test_latest_table_matches_batch_after_batches_and_replay(spark):
    base = data_dir()
    rides = spark.read.parquet(f"{base}/taxi_rides.parquet")
    src, run = tempfile.mkdtemp(prefix="latest-src-"), tempfile.mkdtemp(prefix="latest-run-")
    staged = rides.withColumn("_a", F.unix_micros("arrival_time").cast("double"))
    _split_by_time(staged, "_a", 3, src)
    table, ckpt = os.path.join(run, "table"), os.path.join(run, "ckpt")
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*")).drop("_a")
    jobs.maintain_latest_rides(stream, table, ckpt)
    # Replaying the last batch rewrites its version with the same rows.
    last = max(jobs._versions(spark, table))
    jobs.upsert_latest(table)(rides.filter(F.lit(False)), last + 1)
    cols = jobs.LATEST_COLUMNS
    got = spark_rows(jobs.latest_table(spark, table), cols)
    want = spark_rows(ride_ops.latest_ride_per_taxi(rides), cols)
    assert got == want


T0 = dt.datetime(2000, 1, 1)
RIDE_SCHEMA = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
               "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long")
PENN = (-73.9947, 40.750626)


def _ride(rid, is_start, start_min, end_min):
    end = T0 + dt.timedelta(minutes=end_min) if end_min is not None else dt.datetime(1970, 1, 1)
    return (rid, is_start, T0 + dt.timedelta(minutes=start_min), end, *PENN, *PENN, 1, 1, 1)


def _alerts_via_stream(spark, rows):
    """Run the alert job over ``rows`` in one batch each, then over a ride far in the future, which makes all alerts due."""
    src, run = tempfile.mkdtemp(prefix="alert-src-"), tempfile.mkdtemp(prefix="alert-run-")
    schema = f"{RIDE_SCHEMA}, arrival_time timestamp"
    for i, row in enumerate([*rows, _ride(999, False, 60 * 24 * 30, 60 * 24 * 30)]):
        spark.createDataFrame([(*row, T0 + dt.timedelta(hours=i))], schema).coalesce(1).write.parquet(os.path.join(src, f"p{i}"))
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
        live.follow_long_rides(stream, os.path.join(run, "out"), os.path.join(run, "ckpt"))
    return sorted(r.ride_id for r in live.long_ride_alerts(spark, os.path.join(run, "out")).collect())


def test_long_ride_cases_stream_and_batch(spark):
    cases = [
        ([_ride(1, True, 0, None), _ride(1, False, 0, 1)], []),
        ([_ride(1, False, 0, 1), _ride(1, True, 0, None)], []),
        ([_ride(1, False, 0, 1)], []),
        ([_ride(1, True, 0, None)], [1]),
        ([_ride(1, True, 0, None), _ride(1, False, 0, 180)], [1]),
        ([_ride(1, False, 0, -36 * 60), _ride(1, True, 0, None)], []),
    ]
    for rows, want in cases:
        batch = patterns.long_ride_alerts(spark.createDataFrame(rows, RIDE_SCHEMA))
        assert sorted(r.ride_id for r in batch.collect()) == want
        assert _alerts_via_stream(spark, rows) == want


def test_exactly_two_hours_differs_between_alert_and_pattern(spark):
    rows = [_ride(1, True, 0, None), _ride(1, False, 0, 120)]
    df = spark.createDataFrame(rows, RIDE_SCHEMA).withColumn("arrival_time", F.col("start_time"))
    assert patterns.long_ride_alerts(df).count() == 0
    assert patterns.long_rides_pattern(df).first().status == "timed_out"


def test_top_driver_stream_matches_batch(spark):
    from fleetstream.operators import windows

    fares = [(0, 0, d, T0 + dt.timedelta(minutes=m), "CARD", float(t), 0.0, 0.0)
             for d, m, t in [(1, 0, 1), (1, 15, 5), (1, 90, 10), (2, 90, 20), (3, 60 * 24 * 30, 0)]]
    schema = "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, tolls float, total_fare float"
    df = spark.createDataFrame(fares, schema)
    src, run = tempfile.mkdtemp(prefix="tips-src-"), tempfile.mkdtemp(prefix="tips-run-")
    df.coalesce(1).write.parquet(os.path.join(src, "a"))
    stream = spark.readStream.schema(df.schema).parquet(os.path.join(src, "*"))
    out = os.path.join(run, "out")
    drain(jobs.hourly_top_driver_stream(stream), out, os.path.join(run, "ckpt"))
    got = sorted(((r.window_end - T0).total_seconds() / 60, r.driver_id, r.tips) for r in spark.read.parquet(out).collect())
    want = sorted(((r.window_end - T0).total_seconds() / 60, r.driver_id, r.tips)
                  for r in windows.hourly_top_driver(df).collect())
    assert got == [w for w in want if w[0] < 60 * 24 * 30]
    assert got == [(60.0, 1, 6.0), (120.0, 2, 20.0)]


def test_stream_cleansing_equals_batch(spark):
    base = data_dir()
    run = tempfile.mkdtemp(prefix="clean-run-")
    stream = stream_parquet(spark, f"{base}/taxi_rides.parquet")
    drain(jobs.cleanse_stream(stream), os.path.join(run, "out"), os.path.join(run, "ckpt"))
    got = spark.read.parquet(os.path.join(run, "out"))
    want = ride_ops.cleanse_rides(spark.read.parquet(f"{base}/taxi_rides.parquet"))
    cols = want.columns
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_late_flags_across_batches_equal_batch(spark):
    from fleetstream.plans import rides as ride_jobs

    base = data_dir()
    rides = spark.read.parquet(f"{base}/taxi_rides.parquet")
    src, run = tempfile.mkdtemp(prefix="late-src-"), tempfile.mkdtemp(prefix="late-run-")
    staged = rides.withColumn("_a", F.unix_micros("arrival_time").cast("double"))
    _split_by_time(staged, "_a", 4, src)
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*")).drop("_a")
    out, state, ckpt = (os.path.join(run, n) for n in ("out", "state", "ckpt"))
    jobs.late_events_stream(stream, out, state, ckpt)
    cols = ["ride_id", "is_start", "event_time", "arrival_time", "is_late"]
    got = spark_rows(spark.read.parquet(out), cols)
    assert got == spark_rows(ride_jobs.late_events(spark, base), cols)


def test_exact_hot_spots_across_batches_equal_batch(spark):
    from fleetstream.plans import rides as ride_jobs

    base = data_dir()
    rides = spark.read.parquet(f"{base}/taxi_rides.parquet")
    src, run = tempfile.mkdtemp(prefix="places-src-"), tempfile.mkdtemp(prefix="places-run-")
    staged = rides.withColumn("_a", F.unix_micros("arrival_time").cast("double"))
    _split_by_time(staged, "_a", 3, src)
    far = dt.datetime(2030, 1, 1)
    flush = spark.createDataFrame([(10**9, True, far, dt.datetime(1970, 1, 1), -73.99, 40.75, -73.99, 40.75, 1, 1, 1, far, 0.0)],
                                  staged.schema)
    flush.write.parquet(os.path.join(src, "part-9"))
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*")).drop("_a")
    out, state, ckpt = (os.path.join(run, n) for n in ("out", "state", "ckpt"))
    jobs.popular_places_exact_stream(stream, out, state, ckpt, threshold=3)
    cols = ["lon", "lat", "window_end", "is_start", "cnt"]
    got = spark_rows(spark.read.parquet(out), cols)
    assert got == spark_rows(ride_jobs.popular_places(spark, base, threshold=3), cols)


def test_exact_top_driver_across_batches_equal_batch(spark):
    from fleetstream.plans import tips

    base = data_dir()
    fares = spark.read.parquet(f"{base}/taxi_fares.parquet")
    src, run = tempfile.mkdtemp(prefix="tips-src-"), tempfile.mkdtemp(prefix="tips-run-")
    staged = fares.withColumn("_a", F.unix_micros("arrival_time").cast("double"))
    _split_by_time(staged, "_a", 3, src)
    far = dt.datetime(2030, 1, 1)
    spark.createDataFrame([(10**9, 1, 1, far, "CARD", 0.0, 0.0, 0.0, far, 0.0)], staged.schema).write.parquet(os.path.join(src, "part-9"))
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*")).drop("_a")
    out, state, ckpt = (os.path.join(run, n) for n in ("out", "state", "ckpt"))
    jobs.hourly_top_driver_exact_stream(stream, out, state, ckpt)
    cols = ["window_end", "driver_id", "tips"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(tips.hourly_top_driver(spark, base), cols)


def test_exact_car_window_counts_across_batches_equal_batch(spark):
    from fleetstream.plans import cars as car_jobs

    base = data_dir()
    cars = spark.read.parquet(f"{base}/car_events.parquet")
    src, run = tempfile.mkdtemp(prefix="carw-src-"), tempfile.mkdtemp(prefix="carw-run-")
    staged = cars.withColumn("_a", F.unix_micros("arrival_time").cast("double"))
    _split_by_time(staged, "_a", 3, src)
    far = dt.datetime(2030, 1, 1)
    spark.createDataFrame([("flush", "flush", far, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, far, 0.0)], staged.schema).write.parquet(
        os.path.join(src, "part-9"))
    stream = spark.readStream.schema(staged.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*")).drop("_a")
    out, state, ckpt = (os.path.join(run, n) for n in ("out", "state", "ckpt"))
    jobs.car_window_counts_exact_stream(stream, out, state, ckpt)
    cols = ["window_end", "car_id", "n"]
    assert spark_rows(spark.read.parquet(out), cols) == spark_rows(car_jobs.car_window_counts(spark, base), cols)
