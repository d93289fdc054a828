"""Streaming twins against their batch forms on the regular tables and on built rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetstream.operators import rides as ride_ops, windows
from fleetstream.streaming import stateful
from fleetstream.streaming.runner import drain
from tests.conftest import data_dir
from tests.oracle import spark_rows

T0 = dt.datetime(2000, 1, 1)
RIDE_SCHEMA = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
               "end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long, arrival_time timestamp")
FARE_SCHEMA = ("ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, "
               "tolls float, total_fare float, arrival_time timestamp")


def _stream_of(spark, frames, schema):
    """Write each DataFrame in ``frames`` as its own file and read them back as a stream, one file per batch."""
    src = tempfile.mkdtemp(prefix="src-")
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(os.path.join(src, f"p{i:03d}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))


def _run(spark, stream, mode="append"):
    run = tempfile.mkdtemp(prefix="run-")
    if mode == "append":
        out = os.path.join(run, "out")
        drain(stream, out, os.path.join(run, "ckpt"))
        return spark.read.schema(stream.schema).parquet(out) if os.path.exists(out) else spark.createDataFrame([], stream.schema)
    name = "q" + os.path.basename(run).replace("-", "_")
    q = stream.writeStream.format("memory").queryName(name).outputMode(mode).option(
        "checkpointLocation", os.path.join(run, "ckpt")).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.table(name)


def test_pairing_stream_across_batches(spark):
    def ride(rid, arr):
        return (rid, True, T0, dt.datetime(1970, 1, 1), 0.0, 0.0, 0.0, 0.0, 1, 1, rid, T0 + dt.timedelta(minutes=arr))

    def fare(rid, arr, tip):
        return (rid, 1, rid, T0, "CARD", tip, 0.0, 0.0, T0 + dt.timedelta(minutes=arr))

    r_batches = [spark.createDataFrame([ride(1, 10)], RIDE_SCHEMA), spark.createDataFrame([ride(2, 30)], RIDE_SCHEMA)]
    f_batches = [spark.createDataFrame([fare(1, 1, 1.0), fare(2, 2, 2.0)], FARE_SCHEMA),
                 spark.createDataFrame([fare(1, 20, 9.0), fare(2, 25, 3.0)], FARE_SCHEMA)]
    rides = _stream_of(spark, r_batches, r_batches[0].schema)
    fares = _stream_of(spark, f_batches, f_batches[0].schema)
    got = sorted((r.ride_id, r.tip) for r in _run(spark, stateful.rides_and_fares_stream(rides, fares)).collect())
    assert got == [(1, 1.0), (2, 3.0)]


def _flush_rides(spark, minutes):
    end = T0 + dt.timedelta(minutes=minutes)
    return spark.createDataFrame([(9999, True, end, dt.datetime(1970, 1, 1), -73.99, 40.75, -73.99, 40.75, 1, 9, 9, end),
                                  (9999, False, end, end, -73.99, 40.75, -73.99, 40.75, 1, 9, 9, end)], RIDE_SCHEMA)


def _flush_fares(spark, minutes):
    end = T0 + dt.timedelta(minutes=minutes)
    return spark.createDataFrame([(9999, 9, 9, end, "CARD", 0.0, 0.0, 0.0, end)], FARE_SCHEMA)


def test_dedupe_and_counts_streams(spark):
    base = data_dir()
    rides = spark.read.parquet(f"{base}/taxi_rides.parquet")
    stream = _stream_of(spark, [rides], rides.schema)
    got = _run(spark, stateful.dedupe_ride_events_stream(stream))
    assert got.count() == rides.select("ride_id", "is_start").distinct().count()
    counts = _run(spark, stateful.ride_counts_stream(_stream_of(spark, [rides], rides.schema)), mode="update")
    assert spark_rows(counts, ["driver_id", "n"]) == spark_rows(ride_ops.ride_counts(rides), ["driver_id", "n"])


def test_popular_places_stream_equals_batch_without_late_rows(spark):
    penn, moma = (-73.9947, 40.750626), (-73.9776, 40.7614)
    rows = [(i, True, T0 + dt.timedelta(minutes=m), dt.datetime(1970, 1, 1), *penn, *penn, 1, 1, i, T0 + dt.timedelta(minutes=m))
            for i, m in [(1, 0), (2, 6), (3, 14)]]
    rows += [(i, False, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=15), *penn, *moma, 1, 1, i, T0 + dt.timedelta(minutes=15))
             for i, m in [(1, 0), (2, 6), (3, 14)]]
    df = spark.createDataFrame(rows, RIDE_SCHEMA)
    stream = _stream_of(spark, [df, _flush_rides(spark, 10_000), _flush_rides(spark, 20_000)], df.schema)
    got = _run(spark, stateful.popular_places_stream(stream, threshold=2))
    want = windows.popular_places(df, threshold=2)
    cols = ["lon", "lat", "window_end", "is_start", "cnt"]
    assert spark_rows(got.filter(F.col("window_end") < T0 + dt.timedelta(days=5)), cols) == spark_rows(want, cols)


def _with_far_future(spark, rides, fares):
    """The tables, then far-future rides with fares that move the watermarks past all before them."""
    batches = [(rides, fares)]
    for k, year in enumerate((2030, 2031, 2032)):
        far, rid = T0.replace(year=year), 10**9 + k
        batches.append((
            spark.createDataFrame([(rid, True, far, dt.datetime(1970, 1, 1), -73.99, 40.75, -73.99, 40.75, 1, 1, rid, far),
                                   (rid, False, far, far, -73.99, 40.75, -73.99, 40.75, 1, 1, rid, far)], rides.schema),
            spark.createDataFrame([(rid, 1, rid, far, "CARD", 0.0, 0.0, 0.0, far)], fares.schema)))
    return batches


def test_window_counts_stream_leaves_out_closed_windows(spark):
    schema = ("id string, car_id string, event_time timestamp, lon float, lat float, consumption float, speed float, "
              "throttle float, engine_load float, arrival_time timestamp")

    def reading(i, sec):
        t = T0 + dt.timedelta(seconds=sec)
        return (f"r{i}", "a", t, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, t)

    batches = [spark.createDataFrame([reading(1, 0.2), reading(2, 0.7), reading(3, 5.5)], schema),
               spark.createDataFrame([reading(5, 5.9)], schema),
               spark.createDataFrame([reading(4, 0.9)], schema),
               spark.createDataFrame([reading(6, 100)], schema), spark.createDataFrame([reading(7, 200)], schema)]
    out = _run(spark, stateful.car_window_counts_stream(_stream_of(spark, batches, batches[0].schema)))
    got = sorted(((r.window_end - T0).total_seconds(), r.n) for r in out.collect())
    # The reading at 0.9 s arrives two batches after the watermark reached 5.5 s, so its window
    # had closed. (Spark applies a new watermark from the batch after next, so a row in the very
    # next batch would still count; the batch form flags rows by arrival instead.)
    assert got[:2] == [(1.0, 2), (6.0, 2)]
