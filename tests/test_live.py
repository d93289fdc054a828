"""Live stream jobs under several splits, each with a restart, against their batch forms."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetstream.plans import cars, catalog, streams, trades
from fleetstream.streaming import live, released
from tests.conftest import data_dir
from tests.oracle import assert_same


def follow_in_parts(spark, base, table, parts, follow, order="arrival_time"):
    """Deal a table into files by ``order``, and follow all but the last before a restart. Returns the job's folder."""
    run = tempfile.mkdtemp(prefix="live-")
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    ordered = rows.orderBy(order).withColumn("part", F.monotonically_increasing_id())
    ordered.write.parquet(os.path.join(run, "ordered"))
    ordered = spark.read.parquet(os.path.join(run, "ordered"))
    edges = ordered.approxQuantile("part", [k / parts for k in range(parts + 1)], 0.0)
    for k in range(parts):
        part = ordered.filter((F.col("part") >= edges[k]) & ((F.col("part") < edges[k + 1]) | F.lit(k == parts - 1))).drop("part")
        part.coalesce(1).write.parquet(os.path.join(run, "files", str(k)))
        if k >= parts - 2:
            stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(run, "files", "*"))
            follow(stream, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return os.path.join(run, "out")


@pytest.mark.parametrize("folder, parts", [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_driving_sessions(spark, folder, parts):
    out = follow_in_parts(spark, data_dir(folder), "car_events", parts, live.follow_driving_sessions)
    assert_same(live.driving_sessions(spark, out, ended=True), data_dir(folder), cars.DRIVING_SESSIONS_SQL)


@pytest.mark.parametrize("folder, parts", [("sf0.01", 1), ("sf0.01", 5), ("odd", 3)])
def test_late_event_counts(spark, folder, parts):
    out = follow_in_parts(spark, data_dir(folder), "car_events", parts, live.follow_late_events)
    assert_same(live.late_event_counts(spark, out, ended=True), data_dir(folder), cars.LATE_EVENT_COUNTS_SQL)


@pytest.mark.parametrize("folder, parts", [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_long_ride_alerts(spark, folder, parts):
    out = follow_in_parts(spark, data_dir(folder), "taxi_rides", parts, live.follow_long_rides)
    assert_same(live.long_ride_alerts(spark, out, ended=True), data_dir(folder), streams.RESUMABLE_LONG_RIDE_ALERTS_SQL)


def test_a_large_batch_of_rides_is_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(live, "TASK_ROWS", 1000)
    rides = spark.read.parquet(f"{data_dir('sf0.01')}/taxi_rides.parquet")
    total = rides.count()
    sizes = live._spread(rides, total).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert total > 8000 and sizes.max() < 2000
    out = follow_in_parts(spark, data_dir("sf0.01"), "taxi_rides", 1, live.follow_long_rides)
    assert_same(live.long_ride_alerts(spark, out, ended=True), data_dir("sf0.01"), streams.RESUMABLE_LONG_RIDE_ALERTS_SQL)


@pytest.mark.parametrize("folder, parts", [("sf0.01", 4), ("odd", 2)])
def test_places_from_messages(spark, folder, parts):
    follow = lambda lines, out, checkpoint: live.follow_places(lines.filter("feed = 'rides'").select("line_id", "line"), out, checkpoint, threshold=2)
    out = follow_in_parts(spark, data_dir(folder), "feed_lines", parts, follow, "line_id")
    sql = catalog.POPULAR_PLACES_FROM_TOPIC_SQL.replace("cnt >= 20", "cnt >= 2")
    assert_same(live.popular_places(spark, out, threshold=2, ended=True), data_dir(folder), sql)


@pytest.mark.parametrize("folder, parts", [("sf0.01", 4), ("odd", 2)])
def test_sorted_car_events(spark, folder, parts):
    out = follow_in_parts(spark, data_dir(folder), "car_events", parts, released.follow_car_events)
    # Rows that are the same reading may be numbered either way.
    columns = ["car_id", "seq", "event_time", "id", "speed"]
    assert_same(released.car_events(spark, out, ended=True), data_dir(folder), cars.CAR_EVENT_SORT_SQL, columns)


@pytest.mark.parametrize("folder, parts", [("sf0.01", 4), ("odd", 2)])
def test_trades_with_versions_of_their_time(spark, folder, parts):
    base = data_dir(folder)
    whole = spark.read.parquet(f"{base}/customer_versions.parquet")
    source = os.path.join(tempfile.mkdtemp(prefix="versions-"), "files")
    middle = F.lit("2025-03-09").cast("timestamp")
    for name, early in (("a", True), ("b", False)):  # one after the other, as they would arrive
        whole.filter((F.col("arrival_time") < middle) == F.lit(early)).coalesce(1).write.parquet(os.path.join(source, name))

    def follow(stream, out, checkpoint):
        versions = spark.readStream.schema(whole.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(source, "*"))
        # Nothing in these tables comes two days late.
        released.follow_trades(stream, versions, out, checkpoint, delay="2 days")

    out = follow_in_parts(spark, base, "trades", parts, follow)
    assert_same(released.enriched_trades(spark, out, ended=True), base, trades.ASOF_TRADE_ENRICHMENT_SQL)
