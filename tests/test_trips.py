"""Trip jobs against their SQL, and the ledger under other splits, orders and replays."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetstream.operators import occupancy
from fleetstream.plans import predict, trips
from fleetstream.streaming.ledger import TripLedger
from tests.conftest import data_dir
from tests.oracle import assert_same, spark_rows

CASES = {
    "trip_ledger": (trips.trip_ledger, trips.TRIP_LEDGER_SQL),
    "taxi_utilization": (trips.taxi_utilization, trips.TAXI_UTILIZATION_SQL),
    "profitable_areas": (trips.profitable_areas, trips.PROFITABLE_AREAS_SQL),
    "travel_time_accuracy": (predict.travel_time_accuracy, predict.TRAVEL_TIME_ACCURACY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_ledger_does_not_depend_on_splits_order_or_replays(spark):
    base, run = data_dir("odd"), tempfile.mkdtemp(prefix="ledger-")
    ledger = TripLedger(spark, os.path.join(run, "table"))

    def follow(kind, parts, checkpoint):
        """Deal the table into files without order and read them one by one."""
        source = os.path.join(run, checkpoint, "files")
        rows = spark.read.parquet(f"{base}/taxi_{kind}.parquet")
        rows.repartition(parts, F.xxhash64("arrival_time")).write.parquet(source)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(source)
        ledger.follow(stream, kind, os.path.join(run, checkpoint, "checkpoint"))
        ledger.follow(stream, kind, os.path.join(run, checkpoint, "checkpoint"))  # nothing new

    follow("fares", 2, "fares")
    follow("rides", 3, "rides")
    want = spark_rows(trips.trip_ledger(spark, base), ledger.read().columns)
    assert spark_rows(ledger.read(), ledger.read().columns) == want
    ledger.compact()
    follow("rides", 1, "replay")
    assert spark_rows(ledger.read(), ledger.read().columns) == want


def test_overlapping_rides_count_once(spark):
    day = dt.datetime(2025, 3, 3)
    at = lambda minute: day + dt.timedelta(minutes=minute)
    # Made-up rides of one taxi: one over the hour, one inside another, one that touches it, a repeat and one that ends before it starts.
    spans = [(1, 50, 70), (2, 55, 58), (3, 70, 80), (3, 70, 80), (4, 95, 90), (5, 75, 85)]
    rides = spark.createDataFrame([(i, 7, False, at(a), at(b)) for i, a, b in spans], "ride_id long, taxi_id long, is_start boolean, start_time timestamp, end_time timestamp")
    found = sorted((r["hour_start"], r["occupied_ms"], r["rides"]) for r in occupancy.taxi_utilization(rides).collect())
    assert found == [(day, 600_000, 2), (at(60), 1_500_000, 3)]
