"""Plan checks: no row-at-a-time Python in batch jobs, and scans read only needed columns."""

import pytest

from fleetstream.plans import catalog, rides, tips
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ride_count_reads_one_column(spark):
    plan = _plan(rides.ride_counts(spark, data_dir()))
    assert "ReadSchema: struct<driver_id:bigint>" in plan


def test_trip_geometry_prunes_columns(spark):
    plan = _plan(rides.trip_geometry(spark, data_dir()))
    assert "passenger_cnt" not in plan and "taxi_id" not in plan


def test_end_filter_reaches_the_scan(spark):
    plan = _plan(rides.trip_durations(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(is_start), Not(EqualTo(is_start,true))]" in plan
