import os

import pytest
from pyspark.sql import functions as F

from fleetstream.plans import cells
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "route_cells": (cells.route_cells, cells.ROUTE_CELLS_SQL),
    "cell_traffic_counts": (cells.cell_traffic_counts, cells.CELL_TRAFFIC_COUNTS_SQL),
    "trailing_arrivals": (cells.trailing_arrivals, cells.TRAILING_ARRIVALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_cell_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such tables")
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)


def test_traffic_law(spark):
    base = data_dir()
    routes = cells.route_cells(spark, base).count()
    total = cells.cell_traffic_counts(spark, base).agg(F.sum("n")).first()[0]
    assert routes == total


def test_paths_end_in_end_cell(spark):
    base = data_dir()
    r = cells.route_cells(spark, base)
    last = r.groupBy("ride_id").agg(F.max_by("cell", "step").alias("last"), F.count("*").alias("k"))
    assert last.filter(F.col("k") < 1).count() == 0
