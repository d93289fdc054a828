"""Per-cell jobs: straight-path routes through the grid, traffic counts and trailing arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import duration_us
from fleetstream.operators.rides import finished_rides
from fleetstream.session import ship_by_value

# A step goes diagonal when the line passes within this distance of the cell corner.
DIAGONAL_SLACK = 0.05
# Added to the column span so a vertical path has a finite slope.
SLOPE_EPS = 1e-8

ROUTE_SCHEMA = "ride_id long, step int, cell int"


def _walk(batches):
    """Walk every trip of each Arrow batch in lock step, one grid step per iteration."""
    import numpy as np
    import pandas as pd

    for pdf in batches:
        if pdf.empty:
            continue
        ride = pdf["ride_id"].to_numpy(np.int64)
        x1, y1 = pdf["_x1"].to_numpy(np.int64), pdf["_y1"].to_numpy(np.int64)
        x2, y2 = pdf["_x2"].to_numpy(np.int64), pdf["_y2"].to_numpy(np.int64)
        s = (y2 - y1).astype(np.float64) / ((x2 - x1).astype(np.float64) + SLOPE_EPS)
        # Every step moves one column or one row (or both), so no route is longer than this.
        bound = 2 * ((x2 - x1) + np.abs(y2 - y1)) + 2
        x, y = x1.copy(), y1.copy()
        rides, steps, cells = [ride], [np.zeros(len(ride), np.int32)], [x + 250 * y]
        active = (x < x2) | (y != y2)
        step = 0
        while active.any():
            i = np.nonzero(active)[0]
            xi, yi, si = x[i], y[i], s[i]
            rising = si > 0
            base = (xi - x1[i] + 0.5) * si + y1[i]
            v = np.where(rising, base - 0.5, base + 0.5)
            diag = np.abs(v - yi) < DIAGONAL_SLACK
            toward = np.where(rising, 1, -1)
            east = np.where(rising, v < yi, v > yi)
            nx = np.where(diag | east, xi + 1, xi)
            ny = np.where(diag, yi + toward, np.where(east, yi, yi + toward))
            x[i], y[i] = nx, ny
            step += 1
            rides.append(ride[i])
            steps.append(np.full(len(i), step, np.int32))
            cells.append(nx + 250 * ny)
            active[i] = (nx < x2[i]) | (ny != y2[i])
            if (active & (step >= bound)).any():
                raise ValueError("a route misses its end cell")
        yield pd.DataFrame({"ride_id": np.concatenate(rides), "step": np.concatenate(steps),
                            "cell": np.concatenate(cells).astype(np.int32)})


def route_cells(rides: DataFrame) -> DataFrame:
    """The grid cells each finished in-box trip's straight path crosses, west to east, numbered by step.

    The walk starts at the western end (the pickup when both are in one column) and steps
    east, north-south or diagonally, by where the line through the two cells passes. Grid
    coordinates come from Spark expressions; the walk itself is sequential per trip, so each
    Arrow batch of trips is walked in lock step with numpy.
    """
    ends = finished_rides(rides.filter(geo.trip_in_box()), ["ride_id", "start_lon", "start_lat", "end_lon", "end_lat"])
    px, py = geo.grid_x("start_lon").cast("int"), geo.grid_y("start_lat").cast("int")
    dx, dy = geo.grid_x("end_lon").cast("int"), geo.grid_y("end_lat").cast("int")
    pick_first = px <= dx
    t = ends.select(
        "ride_id",
        F.when(pick_first, px).otherwise(dx).alias("_x1"), F.when(pick_first, py).otherwise(dy).alias("_y1"),
        F.when(pick_first, dx).otherwise(px).alias("_x2"), F.when(pick_first, dy).otherwise(py).alias("_y2"),
    )
    ship_by_value(__name__)
    return t.mapInPandas(_walk, ROUTE_SCHEMA)


def cell_traffic_counts(routes: DataFrame) -> DataFrame:
    """Number of distinct trips whose path crosses each cell.

    A walk only moves east and toward the far row, so it never enters a cell twice; counting
    route rows per cell counts distinct trips, and Spark sums partial counts before the shuffle.
    """
    return routes.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))


def trailing_arrivals(rides: DataFrame, cell: int | None = 50801, span: str = "10 minutes") -> DataFrame:
    """For each END in the chosen cell (every cell when ``None``), the ENDs of that cell in the
    preceding ``span``, both bounds and equal-time peers included.

    Rows are split into buckets of ``span``: each END is a target in its own bucket and
    context for the next, so one range window per (cell, bucket) sees all it needs and no
    task holds more than two buckets of one cell.
    """
    ends = rides.filter(~F.col("is_start")).withColumn("cell", geo.cell_id("end_lon", "end_lat")).filter(F.col("cell").isNotNull())
    if cell is not None:
        ends = ends.filter(F.col("cell") == cell)
    span_us = duration_us(span)
    us = F.unix_micros("end_time")
    ends = ends.select("cell", F.col("end_time").alias("event_time"), us.alias("_us"), F.floor(us / span_us).alias("_b"))
    copies = ends.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_pb", F.col("_b") + F.col("_copy"))
    from pyspark.sql import Window

    w = Window.partitionBy("cell", "_pb").orderBy("_us").rangeBetween(-span_us, 0)
    counted = copies.withColumn("n", F.count(F.lit(1)).over(w)).filter(F.col("_copy") == 0)
    return counted.select(F.col("cell").cast("string").alias("cell"), "event_time", "n")
