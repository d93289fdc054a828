"""Where and when passengers get in: hotspots of pickups, and the demand to expect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.operators.rides import dedupe_ride_events
from fleetstream.session import Scratch, ship_by_value

# How much shorter a degree of longitude is than one of latitude in the city.
LON_SCALE = 0.7576
# Cells along each side of a block in which one task counts pickups.
BLOCK_CELLS = 8


def city_pickups(rides: DataFrame) -> DataFrame:
    """One row per ride that starts in the city: ``ride_id``, ``start_time``, ``lon`` and ``lat``."""
    starts = dedupe_ride_events(rides.filter("is_start"), ["start_time", "start_lon", "start_lat"]).filter(geo.in_box("start_lon", "start_lat"))
    return starts.select("ride_id", "start_time", F.col("start_lon").cast("double").alias("lon"), F.col("start_lat").cast("double").alias("lat"))


def _near(a: str, b: str, km: float) -> Column:
    north, east = F.col(f"{a}.lat") - F.col(f"{b}.lat"), LON_SCALE * (F.col(f"{a}.lon") - F.col(f"{b}.lon"))
    return geo.KM_PER_DEGREE * F.sqrt(north * north + east * east) <= km


def _around(cells: DataFrame, reach: int = 2) -> DataFrame:
    """Each row once for every cell within ``reach`` of its own (``x``, ``y``), as ``near_x`` and ``near_y``."""
    steps = F.array(*[F.lit(k) for k in range(-reach, reach + 1)])
    out = cells.withColumn("near_x", F.explode(F.transform(steps, lambda k: F.col("x") + k)))
    return out.withColumn("near_y", F.explode(F.transform(steps, lambda k: F.col("y") + k)))


def pickup_hotspots(rides: DataFrame, scratch: Scratch, km: float = 0.1, percent: int = 1) -> DataFrame:
    """Places where pickups crowd together, of any shape: density-based clusters.

    A pickup is dense if at least ``percent`` of all pickups, itself included, lie within ``km`` of it;
    dense pickups within ``km`` of each other share a hotspot. Pickups at one point are counted, not
    compared. The city is cut into cells so small that all pickups of a cell are within ``km``. A cell can
    hold a dense pickup only if the 25 cells around it hold ``percent`` of all pickups, which
    at most 2500 / ``percent`` cells do, whatever the size of the input. Only around their points pickups are counted,
    in blocks of cells and line by line, and only the links between these cells reach the driver.
    """
    side = 0.7 * km
    place = lambda degrees, scale: F.floor(degrees * (geo.KM_PER_DEGREE * scale / side)).cast("int")
    points = city_pickups(rides).groupBy("lon", "lat").agg(F.count("*").alias("n"), F.min("ride_id").alias("first_ride_id"))
    points = scratch.store(points.withColumns({"x": place(F.col("lon"), LON_SCALE), "y": place(F.col("lat"), 1.0)}), "points")
    total = points.agg(F.sum("n")).first()[0] or 0
    enough = lambda n: F.col(n) * 100 >= total * percent

    cells = points.groupBy("x", "y").agg(F.sum("n").alias("inside"))
    around = _around(cells).groupBy(F.col("near_x").alias("x"), F.col("near_y").alias("y")).agg(F.sum("inside").alias("around"))
    crowded = cells.join(around.filter(enough("around")), ["x", "y"]).drop("around")
    near = scratch.store(points.join(F.broadcast(crowded), ["x", "y"]), "near")
    # Cells with some dense pickups, perhaps: each block of them is counted together with the cells around it.
    block = [F.floor(F.col(c) / BLOCK_CELLS).cast("int").alias(f"block_{c}") for c in ("x", "y")]
    needed = _around(crowded.filter(~enough("inside"))).groupBy(F.col("near_x").alias("x"), F.col("near_y").alias("y"), *block).agg(
        F.max((F.col("near_x") == F.col("x")) & (F.col("near_y") == F.col("y"))).alias("open"))
    ship_by_value(__name__)
    columns = ["x", "y", "lon", "lat", "n", "first_ride_id"]
    counted = points.join(F.broadcast(needed), ["x", "y"]).groupBy("block_x", "block_y").applyInPandas(
        lambda rows: rows.loc[_open_and_dense(rows, km, total * percent / 100), columns], points.select(columns).schema)
    dense = scratch.store(near.filter(enough("inside")).select(columns).unionByName(counted), "dense")

    # Of the points on one parallel only the outermost can be the nearest to a cell further east or west, and likewise along meridians.
    # These are joined by sorting: each comes once per cell around it, too many for the driver to pass on.
    links = dense.select("x", "y", F.col("x").alias("to_x"), F.col("y").alias("to_y"))
    for line, across, ahead in (("lat", "lon", "near_x > x"), ("lon", "lat", "near_x = x and near_y > y")):
        last, first = (dense.groupBy("x", "y", line).agg(end(across).alias(across)) for end in (F.max, F.min))
        met = _around(last).filter(ahead).alias("a").join(
            first.hint("merge").alias("b"), (F.col("a.near_x") == F.col("b.x")) & (F.col("a.near_y") == F.col("b.y")) & _near("a", "b", km))
        links = links.unionByName(met.select("a.x", "a.y", F.col("b.x").alias("to_x"), F.col("b.y").alias("to_y")))
    links = links.distinct().collect()
    spots = [(x, y, *spot) for (x, y), spot in _joined([((r[0], r[1]), (r[2], r[3])) for r in links]).items()]
    spots = F.broadcast(rides.sparkSession.createDataFrame(spots, "x int, y int, spot_x int, spot_y int"))
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    return dense.join(spots, ["x", "y"]).groupBy("spot_x", "spot_y").agg(
        F.min("first_ride_id").alias("first_ride_id"), F.sum("n").alias("pickups"), (F.sum("n") / F.lit(total)).alias("share"), mean("lon"), mean("lat")
    ).drop("spot_x", "spot_y")


def _square_counts(rows: pd.DataFrame, km: float) -> tuple[np.ndarray, np.ndarray]:
    """For each point, how many pickups surely lie within ``km`` and how many may, by squares a fiftieth of that wide."""
    reach = 50
    square = lambda c, scale: np.floor((rows[c] - rows[c].min()).to_numpy() * (geo.KM_PER_DEGREE * scale * reach / km)).astype(np.int64)
    x, y = square("lon", LON_SCALE), square("lat", 1.0)
    wide, high = x.max() + 1, y.max() + 1
    sums = np.bincount(y * wide + x, weights=rows["n"], minlength=wide * high).reshape(high, wide)
    sums = np.hstack([np.zeros((high, 1)), np.cumsum(sums, axis=1)])
    places, back = np.unique(y * wide + x, return_inverse=True)
    y, x = np.divmod(places, wide)
    fewest, most = np.zeros(len(places)), np.zeros(len(places))
    for up in range(-reach - 1, reach + 2):
        inside = np.flatnonzero((y + up >= 0) & (y + up < high))
        # Points of two squares are up to one square nearer or farther along each axis than the squares are.
        sure = reach**2 * (1 - 1e-6) - (abs(up) + 1) ** 2
        may = reach**2 * (1 + 1e-6) - max(abs(up) - 1, 0) ** 2
        for total, aside in ((fewest, int(max(sure, 0) ** 0.5) - 1), (most, int(max(may, 0) ** 0.5) + 1)):
            if aside >= 0:
                row, at = y[inside] + up, x[inside]
                total[inside] += sums[row, np.minimum(at + aside + 1, wide)] - sums[row, np.maximum(at - aside, 0)]
    return fewest[back], most[back]


def _open_and_dense(rows: pd.DataFrame, km: float, least: float) -> np.ndarray:
    """Which ``open`` points have ``least`` pickups within ``km``, themselves included.

    Counts per small square settle most points. The others lie on parallels, since coordinates are FLOAT. On each
    parallel within reach, the pickups near a point are a stretch, and running sums give their number.
    """
    fewest, most = _square_counts(rows, km)
    dense = rows["open"].to_numpy() & (fewest >= least)
    unsure = rows["open"].to_numpy() & ~dense & (most >= least)
    if not unsure.any():
        return dense
    parallels, line = np.unique(rows["lat"].to_numpy(), return_inverse=True)
    lon, n = rows["lon"].to_numpy(), rows["n"].to_numpy()
    order = np.lexsort((lon, line))
    lon, n, line = lon[order], n[order], line[order]
    west, width = lon.min(), np.ptp(lon) + 1.0
    key, upto = line * width + (lon - west), np.concatenate([[0], np.cumsum(n)])
    starts = np.searchsorted(line, np.arange(len(parallels) + 1))
    own = np.flatnonzero(unsure[order])
    lon, line, all_lon = lon[own], line[own], lon
    found = np.zeros(len(own), dtype=np.int64)

    def count(which: np.ndarray, other: np.ndarray) -> None:
        north = parallels[line[which]] - parallels[other]
        near = lambda at: geo.KM_PER_DEGREE * np.sqrt(north**2 + (LON_SCALE * (lon[which] - all_lon[np.clip(at, 0, len(all_lon) - 1)])) ** 2) <= km
        half = np.sqrt(np.maximum((km / geo.KM_PER_DEGREE) ** 2 - north**2, 0)) / LON_SCALE
        centre = other * width + (lon[which] - west)
        low, high = starts[other], starts[other + 1]
        first = np.clip(np.searchsorted(key, centre - half), low, high)
        end = np.clip(np.searchsorted(key, centre + half, side="right"), first, high)
        # Rounding can move either end by one point; the distance itself decides.
        first = np.where((first > low) & near(first - 1), first - 1, first)
        first = np.where((first < end) & ~near(first), first + 1, first)
        end = np.where((end < high) & near(end), end + 1, end)
        end = np.where((end > first) & ~near(end - 1), end - 1, end)
        found[which] += upto[end] - upto[first]

    for way in (1, -1):
        which, step = np.arange(len(own)), 0 if way == 1 else -1
        while len(which):
            other = line[which] + step
            inside = (other >= 0) & (other < len(parallels))
            which, other = which[inside], other[inside]
            reached = geo.KM_PER_DEGREE * np.abs(parallels[line[which]] - parallels[other]) <= km * (1 + 1e-9)
            which, other = which[reached], other[reached]
            count(which, other)
            step += way
    dense[order[own[found >= least]]] = True
    return dense


def _joined(links: list[tuple]) -> dict:
    """For each cell that the links name, the cell that stands for all those connected with it."""
    above: dict = {}

    def top(cell):
        while above.setdefault(cell, cell) != cell:
            above[cell] = cell = above[above[cell]]
        return cell

    for a, b in links:
        above[top(a)] = top(b)
    return {cell: top(cell) for cell in list(above)}


# Zones are ten grid cells wide and ten high.
ZONE_LON_STEP, ZONE_LAT_STEP, ZONES_PER_ROW = 0.014, 0.0125, 25
# Days without a forecast at the start, and how many days of its own a zone's hour weighs the general pattern with.
TRAINING_DAYS, PRIOR_DAYS = 7, 5.0


def demand_forecast(rides: DataFrame) -> DataFrame:
    """The pickups to expect per zone and hour of each day, from earlier days only, beside what happened.

    An hour's forecast is its mean over all earlier days, drawn towards what the zone's daily
    pickups and the city's spread over the day suggest. Days without any pickup do not count as
    days. The first week has no forecast, nor has a zone before the day after its first pickup.
    """
    across = F.floor((geo.GRID_WEST_ABS - F.abs("lon")) / ZONE_LON_STEP)
    down = F.floor((geo.GRID_NORTH - F.col("lat")) / ZONE_LAT_STEP)
    taken = city_pickups(rides).groupBy(
        (across + ZONES_PER_ROW * down).cast("int").alias("zone"), F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour")
    ).agg(F.count("*").alias("rides"))
    # From here on there is one row per zone and hour, however many rides there are.
    days = taken.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    since = taken.groupBy("zone").agg(F.min("day").alias("since"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    grid = since.join(days, F.col("day") >= F.col("since")).select("zone", "day", "number", "since", hours)
    grid = grid.join(taken, ["zone", "day", "hour"], "left").withColumn("rides", F.coalesce("rides", F.lit(0)))
    city = taken.join(days, "day").groupBy("number", "hour").agg(F.sum("rides").alias("rides"))
    city = days.select("number", hours).join(city, ["number", "hour"], "left")
    earlier = lambda *keys: F.coalesce(F.sum("rides").over(Window.partitionBy(*keys).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    city = city.select("number", "hour", (earlier("hour") / earlier(F.lit(0))).alias("part"))
    known = grid.withColumns({"own": earlier("zone", "hour"), "all": earlier("zone")}).join(city, ["number", "hour"])
    past = F.col("number") - 1
    expected = (F.col("own") + PRIOR_DAYS * F.col("all") / past * F.col("part")) / (past + PRIOR_DAYS)
    return known.filter((F.col("number") > TRAINING_DAYS) & (F.col("day") > F.col("since"))).select(
        "zone", (F.col("day").cast("timestamp") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"), "rides", expected.alias("forecast")
    )
