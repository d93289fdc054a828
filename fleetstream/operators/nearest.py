"""Nearest-taxi search: for each location request, the END event closest to it at or after its time.

Requests never expire, so a request may be answered by any later END anywhere. Comparing
every request with every later END grows as requests x ENDs. Instead the search goes down
through nested grid squares, coarsest first:

* ENDs are reduced to their distinct positions, each with its latest END time. Every square
  knows the latest END time and the box of its positions.
* At each level the squares that may still hold a request's closest END are opened. Of the
  squares inside them, those remain that have an END at or after the request and are not
  surely farther away than another one. That is a ring of a few squares at every level,
  however many ENDs there are; only the positions in the last, finest ones are compared.
* Among positions at the smallest distance, the earliest END at or after the request (then
  the smallest taxi and ride id) is found with a bounded running minimum per position.

Distances to candidates are computed again where they are needed; only the squares that remain are stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.operators.intervals import bucket_join
from fleetstream.operators.ordered import COARSE_TIME_SHIFT, FINE_TIME_SHIFT, number_rows, running_before, time_buckets
from fleetstream.session import Scratch

FINEST_SQUARE = 2.0**-12  # degrees; a square holds a bounded number of FLOAT positions
LEVEL_BITS = 3  # a square is eight squares of the next finer level wide
LEVELS = 6  # the coarsest squares are 8 degrees wide
# Slack in km for float rounding when comparing with a bound.
BOUND_SLACK_KM = 0.005


def valid_ends(rides: DataFrame) -> DataFrame:
    bad = F.col("end_lon").isNull() | F.col("end_lat").isNull() | F.isnan("end_lon") | F.isnan("end_lat")
    return rides.filter(~F.col("is_start") & ~bad).select("ride_id", "taxi_id", "end_time", "end_lon", "end_lat")


def location_requests(requests: DataFrame, drop_zero_lon: bool = False) -> DataFrame:
    r = requests.filter((F.col("kind") == "nearest") & F.col("lon").isNotNull() & F.col("lat").isNotNull()
                        & ~F.isnan("lon") & ~F.isnan("lat"))
    if drop_zero_lon:
        r = r.filter(F.col("lon") != 0)
    return r.select("query_id", "issued_at", F.col("lon").alias("q_lon"), F.col("lat").alias("q_lat"))


def _km(pos_lon="p_lon", pos_lat="p_lat"):
    return geo.distance_km("q_lon", "q_lat", pos_lon, pos_lat)


def _square(column: str, size: float = FINEST_SQUARE) -> F.Column:
    return F.floor(F.col(column).cast("double") / size)


def _boxes(parts: DataFrame, x: F.Column, y: F.Column) -> DataFrame:
    """Squares ``x``, ``y`` with the latest END time and the box of the ``parts`` in them."""
    box = [F.min("west").alias("west"), F.max("east").alias("east"), F.min("south").alias("south"), F.max("north").alias("north")]
    return parts.groupBy(x.alias("x"), y.alias("y")).agg(F.max("max_t").alias("max_t"), *box)


def _box_bounds() -> tuple[F.Column, F.Column]:
    """Lower and upper bounds (km) on the distance from the request to any position of a box."""
    qlon, qlat, west, east, south, north = (F.col(c).cast("double") for c in ("q_lon", "q_lat", "west", "east", "south", "north"))
    zero = F.lit(0.0)
    dlat_min, dlat_max = F.greatest(south - qlat, qlat - north, zero), F.greatest(F.abs(qlat - south), F.abs(qlat - north))
    dlon_min, dlon_max = F.greatest(west - qlon, qlon - east, zero), F.greatest(F.abs(qlon - west), F.abs(qlon - east))
    # Between two zeros |cos| is lowest at an end of the box, and highest there too unless it reaches 1 inside.
    low, high = F.cos(south), F.cos(north)
    crosses = (low * high <= 0) | (north - south > 3)
    peaks = F.floor(south / F.lit(math.pi)) < F.floor(north / F.lit(math.pi))
    dlon_min = dlon_min * F.when(crosses, zero).otherwise(F.least(F.abs(low), F.abs(high)))
    dlon_max = dlon_max * F.when(peaks, F.lit(1.0)).otherwise(F.greatest(F.abs(low), F.abs(high)))
    km = lambda lat, lon: F.lit(geo.KM_PER_DEGREE) * F.sqrt(lat * lat + lon * lon)
    return km(dlat_min, dlon_min) - F.lit(BOUND_SLACK_KM), km(dlat_max, dlon_max) + F.lit(BOUND_SLACK_KM)


def _closest(found: DataFrame, meet: Callable[[DataFrame], DataFrame], least: F.Column, most: F.Column) -> DataFrame:
    """Of what each request meets, all that may be closest: ``least`` is not above the smallest ``most``."""
    reach = meet(found).groupBy("query_id").agg(F.min(most).alias("reach"))
    return meet(found.join(reach, "query_id")).filter(least <= F.col("reach"))


def nearest_taxi(spark: SparkSession, rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Per location request, the END at or after ``issued_at`` closest to the requested point.

    Ties go to the earliest end time, then the smallest taxi id, then the smallest ride id.
    """
    scratch, asked = Scratch(spark, "nearest"), ["query_id", "issued_at", "q_lon", "q_lat"]
    ends = valid_ends(rides)
    positions = ends.groupBy(F.col("end_lon").alias("p_lon"), F.col("end_lat").alias("p_lat")).agg(F.max("end_time").alias("max_t"))
    positions = scratch.store(positions, "positions").withColumns({"x": _square("p_lon"), "y": _square("p_lat")})
    points = positions.withColumns({"west": F.col("p_lon"), "east": F.col("p_lon"), "south": F.col("p_lat"), "north": F.col("p_lat")})
    levels = [scratch.store(_boxes(points, F.col("x"), F.col("y")), "squares-0")]
    outer = {"outer_x": F.shiftright("x", LEVEL_BITS), "outer_y": F.shiftright("y", LEVEL_BITS)}
    for level in range(1, LEVELS):
        levels.append(scratch.store(_boxes(levels[-1], *outer.values()), f"squares-{level}"))

    later = F.col("max_t") >= F.col("issued_at")
    # There are at most about a thousand of the coarsest squares on the globe.
    meet = lambda found: found.join(F.broadcast(levels[-1]), later)
    found = scratch.store(_closest(location_requests(requests), meet, *_box_bounds()).select(*asked, "x", "y"), f"found-{LEVELS - 1}")
    for level in reversed(range(LEVELS - 1)):
        inner = levels[level].withColumns(outer)
        meet = lambda found, inner=inner: found.withColumnsRenamed({"x": "outer_x", "y": "outer_y"}).join(inner, ["outer_x", "outer_y"]).filter(later)
        found = scratch.store(_closest(found, meet, *_box_bounds()).select(*asked, "x", "y"), f"found-{level}")
    meet = lambda found: found.join(positions, ["x", "y"]).filter(later)
    win = _closest(found, meet, _km(), _km()).select("query_id", "issued_at", "p_lon", "p_lat", _km().alias("km"))
    win = scratch.store(win, "closest")
    scratch.drop("positions", *(f"{kind}-{level}" for kind in ("squares", "found") for level in range(LEVELS)))

    # Earliest END at each winning position at or after the request time.
    ev = ends.select(F.col("end_lon").alias("p_lon"), F.col("end_lat").alias("p_lat"), F.col("end_time").alias("_t"),
                     F.lit(0).alias("_req"), F.lit(None).cast("long").alias("query_id"),
                     F.struct("end_time", "taxi_id", "ride_id").alias("_e"))
    ev = ev.join(win.select("p_lon", "p_lat").distinct(), ["p_lon", "p_lat"], "left_semi")
    rq = win.select("p_lon", "p_lat", F.col("issued_at").alias("_t"), F.lit(1).alias("_req"), "query_id",
                    F.lit(None).cast("struct<end_time:timestamp,taxi_id:bigint,ride_id:bigint>").alias("_e"))
    us = F.unix_micros("_t")
    first_after = running_before(
        ev.unionByName(rq), ["p_lon", "p_lat"], [F.col("_t").desc(), F.col("_req")], -F.shiftright(us, FINE_TIME_SHIFT),
        -F.shiftright(us, COARSE_TIME_SHIFT), {"_first": ("min", F.col("_e"))},
    ).filter(F.col("_req") == 1).select("query_id", "p_lon", "p_lat", "_first")
    j = win.join(first_after, ["query_id", "p_lon", "p_lat"])
    best = j.groupBy("query_id").agg(F.min(F.struct(F.col("_first"), F.col("km"))).alias("b"))
    return best.select("query_id", F.col("b._first.taxi_id").alias("taxi_id"), F.col("b._first.ride_id").alias("ride_id"),
                       F.col("b._first.end_time").alias("end_time"), F.col("b.km").alias("km"))


# The head of each request's lifetime, compared with every END in it; its closest END bounds
# how far later record-breaking ENDs can be.
UPDATE_HEAD = "1 minute"
# Squares searched after the head; a request whose bound needs more is compared in full.
UPDATE_MAX_SQUARES = 1024
UPDATE_SQUARE = 0.002  # degrees


def nearest_taxi_updates(rides: DataFrame, requests: DataFrame, ttl: str = "15 minutes", head: str = UPDATE_HEAD) -> DataFrame:
    """Per location request, each END during its lifetime strictly closer than all earlier ones.

    Candidates are ENDs with ``issued_at <= end_time < issued_at + ttl`` (one per ride), taken
    in (end time, ride id) order; the first is always emitted.

    Every END of the lifetime's first ``head`` is compared. After it, only an END closer than
    the head's closest can break a record, so the rest of the lifetime is searched only in the
    grid squares within that distance (an END in a square is met through an equi-join on
    square and time bucket). Requests with nothing in the head, or a bound too wide, are
    compared with every END of their lifetime.
    """
    from fleetstream.functions.timecols import duration_us

    ends = valid_ends(rides).dropDuplicates(["ride_id"])
    req = location_requests(requests, drop_zero_lon=True)
    km = geo.distance_km("q_lon", "q_lat", "end_lon", "end_lat")
    head_pairs = bucket_join(ends, "end_time", req, "issued_at", head).withColumn("km", km)
    bound = head_pairs.groupBy("query_id").agg(F.min("km").alias("_m"))

    size = UPDATE_SQUARE
    qlat = F.col("q_lat").cast("double")
    reach = F.col("_m") / F.lit(geo.KM_PER_DEGREE) + F.lit(BOUND_SLACK_KM / geo.KM_PER_DEGREE)
    cos_lb = F.abs(F.cos(qlat)) - reach
    req_b = req.join(bound, "query_id", "left").withColumns({
        "_ky": F.ceil(reach / size) + 1,
        "_kx": F.when(cos_lb > 0, F.ceil(reach / cos_lb / size) + 1),
    })
    narrow = F.col("_m").isNotNull() & F.col("_kx").isNotNull() & ((2 * F.col("_kx") + 1) * (2 * F.col("_ky") + 1) <= UPDATE_MAX_SQUARES)
    head_end = F.col("issued_at") + F.expr(f"INTERVAL {head}")
    after_head = (F.col("end_time") >= head_end) & (F.col("end_time") < F.col("issued_at") + F.expr(f"INTERVAL {ttl}"))

    ttl_us = duration_us(ttl)

    def tb(c):
        return F.floor(F.unix_micros(c) / F.lit(ttl_us))

    keyed = ends.withColumns({"sx": F.floor(F.col("end_lon").cast("double") / size),
                              "sy": F.floor(F.col("end_lat").cast("double") / size), "tb": tb(F.col("end_time"))})
    near = (req_b.filter(narrow)
            .withColumn("_i", F.explode(F.sequence(-F.col("_kx"), F.col("_kx"))))
            .withColumn("_j", F.explode(F.sequence(-F.col("_ky"), F.col("_ky"))))
            .withColumn("_b", F.explode(F.array(tb(F.col("issued_at")), tb(F.col("issued_at")) + 1)))
            .select("query_id", "issued_at", "q_lon", "q_lat",
                    (F.floor(F.col("q_lon").cast("double") / size) + F.col("_i")).alias("sx"),
                    (F.floor(F.col("q_lat").cast("double") / size) + F.col("_j")).alias("sy"), F.col("_b").alias("tb")))
    near_pairs = near.join(keyed, ["sx", "sy", "tb"]).filter(after_head).drop("sx", "sy", "tb")
    wide = req_b.filter(~narrow).select("query_id", "issued_at", "q_lon", "q_lat")
    wide_pairs = bucket_join(ends, "end_time", wide, "issued_at", ttl).filter(after_head)
    cols = ["query_id", "issued_at", "q_lon", "q_lat", "ride_id", "taxi_id", "end_time", "end_lon", "end_lat"]
    pairs = (head_pairs.select(*cols, "km")
             .unionByName(near_pairs.select(*cols).withColumn("km", km))
             .unionByName(wide_pairs.select(*cols).withColumn("km", km)))

    fine, coarse = time_buckets(F.col("end_time"), 26, 36)
    prior = running_before(pairs, ["query_id"], [F.col("end_time"), F.col("ride_id")], fine, coarse,
                           {"_prior": ("min", F.col("km"))})
    records = prior.filter(F.col("_prior").isNull() | (F.col("km") < F.col("_prior")))
    f2, c2 = time_buckets(F.col("end_time"), 30, 40)
    numbered = number_rows(records, ["query_id"], [F.col("end_time"), F.col("ride_id")], f2, c2)
    return numbered.select("query_id", F.col("seq").cast("int").alias("seq"), "taxi_id", "ride_id", "end_time", "km")


__all__ = ["nearest_taxi", "nearest_taxi_updates"]
