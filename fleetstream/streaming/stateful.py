"""Streaming twins that need their own per-key state, and watermarked compositions of built-ins.

``rides_and_fares_stream`` keeps, per ride, whichever side arrived first until the other
side comes; a match consumes both and leaves a marker so later copies pair with nothing.
Rows of one ride within a micro-batch are applied in arrival order (a fare first at equal
arrival times), the order the input stream promises.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators.joins import FARE_SIDE, RIDE_SIDE, _tolerance_us

PAIR_OUT = ("ride_id long, taxi_id long, driver_id long, start_time timestamp, start_lon float, start_lat float, "
            "end_lon float, end_lat float, passenger_cnt short, fare_start_time timestamp, payment_type string, "
            "tip float, tolls float, total_fare float")
# State per ride: 'ride' or 'fare' while one side waits, 'done' after a match; the waiting row as JSON.
PAIR_STATE = "status string, row string"
_RIDE_COLS = ["taxi_id", "driver_id", "start_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
_FARE_COLS = ["fare_start_time", "payment_type", "tip", "tolls", "total_fare"]


def _tagged(rides: DataFrame, fares: DataFrame) -> DataFrame:
    s = rides.filter(F.col("is_start")).select(
        "ride_id", F.lit(1).alias("side"), "arrival_time", *RIDE_SIDE,
        *[F.lit(None).cast(t).alias(c) for c, t in zip(_FARE_COLS, ["timestamp", "string", "float", "float", "float"])],
    )
    f = fares.select(
        "ride_id", F.lit(0).alias("side"), "arrival_time",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(_RIDE_COLS, ["long", "long", "timestamp", "float", "float", "float", "float", "short"])],
        F.col("start_time").alias("fare_start_time"), *[c for c in FARE_SIDE if c != "start_time"],
    )
    return s.unionByName(f)


def _pair(key, frames, state):
    import json

    status, waiting = (state.get if state.exists else (None, None))
    waiting = json.loads(waiting) if waiting else None
    pdf = pd.concat(list(frames), ignore_index=True).sort_values(["arrival_time", "side"], kind="mergesort")
    out = []
    for row in pdf.to_dict("records"):
        if status == "done":
            break
        if row["side"] == 1:
            if status == "fare":
                out.append({**{c: row[c] for c in _RIDE_COLS}, **{c: waiting[c] for c in _FARE_COLS}})
                status, waiting = "done", None
            elif status is None:
                status, waiting = "ride", {c: row[c] for c in _RIDE_COLS}
        else:
            if status == "ride":
                out.append({**waiting, **{c: row[c] for c in _FARE_COLS}})
                status, waiting = "done", None
            else:
                status, waiting = "fare", {c: row[c] for c in _FARE_COLS}
    state.update((status, json.dumps(waiting, default=str) if waiting else None))
    if out:
        res = pd.DataFrame(out)
        res.insert(0, "ride_id", key[0])
        for c in ("start_time", "fare_start_time"):
            res[c] = pd.to_datetime(res[c])
        yield res[[c.split()[0] for c in PAIR_OUT.split(", ")]]


def rides_and_fares_stream(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair each ride's START with its fare from two streams, in whichever order they arrive.

    Unmatched rows wait without limit, as the pairing requires; a waiting fare is replaced by a
    later fare, a waiting START is kept.
    """
    return _tagged(rides, fares).groupBy("ride_id").applyInPandasWithState(
        _pair, PAIR_OUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout
    )


def expiring_join_stream(rides: DataFrame, fares: DataFrame, tolerance=0, delay: str = "60 seconds") -> DataFrame:
    """The expiring join on streams: a watermarked full outer join on ride id and time.

    Each side is first reduced to its first arrival per ride within the watermark; a row
    with no partner leaves as ``ride_only`` or ``fare_only`` once the watermark passes it,
    and its state is then dropped.
    """
    tol = _tolerance_us(tolerance)
    s = (rides.filter(F.col("is_start")).withWatermark("start_time", delay)
         .dropDuplicatesWithinWatermark(["ride_id"])
         .select(F.col("ride_id").alias("s_ride"), "taxi_id", "driver_id", F.col("start_time").alias("ride_start_time")))
    f = (fares.withWatermark("start_time", delay).dropDuplicatesWithinWatermark(["ride_id"])
         .select(F.col("ride_id").alias("f_ride"), F.col("taxi_id").alias("f_taxi"), F.col("driver_id").alias("f_driver"),
                 F.col("start_time").alias("fare_start_time"), "total_fare", "tip"))
    cond = F.expr(
        f"s_ride = f_ride AND fare_start_time >= ride_start_time - INTERVAL {tol} MICROSECONDS "
        f"AND fare_start_time <= ride_start_time + INTERVAL {tol} MICROSECONDS"
    )
    j = s.join(f, cond, "full_outer")
    status = F.when(F.col("s_ride").isNull(), "fare_only").when(F.col("f_ride").isNull(), "ride_only").otherwise("matched")
    return j.select(
        F.coalesce("s_ride", "f_ride").alias("ride_id"), status.alias("status"),
        F.coalesce("taxi_id", "f_taxi").alias("taxi_id"), F.coalesce("driver_id", "f_driver").alias("driver_id"),
        "ride_start_time", "fare_start_time", "total_fare", "tip",
    )


def dedupe_ride_events_stream(rides: DataFrame, delay: str = "1 hour") -> DataFrame:
    """The first arrival of each (ride_id, is_start), with de-duplication state bounded by event time."""
    ev = rides.withColumn("event_time", ride_event_time()).withWatermark("event_time", delay)
    return ev.dropDuplicatesWithinWatermark(["ride_id", "is_start"]).drop("event_time")


def ride_counts_stream(rides: DataFrame) -> DataFrame:
    """Running count per driver; in update mode each arriving event updates its driver's row."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))


def popular_places_stream(rides: DataFrame, delay: str = "60 seconds", threshold: int = 20, strict: bool = False) -> DataFrame:
    """Hot spots from a ride stream with a disorder bound; each window is emitted when it closes."""
    from fleetstream.operators.windows import popular_places

    ev = rides.withColumn("event_time", ride_event_time()).withWatermark("event_time", delay)
    return popular_places(ev, threshold=threshold, strict=strict)


def enrich_stream(rides: DataFrame, fares: DataFrame, max_ride: str = "6 hours", delay: str = "60 seconds") -> DataFrame:
    """Ride events joined to the latest fare of the same driver and ride on streams.

    The join is bounded by ``max_ride`` (an event joins a fare within that time after it), so
    Spark drops join state once the watermark passes it. A fare is joined once the watermark
    reaches it; corrections that arrived by then replace it, later ones are left out.
    """
    from fleetstream.operators.joins import ENRICHED_COLUMNS

    ev = (rides.withColumn("event_time", ride_event_time()).withWatermark("event_time", delay)
          .dropDuplicatesWithinWatermark(["ride_id", "is_start"]))
    # A corrected fare keeps the start time of the one it replaces.
    latest = F.max_by(F.struct("payment_type", "tip", "tolls", "total_fare"), "arrival_time")
    f = (fares.withWatermark("start_time", delay)
         .groupBy(F.col("driver_id").alias("f_driver"), F.col("ride_id").alias("f_ride"), F.col("start_time").alias("f_time"))
         .agg(latest.alias("_f")).select("f_driver", "f_ride", "f_time", "_f.*"))
    cond = F.expr(f"driver_id = f_driver AND ride_id = f_ride AND event_time >= f_time AND event_time <= f_time + INTERVAL {max_ride}")
    return ev.join(f, cond).select(*ENRICHED_COLUMNS)


# Newer responses ---------------------------------------------------------------------------------

RESPONSE_OUT = "query_id long, as_of timestamp, ride_id long, is_start boolean, kind string, km double, response string"
RESPONSE_STATE = "last_ms long"
# How long a request's last passed response time is kept, in event-time milliseconds.
state_ttl_ms = 100 * 60 * 1000


def _pass_newer(key, frames, state):
    if state.hasTimedOut:
        state.remove()
        return
    last = state.get[0] if state.exists else None
    pdf = pd.concat(list(frames), ignore_index=True)
    pdf = pdf.assign(_ms=pdf["as_of"].astype("int64") // 1_000_000).sort_values(["_ms", "ride_id", "is_start"], kind="mergesort")
    keep = []
    for i, ms in zip(pdf.index, pdf["_ms"]):
        if last is None or ms > last:
            keep.append(i)
            last = ms
    if last is not None:
        state.update((int(last),))
        state.setTimeoutTimestamp(int(last) + state_ttl_ms)
    if keep:
        yield pdf.loc[keep, [c.split()[0] for c in RESPONSE_OUT.split(", ")]]


def latest_responses_stream(responses: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Per request, pass a response only when its time is strictly newer than the last one
    passed; a request's state expires 100 minutes of event time after its last passed response."""
    ev = responses.withWatermark("as_of", delay)
    return ev.groupBy("query_id").applyInPandasWithState(
        _pass_newer, RESPONSE_OUT, RESPONSE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def car_window_counts_stream(cars: DataFrame, size: str = "1 second") -> DataFrame:
    """Per car and tumbling window, the readings that arrive before the window closes.

    With no allowed disorder the watermark is the largest time seen; Spark leaves out rows
    whose window had closed when they arrived and emits each window once it closes.
    """
    from fleetstream.operators.windows import window_counts

    return window_counts(cars.withWatermark("event_time", "0 seconds"), "car_id", size=size)
