"""Car telemetry: stop-delimited segments, gap sessions, per-car ordering and late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.timecols import duration_us
from fleetstream.operators.late import drop_late, flag_late, late_for_window
from fleetstream.operators.ordered import COARSE_TIME_SHIFT, FINE_TIME_SHIFT, number_rows, running_before, time_buckets

# Throttle spread limits of the driving styles: below the first is calm, below the second busy.
CALM_BELOW, BUSY_BELOW = 2.5, 5.0
SEGMENT_COLUMNS = ["car_id", "start_time", "length", "max_speed", "erraticness", "style"]


def style(erraticness: Column) -> Column:
    return F.when(erraticness < CALM_BELOW, "calm").when(erraticness < BUSY_BELOW, "busy").otherwise("crazy")


def summarise(df: DataFrame, keys: list) -> DataFrame:
    """Segment summary: first time, reading count, top speed (truncated) and throttle spread."""
    agg = df.groupBy(*keys).agg(
        F.min("event_time").alias("start_time"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.max("speed").cast("int").alias("max_speed"),
        F.stddev_pop(F.col("throttle").cast("double")).alias("erraticness"),
    )
    return agg.withColumn("style", style(F.col("erraticness"))).select(*SEGMENT_COLUMNS)


def _stop_neighbours(cars: DataFrame) -> DataFrame:
    """Per (car, time): whether a stop happens then, the previous and the next stop time."""
    ticks = cars.groupBy("car_id", "event_time").agg(F.max(F.col("speed") == 0).alias("stop_here"))
    stop_t = F.when(F.col("stop_here"), F.col("event_time"))
    fine, coarse = time_buckets(F.col("event_time"))
    ticks = running_before(ticks, ["car_id"], [F.col("event_time")], fine, coarse, {"prev_stop": ("max", stop_t)})
    us = F.unix_micros("event_time")
    rfine, rcoarse = -F.shiftright(us, FINE_TIME_SHIFT), -F.shiftright(us, COARSE_TIME_SHIFT)
    return running_before(ticks, ["car_id"], [F.col("event_time").desc()], rfine, rcoarse, {"next_stop": ("min", stop_t)})


def _moving_with_stops(cars: DataFrame) -> DataFrame:
    moving = cars.filter(F.col("speed") != 0)
    marks = _stop_neighbours(cars)
    return moving.join(marks, ["car_id", "event_time"]).filter(~F.col("stop_here") & F.col("next_stop").isNotNull())


def driving_segments(cars: DataFrame) -> DataFrame:
    """Each car's runs of moving readings closed by a stop, summarised.

    A run starts after the previous stop or at the car's first reading; readings at a stop's
    exact time belong to no run, and the open run after the last stop gives nothing.
    """
    return summarise(_moving_with_stops(cars), ["car_id", "next_stop"])


def segments_between_stops(cars: DataFrame) -> DataFrame:
    """Runs of moving readings with a stop directly before and after them."""
    rows = _moving_with_stops(cars).filter(F.col("prev_stop").isNotNull())
    return summarise(rows, ["car_id", "next_stop"])


def driving_sessions(cars: DataFrame, gap: str = "15 seconds") -> DataFrame:
    """Each car's readings split at silences longer than ``gap``; a gap of exactly ``gap`` stays together.

    A stream uses ``session_window`` (sessions close as the watermark passes them). A table
    finds each session's first reading with running maxima over the car's distinct reading
    times, split into time buckets, so one car with a large share of the readings is still
    spread over many tasks.
    """
    if cars.isStreaming:
        return summarise(cars, ["car_id", F.session_window("event_time", gap)])
    ticks = mark_sessions(cars.select("car_id", "event_time").distinct().withColumn("_end", F.col("event_time")), "event_time", "_end", gap)
    rows = cars.join(ticks.select("car_id", "event_time", "_session"), ["car_id", "event_time"])
    return summarise(rows, ["car_id", "_session"])


def mark_sessions(spans: DataFrame, start: str, end: str, gap: str) -> DataFrame:
    """Add ``_session``, the start of the first of a car's spans that follow each other within ``gap``. No car has two spans with one start."""
    fine, coarse = time_buckets(F.col(start))
    order = [F.col(start)]
    spans = running_before(spans, ["car_id"], order, fine, coarse, {"_prev": ("max", F.col(end))})
    opens = F.col("_prev").isNull() | (F.unix_micros(start) - F.unix_micros("_prev") > F.lit(duration_us(gap)))
    spans = spans.withColumn("_open", F.when(opens, F.col(start)))
    return running_before(spans, ["car_id"], order, fine, coarse, {"_session": ("max", F.col("_open"))}, inclusive=True).drop("_prev", "_open")


def on_time_cars(cars: DataFrame, arrival: str = "arrival_time", delay: str = "30 seconds") -> DataFrame:
    """Readings not below the watermark (largest time seen before arrival minus ``delay``)."""
    return drop_late(cars, arrival, F.col("event_time"), delay, inclusive=False)


def car_event_sort(cars: DataFrame, delay: str = "30 seconds") -> tuple[DataFrame, DataFrame]:
    """Per car, the readings the watermark lets through numbered in time order, and the dropped ones.

    A reading at or behind the watermark when it arrives is dropped.
    """
    flagged = flag_late(cars, "arrival_time", F.col("event_time"), delay, inclusive=True)
    kept = flagged.filter(~F.col("is_late")).drop("is_late", "arrival_time")
    fine, coarse = time_buckets(F.col("event_time"))
    sorted_ = number_rows(kept, ["car_id"], [F.col("event_time"), F.col("id")], fine, coarse)
    return sorted_, flagged.filter(F.col("is_late")).drop("is_late")


def sort_events(cars: DataFrame, delay: str = "1 second") -> tuple[DataFrame, DataFrame]:
    """The whole stream numbered in (event time, id) order after the watermark; and the late rows."""
    flagged = flag_late(cars, "arrival_time", F.col("event_time"), delay, inclusive=True)
    kept = flagged.filter(~F.col("is_late"))
    fine, coarse = time_buckets(F.col("event_time"), 20, 32)
    numbered = number_rows(kept, [], [F.col("event_time"), F.col("id")], fine, coarse)
    return numbered, flagged.filter(F.col("is_late"))


def sort_with_late_output(cars: DataFrame, delay: str = "500 milliseconds") -> DataFrame:
    """Every reading with status ``sorted`` (numbered in time order) or ``late`` (no number)."""
    numbered, late = sort_events(cars, delay)
    cols = ["id", "car_id", "event_time", "arrival_time"]
    return numbered.select(*cols, F.lit("sorted").alias("status"), "seq").unionByName(
        late.select(*cols, F.lit("late").alias("status"), F.lit(None).cast("long").alias("seq"))
    )


def window_late_split(cars: DataFrame, size: str = "1 second") -> DataFrame:
    """Readings flagged ``is_late`` when their window had closed on arrival."""
    return late_for_window(cars, "arrival_time", F.col("event_time"), size)


def late_event_counts(flagged: DataFrame, size: str = "1 second") -> DataFrame:
    """Late readings counted per window of arrival time."""
    late = flagged.filter(F.col("is_late"))
    return late.groupBy(F.window("arrival_time", size).alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.end").alias("arrival_window_end"), "n"
    )
