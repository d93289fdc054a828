"""Jobs on live streams whose results do not depend on how the stream was cut into micro-batches.

A stream is read in arrival order. What a job must remember is stored after every batch: how far
event time has come, and the rows that later ones may still change. Outputs and state are written
under the number of their batch, so a batch that is run again after a failure replaces its own
output. Each job takes the folder of its outputs and state and the folder of its checkpoint, reads what
is there and stops; the next call with the same folders goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.functions.timecols import ride_event_time, tumbling_end
from fleetstream.operators import nearest, telemetry
from fleetstream.operators.ordered import max_before_arrival
from fleetstream.operators.patterns import START_COLUMNS
from fleetstream.operators.rides import cleanse_rides
from fleetstream.session import Scratch, delete_tree
from fleetstream.sources import feeds


@dataclass
class Progress:
    """How far a stream has come: its last arrival, and the largest event time before it and up to it."""

    last: datetime | None = None
    before: datetime | None = None
    upto: datetime | None = None

    def mark(self, batch: DataFrame, time: Column) -> DataFrame:
        """Add ``seen``: the largest event time among rows that arrived strictly earlier, in this batch or any before."""
        batch = max_before_arrival(batch, "arrival_time", time, "seen")
        known = F.greatest("seen", F.lit(self.upto).cast("timestamp"))
        return batch.withColumn("seen", F.when(F.col("arrival_time") == F.lit(self.last).cast("timestamp"), F.lit(self.before).cast("timestamp")).otherwise(known))

    def after(self, batch: DataFrame, time: Column) -> Progress:
        last = batch.agg(F.max("arrival_time")).first()[0]
        if last is None:
            return self
        earlier, top = batch.agg(F.max(F.when(F.col("arrival_time") < F.lit(last), time)), F.max(time)).first()
        latest = lambda *times: max((t for t in times if t is not None), default=None)
        return Progress(last, latest(earlier, self.before if last == self.last else self.upto), latest(top, self.upto))


class LiveTable:
    """The outputs and the state of one job under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: list[int] = []

    def _complete(self, batch_id: int | None = None) -> int | None:
        """The last batch (before ``batch_id``) whose state is complete."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(f"{self.path}/state")
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return None
        numbers = [int(s.getPath().getName()) for s in files.listStatus(root) if files.exists(hadoop.Path(s.getPath(), "progress/_SUCCESS"))]
        return max((n for n in numbers if batch_id is None or n < batch_id), default=None)

    def progress(self, batch_id: int | None = None) -> Progress:
        version = self._complete(batch_id)
        return Progress() if version is None else Progress(*self.spark.read.parquet(f"{self.path}/state/{version}/progress").first())

    def state(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        version = self._complete(batch_id)
        return self.spark.createDataFrame([], schema) if version is None else self.spark.read.schema(schema).parquet(f"{self.path}/state/{version}/{name}")

    def emit(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch_id}")

    def emitted(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        """Everything that complete batches (before ``batch_id``) put out."""
        version = self._complete(batch_id)
        if version is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.path}/{name}")
        return rows.filter(F.col("batch") <= version).drop("batch")

    def commit(self, batch_id: int, progress: Progress, **state: DataFrame) -> None:
        """Store what the next batch needs. Of older states, those that this object wrote and no repeated batch needs go."""
        base = f"{self.path}/state/{batch_id}"
        for name, rows in state.items():
            rows.write.mode("overwrite").parquet(f"{base}/{name}")
        row = (progress.last, progress.before, progress.upto)
        self.spark.createDataFrame([row], "last timestamp, before timestamp, upto timestamp").write.mode("overwrite").parquet(f"{base}/progress")
        self._written.append(batch_id)
        for old in self._written[:-2]:
            delete_tree(self.spark, f"{self.path}/state/{old}")
        self._written = self._written[-2:]

    def follow(self, stream: DataFrame, apply: Callable[[DataFrame, int, Scratch], None], checkpoint: str, every: str | None = None) -> None:
        """Run ``apply`` on each new batch, with room for its intermediate tables. With ``every`` it goes on, committing at that interval, until it is stopped."""

        def run(batch: DataFrame, batch_id: int) -> None:
            batch, scratch = batch.persist(), Scratch(self.spark, "live")
            apply(batch, batch_id, scratch)
            batch.unpersist()
            scratch.drop("")

        writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
        query.awaitTermination()


def _behind(time: Column, progress: Progress, by: str) -> Column:
    """Whether event time is more than ``by`` beyond ``time``."""
    return F.coalesce(time < F.lit(progress.upto).cast("timestamp") - F.expr(f"INTERVAL {by}"), F.lit(False))


# Driving sessions ------------------------------------------------------------------------------

SESSIONS = "car_id string, start_time timestamp, length int, max_speed int, erraticness double, style string"
_FRAGMENTS = "car_id string, start_time timestamp, end_time timestamp, n long, speed float, mean double, squares double"


def _merge_fragments(fragments: DataFrame, gap: str) -> DataFrame:
    """Parts of sessions that touch each other, as one. ``squares`` sums the squared differences from the mean."""
    spans = fragments.groupBy("car_id", "start_time").agg(F.max("end_time").alias("_end"))
    spans = telemetry.mark_sessions(spans, "start_time", "_end", gap).select("car_id", "start_time", "_session")
    merged = fragments.join(spans, ["car_id", "start_time"]).groupBy("car_id", "_session").agg(
        F.max("end_time").alias("end_time"), F.sum("n").alias("n"), F.max("speed").alias("speed"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.collect_list(F.struct("n", "mean", "squares")).alias("parts"),
    )
    spread = lambda total, part: total + part["squares"] + part["n"] * (part["mean"] - F.col("mean")) * (part["mean"] - F.col("mean"))
    return merged.select(
        "car_id", F.col("_session").alias("start_time"), "end_time", "n", "speed", "mean", F.aggregate("parts", F.lit(0.0), spread).alias("squares")
    )


def _summary(fragments: DataFrame) -> DataFrame:
    spread = F.sqrt(F.col("squares") / F.col("n"))
    return fragments.select(
        "car_id", "start_time", F.col("n").cast("int").alias("length"), F.col("speed").cast("int").alias("max_speed"), spread.alias("erraticness"),
        telemetry.style(spread).alias("style"),
    )


def follow_driving_sessions(cars: DataFrame, path: str, checkpoint: str, gap: str = "15 seconds", delay: str = "30 seconds") -> None:
    """Split each car's readings at silences longer than ``gap``; a session goes out once no reading can prolong it.

    A reading more than ``delay`` behind the largest event time that arrived before it is dropped. The
    state holds one row per open session.
    """
    table, time = LiveTable(cars.sparkSession, path), F.col("event_time")

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        late = F.coalesce(time < F.col("seen") - F.expr(f"INTERVAL {delay}"), F.lit(False))
        kept = scratch.store(progress.mark(batch, time).filter(~late).select("car_id", "event_time", "speed", "throttle"), "kept")
        ticks = kept.select("car_id", "event_time").distinct().withColumn("_end", time)
        ticks = telemetry.mark_sessions(ticks, "event_time", "_end", gap).select("car_id", "event_time", "_session")
        throttle = F.col("throttle").cast("double")
        new = kept.join(ticks, ["car_id", "event_time"]).groupBy("car_id", F.col("_session").alias("start_time")).agg(
            F.max("event_time").alias("end_time"), F.count("*").alias("n"), F.max("speed").alias("speed"),
            F.avg(throttle).alias("mean"), (F.var_pop(throttle) * F.count("*")).alias("squares"),
        )
        fragments = scratch.store(table.state("open", _FRAGMENTS, batch_id).unionByName(new), "fragments")
        merged = scratch.store(_merge_fragments(fragments, gap), "merged")
        progress = progress.after(batch, time)
        closed = _behind(F.col("end_time") + F.expr(f"INTERVAL {gap}"), progress, delay)
        table.emit("sessions", _summary(merged.filter(closed)), batch_id)
        table.commit(batch_id, progress, open=merged.filter(~closed))

    table.follow(cars, apply, checkpoint)


def driving_sessions(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """The sessions put out so far; with ``ended``, the input is complete and open sessions count too."""
    table = LiveTable(spark, path)
    done = table.emitted("sessions", SESSIONS)
    return done.unionByName(_summary(table.state("open", _FRAGMENTS))) if ended else done


# Late readings per second of arrival -------------------------------------------------------------

LATE_COUNTS = "arrival_window_end timestamp, n long"


def follow_late_events(cars: DataFrame, path: str, checkpoint: str, size: str = "1 second") -> None:
    """Put readings whose window had closed when they arrived aside, and count them per window of arrival.

    A window of arrival is put out once, when a later arrival shows that it is complete.
    """
    table, time = LiveTable(cars.sparkSession, path), F.col("event_time")

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        late = scratch.store(progress.mark(batch, time).filter(F.col("seen") >= tumbling_end(time, size)).drop("seen"), "late")
        counts = late.groupBy(tumbling_end(F.col("arrival_time"), size).alias("arrival_window_end")).agg(F.count("*").alias("n"))
        merged = table.state("open", LATE_COUNTS, batch_id).unionByName(counts).groupBy("arrival_window_end").agg(F.sum("n").alias("n"))
        progress = progress.after(batch, time)
        complete = F.coalesce(F.col("arrival_window_end") <= F.lit(progress.last).cast("timestamp"), F.lit(False))
        table.emit("late", late, batch_id)
        table.emit("counts", merged.filter(complete), batch_id)
        table.commit(batch_id, progress, open=merged.filter(~complete))

    table.follow(cars, apply, checkpoint)


def late_event_counts(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    table = LiveTable(spark, path)
    done = table.emitted("counts", LATE_COUNTS)
    return done.unionByName(table.state("open", LATE_COUNTS)) if ended else done


# Hot spots from ride messages ------------------------------------------------------------------

PLACES = "lon float, lat float, window_end timestamp, is_start boolean, cnt long"
_COUNTS = "window_end timestamp, cell int, is_start boolean, cnt long"


def _centred(counts: DataFrame, threshold: int) -> DataFrame:
    place = (geo.cell_centre_lon("cell").alias("lon"), geo.cell_centre_lat("cell").alias("lat"))
    return counts.filter(F.col("cnt") >= threshold).select(*place, "window_end", "is_start", "cnt")


def follow_places(messages: DataFrame, path: str, checkpoint: str, threshold: int = 20, delay: str = "60 seconds") -> None:
    """Count starts and ends per grid cell in 15-minute windows every 5 minutes, from a topic's ride messages.

    ``messages`` has ``line_id``, which orders them, and ``line``. Those that are no ride events are skipped, as are
    events more than ``delay`` behind the latest one before them. A window goes out once it can no longer grow.
    """
    table, time = LiveTable(messages.sparkSession, path), ride_event_time()
    # The place in the topic stands for the time of arrival.
    rides = feeds.valid(feeds.parse_rides(messages), feeds.RIDE_OUT).withColumn("arrival_time", F.timestamp_micros("line_id"))

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        late = F.coalesce(time < F.col("seen") - F.expr(f"INTERVAL {delay}"), F.lit(False))
        kept = progress.mark(batch, time).filter(~late).withColumn("cell", geo.cell_id(geo.event_lon(), geo.event_lat())).filter("cell is not null")
        counts = kept.groupBy(F.window(time, "15 minutes", "5 minutes").alias("w"), "cell", "is_start").agg(F.count("*").alias("cnt"))
        counts = table.state("open", _COUNTS, batch_id).unionByName(counts.select(F.col("w.end").alias("window_end"), "cell", "is_start", "cnt"))
        merged = scratch.store(counts.groupBy("window_end", "cell", "is_start").agg(F.sum("cnt").alias("cnt")), "counts")
        progress = progress.after(batch, time)
        closed = _behind(F.col("window_end"), progress, delay)
        table.emit("places", _centred(merged.filter(closed), threshold), batch_id)
        table.commit(batch_id, progress, open=merged.filter(~closed))

    table.follow(rides, apply, checkpoint)


def popular_places(spark: SparkSession, path: str, threshold: int = 20, ended: bool = False) -> DataFrame:
    """The places put out so far; with ``ended``, the topic is read to its end and open windows count too."""
    table = LiveTable(spark, path)
    done = table.emitted("places", PLACES)
    return done.unionByName(_centred(table.state("open", _COUNTS), threshold)) if ended else done


# Alerts on long rides -------------------------------------------------------------------------------

_START_TYPES = "ride_id long, start_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt short, taxi_id long, driver_id long"
_WATCHED = f"{_START_TYPES}, first_end timestamp, alerted boolean"
_SETTLED = "ride_id long, day date"
# Rows that one task groups by ride, about, however large a batch is.
TASK_ROWS = 500_000


def _spread(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` (``total`` or fewer) by ride, in more partitions than usual if tasks would otherwise get too many of them."""
    tasks = total // TASK_ROWS + 1
    return rows.repartition(tasks, "ride_id") if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def follow_long_rides(rides: DataFrame, path: str, checkpoint: str, timeout: str = "2 hours", delay: str = "60 seconds", every: str | None = None) -> None:
    """Alert on rides in the city whose START has no END within ``timeout``.

    An alert is written once, when event time is more than ``delay`` beyond the time by which the ride should have ended. If
    an END that was in time still arrives later, the alert is withdrawn. The state holds rides under way,
    alerted rides and ENDs that came before their START. Which rides have ended in time is kept by day of
    their START, so that a START which is sent again is known; a batch reads only the days it names.
    """
    table = LiveTable(rides.sparkSession, path)
    limit = F.col("start_time") + F.expr(f"INTERVAL {timeout}")

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        known, new = table.state("watched", _WATCHED, batch_id), batch.count()
        starts = _spread(batch.filter("is_start"), new).groupBy("ride_id").agg(F.min_by(F.struct(*START_COLUMNS[1:]), "arrival_time").alias("s")).select("ride_id", "s.*")
        starts = starts.withColumn("day", F.to_date("start_time"))
        days = [row[0] for row in starts.select("day").distinct().collect()]
        before = table.emitted("settled", _SETTLED, batch_id).filter(F.col("day").isin(days))
        starts = starts.join(before, ["ride_id", "day"], "left_anti").drop("day")
        ends = _spread(batch.filter("not is_start"), new).groupBy("ride_id").agg(F.min("end_time").alias("first_end"))
        rows = known.unionByName(starts, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True)
        own = F.struct(*START_COLUMNS[1:])
        watched = _spread(rows, known.count() + new).groupBy("ride_id").agg(
            F.first(F.when(F.col("start_time").isNotNull(), own), ignorenulls=True).alias("s"), F.min("first_end").alias("first_end"),
            F.coalesce(F.max("alerted"), F.lit(False)).alias("alerted"),
        ).select("ride_id", "s.*", "first_end", "alerted").persist()
        progress = progress.after(batch, ride_event_time())
        in_time = F.coalesce(F.col("first_end") <= limit, F.lit(False))
        due = ~in_time & ~F.col("alerted") & _behind(limit, progress, delay)
        table.emit("alerts", watched.filter(due).select(*START_COLUMNS), batch_id)
        table.emit("withdrawn", watched.filter(in_time & F.col("alerted")).select("ride_id"), batch_id)
        table.emit("settled", watched.filter(in_time).select("ride_id", F.to_date("start_time").alias("day")), batch_id)
        table.commit(batch_id, progress, watched=watched.filter(~in_time).withColumn("alerted", F.col("alerted") | F.coalesce(due, F.lit(False))))
        watched.unpersist()

    table.follow(cleanse_rides(rides), apply, checkpoint, every)


def long_ride_alerts(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """The alerts that stand; with ``ended``, no more ENDs will come and rides under way count too."""
    table = LiveTable(spark, path)
    alerts = table.emitted("alerts", _START_TYPES).join(table.emitted("withdrawn", "ride_id long"), "ride_id", "left_anti")
    if ended:
        waiting = table.state("watched", _WATCHED).filter("start_time is not null and not alerted")
        alerts = alerts.unionByName(waiting.select(*START_COLUMNS))
    return alerts.select(*START_COLUMNS)


# Nearest taxis -----------------------------------------------------------------------------------------

_ANSWERS = "query_id long, ride_id long, taxi_id long, end_time timestamp, km double"


def follow_nearest_taxis(
    rides: DataFrame, requests: DataFrame, path: str, checkpoint: str, ttl: str = "15 minutes", memory: str = "8 hours"
) -> None:
    """Keep, for each location request, every taxi that ended a ride closer than all before it within ``ttl`` of the request.

    Late ENDs revise the answers, but an END more than ``memory`` behind the largest event time that arrived before it is
    ignored, so answers that old are put out for good and leave the state, as do the ids of rides that ended so long ago.
    """
    table, time = LiveTable(rides.sparkSession, path), ride_event_time()

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        ignored = F.coalesce(F.col("end_time") < F.col("seen") - F.expr(f"INTERVAL {memory}"), F.lit(False))
        ends = progress.mark(batch, time).filter(~F.col("is_start") & ~ignored)
        columns = [c for c in batch.columns if c != "ride_id"]
        ends = ends.groupBy("ride_id").agg(F.min_by(F.struct(*columns), "arrival_time").alias("e")).select("ride_id", "e.*")
        known = table.state("rides", "ride_id long, end_time timestamp", batch_id)
        ends = scratch.store(ends.join(known.select("ride_id"), "ride_id", "left_anti"), "ends")
        low, high = ends.agg(F.min("end_time"), F.max("end_time")).first()
        answers = table.state("answers", _ANSWERS + ", issued_at timestamp", batch_id)
        if low is not None:
            alive = requests.filter(F.col("issued_at").between(F.lit(low) - F.expr(f"INTERVAL {ttl}"), F.lit(high)))
            new = nearest.nearest_taxi_updates(ends, alive, ttl).join(alive.select("query_id", "issued_at"), "query_id")
            answers = scratch.store(answers.unionByName(new.select(*answers.columns)), "found")
        before = Window.partitionBy("query_id").orderBy("end_time", "ride_id").rowsBetween(Window.unboundedPreceding, -1)
        answers = answers.withColumn("_best", F.min("km").over(before)).filter("_best is null or km < _best").drop("_best").persist()
        progress = progress.after(batch, time)
        final = _behind(F.col("issued_at") + F.expr(f"INTERVAL {ttl}"), progress, memory)
        table.emit("answers", answers.filter(final).drop("issued_at"), batch_id)
        rows = known.unionByName(ends.select("ride_id", "end_time")).filter(~_behind(F.col("end_time"), progress, memory))
        table.commit(batch_id, progress, answers=answers.filter(~final), rides=rows)
        answers.unpersist()

    table.follow(rides, apply, checkpoint)


def nearest_taxis(spark: SparkSession, path: str) -> DataFrame:
    """The answers as they stand now, numbered per request."""
    table = LiveTable(spark, path)
    rows = table.emitted("answers", _ANSWERS).unionByName(table.state("answers", _ANSWERS))
    number = F.row_number().over(Window.partitionBy("query_id").orderBy("end_time", "ride_id"))
    return rows.select("query_id", number.alias("seq"), "taxi_id", "ride_id", "end_time", "km")
