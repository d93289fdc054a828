"""Structured Streaming jobs: landing, cleansing, upserted tables, alerts and online prediction.

Every job reads files as a stream, keeps its read position and state in a checkpoint, and
writes through an exactly-once file sink or an idempotent ``foreachBatch``; restarting it
with the same checkpoint continues where it stopped.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.timecols import ride_event_time
from fleetstream.operators import telemetry as tel
from fleetstream.operators.predict import minutes_y, with_model_key
from fleetstream.operators.rides import cleanse_rides
from fleetstream.session import delete_tree
from fleetstream.sources import feeds
from fleetstream.streaming.runner import drain


def run_with_restarts(start, restarts: int = 60, delay_s: float = 10.0):
    """Run ``start()`` (which runs a query to completion) and restart it after a failure, up to ``restarts`` times.

    A query that cannot be analysed fails at once: it would fail the same way every time.
    """
    for i in range(restarts + 1):
        try:
            return start()
        except (AnalysisException, ParseException):
            raise
        except Exception:
            if i == restarts:
                raise
            time.sleep(delay_s)


# Cleansing -----------------------------------------------------------------------------------

def cleanse_stream(rides: DataFrame) -> DataFrame:
    """The city-box filter on a ride stream; stateless, so it runs in append mode as is."""
    return cleanse_rides(rides)


# Landing the ride feed -------------------------------------------------------------------------

LANDED_COLUMNS = ["line_id", "event_date", *feeds.RIDE_OUT[1:]]


def land_ride_feed(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Land a stream of ride lines (``line_id``, ``line``) as Parquet partitioned by event date.

    Valid lines go to ``out``; invalid ones, with line id and reason, to ``quarantine``. Each
    output has its own checkpoint under ``checkpoint``, so a restart neither loses nor
    repeats a line.
    """
    parsed = feeds.parse_rides(lines)
    good = feeds.valid(parsed, feeds.RIDE_OUT).withColumn(
        "event_date", F.to_date(F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))
    ).select(*LANDED_COLUMNS)
    drain(good, out, os.path.join(checkpoint, "landed"), partition_by=["event_date"])
    drain(feeds.rejects(parsed), quarantine, os.path.join(checkpoint, "quarantine"))


# Latest ride per taxi, as an upserted table --------------------------------------------------------

LATEST_COLUMNS = ["taxi_id", "ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat",
                  "passenger_cnt", "driver_id"]


def _latest(df: DataFrame) -> DataFrame:
    rank = F.struct(F.col("event_time"), ~F.col("is_start"), -F.col("ride_id"), -F.unix_micros("arrival_time"))
    cols = [c for c in LATEST_COLUMNS if c != "taxi_id"] + ["arrival_time"]
    return df.groupBy("taxi_id").agg(F.max_by(F.struct(*cols), rank).alias("_r")).select("taxi_id", "_r.*")


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        nested = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_done/_SUCCESS")
        if name.startswith("version=") and (fs.exists(done) or fs.exists(nested)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _drop_old_versions(spark: SparkSession, table: str, earlier: list[int]) -> None:
    """Delete the versions of a state table that neither a replay nor a reader needs: all but the last below this batch."""
    for version in earlier[:-1]:
        delete_tree(spark, f"{table}/version={version}")


def upsert_latest(table: str):
    """A ``foreachBatch`` function keeping, per taxi, the newest event seen so far.

    Batch ``n`` writes version ``n`` from the newest version below ``n`` and the batch, so a
    replayed batch rewrites the same version with the same rows.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("event_time", ride_event_time())
        earlier = [v for v in _versions(spark, table) if v < batch_id]
        merged = batch.select(*LATEST_COLUMNS, "arrival_time")
        if earlier:
            prev = spark.read.parquet(f"{table}/version={earlier[-1]}")
            merged = merged.unionByName(prev)
        _latest(merged).write.mode("overwrite").parquet(f"{table}/version={batch_id}")
        _drop_old_versions(spark, table, earlier)

    return apply


def latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of an upserted latest-ride table."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "taxi_id bigint").select("taxi_id")
    return spark.read.parquet(f"{table}/version={versions[-1]}").select(*LATEST_COLUMNS)


def maintain_latest_rides(rides: DataFrame, table: str, checkpoint: str) -> None:
    q = (rides.writeStream.foreachBatch(upsert_latest(table)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# Online travel-time prediction ---------------------------------------------------------------------

MODEL_STATE = "cell int, sector int, sxy double, sxx double, n long"


def _plus(state_col: str, batch_col: str):
    return F.coalesce(F.col(state_col), F.lit(0)) + F.col(batch_col)


def predict_batches(out: str, state: str):
    """A ``foreachBatch`` function applying one micro-batch of ride events to the model.

    The model state is a table of (cell, sector, sum(xy), sum(xx), n), versioned by batch id.
    Within the batch a key's events are applied in (event time, START first, ride id) order
    with bounded running sums; batch ``n`` reads the newest state below ``n`` and writes its
    predictions and state version ``n`` with overwrite, so a replayed batch gives the same rows.
    Each batch also stores which events it brought, so an event sent again is left out however
    late it comes, and no late event is lost: it is predicted from the model as it is by then.
    """
    from fleetstream.operators.ordered import running_before, time_buckets
    from fleetstream.operators.predict import predict_value

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        event = ["ride_id", "is_start"]
        first = F.min_by(F.struct(*[c for c in batch.columns if c not in event]), "arrival")
        fresh = batch.groupBy(*event).agg(first.alias("_e")).select(*event, "_e.*")
        known = [v for v in _versions(spark, f"{state}-events") if v < batch_id]
        if known:
            fresh = fresh.join(spark.read.parquet(*[f"{state}-events/version={v}" for v in known]), event, "left_anti")
        fresh.select(*event).write.mode("overwrite").parquet(f"{state}-events/version={batch_id}")
        ev = fresh.persist()
        earlier = [v for v in _versions(spark, state) if v < batch_id]
        prev = (spark.read.parquet(f"{state}/version={earlier[-1]}") if earlier
                else spark.createDataFrame([], MODEL_STATE))
        train = ~F.col("is_start")
        vals = {
            "bxy": ("sum", F.when(train, F.col("x") * F.col("y")).otherwise(F.lit(0.0))),
            "bxx": ("sum", F.when(train, F.col("x") * F.col("x")).otherwise(F.lit(0.0))),
            "bn": ("sum", F.when(train, F.lit(1)).otherwise(F.lit(0)).cast("long")),
        }
        fine, coarse = time_buckets(F.col("event_time"))
        r = running_before(ev, ["cell", "sector"], [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id")],
                           fine, coarse, vals)
        r = r.join(prev, ["cell", "sector"], "left")
        preds = r.filter(F.col("is_start")).select(
            "ride_id", predict_value(F.col("x"), _plus("sxy", "bxy"), _plus("sxx", "bxx"), _plus("n", "bn")).alias("minutes"))
        preds.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        totals = ev.groupBy("cell", "sector").agg(
            F.sum(vals["bxy"][1]).alias("txy"), F.sum(vals["bxx"][1]).alias("txx"), F.sum(vals["bn"][1]).alias("tn"))
        merged = prev.join(totals, ["cell", "sector"], "full_outer").select(
            "cell", "sector",
            (F.coalesce(F.col("sxy"), F.lit(0.0)) + F.coalesce(F.col("txy"), F.lit(0.0))).alias("sxy"),
            (F.coalesce(F.col("sxx"), F.lit(0.0)) + F.coalesce(F.col("txx"), F.lit(0.0))).alias("sxx"),
            (F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("tn"), F.lit(0))).cast("long").alias("n"),
        )
        merged.write.mode("overwrite").parquet(f"{state}/version={batch_id}")
        ev.unpersist()
        _drop_old_versions(spark, state, earlier)

    return apply


def prediction_events(rides: DataFrame) -> DataFrame:
    """Cleansed ride events with their model key, distance and minutes, and when they arrived."""
    ev = cleanse_rides(rides).withColumn("event_time", ride_event_time())
    arrival = F.col("arrival_time") if "arrival_time" in rides.columns else F.col("event_time")
    ev = with_model_key(ev).withColumns({"y": minutes_y(), "arrival": arrival})
    return ev.select("cell", "sector", "ride_id", "is_start", "event_time", "x", "y", "arrival")


def run_prediction(rides: DataFrame, out: str, state: str, checkpoint: str, trigger_seconds: int | None = None) -> None:
    """Run online prediction over a ride stream; read position in ``checkpoint``, model in ``state``.

    With ``trigger_seconds`` it runs continuously, committing every that many seconds;
    otherwise it drains what is there and stops.
    """
    w = prediction_events(rides).writeStream.foreachBatch(predict_batches(out, state)).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else w.trigger(availableNow=True)
    q = w.start()
    if not trigger_seconds:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("ride_id", "minutes")


# Sessions from the telemetry text feed ----------------------------------------------------------------

def car_sessions_stream(lines: DataFrame, gap: str = "15 seconds", delay: str = "30 seconds") -> DataFrame:
    """Driving sessions from a stream of telemetry lines; invalid lines are skipped."""
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.lit(None).cast("long"))
    if "line" not in lines.columns:
        lines = lines.withColumnRenamed("value", "line")
    cars = feeds.valid(feeds.parse_car_events(lines), feeds.CAR_OUT)
    return tel.driving_sessions(cars.withWatermark("event_time", delay), gap)


def hourly_top_driver_stream(fares: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """The top-tipped driver per hour from a fare stream; each hour is emitted once it closes."""
    from fleetstream.operators.windows import hourly_top_driver

    return hourly_top_driver(fares.withWatermark("start_time", delay))


__all__ = [
    "run_with_restarts", "cleanse_stream", "land_ride_feed", "upsert_latest", "latest_table", "maintain_latest_rides",
    "run_prediction", "predictions", "car_sessions_stream", "hourly_top_driver_stream", "fleet_monitor",
]


# The whole fleet job ------------------------------------------------------------------------------

def fleet_monitor(spark: SparkSession, rides: DataFrame, fares: DataFrame, requests: DataFrame, out: str,
                  delay: str = "60 seconds", max_files_per_trigger: int | None = None, max_ride: str = "6 hours") -> dict[str, str]:
    """Run the fleet job on streams: enrich rides with fares once into a Parquet table, then
    feed hourly and three-hourly income, passenger load and standing status requests from it.

    Each output is its own query with its own checkpoint under ``out``; the enriched table is
    written once and read back as a stream by the three consumers. Enriched events come in the
    order of their fares, so they can be up to ``max_ride`` apart from event-time order, and the
    windows stay open that much longer. Returns the output folders.
    """
    from fleetstream.operators import fleet as fl
    from fleetstream.operators import requests as req
    from fleetstream.streaming.stateful import enrich_stream

    paths = {n: os.path.join(out, n) for n in ("enriched", "driver_income", "fleet_income", "passenger_load", "status")}
    ck = os.path.join(out, "_checkpoints")
    enriched = enrich_stream(rides, fares, max_ride, delay)
    drain(enriched, paths["enriched"], os.path.join(ck, "enriched"))
    def stored(time_col: str) -> DataFrame:
        reader = spark.readStream.schema(enriched.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(paths["enriched"]).withWatermark(time_col, f"{max_ride} {delay}")

    drain(fl.driver_income(stored("end_time")), paths["driver_income"], os.path.join(ck, "driver_income"))
    drain(fl.fleet_income(fl.hourly_income_cents(stored("end_time"))), paths["fleet_income"], os.path.join(ck, "fleet_income"))
    drain(fl.passenger_load(stored("start_time")), paths["passenger_load"], os.path.join(ck, "passenger_load"))
    drain(req.driver_status_queries(stored("event_time"), requests), paths["status"], os.path.join(ck, "status"))
    return paths


# Carrying the high-water mark across micro-batches ------------------------------------------------

def _carried(spark: SparkSession, state: str, batch_id: int, open_schema: str | None = None):
    """The high-water mark and open rows left by the newest committed batch before ``batch_id``."""
    earlier = [v for v in _versions(spark, state) if v < batch_id]
    if not earlier:
        return None, (spark.createDataFrame([], open_schema) if open_schema else None)
    base = f"{state}/version={earlier[-1]}"
    hwm = spark.read.parquet(f"{base}/mark").first()[0]
    return hwm, (spark.read.schema(open_schema).parquet(f"{base}/open") if open_schema else None)


def _commit(spark: SparkSession, state: str, batch_id: int, hwm, open_rows: DataFrame | None = None) -> None:
    """Write this batch's state version: open rows, the mark, then the completion marker."""
    base = f"{state}/version={batch_id}"
    if open_rows is not None:
        open_rows.write.mode("overwrite").parquet(f"{base}/open")
    spark.createDataFrame([(hwm,)], "hwm timestamp").write.mode("overwrite").parquet(f"{base}/mark")
    spark.createDataFrame([], "x int").write.mode("overwrite").parquet(f"{base}/_done")


def _with_mark(ev: DataFrame, time_col: str, hwm) -> DataFrame:
    """Add ``_mark``: the largest event time seen before each row, this batch and earlier ones."""
    from fleetstream.operators.ordered import max_before_arrival

    seen = max_before_arrival(ev, "arrival_time", F.col(time_col), "_mark")
    if hwm is not None:
        seen = seen.withColumn("_mark", F.greatest(F.col("_mark"), F.lit(hwm).cast("timestamp")))
    return seen


def _new_mark(ev: DataFrame, time_col: str, hwm):
    top = ev.agg(F.max(time_col)).first()[0]
    return max([t for t in (hwm, top) if t is not None], default=None)


def _closed(hwm, delay: str):
    """Windows whose end the watermark has reached."""
    if hwm is None:
        return F.lit(False)
    return F.col("window_end") <= F.lit(hwm).cast("timestamp") - F.expr(f"INTERVAL {delay}")


# Late events with an exact high-water mark across micro-batches ----------------------------------

def flag_late_batches(out: str, state: str, delay: str = "60 seconds"):
    """A ``foreachBatch`` function flagging each ride event at or behind the watermark.

    The high-water mark (largest event time seen) of earlier batches is kept in a small table
    versioned by batch id; within a batch the mark before each row comes from the bounded
    running maximum over earlier arrivals. With batches in arrival order this equals the
    per-row watermark of the batch form. Flagged rows and the new mark are written with
    overwrite under the batch id, so a replayed batch gives the same output.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.withColumn("event_time", ride_event_time()).persist()
        hwm, _ = _carried(spark, state, batch_id)
        flagged = _with_mark(ev, "event_time", hwm).withColumn(
            "is_late", F.coalesce(F.col("event_time") <= F.col("_mark") - F.expr(f"INTERVAL {delay}"), F.lit(False)))
        flagged.select("ride_id", "is_start", "event_time", "arrival_time", "is_late").write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")
        _commit(spark, state, batch_id, _new_mark(ev, "event_time", hwm))
        ev.unpersist()

    return apply


def late_events_stream(rides: DataFrame, out: str, state: str, checkpoint: str, delay: str = "60 seconds") -> None:
    """Flag late ride events on a stream read in arrival order; drains what is there and stops."""
    q = (rides.writeStream.foreachBatch(flag_late_batches(out, state, delay)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Hot spots with exact late handling across micro-batches --------------------------------------------

PLACE_COUNTS = "window_start timestamp, window_end timestamp, cell int, is_start boolean, cnt long"


def count_places_batches(out: str, state: str, delay: str = "60 seconds", threshold: int = 20):
    """A ``foreachBatch`` function for hot spots: rows behind the carried watermark are dropped,
    counts of open windows are kept in a versioned table, and windows are emitted once the
    watermark passes their end. Replayed batches rewrite the same versions."""
    from fleetstream.functions import geo as g

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.withColumn("event_time", ride_event_time()).persist()
        hwm, open_counts = _carried(spark, state, batch_id, PLACE_COUNTS)
        kept = _with_mark(ev, "event_time", hwm).filter(
            F.coalesce(F.col("event_time") >= F.col("_mark") - F.expr(f"INTERVAL {delay}"), F.lit(True)))
        kept = kept.filter(g.trip_in_box()).withColumn("cell", g.cell_id(g.event_lon(), g.event_lat()))
        counts = kept.groupBy(F.window("event_time", "15 minutes", "5 minutes").alias("w"), "cell", "is_start").agg(
            F.count(F.lit(1)).alias("cnt")).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                                   "cell", "is_start", "cnt")
        merged = open_counts.unionByName(counts).groupBy("window_start", "window_end", "cell", "is_start").agg(
            F.sum("cnt").alias("cnt")).persist()
        hwm = _new_mark(ev, "event_time", hwm)
        closed = _closed(hwm, delay)
        merged.filter(closed & (F.col("cnt") >= threshold)).select(
            g.cell_centre_lon("cell").alias("lon"), g.cell_centre_lat("cell").alias("lat"), "window_end", "is_start", "cnt",
        ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        _commit(spark, state, batch_id, hwm, merged.filter(~closed))
        merged.unpersist()
        ev.unpersist()

    return apply


def popular_places_exact_stream(rides: DataFrame, out: str, state: str, checkpoint: str, delay: str = "60 seconds",
                                threshold: int = 20) -> None:
    """Hot spots on a ride stream read in arrival order, dropping exactly the rows the batch form drops."""
    q = (rides.writeStream.foreachBatch(count_places_batches(out, state, delay, threshold))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Top driver per hour with exact late handling across micro-batches ------------------------------------

TIP_SUMS = "window_start timestamp, window_end timestamp, driver_id long, tips_c long"


def top_driver_batches(out: str, state: str, delay: str = "60 seconds", size: str = "1 hour"):
    """A ``foreachBatch`` function for the top-tipped driver per hour: fares behind the carried
    watermark are dropped, per-driver sums of open hours are kept in a versioned table, and an
    hour's top driver is emitted once the watermark passes the hour's end."""
    from fleetstream.operators.money import cents

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.persist()
        hwm, open_sums = _carried(spark, state, batch_id, TIP_SUMS)
        kept = _with_mark(ev, "start_time", hwm).filter(
            F.coalesce(F.col("start_time") >= F.col("_mark") - F.expr(f"INTERVAL {delay}"), F.lit(True)))
        sums = kept.groupBy(F.window("start_time", size).alias("w"), "driver_id").agg(F.sum(cents("tip")).alias("tips_c")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "driver_id", "tips_c")
        merged = open_sums.unionByName(sums).groupBy("window_start", "window_end", "driver_id").agg(
            F.sum("tips_c").alias("tips_c")).persist()
        hwm = _new_mark(ev, "start_time", hwm)
        closed = _closed(hwm, delay)
        best = merged.filter(closed).groupBy("window_end").agg(
            F.max_by(F.struct("driver_id", "tips_c"), F.struct(F.col("tips_c"), -F.col("driver_id"))).alias("b"))
        best.select("window_end", F.col("b.driver_id").alias("driver_id"), (F.col("b.tips_c") / 100.0).alias("tips")).write.mode(
            "overwrite").parquet(f"{out}/batch={batch_id}")
        _commit(spark, state, batch_id, hwm, merged.filter(~closed))
        merged.unpersist()
        ev.unpersist()

    return apply


def hourly_top_driver_exact_stream(fares: DataFrame, out: str, state: str, checkpoint: str, delay: str = "60 seconds") -> None:
    """The top driver per hour on a fare stream read in arrival order, dropping exactly the
    fares the batch form drops; each hour is emitted once, when it closes."""
    q = (fares.writeStream.foreachBatch(top_driver_batches(out, state, delay)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Per-car window counts with exact late handling ----------------------------------------------------------

CAR_COUNTS = "window_end timestamp, car_id string, n long"


def car_window_count_batches(out: str, state: str, size: str = "1 second"):
    """A ``foreachBatch`` function counting each car's readings per tumbling window, leaving out
    readings whose window had closed when they arrived (the carried mark reached its end)."""
    from fleetstream.functions.timecols import tumbling_end

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.persist()
        hwm, open_counts = _carried(spark, state, batch_id, CAR_COUNTS)
        marked = _with_mark(ev, "event_time", hwm).withColumn("window_end", tumbling_end(F.col("event_time"), size))
        kept = marked.filter(F.col("_mark").isNull() | (F.col("_mark") < F.col("window_end")))
        counts = kept.groupBy("window_end", "car_id").agg(F.count(F.lit(1)).alias("n"))
        merged = open_counts.unionByName(counts).groupBy("window_end", "car_id").agg(F.sum("n").alias("n")).persist()
        hwm = _new_mark(ev, "event_time", hwm)
        closed = _closed(hwm, "0 seconds")
        merged.filter(closed).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        _commit(spark, state, batch_id, hwm, merged.filter(~closed))
        merged.unpersist()
        ev.unpersist()

    return apply


def car_window_counts_exact_stream(cars: DataFrame, out: str, state: str, checkpoint: str, size: str = "1 second") -> None:
    """Per-car window counts on a telemetry stream read in arrival order, exactly as the batch form counts."""
    q = (cars.writeStream.foreachBatch(car_window_count_batches(out, state, size)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
