"""Rows that are held back until event time has passed them: sorted telemetry and the as-of join on streams.

Waiting rows are kept in tables and released with the operators of the batch forms, which split every key
into pieces of time, so one car or customer with a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators.joins import asof_join
from fleetstream.operators.ordered import number_rows, time_buckets
from fleetstream.session import Scratch
from fleetstream.sources.tables import CAR_COLUMNS
from fleetstream.streaming.live import LiveTable, Progress

_READINGS = (
    "id string, car_id string, event_time timestamp, lon float, lat float, consumption float, speed float, throttle float, engine_load float"
)
_COUNTS = "car_id string, released long"


def _numbered(ready: DataFrame, counts: DataFrame) -> DataFrame:
    """``ready`` in the order of each car's times, numbered on from what was released before."""
    fine, coarse = time_buckets(F.col("event_time"))
    rows = number_rows(ready, ["car_id"], [F.col("event_time"), F.col("id")], fine, coarse)
    return rows.join(counts, "car_id", "left").select(*CAR_COLUMNS, (F.col("seq") + F.coalesce("released", F.lit(0))).alias("seq"))


def follow_car_events(cars: DataFrame, path: str, checkpoint: str, delay: str = "30 seconds") -> None:
    """Release each car's readings in event-time order once the latest time seen is ``delay`` beyond them.

    Readings that arrive at or behind that bound are set aside in ``path``/late.
    """
    table, bound = LiveTable(cars.sparkSession, path), F.expr(f"INTERVAL {delay}")

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        progress = table.progress(batch_id)
        marked = scratch.store(progress.mark(batch, F.col("event_time")), "marked")
        late = F.coalesce(F.col("event_time") <= F.col("seen") - bound, F.lit(False))
        waiting = table.state("waiting", _READINGS, batch_id).unionByName(marked.filter(~late).select(*CAR_COLUMNS))
        progress = progress.after(batch, F.col("event_time"))
        passed = F.coalesce(F.col("event_time") <= F.lit(progress.upto).cast("timestamp") - bound, F.lit(False))
        counts = table.state("counts", _COUNTS, batch_id)
        sorted_ = scratch.store(_numbered(waiting.filter(passed), counts), "sorted")
        table.emit("late", marked.filter(late).select(*CAR_COLUMNS), batch_id)
        table.emit("sorted", sorted_, batch_id)
        counts = counts.unionByName(sorted_.select("car_id", F.col("seq").alias("released"))).groupBy("car_id").agg(F.max("released").alias("released"))
        table.commit(batch_id, progress, waiting=waiting.filter(~passed), counts=counts)

    table.follow(cars, apply, checkpoint)


def car_events(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """The readings released so far, with their number ``seq``; with ``ended``, no more will come and those that wait count too."""
    table = LiveTable(spark, path)
    done = table.emitted("sorted", f"{_READINGS}, seq long")
    return done.unionByName(_numbered(table.state("waiting", _READINGS), table.state("counts", _COUNTS))) if ended else done


_TRADES = "trade_id long, event_time timestamp, customer_id long, trade_info string"
_VERSIONS = "version_id long, event_time timestamp, customer_id long, customer_info string"
_ANSWERS = f"{_TRADES}, version_id long, version_time timestamp, customer_info string"
_TOPS = "trades timestamp, versions timestamp"


def follow_trades(trades: DataFrame, versions: DataFrame, path: str, checkpoint: str, delay: str = "1 second") -> None:
    """Give each trade the customer version current at its time, once both streams are ``delay`` beyond it.

    Trades that come when their time is released already are set aside in ``path``/late; repeated ones among them.
    Of the versions that are passed, each customer's latest is kept.
    """
    table = LiveTable(trades.sparkSession, path)
    kinds = {"trades": _TRADES, "versions": _VERSIONS}
    rows = {name: F.struct(*[c.split()[0] for c in kind.split(", ")]).alias(name) for name, kind in kinds.items()}
    both = trades.select(rows["trades"]).unionByName(versions.select(rows["versions"]), allowMissingColumns=True)

    def released(tops: list[datetime | None]) -> F.Column:
        """Whether both streams are beyond a row's time."""
        low = None if None in tops else min(tops)
        return F.coalesce(F.col("event_time") <= F.lit(low).cast("timestamp") - F.expr(f"INTERVAL {delay}"), F.lit(False))

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        new = {name: batch.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in kinds}
        before = list(table.state("tops", _TOPS, batch_id).first() or (None, None))
        tops = [max(filter(None, (old, new[name].agg(F.max("event_time")).first()[0])), default=None) for old, name in zip(before, kinds)]
        known = scratch.store(table.state("versions", _VERSIONS, batch_id).unionByName(new["versions"]), "versions")
        waiting = scratch.store(table.state("trades", _TRADES, batch_id).unionByName(new["trades"].filter(~released(before))), "trades")
        table.emit("late", new["trades"].filter(released(before)), batch_id)
        table.emit("answers", asof_join(waiting.filter(released(tops)), known), batch_id)
        passed = known.filter(released(tops)).groupBy("customer_id").agg(F.max_by(F.struct("version_id", "event_time", "customer_info"), F.struct("event_time", "version_id")).alias("v"))
        kept = known.filter(~released(tops)).unionByName(passed.select("v.*", "customer_id"))
        top_row = table.spark.createDataFrame([tuple(tops)], _TOPS)
        table.commit(batch_id, Progress(), trades=waiting.filter(~released(tops)), versions=kept, tops=top_row)

    table.follow(both, apply, checkpoint)


def enriched_trades(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """The trades answered so far; with ``ended``, both streams are complete and waiting trades are answered too."""
    table = LiveTable(spark, path)
    done = table.emitted("answers", _ANSWERS)
    return done.unionByName(asof_join(table.state("trades", _TRADES), table.state("versions", _VERSIONS))) if ended else done
