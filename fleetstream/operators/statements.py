"""Daily statements of each driver's fares that never change once they are issued."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.streaming.live import LiveTable, Progress

STATEMENTS = "driver_id long, day date, added long, replaced long, tips double, tolls double, total double, balance double"
_AMOUNTS = {"tips": "tip", "tolls": "tolls", "total": "total_fare"}


def _cents(amount: str) -> Column:
    """An amount in whole cents; null and NaN count as nothing."""
    return F.coalesce(F.round(F.nanvl(F.col(amount).cast("double"), F.lit(0.0)) * 100), F.lit(0)).cast("long")


def bookings(fares: DataFrame) -> DataFrame:
    """What each arriving fare adds to its driver, and what it takes off the driver of the fare it replaces, in cents."""
    once = fares.select("ride_id", "arrival_time", "driver_id", *[_cents(c).alias(name) for name, c in _AMOUNTS.items()]).dropDuplicates(["ride_id", "arrival_time"])
    booked = F.struct("driver_id", *_AMOUNTS, F.lit(1).alias("added"), F.lit(0).alias("replaced"))
    before = F.lag(F.struct("driver_id", *_AMOUNTS)).over(Window.partitionBy("ride_id").orderBy("arrival_time"))
    once = once.withColumns({"booked": booked, "old": before})
    off = F.struct("old.driver_id", *[(-F.col(f"old.{c}")).alias(c) for c in _AMOUNTS], F.lit(0).alias("added"), F.lit(1).alias("replaced"))
    both = F.when(F.col("old").isNull(), F.array("booked")).otherwise(F.array(F.col("booked"), off))
    return once.select(F.to_date("arrival_time").alias("day"), F.inline(both))


def issue_statements(fares: DataFrame, path: str, through: date | None = None) -> None:
    """Add the statements of all days up to ``through`` that have none yet to the table under ``path``.

    ``through`` must be over; without it, every day in ``fares`` counts as over. A fare is booked on the day it
    arrives, and a fare for the same ride before it is taken off again on that day, so what was
    issued stays. Of earlier days, only fares of the rides that arrive now are looked at. A call
    that fails leaves nothing behind that counts, and can be repeated.
    """
    table, day = LiveTable(fares.sparkSession, path), F.to_date("arrival_time")
    issued = F.lit(table.progress().last).cast("timestamp").cast("date")
    fresh = F.coalesce(day > issued, F.lit(True)) & (F.lit(True) if through is None else day <= F.lit(through))
    new = fares.filter(fresh)
    number, last = new.agg(F.datediff(F.max(day), F.lit("1970-01-01").cast("date")), F.max(day).cast("timestamp")).first()
    if last is None:
        return
    earlier = fares.filter(day <= issued).join(new.select("ride_id").distinct(), "ride_id", "left_semi")
    booked = bookings(new.unionByName(earlier)).filter(F.coalesce(F.col("day") > issued, F.lit(True)))
    sums = booked.groupBy("driver_id", "day").agg(*[F.sum(c).alias(c) for c in ("added", "replaced", *_AMOUNTS)])
    opening = table.state("balances", "driver_id long, opening long")
    so_far = F.sum("total").over(Window.partitionBy("driver_id").orderBy("day"))
    sums = sums.join(opening, "driver_id", "left").withColumn("balance", so_far + F.coalesce("opening", F.lit(0)))
    amounts = [(F.col(c) / 100).alias(c) for c in (*_AMOUNTS, "balance")]
    table.emit("statements", sums.select("driver_id", "day", "added", "replaced", *amounts), number)
    closing = table.spark.read.schema(STATEMENTS).parquet(f"{table.path}/statements/batch={number}")
    closing = closing.groupBy("driver_id").agg(F.round(F.max_by("balance", "day") * 100).cast("long").alias("opening"))
    kept = opening.join(closing, "driver_id", "left_anti")
    table.commit(number, Progress(last, None, None), balances=kept.unionByName(closing))


def driver_statements(spark: SparkSession, path: str) -> DataFrame:
    """All statements issued so far."""
    return LiveTable(spark, path).emitted("statements", STATEMENTS)
