"""A stored record per ride, merged from the ride stream and the fare stream.

What one micro-batch knows about its rides is written as partial records. Merging partial records
takes the earliest START, the earliest END and the latest fare by arrival, so it does not matter in
which order they come, how the streams were split, or whether a batch is written twice. A batch only
appends; the whole table is rewritten when it is compacted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import delete_tree

RIDE = ["taxi_id", "driver_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
FARE = ["taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]
_RIDE_TYPE = (
    "struct<arrival_time:timestamp,taxi_id:long,driver_id:long,start_time:timestamp,end_time:timestamp,start_lon:float,start_lat:float,"
    "end_lon:float,end_lat:float,passenger_cnt:short>"
)
_FARE_TYPE = "struct<arrival_time:timestamp,taxi_id:long,driver_id:long,start_time:timestamp,payment_type:string,tip:float,tolls:float,total_fare:float>"
PARTIAL = f"ride_id long, pickup {_RIDE_TYPE}, dropoff {_RIDE_TYPE}, fare {_FARE_TYPE}"


def _merged(partial: DataFrame) -> DataFrame:
    first = lambda c: F.min_by(c, F.col(f"{c}.arrival_time")).alias(c)
    return partial.groupBy("ride_id").agg(first("pickup"), first("dropoff"), F.max_by("fare", F.col("fare.arrival_time")).alias("fare"))


def ride_records(rides: DataFrame) -> DataFrame:
    """Partial records of ride events."""
    event = F.struct("arrival_time", *RIDE).cast(_RIDE_TYPE)
    return _merged(rides.select(
        "ride_id", F.when(F.col("is_start"), event).alias("pickup"), F.when(~F.col("is_start"), event).alias("dropoff"), F.lit(None).cast(_FARE_TYPE).alias("fare")
    ))


def fare_records(fares: DataFrame) -> DataFrame:
    """Partial records of fares."""
    none = F.lit(None).cast(_RIDE_TYPE)
    return _merged(fares.select("ride_id", none.alias("pickup"), none.alias("dropoff"), F.struct("arrival_time", *FARE).cast(_FARE_TYPE).alias("fare")))


class TripLedger:
    """The stored ledger under ``path``: compacted records and the partial records that came since."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()

    def _write(self, records: DataFrame, name: str) -> str:
        part = f"{self.path}/{name}-{uuid.uuid4().hex}"
        records.write.parquet(part)
        self._written.add(part)
        return part

    def _parts(self) -> list[str]:
        """The folders of complete writes that no compaction has taken over."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [status.getPath().getName() for status in files.listStatus(root)]
        complete = lambda folder: files.exists(hadoop.Path(f"{self.path}/{folder}/_SUCCESS"))
        lists = [f"{self.path}/{name}/_covers" for name in names if complete(f"{name}/_covers")]
        covered = {row[0] for row in self.spark.read.schema("part string").parquet(*lists).collect()} if lists else set()
        return sorted(f"{self.path}/{name}" for name in names if complete(name) and name not in covered)

    def _partial(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(PARTIAL)
        return reader.parquet(*parts) if parts else self.spark.createDataFrame([], PARTIAL)

    def follow(self, stream: DataFrame, kind: str, checkpoint: str) -> None:
        """Merge what a stream of ``rides`` or ``fares`` holds and has not been read under ``checkpoint``; then stop.

        The two streams may be followed in any order or at once, each with a checkpoint of its own.
        """
        records = {"rides": ride_records, "fares": fare_records}[kind]

        def append(batch: DataFrame, batch_id: int) -> None:
            # A batch that is written again after a failure merges to the same records.
            self._write(records(batch), f"{kind}-{batch_id}")

        query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def compact(self) -> None:
        """Merge all partial records into one table, which takes their place.

        Of the folders that are no longer read, those that this object wrote are deleted.
        """
        parts = self._parts()
        if len(parts) > 1:
            whole = self._write(_merged(self._partial(parts)), "compacted")
            names = self.spark.createDataFrame([(part.rsplit("/", 1)[1],) for part in parts], "part string")
            names.write.parquet(f"{whole}/_covers")
            for part in self._written.intersection(parts):
                delete_tree(self.spark, part)
                self._written.remove(part)

    def read(self) -> DataFrame:
        """One row per ride that either stream has named."""
        records = _merged(self._partial(self._parts()))
        ride = F.coalesce("pickup", "dropoff")
        own = {c: F.when(ride.isNotNull(), ride[c]).otherwise(F.col(f"fare.{c}")) for c in ("taxi_id", "driver_id", "start_time")}
        return records.select(
            "ride_id", F.col("pickup").isNotNull().alias("has_start"), F.col("dropoff").isNotNull().alias("has_end"), F.col("fare").isNotNull().alias("has_fare"),
            *[c.alias(name) for name, c in own.items()], F.col("dropoff.end_time").alias("end_time"),
            *[ride[c].alias(c) for c in ("start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt")],
            *[F.col(f"fare.{c}").alias(c) for c in ("payment_type", "tip", "tolls", "total_fare")],
        )
