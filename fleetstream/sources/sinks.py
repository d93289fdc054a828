"""Text payloads for sinks: CSV lines, topic messages, search documents and line protocol.

Each payload is a DataFrame built with column expressions, so it can be written by any batch
or streaming sink. Delivery helpers send partitions in fixed-size batches through a caller
given function, which keeps them testable without a live service.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.timecols import RIDE_TIME_FORMAT
from fleetstream.session import ship_by_value


def _txt(c) -> Column:
    """Text of a value for a CSV field; null becomes an empty field."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def _fmt_time(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.date_format(c, RIDE_TIME_FORMAT), F.lit(""))


def ride_lines(rides: DataFrame) -> DataFrame:
    """Eleven-field ride lines in the layout the ride reader expects.

    The third field is the event's own time: start for START, end for END.
    """
    own = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(F.col("is_start"), F.col("end_time")).otherwise(F.col("start_time"))
    fields = [
        _txt("ride_id"), F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        _fmt_time(own), _fmt_time(other),
        _txt("start_lon"), _txt("start_lat"), _txt("end_lon"), _txt("end_lat"),
        _txt("passenger_cnt"), _txt("taxi_id"), _txt("driver_id"),
    ]
    return rides.select(F.concat_ws(",", *fields).alias("line"))


def fare_lines(fares: DataFrame) -> DataFrame:
    """Eight-field fare lines; a null value is an empty field, trailing ones included."""
    fields = [
        _txt("ride_id"), _txt("taxi_id"), _txt("driver_id"), _fmt_time("start_time"),
        _txt("payment_type"), _txt("tip"), _txt("tolls"), _txt("total_fare"),
    ]
    return fares.select(F.concat_ws(",", *fields).alias("line"))


def car_lines(cars: DataFrame) -> DataFrame:
    """Seven-field car lines: id, epoch milliseconds, lon, lat, speed, throttle, engine load."""
    fields = [
        _txt("id"), _txt(F.unix_millis("event_time")), _txt("lon"), _txt("lat"),
        _txt("speed"), _txt("throttle"), _txt("engine_load"),
    ]
    return cars.select(F.concat_ws(",", *fields).alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a ``line`` column as text files."""
    lines.select("line").write.text(path, compression=compression, lineSep="\n")


def show_lines(lines: DataFrame, checkpoint: str) -> None:
    """Print a stream of lines to standard output, batch by batch, until its present input ends."""
    query = lines.select("line").writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def ride_messages(rides: DataFrame) -> DataFrame:
    """Unkeyed topic messages: one ride line per event in column ``value``."""
    return ride_lines(rides).select(F.col("line").alias("value"))


def publish(messages: DataFrame, topic: str, bootstrap_servers: str):
    """Write messages to a Kafka topic as UTF-8 bytes with no key (batch or stream)."""
    payload = messages.select(F.encode("value", "UTF-8").alias("value"))
    writer = payload.writeStream if messages.isStreaming else payload.write
    writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    return writer.start() if messages.isStreaming else writer.save()


def place_documents(places: DataFrame) -> DataFrame:
    """Search documents of four strings per hot spot, with an id stable across runs.

    ``places`` has ``window_end``, ``cell``, ``is_start``, ``cnt``, ``lon`` and ``lat``.
    """
    ms = F.unix_millis("window_end").cast("string")
    return places.select(
        F.concat_ws("-", ms, F.col("cell").cast("string"), F.col("is_start").cast("string")).alias("doc_id"),
        ms.alias("time"),
        F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("location"),
        F.col("is_start").cast("string").alias("is_start"),
        F.col("cnt").cast("string").alias("cnt"),
    )


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def line_protocol(points: DataFrame, measurement: str = "speed", field: str = "value", value: str = "speed",
                  tag: str | None = "car_id", time_col: str = "event_time") -> DataFrame:
    """Time-series points as line protocol: ``measurement[,key=tag] field=value time_ms``."""
    time_ms = F.unix_millis(time_col)
    val = F.col(value).cast("double")
    key = _escape_tag(F.col(tag)) if tag else F.lit(None).cast("string")
    head = F.concat(F.lit(measurement), F.lit(",key="), key) if tag else F.lit(measurement)
    line = F.concat(head, F.lit(f" {field}="), val.cast("string"), F.lit(" "), time_ms.cast("string"))
    return points.select(
        line.alias("line"), time_ms.alias("time_ms"), (F.col(tag) if tag else F.lit(None).cast("string")).alias("key"),
        val.alias("value"),
    )


def _batches(rows: Iterable, size: int) -> Iterable[list]:
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def bulk_body(docs: list[dict], index: str) -> str:
    """Bulk-index NDJSON that upserts each document under its id, so a retry overwrites."""
    out = []
    for d in docs:
        d = dict(d)
        out.append(json.dumps({"index": {"_index": index, "_id": d.pop("doc_id")}}))
        out.append(json.dumps(d))
    return "\n".join(out) + "\n"


def deliver_documents(docs: DataFrame, send: Callable[[str], None], index: str = "nyc-places", batch_size: int = 10) -> None:
    """Send documents from each partition as bulk requests of ``batch_size``."""

    def part(rows):
        for b in _batches((r.asDict() for r in rows), batch_size):
            send(bulk_body(b, index))

    ship_by_value(__name__)
    docs.foreachPartition(part)


def deliver_points(points: DataFrame, send: Callable[[str], None], batch_size: int = 2000, flush_ms: int = 100) -> None:
    """Send line-protocol points per partition in batches of ``batch_size`` or every ``flush_ms``."""
    import time

    def part(rows):
        batch, last = [], time.monotonic()
        for r in rows:
            batch.append(r.line)
            now = time.monotonic()
            if len(batch) >= batch_size or (now - last) * 1000 >= flush_ms:
                send("\n".join(batch))
                batch, last = [], now
        if batch:
            send("\n".join(batch))

    ship_by_value(__name__)
    points.select("line").foreachPartition(part)


def http_sender(url: str, content_type: str = "application/x-ndjson", timeout: float = 10.0) -> Callable[[str], None]:
    """A sender that POSTs each body to ``url``."""

    def send(body: str) -> None:
        import urllib.request

        req = urllib.request.Request(url, data=body.encode("utf-8"), headers={"Content-Type": content_type})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            resp.read()

    return send
