"""Feed parsers on hand-made lines (made up for the test, including broken ones) and the
round trips between the exporters and the parsers."""

import pytest
from pyspark.sql import functions as F
from fleetstream.sources import sinks
from tests.conftest import data_dir

RIDE_LINES = [
    "\ufeff1,START,2025-03-03 01:37:12,1970-01-01 00:00:00,-73.96,40.76,-73.96,40.75,1,7,8",
    "2,END,2025-03-03 02:00:00,2025-03-03 01:40:00,-73.9,40.7,,,2,7,8\r",
    "3,BEGIN,2025-03-03 02:00:00,2025-03-03 01:40:00,-73.9,40.7,-73.9,40.7,2,7,8",
    "4,START,2025-02-30 25:00:00,1970-01-01 00:00:00,-73.9,40.7,-73.9,40.7,2,7,8",
    "5,START,2025-03-03 02:00:00,1970-01-01 00:00:00,NaN,40.7,-73.9,40.7,2,7,8",
    "6,START,2025-03-03 02:00:00,1970-01-01 00:00:00,-73.9,４０.７,-73.9,40.7,2,7,8",
    "7,START,2025-03-03 02:00:00,1970-01-01 00:00:00,-73.9,40.7,-73.9,40.7,2,7",
    "",
    "8,start,2025-03-03 02:00:00,1970-01-01 00:00:00,-73.9,40.7,-73.9,40.7,2,7,8",
    "9,END,2025-03-03 02:00:00,2025-03-03 01:40:00, -73.9,40.7,-73.9,40.7,2,7,8",
]


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_id long, line string")


def test_line_protocol_escapes_tags(spark):
    df = spark.createDataFrame([("a b,c=d", 1.5, 0)], "car_id string, speed float, t long").withColumn(
        "event_time", F.timestamp_seconds("t"))
    line = sinks.line_protocol(df).first().line
    assert line == "speed,key=a\\ b\\,c\\=d value=1.5 0"


def test_place_documents_ids_are_stable(spark):
    from fleetstream.plans import rides

    base = data_dir()
    a = sorted(r.doc_id for r in rides.popular_places_to_search_index(spark, base).collect())
    b = sorted(r.doc_id for r in rides.popular_places_to_search_index(spark, base).collect())
    assert a == b and len(a) == len(set(a))
    body = sinks.bulk_body([{"doc_id": "x", "time": "1", "location": "1,2", "is_start": "true", "cnt": "3"}], "nyc-places")
    assert body.splitlines()[0] == '{"index": {"_index": "nyc-places", "_id": "x"}}'
