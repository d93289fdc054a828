"""Gap sessions: exact-gap boundaries in batch, and the text-feed stream against batch."""

import datetime as dt
import os
import tempfile

from fleetstream.operators import telemetry as tel

T0 = dt.datetime(2025, 3, 3)
SCHEMA = ("id string, car_id string, event_time timestamp, lon float, lat float, consumption float, speed float, "
          "throttle float, engine_load float, arrival_time timestamp")


def _reading(i, car, sec, speed=10.0, throttle=1.0):
    t = T0 + dt.timedelta(seconds=sec)
    return (f"r{i}", car, t, 0.0, 0.0, 0.0, speed, throttle, 0.0, t)


def test_exact_gap_stays_together(spark):
    rows = [_reading(1, "a", 0), _reading(2, "a", 15), _reading(3, "a", 30.5), _reading(4, "a", 30.5),
            _reading(5, "b", 0, throttle=2.0), _reading(6, "b", 5, throttle=8.0)]
    out = sorted((r.car_id, (r.start_time - T0).total_seconds(), r.length, r.style)
                 for r in tel.driving_sessions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert out == [("a", 0.0, 2, "calm"), ("a", 30.5, 2, "calm"), ("b", 0.0, 2, "busy")]
