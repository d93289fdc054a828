import os

import pytest

from fleetstream.plans import cars
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "driving_segments": (cars.driving_segments, cars.DRIVING_SEGMENTS_SQL),
    "segments_between_stops": (cars.segments_between_stops, cars.SEGMENTS_BETWEEN_STOPS_SQL),
    "driving_sessions": (cars.driving_sessions, cars.DRIVING_SESSIONS_SQL),
    "car_event_sort": (cars.car_event_sort, cars.CAR_EVENT_SORT_SQL),
    "sort_events": (cars.sort_events, cars.SORT_EVENTS_SQL),
    "sort_events_with_late_output": (cars.sort_events_with_late_output, cars.SORT_EVENTS_WITH_LATE_OUTPUT_SQL),
    "car_window_counts": (cars.car_window_counts, cars.CAR_WINDOW_COUNTS_SQL),
    "late_event_counts": (cars.late_event_counts, cars.LATE_EVENT_COUNTS_SQL),
    "car_feed_sessions": (cars.car_feed_sessions, cars.CAR_FEED_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_car_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such tables")
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)
