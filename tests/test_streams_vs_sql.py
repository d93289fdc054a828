import pytest

from fleetstream.plans import streams
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "latest_ride_table": (streams.latest_ride_table, streams.LATEST_RIDE_TABLE_SQL),
    "resumable_long_ride_alerts": (streams.resumable_long_ride_alerts, streams.RESUMABLE_LONG_RIDE_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_streaming_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)
