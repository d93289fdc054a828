import os

import pytest

from fleetstream.plans import predict
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "travel_time_model": (predict.travel_time_model, predict.TRAVEL_TIME_MODEL_SQL),
    "travel_time_prediction": (predict.travel_time_prediction, predict.TRAVEL_TIME_PREDICTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_prediction_matches_sql(spark, name, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such tables")
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)
