import os

import pytest

from fleetstream.plans import catalog, rides
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "sql_tables": (catalog.sql_tables_job, catalog.SQL_TABLES_SQL),
    "fares_in_area": (catalog.fares_in_area, catalog.FARES_IN_AREA_SQL),
    "popular_places_sql": (catalog.popular_places_sql, rides.POPULAR_PLACES_STRICT_SQL),
    "popular_places_from_topic": (catalog.popular_places_from_topic, catalog.POPULAR_PLACES_FROM_TOPIC_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_sql_job_matches(spark, name, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such tables")
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)


def test_functions_registered(spark):
    catalog.register_functions(spark)
    r = spark.sql("SELECT is_in_nyc(CAST(-73.9947 AS FLOAT), CAST(40.750626 AS FLOAT)) AS a, "
                  "to_cell_id(CAST(-73.9947 AS FLOAT), CAST(40.750626 AS FLOAT)) AS c, "
                  "to_coords(47551) AS p, time_diff_ms(TIMESTAMP'2000-01-01 00:00:00', TIMESTAMP'2000-01-01 00:00:01') AS d").first()
    assert r.a is True and r.c == 49789 and r.d == 1000
    assert abs(r.p.lon - (-73.9779)) < 1e-4 and abs(r.p.lat - 40.761875) < 1e-6


def test_popular_places_from_topic_with_a_low_threshold(spark):
    base = data_dir()
    sql = catalog.POPULAR_PLACES_FROM_TOPIC_SQL.replace("cnt >= 20", "cnt >= 2")
    assert_same(catalog.popular_places_from_topic(spark, base, threshold=2), base, sql)
