import os

import pytest

from fleetstream.operators.rules import match_pair_rules
from fleetstream.plans import shapes
from tests.conftest import data_dir
from tests.oracle import assert_same

DEMO = ["green rectangle", "blue triangle", "red triangle", "blue circle", "green circle", "blue triangle",
        "green rectangle", "green circle", "green triangle"]


def test_demo_pairs(spark):
    items = spark.createDataFrame([(i + 1, *s.split()) for i, s in enumerate(DEMO)], "seq long, color string, shape string")
    rules = spark.createDataFrame([(1, "rectangle", "triangle")], "rule_id long, first string, second string")
    got = sorted((r.first_seq, r.second_seq) for r in match_pair_rules(items, rules).collect())
    assert got == [(1, 9), (7, 9)]


def test_same_shape_pairs_successive_items(spark):
    items = spark.createDataFrame([(1, "red", "circle"), (2, "red", "circle"), (3, " red", "circle"), (4, "red", "circle")],
                                  "seq long, color string, shape string")
    rules = spark.createDataFrame([(2, "circle", "circle")], "rule_id long, first string, second string")
    got = sorted((r.color, r.first_seq, r.second_seq) for r in match_pair_rules(items, rules).collect())
    assert got == [("red", 1, 2), ("red", 2, 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    base = data_dir(folder)
    if not os.path.exists(base):
        pytest.skip("no such tables")
    assert_same(shapes.shape_pair_rules(spark, base), base, shapes.SHAPE_PAIR_RULES_SQL)
