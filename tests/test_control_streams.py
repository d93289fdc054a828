"""Rules that arrive while a stream runs, under several splits with a restart, against the batch forms."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetstream.plans import shapes
from fleetstream.streaming import control
from tests.conftest import data_dir
from tests.oracle import assert_same


def deliver(spark, tables, parts, follow):
    """Write part 0, 1, ... of each table (a list of parts) as files that arrive together; the job stops before the last ones. Returns its folder."""
    run = tempfile.mkdtemp(prefix="control-")
    for k in range(parts):
        for name, pieces in tables.items():
            pieces[k].coalesce(1).write.parquet(os.path.join(run, name, str(k)))
        if k >= parts - 2:
            read = lambda name: spark.readStream.schema(tables[name][0].schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(run, name, "*"))
            follow(*map(read, tables), os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return os.path.join(run, "out")


def cut(rows, column, edges):
    """The rows between successive edges, the first and the last part being open."""
    value = F.col(column).cast("double")
    place = sum(((value >= edge).cast("int") for edge in edges), F.lit(0))
    return [rows.filter(place == k) for k in range(len(edges) + 1)]


@pytest.mark.parametrize("parts", [1, 4])
def test_pair_rules_known_from_the_start(spark, parts):
    base = data_dir("sf0.01")
    items, rules = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("shape_items", "shape_rules"))
    edges = [1500 * k / parts for k in range(1, parts)]
    tables = {"items": cut(items, "seq", edges), "rules": [rules] + [rules.limit(k % 2) for k in range(1, parts)]}
    out = deliver(spark, tables, parts, control.follow_pair_rules)
    assert_same(control.paired_items(spark, out), base, shapes.SHAPE_PAIR_RULES_SQL)


def test_pair_rules_that_arrive_later_count_from_then_on(spark):
    base = data_dir("sf0.01")
    items, rules = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("shape_items", "shape_rules"))
    tables = {"items": cut(items, "seq", [501, 1001]), "rules": [rules.filter(F.col("rule_id") % 3 == k) for k in range(3)]}
    out = deliver(spark, tables, 3, control.follow_pair_rules)
    since = {row.rule_id: row.since for row in control.pair_rules_since(spark, out).collect()}
    assert since == {1: 500, 2: 1000, 3: 0, 4: 500}
    sql = shapes.SHAPE_PAIR_RULES_SQL.replace("WHERE i.color IS NOT NULL", "WHERE i.color IS NOT NULL AND i.seq > 500 * (r.rule_id % 3)")
    assert_same(control.paired_items(spark, out), base, sql)
