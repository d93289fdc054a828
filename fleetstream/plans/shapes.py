"""Pair rules over the shape items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators.rules import match_pair_rules
from fleetstream.sources import tables

SHAPE_PAIR_RULES_SQL = """
WITH r AS (SELECT i.seq, i.color, r.rule_id, i.shape = r.first AS is_first, i.shape = r.second AS is_second
           FROM shape_items i JOIN shape_rules r ON i.shape = r.first OR i.shape = r.second
           WHERE i.color IS NOT NULL),
n AS (SELECT *, min(CASE WHEN is_second THEN seq END) OVER (PARTITION BY rule_id, color ORDER BY seq
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS second_seq FROM r)
SELECT rule_id, color, seq AS first_seq, second_seq FROM n WHERE is_first AND second_seq IS NOT NULL
"""


def shape_pair_rules(spark: SparkSession, base: str) -> DataFrame:
    return match_pair_rules(tables.read_table(spark, base, "shape_items"), tables.read_table(spark, base, "shape_rules"))
