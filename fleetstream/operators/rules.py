"""Pair rules over a sequence of items: each second-shape item pairs with every waiting
first-shape item of its colour, then the waiting list empties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.ordered import running_before


def match_pair_rules(items: DataFrame, rules: DataFrame, key: str = "color") -> DataFrame:
    """All (rule, key, first_seq, second_seq) pairs.

    A first-shape item waits until the next second-shape item of its key (strictly later in
    ``seq``), which takes every waiting item at once. So each waiting item's partner is that
    next item, found with a running minimum over later items, spread over ``seq`` buckets.
    Matching comes before adding, so a rule pairing a shape with itself pairs successive items.
    """
    return pairs(marked(pair_roles(items, rules, key), key), key)


def pair_roles(items: DataFrame, rules: DataFrame, key: str = "color") -> DataFrame:
    """Which part each item can take in each rule: rows (rule_id, key, seq, is_first, is_second)."""
    it = items.filter(F.col(key).isNotNull() & F.col("shape").isNotNull()).select("seq", key, "shape")
    r = rules.select("rule_id", "first", "second")
    # Two equi-joins (an item as a rule's first shape, and as its second) instead of one join
    # on an OR, so the rule table may be of any size; AQE broadcasts it when it is small.
    as_first = it.join(r, it["shape"] == r["first"]).select(
        "rule_id", key, "seq", F.lit(True).alias("is_first"), (F.col("shape") == F.col("second")).alias("is_second"))
    as_second = it.join(r, (it["shape"] == r["second"]) & (it["shape"] != r["first"])).select(
        "rule_id", key, "seq", F.lit(False).alias("is_first"), F.lit(True).alias("is_second"))
    return as_first.unionByName(as_second)


def marked(roles: DataFrame, key: str = "color") -> DataFrame:
    """``roles`` with ``second_seq``, the next second-shape item of the same rule and key."""
    seq = F.col("seq")
    return running_before(
        roles, ["rule_id", key], [seq.desc()], -F.shiftright(seq, 12), -F.shiftright(seq, 24),
        {"second_seq": ("min", F.when(F.col("is_second"), seq))},
    )


def pairs(roles: DataFrame, key: str = "color") -> DataFrame:
    return roles.filter(F.col("is_first") & F.col("second_seq").isNotNull()).select(
        "rule_id", key, F.col("seq").alias("first_seq"), "second_seq"
    )
