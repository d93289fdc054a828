"""Exact money sums: amounts are summed as whole cents in BIGINT and returned as DOUBLE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount) -> Column:
    """An amount as whole cents; a null amount counts as 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.round(a.cast("double") * 100).cast("long"), F.lit(0).cast("long"))


def sum_cents(amount) -> Column:
    return F.sum(cents(amount))


def from_cents(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("double") / 100.0)
