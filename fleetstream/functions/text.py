"""Validation and conversion of text fields in the raw feeds.

Every check is a regular expression plus a ``try_`` conversion, so a bad field becomes a
null and a reason rather than a failed task. Patterns end in ``\\z``: ``$`` would also match
before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
# ASCII decimal literal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
RIDE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CAR_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z"


def clean_line(line) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def parse_long(tok: Column) -> Column:
    return F.when(tok.rlike(INTEGER_LITERAL), tok.try_cast("long"))


def parse_short(tok: Column) -> Column:
    return F.when(tok.rlike(INTEGER_LITERAL), tok.try_cast("short"))


def parse_float_or_zero(tok: Column) -> Column:
    """Empty means 0; otherwise an ASCII decimal literal is required (else null)."""
    return F.when(tok == "", F.lit(0.0).cast("float")).when(
        tok.rlike(DECIMAL_LITERAL), tok.try_cast("float")
    )


def parse_ride_time(tok: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC that exists in the calendar, else null."""
    return F.when(tok.rlike(RIDE_TIME_SHAPE), F.try_to_timestamp(tok, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_car_time(tok: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` with an offset such as ``+0100``, converted to UTC."""
    return F.when(
        tok.rlike(CAR_TIME_SHAPE), F.try_to_timestamp(tok, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    )


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = None
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out if out is not None else F.lit(None))
    return out
