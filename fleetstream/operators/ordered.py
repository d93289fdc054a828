"""Order-dependent building blocks that keep every task bounded.

A window partitioned by a key puts all rows of that key in one task, and a window with no
partition puts the whole table there. When one taxi, car or cell holds a third of all rows,
neither holds up. The helpers here compute running aggregates per key in three levels
instead:

1. within a fine bucket of the order (for times, about a minute) with an ordinary window,
2. over the per-bucket totals within a coarse bucket (about a day),
3. over the per-coarse-bucket totals of the key.

Each level only sees bounded data: the rows of one key in one fine bucket, or a count of
buckets. The carried totals are joined back on (key, bucket). Aggregates must be monoids:
``sum``, ``max`` or ``min`` (``max`` and ``min`` also work on structs, which gives
"latest value before" lookups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Time buckets in microseconds, as shifts: 2**26 us is about 67 s, 2**36 us about 19 h.
FINE_TIME_SHIFT = 26
COARSE_TIME_SHIFT = 36

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def time_buckets(ts: Column, fine_shift: int = FINE_TIME_SHIFT, coarse_shift: int = COARSE_TIME_SHIFT):
    """Fine and coarse buckets of a timestamp, as longs that nest."""
    us = F.unix_micros(ts)
    return F.shiftright(us, fine_shift), F.shiftright(us, coarse_shift)


def running_before(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    fine: Column,
    coarse: Column,
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = False,
) -> DataFrame:
    """Add, per row, aggregates over the earlier rows of its key in ``order``.

    ``order`` must sort consistently with ``fine``, and ``coarse`` must be a function of
    ``fine`` (a coarser bucket of the same order). With ``inclusive`` the row itself counts.
    ``sum`` over no rows is 0; ``max`` and ``min`` over no rows are null. Keys must not be null.
    """
    vals = {f"_v_{n}": v for n, (_, v) in aggs.items()}
    df = df.withColumns({"_fb": fine, "_cb": coarse, **vals})
    end = Window.currentRow if inclusive else -1
    w0 = Window.partitionBy(*keys, "_fb").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    df = df.withColumns({f"_p0_{n}": _AGG[k](F.col(f"_v_{n}")).over(w0) for n, (k, _) in aggs.items()})

    t1 = df.groupBy(*keys, "_fb", "_cb").agg(*[_AGG[k](F.col(f"_v_{n}")).alias(f"_t_{n}") for n, (k, _) in aggs.items()])
    w1 = Window.partitionBy(*keys, "_cb").orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    t1 = t1.withColumns({f"_p1_{n}": _AGG[k](F.col(f"_t_{n}")).over(w1) for n, (k, _) in aggs.items()})

    t2 = t1.groupBy(*keys, "_cb").agg(*[_AGG[k](F.col(f"_t_{n}")).alias(f"_t_{n}") for n, (k, _) in aggs.items()])
    w2 = (Window.partitionBy(*keys) if keys else Window).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    t2 = t2.select(*keys, "_cb", *[_AGG[k](F.col(f"_t_{n}")).over(w2).alias(f"_p2_{n}") for n, (k, _) in aggs.items()])

    carry = t1.join(t2, [*keys, "_cb"]).select(
        *keys, "_fb", *[_combine(k, F.col(f"_p1_{n}"), F.col(f"_p2_{n}")).alias(f"_c_{n}") for n, (k, _) in aggs.items()]
    )
    out = df.join(carry, [*keys, "_fb"])
    out = out.withColumns({n: _combine(k, F.col(f"_p0_{n}"), F.col(f"_c_{n}")) for n, (k, _) in aggs.items()})
    drop = ["_fb", "_cb"] + [c for n in aggs for c in (f"_v_{n}", f"_p0_{n}", f"_c_{n}")]
    return out.drop(*drop)


def _tick(c: Column, is_time: bool) -> Column:
    return F.unix_micros(c) if is_time else c.cast("long")


def max_before_arrival(df: DataFrame, arrival: str, value: Column, out: str = "max_seen") -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``arrival`` is strictly smaller.

    This is the high-water mark a stream has seen when a row arrives; it is null for the
    first arrival. ``arrival`` is a timestamp or an integer sequence (such as a line number).
    Rows sharing an arrival are collapsed first, so a burst at one instant stays one row.
    """
    is_time = dict(df.dtypes)[arrival] in ("timestamp", "timestamp_ntz")
    t = df.select(_tick(F.col(arrival), is_time).alias("_t"), value.alias("_v"))
    ticks = t.groupBy("_t").agg(F.max("_v").alias("_v"))
    fine_shift, coarse_shift = (20, 32) if is_time else (16, 28)
    ticks = running_before(
        ticks, [], [F.col("_t")], F.shiftright("_t", fine_shift), F.shiftright("_t", coarse_shift),
        {out: ("max", F.col("_v"))},
    ).select("_t", out)
    return df.withColumn("_t", _tick(F.col(arrival), is_time)).join(ticks, "_t").drop("_t")


def watermark_before_arrival(df: DataFrame, arrival: str, event_time: Column, delay: str, out: str = "watermark") -> DataFrame:
    """Add ``out``: the watermark when the row arrives, the high-water mark minus ``delay``."""
    df = max_before_arrival(df, arrival, event_time, "_seen")
    return df.withColumn(out, F.col("_seen") - F.expr(f"INTERVAL {delay}")).drop("_seen")


def number_rows(df: DataFrame, keys: list[str], order: list[Column], fine: Column, coarse: Column, out: str = "seq") -> DataFrame:
    """Number rows from 1 per key in ``order`` (ties in any order), without a per-key task."""
    df = running_before(df, keys, order, fine, coarse, {out: ("sum", F.lit(1))})
    return df.withColumn(out, (F.col(out) + 1).cast("long"))
