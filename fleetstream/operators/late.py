"""Late-data handling in event time, for batch tables replayed in arrival order.

A stream with a bounded-disorder watermark sees, when a row arrives, the largest event time
of everything that arrived strictly before it. These helpers attach that watermark to each
row so the batch form of a job drops, flags or routes exactly the rows its stream drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.timecols import tumbling_end
from fleetstream.operators.ordered import max_before_arrival, watermark_before_arrival


def flag_late(df: DataFrame, arrival: str, event_time: Column, delay: str, inclusive: bool = True, out: str = "is_late") -> DataFrame:
    """Add ``out``: the row's event time is at (``inclusive``) or behind the watermark.

    The first arrival has no watermark and is never late.
    """
    df = watermark_before_arrival(df, arrival, event_time, delay, "_wm")
    late = (event_time <= F.col("_wm")) if inclusive else (event_time < F.col("_wm"))
    return df.withColumn(out, F.coalesce(late, F.lit(False))).drop("_wm")


def drop_late(df: DataFrame, arrival: str, event_time: Column, delay: str, inclusive: bool = False) -> DataFrame:
    """Keep the rows a stream with this disorder bound would keep."""
    return flag_late(df, arrival, event_time, delay, inclusive, "_late").filter(~F.col("_late")).drop("_late")


def late_for_window(df: DataFrame, arrival: str, event_time: Column, size: str, out: str = "is_late") -> DataFrame:
    """Add ``out``: the row's tumbling window had closed when it arrived.

    A window closes once the high-water mark reaches its end; no allowed lateness.
    """
    df = max_before_arrival(df, arrival, event_time, "_seen")
    w_end = tumbling_end(event_time, size)
    return df.withColumn(out, F.coalesce(F.col("_seen") >= w_end, F.lit(False))).drop("_seen")
