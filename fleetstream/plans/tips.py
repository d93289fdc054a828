"""Tips per driver and hour, and the top-tipped driver of each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import windows
from fleetstream.operators.late import drop_late
from fleetstream.sources import tables

# Largest event time seen among strictly earlier arrivals, per fare, in SQL.
_FARES_SEEN = """
  SELECT f.*, max(start_time) OVER (ORDER BY epoch_us(arrival_time)
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM taxi_fares f
"""

HOURLY_TIPS_SQL = """
SELECT to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) AS window_end,
       driver_id,
       CAST(sum(coalesce(round(tip * 100), 0)) AS DOUBLE) / 100 AS tips
FROM taxi_fares
GROUP BY 1, 2
"""

HOURLY_TOP_DRIVER_SQL = f"""
WITH kept AS (
  SELECT * FROM ({_FARES_SEEN}) s
  WHERE seen IS NULL OR start_time >= seen - INTERVAL 60 SECOND
), per_driver AS (
  SELECT to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) AS window_end, driver_id,
         sum(coalesce(round(tip * 100), 0)) AS c
  FROM kept GROUP BY 1, 2
)
SELECT window_end, driver_id, CAST(c AS DOUBLE) / 100 AS tips
FROM (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY c DESC, driver_id) AS rn FROM per_driver) r
WHERE rn = 1
"""


def hourly_tips(spark: SparkSession, base: str) -> DataFrame:
    """Sum of tips per driver and UTC hour of fare time, every fare row counted."""
    return windows.hourly_tips(tables.fares(spark, base))


def hourly_top_driver(spark: SparkSession, base: str, delay: str = "60 seconds") -> DataFrame:
    """The top-tipped driver of each hour, reading fares in arrival order with a disorder bound.

    Fares behind the watermark (largest fare time seen so far minus ``delay``) are dropped, as
    the streaming form drops them.
    """
    fares = tables.fares(spark, base)
    kept = drop_late(fares, "arrival_time", F.col("start_time"), delay)
    return windows.hourly_top_driver(kept)
