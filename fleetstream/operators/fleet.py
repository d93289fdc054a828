"""Income and passenger roll-ups over enriched ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.operators.money import cents, from_cents

GAS_PER_KM = 1.5


def hourly_income_cents(enriched: DataFrame, size: str = "1 hour", gas_per_km: float = GAS_PER_KM) -> DataFrame:
    """Per driver and window of END time: tolls, tips and totals in cents, and gas cost.

    Gas is ``gas_per_km`` times the trip's straight-line km; a bad coordinate adds 0 km.
    """
    ends = enriched.filter(~F.col("is_start"))
    km = F.coalesce(geo.distance_km("start_lon", "start_lat", "end_lon", "end_lat"), F.lit(0.0))
    return ends.groupBy(F.window("end_time", size).alias("w"), "driver_id").agg(
        F.sum(cents("tolls")).alias("tolls_c"), F.sum(cents("tip")).alias("tips_c"),
        F.sum(cents("total_fare")).alias("total_c"), (F.lit(gas_per_km) * F.sum(km)).alias("gas"),
    )


def driver_income(enriched: DataFrame, size: str = "1 hour", gas_per_km: float = GAS_PER_KM) -> DataFrame:
    h = hourly_income_cents(enriched, size, gas_per_km)
    return h.select(
        F.col("w.end").alias("window_end"), "driver_id", from_cents("tolls_c").alias("tolls"),
        from_cents("tips_c").alias("tips"), from_cents("total_c").alias("total"), "gas",
    )


def fleet_income(hourly_cents: DataFrame, size: str = "3 hours") -> DataFrame:
    """Roll hourly driver income up over all drivers into ``size`` windows of the hour start."""
    # window_time (the hour's last instant) keeps the event-time mark, so this chains on a stream.
    return hourly_cents.groupBy(F.window(F.window_time("w"), size).alias("w3")).agg(
        F.sum("tolls_c").alias("tolls_c"), F.sum("tips_c").alias("tips_c"), F.sum("total_c").alias("total_c"),
        F.sum("gas").alias("gas"),
    ).select(
        F.col("w3.end").alias("window_end"), from_cents("tolls_c").alias("tolls"), from_cents("tips_c").alias("tips"),
        from_cents("total_c").alias("total"), "gas",
    )


def passenger_load(enriched: DataFrame, size: str = "15 minutes", slide: str = "5 minutes", by_driver: bool = True) -> DataFrame:
    """Passengers picked up (START events) per sliding window, per driver or fleet-wide.

    The fleet-wide form counts each START once per window that contains it.
    """
    starts = enriched.filter(F.col("is_start"))
    keys = [F.window("start_time", size, slide).alias("w")] + (["driver_id"] if by_driver else [])
    agg = starts.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("passenger_cnt"), F.lit(0)).cast("long")).alias("passengers"),
        F.count(F.lit(1)).alias("rides"),
    )
    cols = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")] + (["driver_id"] if by_driver else [])
    return agg.select(*cols, "passengers", "rides")
