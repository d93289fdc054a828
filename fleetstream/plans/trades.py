"""The as-of join of trades with customer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.operators.joins import asof_join
from fleetstream.sources import tables

ASOF_TRADE_ENRICHMENT_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id),
     v AS (SELECT DISTINCT ON (version_id) * FROM customer_versions ORDER BY version_id)
SELECT t.trade_id, t.event_time, t.customer_id, t.trade_info, v.version_id, v.event_time AS version_time, v.customer_info
FROM t LEFT JOIN LATERAL (
  SELECT * FROM v WHERE v.customer_id = t.customer_id AND v.event_time <= t.event_time
  ORDER BY v.event_time DESC, v.version_id DESC LIMIT 1
) v ON true
"""


def asof_trade_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Each trade with the customer version current at its time."""
    return asof_join(tables.read_table(spark, base, "trades"), tables.read_table(spark, base, "customer_versions"))
