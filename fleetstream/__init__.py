"""Event-time analytics on taxi rides, fares and connected-car telemetry, built on Spark.

Every job is a plain function from DataFrames to a DataFrame. Batch input defines the
semantics; the streaming forms in :mod:`fleetstream.streaming` run the same column logic
on Structured Streaming sources.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
