"""citylake: a Spark-native weather and venue lake.

Raw forecast and point-of-interest payloads, a fetch log and two CSV
snapshots become clean silver tables, staging models, a per-city
destination profile and data-quality reports. Every job is a DataFrame
plan; only the sinks and streams have side effects.
"""

__all__ = ["config", "schemas"]
