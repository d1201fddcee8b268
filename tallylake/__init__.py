"""tallylake: a Spark-native data lake for retail banking extracts.

Raw customer, account, transaction and trade extracts are validated,
deduplicated and quarantined, loaded incrementally into month-partitioned
Parquet, enriched into a fact table with summary marts, and answered by
reporting queries.  Everything runs as Spark DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
