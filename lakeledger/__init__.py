"""lakeledger: a Spark-native retail-banking data lake.

Dated JSON Lines deliveries land in a partitioned bronze layer, are cleaned into
silver Parquet tables, and are joined into a gold table that names the sender
and receiver of every ledger leg. Around that chain sit audits, reports,
streaming variants and a distributed generator of synthetic banking data.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions; I/O sits at the edges in ``lakeledger.sources`` and whole jobs
in ``lakeledger.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
