"""The daily chain: land new deliveries, rebuild bronze, clean to silver, rebuild gold.

Every stage is written to its own folder with ``overwrite`` and read back
before the next one starts. Reading back cuts the lineage, so a lost
executor costs at most the stage it was working on, and running the chain
again over the same inputs gives the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.parse import parse_records
from lakeledger.plans.gold import TRANSACTIONS_WITH_CUSTOMERS_SQL, write_gold
from lakeledger.plans.landing import ingest_landing, parsed_lines_sql
from lakeledger.plans.silver import TABLES, write_silver
from lakeledger.schemas import RECORDS, bronze
from lakeledger.session import run_dir
from lakeledger.sources.parquet import read_partitioned, write_partitioned
from lakeledger.sources.tables import read_source

log = logging.getLogger(__name__)


def landed_bronze_rows(landed: DataFrame, table: str) -> DataFrame:
    """Landed lines of ``table`` as bronze rows: parsed fields, route year and month, ``delivery_file``.

    A corrupt line becomes a row of null fields, which the silver job drops.
    """
    parsed = parse_records(landed, table)
    fields = [f.name for f in RECORDS[table].fields]
    return parsed.select(
        *fields, "year", "month", F.substring_index("dest_key", "/", -1).alias("delivery_file")
    )


def merge_bronze(existing: DataFrame, arrived: DataFrame, files: DataFrame) -> DataFrame:
    """Existing bronze rows, minus those of ``files`` delivered again, plus the newly landed rows.

    A file that comes again without records leaves none.
    """
    kept = existing.join(files, on="delivery_file", how="left_anti")
    return kept.select(*arrived.columns).unionByName(arrived)


def refresh(spark: SparkSession, root: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Run the chain over the tables in ``root``, writing every stage under ``work``.

    Returns gold and its stage counts, both read back.
    """
    landed, report = ingest_landing(
        spark,
        read_source(spark, root, "landing_events"),
        read_source(spark, root, "delivery_lines"),
        f"{work}/landing",
    )
    winners = report.filter(F.col("outcome") != "superseded")
    files = winners.select(F.substring_index("dest_key", "/", -1).alias("delivery_file")).distinct()
    silver = {}
    for table in TABLES:
        layout = bronze(table, with_file=True)
        existing = read_source(spark, root, f"{table}_bronze").select(*layout.fieldNames())
        merged = merge_bronze(existing, landed_bronze_rows(landed, table), files)
        write_partitioned(merged, f"{work}/bronze/{table}")
        stored = read_partitioned(spark, f"{work}/bronze/{table}", layout)
        silver[table] = write_silver(spark, stored, table, f"{work}/silver/{table}", clustered=True)
    outcomes = {r.outcome: r["count"] for r in report.groupBy("outcome").count().collect()}
    log.info("landing outcomes: %s", outcomes)
    return write_gold(spark, silver["transaction"], silver["account"], silver["customer"], f"{work}/gold")


def bronze_to_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land new deliveries, rebuild bronze and silver, rebuild gold; return gold."""
    gold, _ = refresh(spark, root, run_dir(spark, "refresh"))
    return gold


def _refreshed_bronze_sql() -> str:
    parts = []
    for table in TABLES:
        fields = tuple(f.name for f in RECORDS[table].fields)
        cols = ", ".join(fields)
        landed = parsed_lines_sql(table, fields)
        parts.append(
            f"""{table}_bronze AS (
  SELECT {cols}, year, month, delivery_file FROM {table}_bronze
  WHERE delivery_file NOT IN (SELECT regexp_extract(dest_key, '[^/]*$') FROM ({landed}))
  UNION ALL
  SELECT {cols}, year, month, regexp_extract(dest_key, '[^/]*$') AS delivery_file FROM ({landed}))"""
        )
    return ",\n".join(parts)


# Reference SQL (DuckDB dialect): gold over bronze with the landed deliveries merged in.
REFRESHED_BRONZE_SQL = _refreshed_bronze_sql()
BRONZE_TO_GOLD_REFRESH_SQL = f"WITH {REFRESHED_BRONZE_SQL}\nSELECT * FROM ({TRANSACTIONS_WITH_CUSTOMERS_SQL})"
