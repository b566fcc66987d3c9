"""Jobs that merge deliveries into current tables and de-duplicate ledger legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import merge
from lakeledger.operators.cleanse import CLEANERS
from lakeledger.plans.silver import bronze_frame
from lakeledger.schemas import SILVER
from lakeledger.session import run_dir

SILVER_COLUMNS = {t: [f.name for f in s.fields] for t, s in SILVER.items()}
MERGE_KEYS = {"customer": "u_id", "account": "a_id"}


def dated_silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Silver rows with the ``delivery_file`` they came in and its ``delivery_date``."""
    cleaned = CLEANERS[table](bronze_frame(spark, root, table), keep=("delivery_file",))
    return cleaned.withColumn(merge.DELIVERY_DATE, merge.delivery_date())


def apply_deliveries(
    spark: SparkSession, table: str, table_path: str | None, incoming: DataFrame, out_path: str
) -> DataFrame:
    """Upsert ``incoming`` silver deliveries into the table stored at ``table_path`` (or an empty one).

    The merged table, with its delivery bookkeeping columns, is written as a
    new version at ``out_path`` and read back; the previous version is left
    untouched, so a failed run never damages the current table.
    """
    current = spark.read.parquet(table_path) if table_path else None
    merged = merge.upsert_latest(
        current, incoming, MERGE_KEYS[table], SILVER_COLUMNS[table], keep_null_keys=(table == "account")
    )
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _latest_upsert(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = run_dir(spark, f"{table}_latest")
    merged = apply_deliveries(spark, table, None, dated_silver(spark, root, table), f"{out}/v1")
    return merged.select(*SILVER_COLUMNS[table])


def customer_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer, the latest delivery winning."""
    return _latest_upsert(spark, root, "customer")


def account_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per account a_id, the latest delivery winning; null a_id rows kept."""
    return _latest_upsert(spark, root, "account")


def transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction_id, from its earliest delivery."""
    legs = dated_silver(spark, root, "transaction")
    cols = SILVER_COLUMNS["transaction"]
    return merge.earliest_per_key(legs, "transaction_id", cols).select(*cols)
