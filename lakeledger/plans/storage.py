"""Storage jobs: catalog registration, JSON Lines export, partitioned Parquet round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.plans.silver import CUSTOMER_SILVER_SQL, TRANSACTION_SILVER_SQL, bronze_frame, silver_frame
from lakeledger.schemas import SILVER, bronze
from lakeledger.session import run_dir, shared_dir
from lakeledger.sources.catalog import read_table, register_table
from lakeledger.sources.jsonl import read_jsonl, write_jsonl
from lakeledger.sources.parquet import read_partitioned, write_partitioned


__all__ = [
    "bronze_table_scan",
    "jsonl_export",
    "partitioned_parquet_write",
    "write_jsonl",
    "write_silver_legs",
]


def bronze_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store bronze transactions by delivery year and month, register them as ``bronze.transaction``, scan.

    The delivery file name is file-level metadata and is not a table column.
    """
    layout = bronze("transaction")
    location = f"{run_dir(spark, 'bronze_transaction')}/transaction"
    write_partitioned(bronze_frame(spark, root, "transaction").select(*layout.fieldNames()), location)
    register_table(
        spark, "bronze", "transaction", layout, location,
        database_location=f"{shared_dir(spark)}/lakeledger/warehouse/bronze.db",
    )
    return read_table(spark, "bronze", "transaction")


def jsonl_export(spark: SparkSession, root: str) -> DataFrame:
    """Write silver customers as JSON Lines (explicit nulls, raw UTF-8) and read them back."""
    path = f"{run_dir(spark, 'customer_jsonl')}/customer"
    write_jsonl(silver_frame(spark, root, "customer"), path)
    return read_jsonl(spark, path, SILVER["customer"])


def write_silver_legs(spark: SparkSession, legs: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write legs as year=/month= Parquet (overwrite or append) and read the folder back."""
    write_partitioned(legs, path, mode=mode)
    return read_partitioned(spark, path, SILVER["transaction"])


def partitioned_parquet_write(spark: SparkSession, root: str) -> DataFrame:
    """Silver legs written as partitioned Parquet, balanced per month, and read back."""
    path = f"{run_dir(spark, 'transaction_parquet')}/transaction"
    return write_silver_legs(spark, silver_frame(spark, root, "transaction"), path)


# Reference SQL (DuckDB dialect) over the stored tables.
BRONZE_TABLE_SCAN_SQL = """
SELECT sender_bank_id, sender_account_id, receiver_bank_id, receiver_account_id, sender_currency,
       receiver_currency, sender_amount, receiver_amount, request_time, complete_time, description, status,
       transaction_type, transaction_id, direction, year, month
FROM transaction_bronze
"""
JSONL_EXPORT_SQL = CUSTOMER_SILVER_SQL
PARTITIONED_PARQUET_WRITE_SQL = TRANSACTION_SILVER_SQL
