"""Bronze to silver jobs and the small reports about what cleansing does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.text import (
    event_partitions as _event_partitions,
    normalize_text as _normalize_text,
    parse_date as _parse_date,
    parse_timestamp as _parse_timestamp,
)
from lakeledger.operators.cleanse import (
    CLEANERS,
    REQUIRED,
    quarantine_counts,
    quarantined,
    unparsed_counts,
)
from lakeledger.operators.cleanse import require_not_null as _require_not_null
from lakeledger.schemas import SILVER
from lakeledger.session import run_dir
from lakeledger.sources.parquet import read_partitioned, write_partitioned
from lakeledger.sources.tables import read_source

TABLES = ("customer", "account", "transaction")


def bronze_frame(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The bronze table of ``table`` (customer, account or transaction)."""
    return read_source(spark, root, f"{table}_bronze")


def silver_frame(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Silver rows of ``table`` as a lazy plan over bronze (nothing written)."""
    return CLEANERS[table](bronze_frame(spark, root, table))


def silver_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver transactions, accounts and customers."""
    return tuple(silver_frame(spark, root, t) for t in ("transaction", "account", "customer"))


def write_silver(
    spark: SparkSession, bronze: DataFrame, table: str, path: str, mode: str = "overwrite", clustered: bool = False
) -> DataFrame:
    """Clean ``bronze`` into silver ``table`` at ``path`` (partitioned by delivery year and month).

    ``clustered``: see ``write_partitioned``.
    """
    write_partitioned(CLEANERS[table](bronze), path, mode=mode, clustered=clustered)
    return read_partitioned(spark, path, SILVER[table])


def _silver_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = f"{run_dir(spark, f'{table}_silver')}/{table}"
    return write_silver(spark, bronze_frame(spark, root, table), table, path)


def customer_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean delivered customers and write them as partitioned Parquet."""
    return _silver_job(spark, root, "customer")


def account_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean delivered accounts and write them as partitioned Parquet."""
    return _silver_job(spark, root, "account")


def transaction_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean delivered ledger legs and write them as partitioned Parquet."""
    return _silver_job(spark, root, "transaction")


def require_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Bronze accounts whose required columns (account_id, u_id) are present, all columns kept."""
    return _require_not_null(bronze_frame(spark, root, "account"), REQUIRED["account"])


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the bronze rows each silver job drops, with their reason; return counts per reason."""
    out = run_dir(spark, "silver_quarantine")
    for table in TABLES:
        dropped = quarantined(bronze_frame(spark, root, table), table)
        dropped.write.mode("overwrite").parquet(f"{out}/{table}")
    parts = [
        quarantine_counts(spark.read.parquet(f"{out}/{table}"))
        for table in TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def unparsed_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows kept with a date or time that could not be parsed, per table and column."""
    parts = [unparsed_counts(bronze_frame(spark, root, t), t) for t in TABLES]
    return reduce(DataFrame.unionByName, parts)


def _distinct_raw(spark: SparkSession, root: str, sources: list[tuple[str, str]]) -> DataFrame:
    cols = [
        bronze_frame(spark, root, table).select(F.col(column).cast("string").alias("raw_value"))
        for table, column in sources
    ]
    return reduce(DataFrame.union, cols).distinct()


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw gender, email, account status and transaction status with its normalized form."""
    raw = _distinct_raw(
        spark,
        root,
        [("customer", "gender"), ("customer", "email"), ("account", "account_status"), ("transaction", "status")],
    )
    return raw.select("raw_value", _normalize_text("raw_value").alias("normalized"))


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw birth date and account creation date with the date silver derives."""
    raw = _distinct_raw(spark, root, [("customer", "dob"), ("account", "created_date")])
    return raw.select("raw_value", _parse_date("raw_value").alias("parsed"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw request and completion time with the timestamp silver derives."""
    raw = _distinct_raw(spark, root, [("transaction", "request_time"), ("transaction", "complete_time")])
    return raw.select("raw_value", _parse_timestamp("raw_value").alias("parsed"))


def event_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Event year and month of every distinct silver request time."""
    times = silver_frame(spark, root, "transaction").select("request_time").distinct()
    year, month = _event_partitions("request_time")
    return times.select("request_time", year.alias("year"), month.alias("month"))


# Reference SQL (DuckDB dialect) over the bronze tables registered under their own
# names; tests compare each job above with the matching statement.
DATE_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
TIME_OK = "regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"


def _sql_date(c: str) -> str:
    return f"CASE WHEN {DATE_OK.format(c=c)} THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _sql_time(c: str) -> str:
    return f"CASE WHEN {TIME_OK.format(c=c)} THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') END"


_TXN_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED["transaction"])

CUSTOMER_SILVER_SQL = f"""
SELECT u_id, first_name, middle_name, last_name, cccd, address, district, city, country, number,
       {_sql_date('dob')} AS dob, lower(trim(gender, ' ')) AS gender, lower(trim(email, ' ')) AS email,
       year, month
FROM customer_bronze
WHERE u_id IS NOT NULL AND email IS NOT NULL AND dob IS NOT NULL
"""

ACCOUNT_SILVER_SQL = f"""
SELECT a_id, account_id, u_id, lower(trim(account_status, ' ')) AS account_status,
       {_sql_date('created_date')} AS created_date, year, month
FROM account_bronze
WHERE account_id IS NOT NULL AND u_id IS NOT NULL
"""

TRANSACTION_SILVER_SQL = f"""
SELECT sender_bank_id, sender_account_id, receiver_bank_id, receiver_account_id,
       sender_currency, receiver_currency, sender_amount, receiver_amount,
       {_sql_time('request_time')} AS request_time, {_sql_time('complete_time')} AS complete_time,
       description, lower(trim(status, ' ')) AS status, transaction_type, transaction_id, direction,
       year, month
FROM transaction_bronze
WHERE {_TXN_PRESENT}
"""

REQUIRE_NOT_NULL_SQL = """
SELECT a_id, account_id, u_id, account_status, created_date, year, month, delivery_file
FROM account_bronze WHERE account_id IS NOT NULL AND u_id IS NOT NULL
"""

SILVER_QUARANTINE_SQL = """
WITH reasons AS (
  SELECT 'customer' AS table_name,
         CASE WHEN u_id IS NULL THEN 'u_id' WHEN email IS NULL THEN 'email' WHEN dob IS NULL THEN 'dob' END AS r
  FROM customer_bronze
  UNION ALL
  SELECT 'account', CASE WHEN account_id IS NULL THEN 'account_id' WHEN u_id IS NULL THEN 'u_id' END
  FROM account_bronze
  UNION ALL
  SELECT 'transaction', CASE
    WHEN sender_bank_id IS NULL THEN 'sender_bank_id' WHEN sender_account_id IS NULL THEN 'sender_account_id'
    WHEN receiver_bank_id IS NULL THEN 'receiver_bank_id' WHEN receiver_account_id IS NULL THEN 'receiver_account_id'
    WHEN sender_currency IS NULL THEN 'sender_currency' WHEN receiver_currency IS NULL THEN 'receiver_currency'
    WHEN sender_amount IS NULL THEN 'sender_amount' WHEN receiver_amount IS NULL THEN 'receiver_amount'
    WHEN request_time IS NULL THEN 'request_time' WHEN complete_time IS NULL THEN 'complete_time'
    WHEN description IS NULL THEN 'description' WHEN status IS NULL THEN 'status'
    WHEN transaction_type IS NULL THEN 'transaction_type' WHEN transaction_id IS NULL THEN 'transaction_id'
    WHEN direction IS NULL THEN 'direction' END
  FROM transaction_bronze
)
SELECT table_name, r AS first_null_column, count(*) AS rows FROM reasons WHERE r IS NOT NULL GROUP BY 1, 2
"""

UNPARSED_VALUE_REPORT_SQL = f"""
SELECT 'customer' AS table_name, 'dob' AS column_name,
       count(*) FILTER (WHERE ({_sql_date('dob')}) IS NULL) AS rows
FROM customer_bronze WHERE u_id IS NOT NULL AND email IS NOT NULL AND dob IS NOT NULL
UNION ALL
SELECT 'account', 'created_date',
       count(*) FILTER (WHERE created_date IS NOT NULL AND ({_sql_date('created_date')}) IS NULL)
FROM account_bronze WHERE account_id IS NOT NULL AND u_id IS NOT NULL
UNION ALL
SELECT 'transaction', 'request_time', count(*) FILTER (WHERE ({_sql_time('request_time')}) IS NULL)
FROM transaction_bronze WHERE {_TXN_PRESENT}
UNION ALL
SELECT 'transaction', 'complete_time', count(*) FILTER (WHERE ({_sql_time('complete_time')}) IS NULL)
FROM transaction_bronze WHERE {_TXN_PRESENT}
"""

NORMALIZE_TEXT_SQL = """
SELECT raw_value, lower(trim(raw_value, ' ')) AS normalized FROM (
  SELECT gender AS raw_value FROM customer_bronze UNION SELECT email FROM customer_bronze
  UNION SELECT account_status FROM account_bronze UNION SELECT status FROM transaction_bronze)
"""

PARSE_DATE_SQL = f"""
SELECT raw_value, {_sql_date('raw_value')} AS parsed FROM (
  SELECT dob AS raw_value FROM customer_bronze UNION SELECT created_date FROM account_bronze)
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT raw_value, {_sql_time('raw_value')} AS parsed FROM (
  SELECT request_time AS raw_value FROM transaction_bronze UNION SELECT complete_time FROM transaction_bronze)
"""

EVENT_PARTITIONS_SQL = f"""
SELECT DISTINCT request_time, CAST(year(request_time) AS VARCHAR) AS year,
       CAST(month(request_time) AS VARCHAR) AS month
FROM ({TRANSACTION_SILVER_SQL})
"""
