"""Silver to gold: the enrichment job, its join stages and the reports read off gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import enrich, gold_reports
from lakeledger.plans.silver import (
    ACCOUNT_SILVER_SQL,
    CUSTOMER_SILVER_SQL,
    TRANSACTION_SILVER_SQL,
    silver_frame,
    silver_frames,
)
from lakeledger.schemas import GOLD
from lakeledger.session import run_dir
from lakeledger.sources.parquet import read_partitioned, write_partitioned

log = logging.getLogger(__name__)


def write_gold(
    spark: SparkSession,
    txn: DataFrame,
    account: DataFrame,
    customer: DataFrame,
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild gold in full at ``path/gold`` and record the join stage counts at ``path/stage_counts``.

    Gold is partitioned by the *event* month, and one delivery can hold events
    of any month, so gold is always rebuilt whole; ``overwrite`` makes a rerun
    give the same rows. The stage counts are a second, narrow pass: after the
    null filter it carries only the two account ids of each leg and the
    dimension keys. Returns gold and the stage counts, both read back.
    """
    write_partitioned(enrich.build_gold(txn, account, customer), f"{path}/gold")
    enrich.stage_counts(txn, account, customer).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/stage_counts"
    )
    counts = spark.read.parquet(f"{path}/stage_counts")
    for row in counts.collect():
        log.info("stage %s: %d rows", row.stage, row.row_count)
    return read_partitioned(spark, f"{path}/gold", GOLD), counts


def gold_frame(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows as a lazy plan over the bronze tables (nothing written)."""
    txn, account, customer = silver_frames(spark, root)
    return enrich.build_gold(txn, account, customer)


def transactions_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the gold table; return it read back."""
    txn, account, customer = silver_frames(spark, root)
    gold, _ = write_gold(spark, txn, account, customer, run_dir(spark, "gold"))
    return gold


def _stages(spark: SparkSession, root: str) -> list[DataFrame]:
    txn, account, customer = silver_frames(spark, root)
    return enrich.enrich_stepwise(txn, account, customer)


def join_sender_account(spark: SparkSession, root: str) -> DataFrame:
    """Silver legs with the sending account's owner, status and creation date."""
    return _stages(spark, root)[0]


def join_sender_customer(spark: SparkSession, root: str) -> DataFrame:
    """Legs with the sender's names, email and phone added."""
    return _stages(spark, root)[1]


def join_receiver_account(spark: SparkSession, root: str) -> DataFrame:
    """Legs with the receiving account's owner, status and creation date added."""
    return _stages(spark, root)[2]


def join_receiver_customer(spark: SparkSession, root: str) -> DataFrame:
    """Legs with both parties complete."""
    return _stages(spark, root)[3]


def party_role_projection(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers under the receiver role's column names."""
    return enrich.customer_as_role(silver_frame(spark, root, "customer"), "receiver")


def gold_column_projection(spark: SparkSession, root: str) -> DataFrame:
    """Fully joined legs reduced to the 22 gold columns."""
    return enrich.select_gold(_stages(spark, root)[3])


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the silver inputs and after each enrichment join."""
    txn, account, customer = silver_frames(spark, root)
    return enrich.stage_counts(txn, account, customer)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty gold rows by transaction id."""
    txn, account, customer = silver_frames(spark, root)
    return gold_reports.gold_preview(txn, account, customer, 20)


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows whose account or customer could not be found, per side."""
    txn, account, customer = silver_frames(spark, root)
    return gold_reports.orphan_counts(txn, account, customer)


def join_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated silver account ids and the extra gold rows they cause."""
    txn = silver_frame(spark, root, "transaction")
    account = silver_frame(spark, root, "account")
    return gold_reports.join_fanout(txn, account)


def monthly_gold_volume(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows and amounts per event month, direction and status."""
    txn, account, customer = silver_frames(spark, root)
    return gold_reports.monthly_volume(txn, account, customer)


# Reference SQL (DuckDB dialect) over the bronze tables, written join by join as
# the definition reads; tests compare the jobs above with it.
SILVER_CTES = f"""
WITH t AS ({TRANSACTION_SILVER_SQL}), a AS ({ACCOUNT_SILVER_SQL}), c AS ({CUSTOMER_SILVER_SQL})
"""

_STEP1 = """SELECT t.*, sa.u_id AS sender_u_id, sa.account_status AS sender_account_status,
       sa.created_date AS sender_account_created_date
FROM t LEFT JOIN a sa ON t.sender_account_id = sa.account_id"""
_STEP2 = f"""SELECT s1.*, sc.first_name AS sender_first_name, sc.middle_name AS sender_middle_name,
       sc.last_name AS sender_last_name, sc.email AS sender_email, sc.number AS sender_phone
FROM ({_STEP1}) s1 LEFT JOIN c sc ON s1.sender_u_id = sc.u_id"""
_STEP3 = f"""SELECT s2.*, ra.u_id AS receiver_u_id, ra.account_status AS receiver_account_status,
       ra.created_date AS receiver_account_created_date
FROM ({_STEP2}) s2 LEFT JOIN a ra ON s2.receiver_account_id = ra.account_id"""
_STEP4 = f"""SELECT s3.*, rc.first_name AS receiver_first_name, rc.middle_name AS receiver_middle_name,
       rc.last_name AS receiver_last_name, rc.email AS receiver_email, rc.number AS receiver_phone
FROM ({_STEP3}) s3 LEFT JOIN c rc ON s3.receiver_u_id = rc.u_id"""

JOIN_SENDER_ACCOUNT_SQL = SILVER_CTES + _STEP1
JOIN_SENDER_CUSTOMER_SQL = SILVER_CTES + _STEP2
JOIN_RECEIVER_ACCOUNT_SQL = SILVER_CTES + _STEP3
JOIN_RECEIVER_CUSTOMER_SQL = SILVER_CTES + _STEP4

_GOLD_COLUMNS_SQL = """transaction_id, transaction_type, status, direction,
       sender_account_id, sender_u_id, sender_first_name, sender_middle_name, sender_last_name,
       sender_email, sender_phone, receiver_account_id, receiver_u_id, receiver_first_name,
       receiver_middle_name, receiver_last_name, receiver_email, receiver_phone,
       sender_amount, receiver_amount, request_time, complete_time"""

GOLD_COLUMN_PROJECTION_SQL = SILVER_CTES + f"SELECT {_GOLD_COLUMNS_SQL} FROM ({_STEP4})"

_GOLD = f"""SELECT {_GOLD_COLUMNS_SQL}, CAST(year(request_time) AS VARCHAR) AS year,
       CAST(month(request_time) AS VARCHAR) AS month
FROM ({_STEP4})"""

TRANSACTIONS_WITH_CUSTOMERS_SQL = SILVER_CTES + _GOLD

PARTY_ROLE_PROJECTION_SQL = f"""
SELECT u_id AS receiver_u_id, first_name AS receiver_first_name, middle_name AS receiver_middle_name,
       last_name AS receiver_last_name, email AS receiver_email, number AS receiver_phone
FROM ({CUSTOMER_SILVER_SQL})
"""

STAGE_COUNTS_SQL = SILVER_CTES + f"""
SELECT 'transactions' AS stage, count(*) AS row_count FROM t
UNION ALL SELECT 'accounts', count(*) FROM a
UNION ALL SELECT 'customers', count(*) FROM c
UNION ALL SELECT 'after_sender_account', count(*) FROM ({_STEP1})
UNION ALL SELECT 'after_sender_customer', count(*) FROM ({_STEP2})
UNION ALL SELECT 'after_receiver_account', count(*) FROM ({_STEP3})
UNION ALL SELECT 'after_receiver_customer', count(*) FROM ({_STEP4})
"""

ORPHAN_REFERENCE_REPORT_SQL = SILVER_CTES + f"""
, g AS (
  SELECT s3.*, rc.u_id AS rc_u_id FROM (
    SELECT s2.*, ra.account_id AS ra_id, ra.u_id AS receiver_u_id FROM (
      SELECT s1.*, sc.u_id AS sc_u_id FROM (
        SELECT t.*, sa.account_id AS sa_id, sa.u_id AS sender_u_id
        FROM t LEFT JOIN a sa ON t.sender_account_id = sa.account_id) s1
      LEFT JOIN c sc ON s1.sender_u_id = sc.u_id) s2
    LEFT JOIN a ra ON s2.receiver_account_id = ra.account_id) s3
  LEFT JOIN c rc ON s3.receiver_u_id = rc.u_id)
SELECT 'sender_account_not_found' AS measure, count(*) FILTER (WHERE sa_id IS NULL) AS row_count FROM g
UNION ALL SELECT 'sender_customer_not_found', count(*) FILTER (WHERE sa_id IS NOT NULL AND sc_u_id IS NULL) FROM g
UNION ALL SELECT 'receiver_account_not_found', count(*) FILTER (WHERE ra_id IS NULL) FROM g
UNION ALL SELECT 'receiver_customer_not_found', count(*) FILTER (WHERE ra_id IS NOT NULL AND rc_u_id IS NULL) FROM g
"""

JOIN_FANOUT_REPORT_SQL = SILVER_CTES + """
, rep AS (SELECT account_id, count(*) AS account_rows FROM a GROUP BY 1 HAVING count(*) >= 2)
SELECT 'sender' AS side, rep.account_id, account_rows, count(*) AS leg_rows,
       count(*) * (account_rows - 1) AS extra_gold_rows
FROM t JOIN rep ON t.sender_account_id = rep.account_id GROUP BY 1, 2, 3
UNION ALL
SELECT 'receiver', rep.account_id, account_rows, count(*), count(*) * (account_rows - 1)
FROM t JOIN rep ON t.receiver_account_id = rep.account_id GROUP BY 1, 2, 3
"""

MONTHLY_GOLD_VOLUME_SQL = SILVER_CTES + f"""
SELECT year, month, direction, status, count(*) AS gold_rows, sum(sender_amount) AS amount_sum
FROM ({_GOLD}) GROUP BY ALL
"""

PREVIEW_SQL = SILVER_CTES + f"SELECT * FROM ({_GOLD}) ORDER BY transaction_id LIMIT 20"
