"""Jobs that validate schema documents and audit delivered tables against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators import audit
from lakeledger.sources.tables import read_source

AUDITED = ("customer", "account", "transaction")


def schema_document_check(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every schema document, with its first problem."""
    return audit.document_problems(read_source(spark, root, "schema_columns"))


def contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bronze tables checked against the customer, account and transaction documents."""
    docs = audit.load_documents(read_source(spark, root, "schema_columns"), list(AUDITED))
    tables = {name: read_source(spark, root, f"{name}_bronze") for name in AUDITED}
    parts = [audit.audit_table(spark, docs[name], tables[name], tables) for name in AUDITED]
    return reduce(DataFrame.unionByName, parts)


SUPPORTED_LIST = ", ".join(f"'{t}'" for t in audit.SUPPORTED_SDTYPES)

# Reference SQL (DuckDB dialect) over the stored tables.
SCHEMA_DOCUMENT_CHECK_SQL = f"""
WITH p AS (
  SELECT doc_name, ordinal, column_name,
         CASE WHEN sdtype IS NULL THEN 'missing_sdtype'
              WHEN sdtype NOT IN ({SUPPORTED_LIST}) THEN 'unsupported_sdtype' END AS kind
  FROM schema_columns WHERE column_name IS NOT NULL),
f AS (SELECT doc_name, arg_min(kind, ordinal) AS kind, arg_min(column_name, ordinal) AS col
      FROM p WHERE kind IS NOT NULL GROUP BY 1),
h AS (SELECT doc_name, count(column_name) AS n FROM schema_columns GROUP BY 1)
SELECT h.doc_name, (h.n > 0 AND f.kind IS NULL) AS valid,
       CASE WHEN h.n = 0 THEN 'no_columns' ELSE f.kind END AS error_kind,
       CASE WHEN h.n = 0 THEN NULL ELSE f.col END AS error_column
FROM h LEFT JOIN f USING (doc_name)
"""

CONTRACT_AUDIT_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_name, ordinal, column_name, key_role, ref_table, ref_column FROM schema_columns
  WHERE doc_name IN ('customer', 'account', 'transaction') AND column_name IS NOT NULL),
present AS (SELECT table_name, column_name FROM information_schema.columns),
dup AS (
  SELECT 'customer' AS d, 'u_id' AS c, coalesce(sum(n), 0) AS v FROM
    (SELECT count(*) AS n FROM customer_bronze WHERE u_id IS NOT NULL GROUP BY u_id HAVING count(*) >= 2)
  UNION ALL SELECT 'customer', 'cccd', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM customer_bronze WHERE cccd IS NOT NULL GROUP BY cccd HAVING count(*) >= 2)
  UNION ALL SELECT 'account', 'a_id', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM account_bronze WHERE a_id IS NOT NULL GROUP BY a_id HAVING count(*) >= 2)
  UNION ALL SELECT 'account', 'account_id', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM account_bronze WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2)
  UNION ALL SELECT 'transaction', 'transaction_id', coalesce(sum(n), 0) FROM
    (SELECT count(*) AS n FROM transaction_bronze WHERE transaction_id IS NOT NULL GROUP BY transaction_id
     HAVING count(*) >= 2)),
nul AS (
  SELECT 'customer' AS d, 'u_id' AS c, count(*) FILTER (WHERE u_id IS NULL) AS v FROM customer_bronze
  UNION ALL SELECT 'customer', 'cccd', count(*) FILTER (WHERE cccd IS NULL) FROM customer_bronze
  UNION ALL SELECT 'account', 'a_id', count(*) FILTER (WHERE a_id IS NULL) FROM account_bronze
  UNION ALL SELECT 'account', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_bronze
  UNION ALL SELECT 'transaction', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL)
  FROM transaction_bronze),
orphan AS (
  SELECT 'account' AS d, 'u_id' AS c, count(*) AS v FROM account_bronze
  WHERE u_id IS NOT NULL AND u_id NOT IN (SELECT u_id FROM customer_bronze WHERE u_id IS NOT NULL)
  UNION ALL SELECT 'transaction', 'sender_account_id', count(*) FROM transaction_bronze
  WHERE sender_account_id IS NOT NULL
    AND sender_account_id NOT IN (SELECT account_id FROM account_bronze WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'transaction', 'receiver_account_id', count(*) FROM transaction_bronze
  WHERE receiver_account_id IS NOT NULL
    AND receiver_account_id NOT IN (SELECT account_id FROM account_bronze WHERE account_id IS NOT NULL))
SELECT doc_name, 'missing_column' AS rule, column_name,
       CASE WHEN EXISTS (SELECT 1 FROM present p WHERE p.table_name = docs.doc_name || '_bronze'
                         AND p.column_name = docs.column_name) THEN 0 ELSE 1 END::BIGINT AS violations
FROM docs
UNION ALL SELECT d, 'null_key', c, v FROM nul
UNION ALL SELECT d, 'duplicate_key', c, v FROM dup
UNION ALL SELECT d, 'orphan_reference', c, v FROM orphan
"""
