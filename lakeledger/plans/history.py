"""Jobs over the history of deliveries: re-sent legs, customer versions, account statements, known banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import history, synth
from lakeledger.plans.merge import SILVER_COLUMNS, dated_silver
from lakeledger.plans.silver import ACCOUNT_SILVER_SQL, CUSTOMER_SILVER_SQL, TRANSACTION_SILVER_SQL, silver_frame
from lakeledger.session import run_dir
from lakeledger.sources.tables import read_source


def duplicate_leg_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger legs delivered more than once, with every delivery that holds them, to size re-sends."""
    return history.duplicate_legs(dated_silver(spark, root, "transaction"))


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a customer's email, address or phone number as dated versions, stored and read back."""
    path = f"{run_dir(spark, 'customer_history')}/versions"
    history.contact_versions(dated_silver(spark, root, "customer")).write.parquet(path)
    return spark.read.parquet(path)


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each account's successful postings in time order with the running net amount."""
    legs = history.successful_legs(dated_silver(spark, root, "transaction"), SILVER_COLUMNS["transaction"])
    return history.statements(history.account_postings(legs))


def account_known_bank(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered account with the bank its ledger legs show, as accounts enter the simulation."""
    banks = history.observed_banks(read_source(spark, root, "transaction_bronze"))
    accounts = read_source(spark, root, "account_bronze").select("a_id", "account_id")
    known = accounts.join(banks, "account_id", "left").select("a_id", "account_id", "bank_id")
    bank_list = read_source(spark, root, "bank_currency")
    return synth.assign_bank(known, bank_list, bank_list.count(), seed=5)


def legs_with_parties_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger leg with both parties as the data delivered up to the day of the transfer showed them."""
    return history.legs_with_parties(*(dated_silver(spark, root, table) for table in ("transaction", "account", "customer")))


def customer_activity_profile(spark: SparkSession, root: str, home: str = "B00") -> DataFrame:
    """Each customer's accounts, successful transfers and counterparties in one row.

    A transfer within the ``home`` bank has two legs, of which only the debit counts.
    """
    legs = history.successful_legs(dated_silver(spark, root, "transaction"), SILVER_COLUMNS["transaction"])
    internal = (F.col("sender_bank_id") == home) & (F.col("receiver_bank_id") == home)
    transfers = legs.filter(~internal | (F.col("direction") == "DEBIT"))
    customers, accounts = (silver_frame(spark, root, table) for table in ("customer", "account"))
    return history.customer_activity(customers, accounts, transfers)


# Reference SQL (DuckDB dialect).
_DATE = "CAST(strptime(regexp_extract(delivery_file, '_([0-9]{8})\\.json$', 1), '%d%m%Y') AS DATE)"


def _with_file(silver_sql: str) -> str:
    """The silver rows of a job's reference SQL with the delivery they came in."""
    return silver_sql.replace("SELECT ", "SELECT delivery_file, ", 1)


_LEGS = f"legs AS (SELECT *, {_DATE} AS delivered FROM ({_with_file(TRANSACTION_SILVER_SQL)}))"

DUPLICATE_LEG_REPORT_SQL = f"""
WITH {_LEGS},
held AS (SELECT transaction_id, delivery_file, delivered, count(*) AS copies FROM legs GROUP BY ALL),
marked AS (SELECT *, sum(copies) OVER w AS n, min(delivered) OVER w AS earliest FROM held
           WINDOW w AS (PARTITION BY transaction_id))
SELECT transaction_id, delivery_file, delivered AS delivery_date, copies,
       CASE WHEN delivered = earliest THEN copies - 1 ELSE copies END AS surplus
FROM marked WHERE n > 1
"""

CUSTOMER_CHANGE_HISTORY_SQL = f"""
WITH s AS (SELECT *, {_DATE} AS delivered FROM ({_with_file(CUSTOMER_SILVER_SQL)})),
r AS (SELECT u_id, delivered, email, address, number, row_number() OVER (
        PARTITION BY u_id, delivered ORDER BY email NULLS FIRST, address NULLS FIRST, number NULLS FIRST) AS place FROM s),
d AS (SELECT *, row_number() OVER w AS nth, lag(email) OVER w AS e, lag(address) OVER w AS a, lag(number) OVER w AS n
      FROM r WHERE place = 1 WINDOW w AS (PARTITION BY u_id ORDER BY delivered)),
v AS (SELECT * FROM d WHERE nth = 1 OR email IS DISTINCT FROM e OR address IS DISTINCT FROM a OR number IS DISTINCT FROM n)
SELECT u_id, CAST(row_number() OVER w AS INTEGER) AS version, email, address, number, delivered AS valid_from,
       lead(delivered) OVER w AS valid_to, lead(delivered) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY u_id ORDER BY delivered)
"""

_ORDER = ", ".join(f"{name} NULLS FIRST" for name in SILVER_COLUMNS["transaction"][:15])

SUCCESSFUL_LEGS_SQL = f"""
WITH {_LEGS},
once AS (SELECT * FROM legs QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered, {_ORDER}) = 1)
SELECT * FROM once WHERE status IN ('true', '1')
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH p AS (SELECT CASE direction WHEN 'DEBIT' THEN sender_account_id ELSE receiver_account_id END AS account_id,
             transaction_id, request_time, CASE direction WHEN 'DEBIT' THEN -sender_amount ELSE receiver_amount END AS amount
      FROM ({SUCCESSFUL_LEGS_SQL}) WHERE direction IN ('DEBIT', 'CREDIT') AND request_time IS NOT NULL)
SELECT account_id, row_number() OVER w AS posting_no, transaction_id, request_time, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS running_net
FROM p WINDOW w AS (PARTITION BY account_id ORDER BY request_time, transaction_id)
"""

ACCOUNT_KNOWN_BANK_SQL = """
WITH o AS (SELECT sender_account_id AS account_id, sender_bank_id AS bank_id FROM transaction_bronze
           UNION ALL SELECT receiver_account_id, receiver_bank_id FROM transaction_bronze),
c AS (SELECT account_id, bank_id, count(*) AS n FROM o WHERE account_id IS NOT NULL AND bank_id IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, bank_id) = 1)
SELECT a_id, a.account_id, bank_id FROM account_bronze a LEFT JOIN b ON a.account_id = b.account_id
"""

LEGS_WITH_PARTIES_AS_OF_SQL = f"""
WITH {_LEGS},
d AS (SELECT account_id, {_DATE} AS delivered, max(u_id) AS u_id FROM ({_with_file(ACCOUNT_SILVER_SQL)}) GROUP BY ALL),
o AS (SELECT *, lead(delivered) OVER (PARTITION BY account_id ORDER BY delivered) AS until FROM d),
h AS ({CUSTOMER_CHANGE_HISTORY_SQL}),
s AS (SELECT legs.*, CAST(request_time AS DATE) AS day FROM legs)
SELECT transaction_id, direction, request_time, sender_amount,
       sender_account_id, so.u_id AS sender_u_id, sh.email AS sender_email, sh.address AS sender_address, sh.number AS sender_phone,
       receiver_account_id, ro.u_id AS receiver_u_id, rh.email AS receiver_email, rh.address AS receiver_address,
       rh.number AS receiver_phone
FROM s
LEFT JOIN o so ON so.account_id = sender_account_id AND so.delivered <= day AND (so.until > day OR so.until IS NULL)
LEFT JOIN h sh ON sh.u_id = so.u_id AND sh.valid_from <= day AND (sh.valid_to > day OR sh.valid_to IS NULL)
LEFT JOIN o ro ON ro.account_id = receiver_account_id AND ro.delivered <= day AND (ro.until > day OR ro.until IS NULL)
LEFT JOIN h rh ON rh.u_id = ro.u_id AND rh.valid_from <= day AND (rh.valid_to > day OR rh.valid_to IS NULL)
"""

CUSTOMER_ACTIVITY_PROFILE_SQL = f"""
WITH t AS (SELECT * FROM ({SUCCESSFUL_LEGS_SQL})
           WHERE NOT (sender_bank_id = 'B00' AND receiver_bank_id = 'B00') OR direction = 'DEBIT'),
o AS (SELECT DISTINCT u_id, account_id FROM ({ACCOUNT_SILVER_SQL})),
m AS (SELECT u_id, 1 AS sent, sender_amount AS amount, receiver_account_id AS other, request_time
      FROM t JOIN o ON account_id = sender_account_id
      UNION ALL SELECT u_id, 0, receiver_amount, sender_account_id, request_time FROM t JOIN o ON account_id = receiver_account_id)
SELECT u_id, (SELECT count(*) FROM o WHERE o.u_id = c.u_id) AS accounts,
       count(*) FILTER (sent = 1) AS sent_count, CAST(coalesce(sum(amount) FILTER (sent = 1), 0) AS BIGINT) AS sent_amount,
       count(*) FILTER (sent = 0) AS received_count, CAST(coalesce(sum(amount) FILTER (sent = 0), 0) AS BIGINT) AS received_amount,
       count(DISTINCT other) FILTER ((u_id, other) NOT IN (SELECT (u_id, account_id) FROM o)) AS counterparties,
       min(request_time) AS first_time, max(request_time) AS last_time
FROM (SELECT DISTINCT u_id FROM ({CUSTOMER_SILVER_SQL})) c LEFT JOIN m USING (u_id) GROUP BY u_id
"""
