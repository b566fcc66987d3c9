"""Histories of deliveries and postings against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import history
from lakeledger.plans import history as jobs
from lakeledger.plans import merge, silver
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.duplicate_leg_report, jobs.DUPLICATE_LEG_REPORT_SQL),
    (jobs.customer_change_history, jobs.CUSTOMER_CHANGE_HISTORY_SQL),
    (jobs.account_statement, jobs.ACCOUNT_STATEMENT_SQL),
    (jobs.account_known_bank, jobs.ACCOUNT_KNOWN_BANK_SQL),
    (jobs.legs_with_parties_as_of, jobs.LEGS_WITH_PARTIES_AS_OF_SQL),
    (jobs.customer_activity_profile, jobs.CUSTOMER_ACTIVITY_PROFILE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_history_matches_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, table_dir), table_dir, sql)


def test_surplus_adds_up_to_what_deduplication_drops(spark, small_dir):
    surplus = jobs.duplicate_leg_report(spark, small_dir).agg(F.sum("surplus")).first()[0]
    legs = silver.silver_frame(spark, small_dir, "transaction").count()
    assert surplus == legs - merge.transaction_dedup(spark, small_dir).count()


def test_a_return_to_old_contact_data_is_a_new_version(spark):
    rows = [(1, "a", 20240101), (1, "b", 20240201), (1, "a", 20240301), (1, "a", 20240401)]
    customers = spark.createDataFrame(rows, "u_id long, email string, delivery_date int").withColumns(
        {"address": F.lit(None).cast("string"), "number": F.lit("1")}
    )
    found = sorted(history.contact_versions(customers).collect(), key=lambda r: r.version)
    assert [(r.email, str(r.valid_from), r.is_current) for r in found] == [
        ("a", "2024-01-01", False), ("b", "2024-02-01", False), ("a", "2024-03-01", True)
    ]


def test_parties_are_those_known_on_the_day(spark):
    accounts = spark.createDataFrame(
        [("A", 1, 20240110), ("A", 2, 20240110), ("A", 3, 20240301), ("B", 9, 20240101)], "account_id string, u_id long, delivery_date int"
    )
    contacts = [(2, "old", 20240101), (2, "new", 20240201), (3, "third", 20240401)]
    customers = spark.createDataFrame(contacts, "u_id long, email string, delivery_date int").withColumns(
        {"address": F.lit(None).cast("string"), "number": F.lit("1")}
    )
    days = ["2024-01-09", "2024-01-10", "2024-02-01", "2024-03-01", "2024-04-01", None]
    legs = spark.createDataFrame(
        [(str(i), "DEBIT", day, 1, "A", "B") for i, day in enumerate(days)] * 2,
        "transaction_id string, direction string, day string, sender_amount long, sender_account_id string, receiver_account_id string",
    ).selectExpr("* except (day)", "cast(day as timestamp_ntz) as request_time")
    found = sorted(history.legs_with_parties(legs, accounts, customers).collect(), key=lambda row: row.transaction_id)
    assert [(row.sender_u_id, row.sender_email) for row in found[::2]] == [
        (None, None), (2, "old"), (2, "new"), (3, None), (3, "third"), (None, None)
    ]
    assert len(found) == 12 and [row.receiver_u_id for row in found[1::2]] == [9] * 5 + [None]


def test_activity_under_shared_ownership(spark):
    accounts = spark.createDataFrame([(1, "A"), (2, "A"), (1, "B"), (1, "B"), (9, "Z")], "u_id long, account_id string")
    transfers = spark.createDataFrame(
        [("A", "B", 10, "2024-01-01"), ("A", "X", 5, None), ("X", "A", 7, "2024-01-03"), ("B", "Y", 1, "2024-01-02")],
        "sender_account_id string, receiver_account_id string, sender_amount long, t string",
    ).selectExpr("*", "sender_amount as receiver_amount", "cast(t as timestamp_ntz) as request_time")
    customers = spark.createDataFrame([(1,), (2,), (3,), (3,)], "u_id long")
    found = {row.u_id: tuple(row)[1:7] for row in history.customer_activity(customers, accounts, transfers).collect()}
    # Account B is a counterparty only to the customer who doesn't own it.
    assert found == {1: (2, 3, 16, 2, 17, 2), 2: (1, 2, 15, 1, 7, 2), 3: (0,) * 6}
