"""Silver and gold jobs agree with their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from lakeledger.plans import gold, silver
from tests.oracle import assert_matches_sql

CASES = [
    ("customer_silver", silver.customer_silver, silver.CUSTOMER_SILVER_SQL),
    ("account_silver", silver.account_silver, silver.ACCOUNT_SILVER_SQL),
    ("transaction_silver", silver.transaction_silver, silver.TRANSACTION_SILVER_SQL),
    ("require_not_null", silver.require_not_null, silver.REQUIRE_NOT_NULL_SQL),
    ("silver_quarantine", silver.silver_quarantine, silver.SILVER_QUARANTINE_SQL),
    ("unparsed_value_report", silver.unparsed_value_report, silver.UNPARSED_VALUE_REPORT_SQL),
    ("normalize_text", silver.normalize_text, silver.NORMALIZE_TEXT_SQL),
    ("parse_date", silver.parse_date, silver.PARSE_DATE_SQL),
    ("parse_timestamp", silver.parse_timestamp, silver.PARSE_TIMESTAMP_SQL),
    ("event_partitions", silver.event_partitions, silver.EVENT_PARTITIONS_SQL),
    ("transactions_with_customers", gold.transactions_with_customers, gold.TRANSACTIONS_WITH_CUSTOMERS_SQL),
    ("join_sender_account", gold.join_sender_account, gold.JOIN_SENDER_ACCOUNT_SQL),
    ("join_sender_customer", gold.join_sender_customer, gold.JOIN_SENDER_CUSTOMER_SQL),
    ("join_receiver_account", gold.join_receiver_account, gold.JOIN_RECEIVER_ACCOUNT_SQL),
    ("join_receiver_customer", gold.join_receiver_customer, gold.JOIN_RECEIVER_CUSTOMER_SQL),
    ("party_role_projection", gold.party_role_projection, gold.PARTY_ROLE_PROJECTION_SQL),
    ("gold_column_projection", gold.gold_column_projection, gold.GOLD_COLUMN_PROJECTION_SQL),
    ("stage_counts", gold.stage_counts, gold.STAGE_COUNTS_SQL),
    ("orphan_reference_report", gold.orphan_reference_report, gold.ORPHAN_REFERENCE_REPORT_SQL),
    ("join_fanout_report", gold.join_fanout_report, gold.JOIN_FANOUT_REPORT_SQL),
    ("monthly_gold_volume", gold.monthly_gold_volume, gold.MONTHLY_GOLD_VOLUME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, table_dir), table_dir, sql)


def test_preview_is_first_twenty_by_id(spark, small_dir):
    got = gold.preview(spark, small_dir).collect()
    assert len(got) == 20
    ids = [r.transaction_id for r in got]
    assert ids == sorted(ids)
    from tests.oracle import duck

    expected = [r[0] for r in duck(small_dir).sql(gold.PREVIEW_SQL).fetchall()]
    assert ids == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gold_job_records_stage_counts(spark, request, which, scratch_dir):
    from lakeledger.plans.silver import silver_frames
    from tests.oracle import duck

    table_dir = request.getfixturevalue(which)
    txn, account, customer = silver_frames(spark, table_dir)
    gold_rows, counts = gold.write_gold(spark, txn, account, customer, scratch_dir)
    expected = dict(duck(table_dir).sql(gold.STAGE_COUNTS_SQL).fetchall())
    assert {r.stage: r.row_count for r in counts.collect()} == expected
    assert gold_rows.count() == expected["after_receiver_customer"]
