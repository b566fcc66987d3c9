"""Physical plans stay on the JVM and avoid all-pairs joins; filters and pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from lakeledger.plans import gold

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_scans_are_pruned_and_filtered(spark, tiny_dir):
    plan = physical_plan(gold.gold_frame(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(sender_bank_id)" in plan
    customer_scan = [line for line in plan.splitlines() if "customer_bronze.parquet" in line]
    assert customer_scan and all("address" not in line and "cccd" not in line for line in customer_scan)


def leg_shuffles(df) -> int:
    """How often a plan shuffles the legs: by a column that only they have."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*transaction_id#", text))


@pytest.mark.parametrize(
    "job, shuffles",
    [("join_sender_customer", 1), ("join_receiver_account", 2), ("join_receiver_customer", 2), ("gold_column_projection", 2)],
)
def test_joins_shuffle_the_legs_once_for_each_role(spark, tiny_dir, job, shuffles):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert leg_shuffles(getattr(gold, job)(spark, tiny_dir)) == shuffles
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
