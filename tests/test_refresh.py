"""The daily chain and the landed-line parser agree with reference SQL."""

from __future__ import annotations

import pytest

from lakeledger.plans import refresh
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_matches_sql(spark, request, which):
    table_dir = request.getfixturevalue(which)
    assert_matches_sql(refresh.bronze_to_gold_refresh(spark, table_dir), table_dir, refresh.BRONZE_TO_GOLD_REFRESH_SQL)


def test_refresh_is_rerunnable(spark, tiny_dir, scratch_dir):
    from tests.oracle import rows_of

    once, _ = refresh.refresh(spark, tiny_dir, scratch_dir)
    first = rows_of(once)
    again, counts = refresh.refresh(spark, tiny_dir, scratch_dir)
    assert rows_of(again) == first
    assert {r.stage: r.row_count for r in counts.collect()}["after_receiver_customer"] == sum(first.values())
