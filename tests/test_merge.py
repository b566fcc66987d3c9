"""Latest-delivery upserts and earliest-delivery de-duplication."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lakeledger.plans import merge, silver
from tests.oracle import _norm, duck

DATE_SQL = (
    "CASE WHEN regexp_matches(delivery_file, '_[0-9]{8}\\.json$') THEN "
    "CAST(substr(regexp_extract(delivery_file, '_([0-9]{8})\\.json$', 1), 5, 4) || "
    "substr(regexp_extract(delivery_file, '_([0-9]{8})\\.json$', 1), 3, 2) || "
    "substr(regexp_extract(delivery_file, '_([0-9]{8})\\.json$', 1), 1, 2) AS INT) END"
)


def _candidates(table_dir: str, silver_sql: str, table: str, key: str, latest: bool):
    sql = silver_sql.replace(
        f"FROM {table}_bronze", f"FROM (SELECT *, {DATE_SQL} AS ddate FROM {table}_bronze)"
    ).replace("year, month\nFROM", "year, month, ddate\nFROM")
    rel = duck(table_dir).sql(sql)
    names = [d[0] for d in rel.description]
    k = names.index(key)
    by_key = defaultdict(list)
    for row in rel.fetchall():
        by_key[row[k]].append(row)
    pick = max if latest else min
    out = {}
    for kv, rows in by_key.items():
        if kv is None:
            out[None] = [tuple(_norm(v, 6) for v in r[:-1]) for r in rows]
            continue
        dates = [r[-1] for r in rows if r[-1] is not None] or [None]
        best = pick(dates) if dates != [None] else None
        out[kv] = {tuple(_norm(v, 6) for v in r[:-1]) for r in rows if r[-1] == best}
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_customer_latest_upsert(spark, request, which):
    table_dir = request.getfixturevalue(which)
    cands = _candidates(table_dir, silver.CUSTOMER_SILVER_SQL, "customer", "u_id", latest=True)
    got = merge.customer_latest_upsert(spark, table_dir).collect()
    keys = [r.u_id for r in got]
    assert len(keys) == len(set(keys)) and set(keys) == {k for k in cands if k is not None}
    for r in got:
        assert tuple(_norm(v, 6) for v in r) in cands[r.u_id]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_account_latest_upsert(spark, request, which):
    table_dir = request.getfixturevalue(which)
    cands = _candidates(table_dir, silver.ACCOUNT_SILVER_SQL, "account", "a_id", latest=True)
    got = merge.account_latest_upsert(spark, table_dir).collect()
    keyed = [r for r in got if r.a_id is not None]
    assert len({r.a_id for r in keyed}) == len(keyed)
    assert {r.a_id for r in keyed} == {k for k in cands if k is not None}
    for r in keyed:
        assert tuple(_norm(v, 6) for v in r) in cands[r.a_id]
    nulls = [tuple(_norm(v, 6) for v in r) for r in got if r.a_id is None]
    assert sorted(nulls, key=str) == sorted(cands.get(None, []), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_transaction_dedup(spark, request, which):
    table_dir = request.getfixturevalue(which)
    cands = _candidates(table_dir, silver.TRANSACTION_SILVER_SQL, "transaction", "transaction_id", latest=False)
    got = merge.transaction_dedup(spark, table_dir).collect()
    ids = [r.transaction_id for r in got]
    assert len(ids) == len(set(ids)) and set(ids) == set(cands)
    for r in got:
        assert tuple(_norm(v, 6) for v in r) in cands[r.transaction_id]


def test_upsert_is_idempotent_and_batch_order_safe(spark, tiny_dir, scratch_dir):
    incoming = merge.dated_silver(spark, tiny_dir, "account")
    files = sorted({r.delivery_file for r in incoming.select("delivery_file").distinct().collect()},
                   key=lambda f: (f[-9:-5], f[-11:-9], f[-13:-11]))
    half = files[: len(files) // 2]
    once = merge.apply_deliveries(spark, "account", None, incoming, f"{scratch_dir}/a")
    twice = merge.apply_deliveries(spark, "account", f"{scratch_dir}/a", incoming, f"{scratch_dir}/b")
    first = merge.apply_deliveries(
        spark, "account", None, incoming.filter(incoming.delivery_file.isin(half)), f"{scratch_dir}/c"
    )
    second = merge.apply_deliveries(
        spark, "account", f"{scratch_dir}/c", incoming.filter(~incoming.delivery_file.isin(half)), f"{scratch_dir}/d"
    )

    def keyed(df):
        return sorted((r.a_id, r.delivery_date) for r in df.collect() if r.a_id is not None)

    def unkeyed(df):
        return df.filter("a_id IS NULL").count()

    assert keyed(once) == keyed(twice) == keyed(second)
    assert unkeyed(once) == unkeyed(twice) == unkeyed(second)
