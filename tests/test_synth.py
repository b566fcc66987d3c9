"""Properties of the generated tables: formats, bounds, shares, unique keys, partition independence."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import synth as ops
from lakeledger.plans import synth
from tests.oracle import rows_of

UUID4 = re.compile(r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\Z")
PHONE = re.compile(r"\A09[0-9] [0-9]{3} [0-9]{4}\Z")
ORDINARY = ["first_name", "middle_name", "last_name", "address", "district", "city", "country", "number",
            "dob", "gender", "email"]


def _valid_date(s: str) -> bool:
    try:
        return dt.date.fromisoformat(s).isoformat() == s
    except ValueError:
        return False


def check_customer_values(rows):
    for r in rows:
        for c in ORDINARY:
            assert getattr(r, c), (c, r)
        assert r.country == "Việt Nam"
        assert PHONE.match(r.number)
        assert _valid_date(r.dob)
        assert r.gender in ("M", "F")
        assert r.email.count("@") == 1


def test_synth_table(spark, tiny_dir):
    df = synth.synth_table(spark, tiny_dir)
    assert df.columns == ["row_index", *ORDINARY]
    rows = df.collect()
    assert sorted(r.row_index for r in rows) == list(range(1000))
    check_customer_values(rows)


def test_synth_table_ignores_partitioning_and_nulls_unknown_columns(spark):
    a = ops.synth_table(spark, ["first_name", "email", "mystery"], 500, seed=3, partitions=2)
    b = ops.synth_table(spark, ["first_name", "email", "mystery"], 500, seed=3, partitions=7)
    assert rows_of(a) == rows_of(b)
    assert a.filter(F.col("mystery").isNotNull()).count() == 0


def test_invalid_document_is_an_error(spark):
    docs = spark.createDataFrame(
        [("card", 0, "card_no", "Text", None, None, None)],
        "doc_name string, ordinal int, column_name string, sdtype string, ref_table string, "
        "ref_column string, key_role string",
    )
    with pytest.raises(ValueError):
        synth.validated_columns(docs, "card")


def test_assign_bank_is_uniform_and_keyed_on_account(spark, tiny_dir):
    banks, count = synth.bank_table(spark, tiny_dir)
    accounts = spark.range(0, 120_000).select(F.col("id").alias("a_id"), F.col("id").cast("string").alias("account_id"))
    accounts = accounts.union(spark.createDataFrame([(-1, None), (-2, None), (-3, "5")], "a_id long, account_id string"))
    got = ops.assign_bank(accounts, banks, count, seed=5)
    shares = got.filter(F.col("a_id") >= 0).groupBy("bank_id").count().collect()
    assert len(shares) == 20
    for r in shares:
        assert 0.04 <= r["count"] / 120_000 <= 0.06
    same = got.filter(F.col("account_id").isNull() | (F.col("account_id") == "5")).groupBy("account_id").agg(
        F.countDistinct("bank_id").alias("n")
    )
    assert all(r.n == 1 for r in same.collect())


def test_bronze_assign_bank_keeps_every_row(spark, small_dir):
    got = synth.assign_bank(spark, small_dir)
    assert got.count() == spark.read.parquet(f"{small_dir}/account_bronze.parquet").count()


def test_sample_pairs(spark, small_dir):
    pairs = synth.sample_account_pairs(spark, small_dir).collect()
    assert sorted(p.pair_no for p in pairs) == list(range(82_000))
    kinds = {}
    for p in pairs:
        kinds[p.kind] = kinds.get(p.kind, 0) + 1
        if p.kind == "outbound":
            assert p.sender_bank_id == "B00" and p.receiver_bank_id != "B00"
        elif p.kind == "inbound":
            assert p.sender_bank_id != "B00" and p.receiver_bank_id == "B00"
        else:
            assert p.sender_bank_id == p.receiver_bank_id == "B00"
            assert p.sender_account_id != p.receiver_account_id
    for k in ("outbound", "inbound", "internal"):
        assert abs(kinds[k] / 82_000 - 1 / 3) <= 0.01
    pool = {
        r.account_id
        for r in spark.read.parquet(f"{small_dir}/account_bronze.parquet").select("account_id").distinct().collect()
    }
    assert {p.sender_account_id for p in pairs} <= pool and {p.receiver_account_id for p in pairs} <= pool


def test_pairs_need_two_home_accounts(spark):
    pool = spark.createDataFrame([("a", "B00", True, 0), ("b", "B01", False, 0)], "account_id string, bank_id string, home boolean, ordinal long")
    with pytest.raises(ValueError):
        ops.sample_pairs(spark, pool, 1, 1, 10, seed=1)


def test_pair_sampling_ignores_partitioning(spark, tiny_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = rows_of(synth.sample_account_pairs(spark, tiny_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    b = rows_of(synth.sample_account_pairs(spark, tiny_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_transfers_and_legs(spark, small_dir):
    transfers = synth.synth_transfers(spark, small_dir).collect()
    start = dt.datetime(2023, 1, 1)
    for t in transfers:
        assert 0 <= t.amount <= 50_000_000
        assert start <= t.request_time <= start + dt.timedelta(seconds=86_400)
        minutes = (t.complete_time - t.request_time).total_seconds() / 60
        assert minutes == int(minutes) and 1 <= minutes <= 20
        assert t.description == f"Transfer to {t.receiver_account_id}"
        assert t.sender_currency and t.receiver_currency
    n = len(transfers)
    assert abs(sum(t.status for t in transfers) / n - 0.97) <= 0.005
    assert abs(sum(t.transaction_type == "CASH" for t in transfers) / n - 0.5) <= 0.01
    legs = synth.ledger_legs(spark, small_dir).collect()
    internal = sum(t.kind == "internal" for t in transfers)
    assert len(legs) == n + internal
    ids = [leg.transaction_id for leg in legs]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)
    for leg in legs:
        assert leg.sender_amount == leg.receiver_amount
        assert (leg.direction == "DEBIT") == (leg.sender_bank_id == "B00") or leg.direction == "CREDIT"
        assert re.match(r"\A\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\Z", leg.request_time)


def test_delivery_jobs(spark, tiny_dir):
    customers = synth.synth_customer_job(spark, tiny_dir).collect()
    assert sorted(c.u_id for c in customers) == list(range(10_000))
    cccd = [c.cccd for c in customers]
    assert len(set(cccd)) == len(cccd)
    assert all(len(c) == 12 and c[0] == "0" and 10**10 <= int(c[1:]) < 10**11 for c in cccd)
    check_customer_values(customers)

    accounts = synth.synth_account_job(spark, tiny_dir).collect()
    m = len(accounts)
    assert 7_350 <= m <= 7_650
    assert len({a.a_id for a in accounts}) == m and all(0 <= a.a_id < 2 * m for a in accounts)
    assert len({a.account_id for a in accounts}) == m
    prefixes = {"10", "11", "12", "13", "14", "15", "16", "17", "18", "21", "69", "79", "82", "87"}
    assert all(a.account_id[:2] in prefixes and 100_000 <= int(a.account_id[2:]) <= 999_999 for a in accounts)
    assert {a.u_id for a in accounts} == set(range(5_000))
    assert all(a.account_status == "active" and _valid_date(a.created_date) for a in accounts)

    legs = synth.synth_transaction_job(spark, tiny_dir).collect()
    assert 108_000 <= len(legs) <= 110_700
    ids = {a.account_id for a in accounts}
    assert {leg.sender_account_id for leg in legs} <= ids and {leg.receiver_account_id for leg in legs} <= ids
