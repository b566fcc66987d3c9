"""Small hand-built rows for the semantics that are easy to get wrong.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lakeledger.operators import enrich
from lakeledger.operators.cleanse import clean_accounts, clean_customers, clean_transactions
from lakeledger.schemas import bronze

TXN = bronze("transaction")
ACC = bronze("account")
CUS = bronze("customer")


def leg(tid, sender="10000001", receiver="10000002", request="02-01-2023 03:04:05", status="true", **kw):
    row = dict(
        sender_bank_id="B00", sender_account_id=sender, receiver_bank_id="B01", receiver_account_id=receiver,
        sender_currency="VND", receiver_currency="USD", sender_amount=100, receiver_amount=100,
        request_time=request, complete_time="02-01-2023 03:10:05", description="d", status=status,
        transaction_type="WIRE", transaction_id=tid, direction="DEBIT", year="2025", month="7",
    )
    row.update(kw)
    return tuple(row[f] for f in TXN.fieldNames())


def account(a_id, account_id, u_id, status=" Active ", created="2020-01-01"):
    return (a_id, account_id, u_id, status, created, "2025", "7")


def customer(u_id, email=" A@B.C ", dob="1990-01-05", gender=" M", name="An"):
    return (u_id, name, "Văn", "Lê", "012345678901", "x", "y", "z", "Việt Nam", "090 000 0000", dob, gender,
            email, "2025", "7")


def test_cleansing_rules(spark):
    legs = spark.createDataFrame(
        [
            leg("t1"),
            leg("t2", request="2023-01-02 03:04:05", status=" TRUE "),
            leg("t3", request="31-02-2023 03:04:05", status="1"),
            leg("t4", description=None),
            leg("t5", description="", status="False\t"),
        ],
        TXN,
    )
    got = {r.transaction_id: r for r in clean_transactions(legs).collect()}
    assert set(got) == {"t1", "t2", "t3", "t5"}
    assert got["t1"].request_time == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert got["t2"].request_time is None and got["t2"].status == "true"
    assert got["t3"].request_time is None and got["t3"].status == "1"
    assert got["t5"].status == "false\t"

    people = spark.createDataFrame(
        [
            customer(1),
            customer(2, dob="2023-02-30"),
            customer(3, dob=" 2023-01-05"),
            customer(4, dob="2023-1-5"),
            customer(5, email=""),
            customer(6, email=None),
            customer(None),
            customer(7, gender=None),
        ],
        CUS,
    )
    got = {r.u_id: r for r in clean_customers(people).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7}
    assert got[1].email == "a@b.c" and got[1].gender == "m" and got[1].dob == dt.date(1990, 1, 5)
    assert got[2].dob is None and got[3].dob is None and got[4].dob is None
    assert got[5].email == "" and got[7].gender is None

    accounts = spark.createDataFrame(
        [account(None, "1", 1), account(1, None, 1), account(2, "2", None), account(3, "3", 3, status=None)], ACC
    )
    got = {r.account_id: r for r in clean_accounts(accounts).collect()}
    assert set(got) == {"1", "3"}
    assert got["1"].a_id is None and got["1"].account_status == "active" and got["3"].account_status is None


def test_gold_fan_out_and_missing_parties(spark):
    legs = clean_transactions(
        spark.createDataFrame(
            [
                leg("fan", sender="S", receiver="R"),
                leg("lost", sender="nobody", receiver="R", request="n/a"),
                leg("orphan", sender="O", receiver="nobody"),
            ],
            TXN,
        )
    )
    accounts = clean_accounts(
        spark.createDataFrame(
            [account(1, "S", 10), account(2, "S", 11), account(3, "R", 12), account(4, "R", 12), account(5, "O", 99)],
            ACC,
        )
    )
    customers = clean_customers(
        spark.createDataFrame([customer(10, name="Sa"), customer(11, name="Sb"), customer(12, name="Ra")], CUS)
    )
    gold = enrich.build_gold(legs, accounts, customers)
    rows = gold.collect()
    fan = [r for r in rows if r.transaction_id == "fan"]
    assert len(fan) == 4
    assert sorted(r.sender_first_name for r in fan) == ["Sa", "Sa", "Sb", "Sb"]
    lost = [r for r in rows if r.transaction_id == "lost"]
    assert len(lost) == 2 and all(r.sender_u_id is None and r.year is None and r.month is None for r in lost)
    orphan = [r for r in rows if r.transaction_id == "orphan"]
    assert len(orphan) == 1
    assert orphan[0].sender_u_id == 99 and orphan[0].sender_first_name is None
    assert orphan[0].receiver_u_id is None
    assert all(r.month == "1" and r.year == "2023" for r in fan)

    stepwise = enrich.enrich_stepwise(legs, accounts, customers)
    counts = {r.stage: r.row_count for r in enrich.stage_counts(legs, accounts, customers).collect()}
    assert counts == {
        "transactions": 3,
        "accounts": 5,
        "customers": 3,
        "after_sender_account": stepwise[0].count(),
        "after_sender_customer": stepwise[1].count(),
        "after_receiver_account": stepwise[2].count(),
        "after_receiver_customer": stepwise[3].count(),
    }
    assert counts["after_receiver_customer"] == len(rows) == 7


def test_account_id_sent_as_number_joins_as_text(spark):
    from lakeledger.operators.parse import parse_records

    # Made-up landed line whose sender account id is a JSON number.
    landed = spark.createDataFrame(
        [("k", 1, "transaction", "2025", "7", '{"sender_account_id": 10123456, "transaction_id": "t"}')],
        "dest_key string, line_no long, table_name string, year string, month string, line string",
    )
    parsed = parse_records(landed, "transaction")
    accounts = spark.createDataFrame([account(1, "10123456", 5)], ACC)
    joined = enrich.attach_account(parsed.drop("dest_key", "line_no", "corrupt_line"), accounts, "sender")
    assert joined.first().sender_u_id == 5


def test_gold_job_stage_counts_match_the_stepwise_joins(spark, scratch_dir):
    from lakeledger.plans.gold import write_gold

    legs = clean_transactions(
        spark.createDataFrame(
            [leg("fan", sender="S", receiver="R"), leg("fan", sender="S", receiver="R"),
             leg("lost", sender="nobody", receiver="S"), leg("orphan", sender="O", receiver="R")],
            TXN,
        )
    )
    accounts = clean_accounts(
        spark.createDataFrame(
            [account(1, "S", 10), account(2, "S", 11), account(3, "R", 12), account(4, "R", 12),
             account(5, "O", 99), account(6, "R", 13)],
            ACC,
        )
    )
    customers = clean_customers(
        spark.createDataFrame([customer(10), customer(11), customer(12), customer(12, name="Twin")], CUS)
    )
    gold, counts = write_gold(spark, legs, accounts, customers, scratch_dir)
    got = {r.stage: r.row_count for r in counts.collect()}
    expected = {r.stage: r.row_count for r in enrich.stage_counts(legs, accounts, customers).collect()}
    assert got == expected
    assert got["after_receiver_customer"] == gold.count()
