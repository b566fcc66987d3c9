"""Histories that deliveries and ledger legs add up to: re-sends, customer versions, account statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.merge import DELIVERY_DATE, earliest_per_key

SUCCESS = ("true", "1")


def _as_date(delivery_date: Column) -> Column:
    """The sortable ``yyyymmdd`` integer of a delivery as a date."""
    return F.try_to_date(delivery_date.cast("string"), "yyyyMMdd")


def duplicate_legs(legs: DataFrame) -> DataFrame:
    """Transaction ids found in two or more rows, with each delivery that holds them.

    ``copies`` counts the id's rows in that delivery, ``surplus`` those that de-duplication drops.
    """
    held = legs.groupBy("transaction_id", "delivery_file", DELIVERY_DATE).agg(F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy("transaction_id")
    first = F.row_number().over(same.orderBy(F.col(DELIVERY_DATE).asc_nulls_last(), "delivery_file")) == 1
    return (
        held.withColumns({"rows": F.sum("copies").over(same), "surplus": F.col("copies") - first.cast("long")})
        .filter(F.col("rows") > 1)
        .select("transaction_id", "delivery_file", _as_date(F.col(DELIVERY_DATE)).alias("delivery_date"), "copies", "surplus")
    )


CONTACT = ("email", "address", "number")


def contact_versions(customers: DataFrame) -> DataFrame:
    """Dated versions of each customer's email, address and phone number.

    A version starts with the first delivery and with each later one that changes any of the three. If one day
    delivers several states, the smallest counts, so the order in which deliveries are processed doesn't matter.
    """
    daily = customers.groupBy("u_id", _as_date(F.col(DELIVERY_DATE)).alias("valid_from")).agg(
        F.min(F.struct(*CONTACT)).alias("state")
    )
    by_date = Window.partitionBy("u_id").orderBy("valid_from")
    before = F.lag("state").over(by_date)
    started = daily.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("state"))).filter("starts")
    return started.select(
        "u_id",
        F.row_number().over(by_date).alias("version"),
        *(F.col(f"state.{name}").alias(name) for name in CONTACT),
        "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
        F.lead("valid_from").over(by_date).isNull().alias("is_current"),
    )


def successful_legs(legs: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each transaction id, from its earliest delivery, if the transfer succeeded.

    Where that delivery holds different rows for an id, the smallest by ``columns`` counts.
    """
    return earliest_per_key(legs, "transaction_id", columns).filter(F.col("status").isin(*SUCCESS))


def account_postings(legs: DataFrame) -> DataFrame:
    """What successful legs post to accounts: a debit to the sender, a credit to the receiver."""
    debit, credit = F.col("direction") == "DEBIT", F.col("direction") == "CREDIT"
    return legs.filter((debit | credit) & F.col("request_time").isNotNull()).select(
        F.when(debit, F.col("sender_account_id")).otherwise(F.col("receiver_account_id")).alias("account_id"),
        "transaction_id",
        "request_time",
        F.when(debit, -F.col("sender_amount")).otherwise(F.col("receiver_amount")).alias("amount"),
    )


def statements(postings: DataFrame) -> DataFrame:
    """Postings numbered in time order within their account, with the running net amount.

    A payroll account has a large share of all postings, so an account is not one group: each day's postings are
    numbered and summed on their own, and start from the totals of the account's earlier days.
    """
    dated = postings.withColumn("day", F.to_date("request_time"))
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"))
    starts = days.select(
        "account_id",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_no"),
        F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("opening"),
    )
    within = Window.partitionBy("account_id", "day").orderBy("request_time", "transaction_id")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dated.withColumns({"no": F.row_number().over(within), "sum": F.sum("amount").over(so_far)})
        .join(starts, ["account_id", "day"])
        .select(
            "account_id",
            (F.col("first_no") + F.col("no")).alias("posting_no"),
            "transaction_id",
            "request_time",
            "amount",
            (F.col("opening") + F.col("sum")).alias("running_net"),
        )
    )


def observed_banks(legs: DataFrame) -> DataFrame:
    """The bank that ledger rows show most often for each account id; ties go to the smallest bank id."""
    sides = F.array(
        *(
            F.struct(F.col(f"{side}_account_id").alias("account_id"), F.col(f"{side}_bank_id").alias("bank_id"))
            for side in ("sender", "receiver")
        )
    )
    seen = legs.select(F.inline(sides)).filter("account_id is not null and bank_id is not null")
    counted = seen.groupBy("account_id", "bank_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("account_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "bank_id"))["bank_id"].alias("bank_id"))


def as_of(asked: DataFrame, versions: DataFrame, key: str, values: list[str]) -> DataFrame:
    """What was known on given days: for each ``key`` and ``day`` of ``asked``, the ``values`` of its latest version by then.

    ``versions`` has one row per ``key`` and ``day`` on which a version starts. Days before the first version are left
    out. Ask for distinct days rather than for every event: then even a key with a large share of all events is a
    group of a few hundred rows.
    """
    state = F.struct(*values)
    started = versions.select(key, "day", state.alias("state"), F.lit(False).alias("asked"))
    wanted = asked.select(key, "day", F.lit(None).cast(started.schema["state"].dataType).alias("state"), F.lit(True).alias("asked"))
    days = started.union(wanted).groupBy(key, "day").agg(F.max("state").alias("state"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    return latest.filter(F.col("asked") & F.col("state").isNotNull()).select(key, "day", "state.*")


PARTY = {"u_id": "u_id", "email": "email", "address": "address", "number": "phone"}


def legs_with_parties(legs: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every leg with the owners of both accounts and their contact data, as delivered up to the day of the transfer.

    ``accounts`` and ``customers`` are silver rows with their ``delivery_date``. If one day's deliveries name several
    owners of an account, the largest id counts. Later deliveries never change a leg's row, and no leg is multiplied.
    """
    day = F.to_date("request_time")
    dated = legs.withColumn("day", day)
    sides = F.array("sender_account_id", "receiver_account_id")
    asked = dated.filter("day is not null").select(F.explode(sides).alias("account_id"), "day").distinct()
    delivered = _as_date(F.col(DELIVERY_DATE)).alias("day")
    owners = accounts.groupBy("account_id", delivered).agg(F.max("u_id").alias("u_id")).filter("day is not null")
    owned = as_of(asked, owners, "account_id", ["u_id"])
    contacts = contact_versions(customers).withColumnRenamed("valid_from", "day").filter("day is not null")
    known = as_of(owned.select("u_id", "day").distinct(), contacts, "u_id", list(CONTACT))
    # Rebalanced, so that adaptive execution can split the joins where one account has most legs of a day.
    parties = owned.join(known, ["u_id", "day"], "left").select("account_id", "day", *PARTY).hint("rebalance")
    for role in ("sender", "receiver"):
        named = parties.select(
            F.col("account_id").alias(f"{role}_account_id"), "day", *(F.col(a).alias(f"{role}_{b}") for a, b in PARTY.items())
        )
        dated = dated.join(named, [f"{role}_account_id", "day"], "left")
    columns = [f"{role}_{name}" for role in ("sender", "receiver") for name in ("account_id", *PARTY.values())]
    return dated.select("transaction_id", "direction", "request_time", "sender_amount", *columns)


def customer_activity(customers: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per customer: accounts, money sent and received, counterparties, first and last transfer.

    ``accounts`` links account ids to owners; each of several owners gets the full amounts. ``transfers`` holds every
    transfer once. Accounts' totals and pairs of accounts are summed up before owners are joined, so a busy account
    costs its owners one row and one for each counterparty. A counterparty is an account that the customer doesn't own.
    """
    owned = accounts.select("u_id", "account_id").distinct()
    sides = []
    for own, other, amount in (("sender", "receiver", "sent"), ("receiver", "sender", "received")):
        sides.append(
            transfers.select(
                F.col(f"{own}_account_id").alias("account_id"),
                F.col(f"{other}_account_id").alias("other_id"),
                "request_time",
                *(F.when(F.lit(name == amount), F.col(f"{own}_amount")).alias(name) for name in ("sent", "received")),
            )
        )
    moves = sides[0].unionByName(sides[1])
    totals = moves.groupBy("account_id").agg(
        *(measure for name in ("sent", "received") for measure in (F.count(name).alias(f"{name}_count"), F.sum(name).alias(f"{name}_amount"))),
        F.min("request_time").alias("first_time"),
        F.max("request_time").alias("last_time"),
    )
    sums = [f"{name}_{what}" for name in ("sent", "received") for what in ("count", "amount")]
    per_owner = owned.join(totals, "account_id", "left").groupBy("u_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        *(F.sum(name).alias(name) for name in sums),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    pairs = moves.select("account_id", "other_id").distinct().hint("rebalance")
    met = pairs.join(owned, "account_id").select("u_id", F.col("other_id").alias("account_id")).distinct()
    strangers = met.join(owned, ["u_id", "account_id"], "left_anti").groupBy("u_id").agg(F.count(F.lit(1)).alias("counterparties"))
    profile = customers.select("u_id").distinct().join(per_owner, "u_id", "left").join(strangers, "u_id", "left")
    counts = ["accounts", *sums, "counterparties"]
    return profile.select("u_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts), "first_time", "last_time")
