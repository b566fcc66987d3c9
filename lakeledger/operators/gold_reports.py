"""Reports over gold, computed from per-key multiplicities where possible.

Gold repeats a leg once per combination of matching accounts and customers.
Counting over gold therefore equals weighting each silver leg by its fan-out
(see ``enrich.leg_weights``), which needs only two narrow joins instead of
building every wide gold row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import event_partitions
from lakeledger.operators import enrich

ORPHAN_MEASURES = (
    "sender_account_not_found",
    "sender_customer_not_found",
    "receiver_account_not_found",
    "receiver_customer_not_found",
)


def preview(df: DataFrame, n: int, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows; by ``order_by`` when given (a per-partition top-n, then a merge)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)


def gold_preview(txn: DataFrame, account: DataFrame, customer: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` gold rows with the smallest transaction ids.

    Every leg yields at least one gold row, so those rows come from the ``n``
    legs with the smallest ids. The legs are cut first, and the dimensions are
    narrowed to the at most ``2n`` account ids they name (a broadcast of a set
    bounded by ``2n``) before the enrichment joins.
    """
    first = preview(txn, n, order_by="transaction_id")
    ids = (
        first.select(F.col("sender_account_id").alias("account_id"))
        .union(first.select(F.col("receiver_account_id").alias("account_id")))
        .distinct()
    )
    accounts = account.join(F.broadcast(ids), on="account_id", how="left_semi")
    owners = accounts.select("u_id").distinct()
    customers = customer.join(owners, on="u_id", how="left_semi")
    return preview(enrich.build_gold(first, accounts, customers), n, order_by="transaction_id")


def orphan_counts(txn: DataFrame, account: DataFrame, customer: DataFrame) -> DataFrame:
    """Gold rows whose sender or receiver account, or that account's customer, was not found."""
    w = enrich.leg_weights(txn, account, customer)
    s_rows = F.coalesce("s_party", F.lit(1))
    r_rows = F.coalesce("r_party", F.lit(1))
    sums = w.agg(
        F.sum(F.when(F.col("s_acc").isNull(), r_rows).otherwise(0)).alias(ORPHAN_MEASURES[0]),
        F.sum(F.coalesce("s_orphan", F.lit(0)) * r_rows).alias(ORPHAN_MEASURES[1]),
        F.sum(F.when(F.col("r_acc").isNull(), s_rows).otherwise(0)).alias(ORPHAN_MEASURES[2]),
        F.sum(F.coalesce("r_orphan", F.lit(0)) * s_rows).alias(ORPHAN_MEASURES[3]),
    )
    stacked = ", ".join(f"'{m}', coalesce(`{m}`, 0)" for m in ORPHAN_MEASURES)
    return sums.selectExpr(f"stack(4, {stacked}) as (measure, row_count)").select(
        "measure", F.col("row_count").cast("long")
    )


def join_fanout(txn: DataFrame, account: DataFrame) -> DataFrame:
    """Account ids held by two or more silver account rows, per side with legs, and the extra gold rows."""
    repeated = (
        account.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("account_rows"))
        .filter(F.col("account_rows") >= 2)
    )
    out = None
    for side in enrich.ROLES:
        legs = (
            txn.groupBy(F.col(f"{side}_account_id").alias("account_id"))
            .agg(F.count(F.lit(1)).alias("leg_rows"))
        )
        part = legs.join(repeated, on="account_id", how="inner").select(
            F.lit(side).alias("side"),
            "account_id",
            "account_rows",
            "leg_rows",
            (F.col("leg_rows") * (F.col("account_rows") - 1)).alias("extra_gold_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def monthly_volume(txn: DataFrame, account: DataFrame, customer: DataFrame) -> DataFrame:
    """Gold rows and sender amounts per event year, month, direction and status."""
    w = enrich.leg_weights(
        txn, account, customer, keep=["request_time", "direction", "status", "sender_amount"]
    )
    year, month = event_partitions("request_time")
    weight = F.coalesce("s_party", F.lit(1)) * F.coalesce("r_party", F.lit(1))
    return (
        w.select(
            year.alias("year"),
            month.alias("month"),
            "direction",
            "status",
            weight.alias("weight"),
            (F.col("sender_amount") * weight).alias("weighted_amount"),
        )
        .groupBy("year", "month", "direction", "status")
        .agg(
            F.sum("weight").cast("long").alias("gold_rows"),
            F.sum("weighted_amount").cast("long").alias("amount_sum"),
        )
    )
