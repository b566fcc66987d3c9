"""Silver to gold: attach the sending and receiving party to every ledger leg.

Semantics: each leg is left-joined, by exact string equality, to every silver
account with its account id, and the matched account's ``u_id`` is then
left-joined to every silver customer. Repeated dimension keys multiply the leg
(nothing is de-duplicated); an unknown account or customer gives nulls.

Plan: the legs are by far the largest table, so customers are joined to the
accounts first (a dimension-sized join), and the legs to the result, once per
role. Left joins re-associate this way because the customer join only reads
account columns, so the rows and their multiplicities are identical, while the
legs are shuffled two times instead of four. ``enrich_stepwise`` gives the rows
after each of the four steps; ``build_gold`` only those of gold, from one
*party* table that both roles read. No join is forced to broadcast: adaptive
execution broadcasts the accounts only when their measured size is under the
threshold and otherwise splits skewed leg partitions (a hot sending account)
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import event_partitions
from lakeledger.schemas import GOLD_COLUMNS

ROLES = ("sender", "receiver")

# Dimension column -> role-relative gold column name.
ACCOUNT_ROLE_COLUMNS = {
    "u_id": "u_id",
    "account_status": "account_status",
    "created_date": "account_created_date",
}
CUSTOMER_ROLE_COLUMNS = {
    "first_name": "first_name",
    "middle_name": "middle_name",
    "last_name": "last_name",
    "email": "email",
    "number": "phone",
}


def _check_role(role: str) -> None:
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}, not {role!r}")


def as_role(dim: DataFrame, role: str, mapping: dict[str, str], key: tuple[str, str] | None = None) -> DataFrame:
    """Select dimension columns renamed for one role (``number`` becomes ``<role>_phone``).

    ``key`` optionally adds the join key as ``(source, alias)``.
    """
    _check_role(role)
    cols = [F.col(k).alias(f"{role}_{v}") for k, v in mapping.items()]
    if key is not None:
        cols.insert(0, F.col(key[0]).alias(key[1]))
    return dim.select(*cols)


def customer_as_role(customer: DataFrame, role: str) -> DataFrame:
    """Silver customers under one role's names: ``<role>_u_id`` and the five identity columns."""
    return as_role(customer, role, CUSTOMER_ROLE_COLUMNS, key=("u_id", f"{role}_u_id"))


def _attach(legs: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    return legs.join(dim, on=key, how="left").select(*legs.columns, *[c for c in dim.columns if c != key])


def account_as_role(account: DataFrame, role: str) -> DataFrame:
    """Silver accounts under one role's names: ``<role>_account_id`` and the three account columns."""
    return as_role(account, role, ACCOUNT_ROLE_COLUMNS, key=("account_id", f"{role}_account_id"))


def attach_account(legs: DataFrame, account: DataFrame, role: str) -> DataFrame:
    """Left-join each leg to every account whose account_id equals ``<role>_account_id``.

    Adds ``<role>_u_id``, ``<role>_account_status`` and ``<role>_account_created_date``;
    the account's own key is not repeated.
    """
    return _attach(legs, account_as_role(account, role), f"{role}_account_id")


def attach_customer(rows: DataFrame, customer: DataFrame, role: str) -> DataFrame:
    """Left-join each row, a leg or an account, to every customer whose u_id equals ``<role>_u_id``.

    Adds ``<role>_first_name``, ``_middle_name``, ``_last_name``, ``_email`` and ``_phone``.
    """
    return _attach(rows, customer_as_role(customer, role), f"{role}_u_id")


def attach_owned_account(legs: DataFrame, account: DataFrame, customer: DataFrame, role: str) -> DataFrame:
    """The rows of ``attach_account`` followed by ``attach_customer``, with a single join of the legs.

    The customers are attached to the accounts first, so the legs, by far the largest table, are shuffled once.
    """
    owned = attach_customer(account_as_role(account, role), customer, role)
    return _attach(legs, owned, f"{role}_account_id")


def enrich_stepwise(txn: DataFrame, account: DataFrame, customer: DataFrame) -> list[DataFrame]:
    """The four join stages in order: sender account, sender customer, receiver account, receiver customer."""
    s1 = attach_account(txn, account, "sender")
    s2 = attach_owned_account(txn, account, customer, "sender")
    s3 = attach_account(s2, account, "receiver")
    s4 = attach_owned_account(s2, account, customer, "receiver")
    return [s1, s2, s3, s4]


def select_gold(df: DataFrame) -> DataFrame:
    """The 22 gold columns in their fixed order."""
    return df.select(*GOLD_COLUMNS)


def with_year_month(df: DataFrame, ts_col: str = "request_time") -> DataFrame:
    """Add the event ``year`` and ``month`` of ``ts_col`` as unpadded strings."""
    year, month = event_partitions(ts_col)
    return df.withColumns({"year": year, "month": month})


def party_dimension(account: DataFrame, customer: DataFrame) -> DataFrame:
    """Every silver account with its owner's identity: one row per (account row, matching customer).

    Columns: ``account_id``, ``u_id`` and the five customer identity columns
    (``number`` as ``phone``); customer columns are null when the owner is unknown.
    """
    owners = customer.select(
        "u_id",
        *[F.col(k).alias(v) for k, v in CUSTOMER_ROLE_COLUMNS.items()],
    )
    return account.select("account_id", "u_id").join(owners, on="u_id", how="left").select(
        "account_id", "u_id", *CUSTOMER_ROLE_COLUMNS.values()
    )


def attach_party(legs: DataFrame, party: DataFrame, role: str) -> DataFrame:
    """Left-join legs to the party table on ``<role>_account_id``, adding the role's identity.

    The party table is joined under its own column names and renamed after
    the join, so the sender and receiver joins read one identical plan and
    Spark computes and shuffles the party table once (a reused exchange).
    """
    _check_role(role)
    key = f"{role}_account_id"
    p = party.alias(role)
    joined = legs.join(p, legs[key] == F.col(f"{role}.account_id"), "left")
    return joined.select(
        *[legs[c] for c in legs.columns],
        F.col(f"{role}.u_id").alias(f"{role}_u_id"),
        *[F.col(f"{role}.{v}").alias(f"{role}_{v}") for v in CUSTOMER_ROLE_COLUMNS.values()],
    )


LEG_COLUMNS = (
    "transaction_id", "transaction_type", "status", "direction",
    "sender_account_id", "receiver_account_id",
    "sender_amount", "receiver_amount", "request_time", "complete_time",
)


def build_gold(txn: DataFrame, account: DataFrame, customer: DataFrame) -> DataFrame:
    """Gold: every silver leg with sender and receiver identity and its event year and month."""
    party = party_dimension(account, customer)
    legs = txn.select(*LEG_COLUMNS)
    both = attach_party(attach_party(legs, party, "sender"), party, "receiver")
    return with_year_month(select_gold(both))


def _signed(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Each different row of two tables with how often it occurs in either: ``before`` and ``after``."""
    counted = [
        df.select(*columns, F.lit(int(df is old)).alias("before"), F.lit(int(df is new)).alias("after")) for df in (old, new)
    ]
    return counted[0].union(counted[1]).groupBy(*columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def changed_accounts(accounts: tuple[DataFrame, DataFrame], customers: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``account_id`` of all accounts whose party rows differ between the old and the new tables."""
    owners = _signed(*customers, ["u_id", *CUSTOMER_ROLE_COLUMNS])
    moved = _signed(*accounts, ["account_id", "u_id"])
    owned = moved.join(owners.filter("before != after").select("u_id").distinct(), "u_id", "left_semi")
    return moved.filter("before != after").select("account_id").union(owned.select("account_id")).distinct()


def gold_changes(
    legs: tuple[DataFrame, DataFrame],
    same_legs: DataFrame,
    accounts: tuple[DataFrame, DataFrame],
    customers: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """How gold differs after silver changed: each gold row held more or less often, with ``copies`` more (or, negative, fewer).

    Pairs hold the old and the new rows. ``same_legs`` are the legs of deliveries that didn't change; of them, only those
    whose sender's or receiver's account or customer changed are joined again. Old gold and these changes add up to new
    gold, repeated rows included.
    """
    touched = changed_accounts(accounts, customers).hint("rebalance")
    stale = same_legs.select(*LEG_COLUMNS)
    for role in ("sender", "receiver"):
        marks = touched.select(F.col("account_id").alias(f"{role}_account_id"), F.lit(True).alias(f"{role}_moved"))
        stale = stale.join(marks, f"{role}_account_id", "left")
    stale = stale.filter("sender_moved or receiver_moved").select(*LEG_COLUMNS, F.lit(1).alias("before"), F.lit(1).alias("after"))
    affected = _signed(*legs, list(LEG_COLUMNS)).select(*LEG_COLUMNS, "before", "after").union(stale)
    sides = []
    for side, (count, sign) in enumerate((("before", -1), ("after", 1))):
        party = party_dimension(accounts[side], customers[side])
        own = affected.filter(F.col(count) > 0).select(*LEG_COLUMNS, (F.col(count) * sign).alias("copies"))
        both = attach_party(attach_party(own, party, "sender"), party, "receiver")
        sides.append(with_year_month(both.select(*GOLD_COLUMNS, "copies")))
    rows = sides[0].unionByName(sides[1])
    columns = [name for name in rows.columns if name != "copies"]
    return rows.groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies != 0")


def apply_changes(gold: DataFrame, changes: DataFrame) -> DataFrame:
    """Gold rows with ``changes`` (see ``gold_changes``) applied."""
    rows = gold.withColumn("copies", F.lit(1).cast("long")).unionByName(changes)
    counted = rows.groupBy(*gold.columns).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return counted.select(*gold.columns, F.explode(F.sequence(F.lit(1), "copies"))).select(*gold.columns)


STAGES = (
    "transactions",
    "accounts",
    "customers",
    "after_sender_account",
    "after_sender_customer",
    "after_receiver_account",
    "after_receiver_customer",
)


def key_multiplicities(account: DataFrame, customer: DataFrame) -> DataFrame:
    """Per account id: how many account rows carry it and how many party rows it yields.

    ``party_rows`` counts each account row once per matching customer, or once
    when none matches; ``orphan_rows`` counts the account rows whose owner
    matches no customer. Dimension-sized aggregation; legs are not touched.
    """
    per_owner = customer.groupBy("u_id").agg(F.count(F.lit(1)).alias("owner_rows"))
    return (
        account.select("account_id", "u_id")
        .join(per_owner, on="u_id", how="left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("account_rows"),
            F.sum(F.coalesce("owner_rows", F.lit(1))).alias("party_rows"),
            F.count_if(F.col("owner_rows").isNull()).alias("orphan_rows"),
        )
    )


def leg_weights(txn: DataFrame, account: DataFrame, customer: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Legs with the multiplicities of their sender and receiver ids.

    Adds ``s_acc``/``r_acc`` (matching account rows, null when none),
    ``s_party``/``r_party`` (party rows) and ``s_orphan``/``r_orphan``
    (account rows without customer). A leg yields
    ``coalesce(s_party, 1) * coalesce(r_party, 1)`` gold rows, so reports over
    gold can be computed from these narrow rows without materialising the
    fan-out. ``keep`` lists further leg columns to carry.
    """
    # Rebalanced, the multiplicities are a plain shuffle in both joins, so adaptive execution can split a hot
    # account's legs; it can't where a join reads an aggregate grouped on the join key.
    mult = key_multiplicities(account, customer).hint("rebalance")

    def side(prefix: str) -> DataFrame:
        return mult.select(
            F.col("account_id").alias(f"{prefix}_key"),
            F.col("account_rows").alias(f"{prefix}_acc"),
            F.col("party_rows").alias(f"{prefix}_party"),
            F.col("orphan_rows").alias(f"{prefix}_orphan"),
        )

    legs = txn.select("sender_account_id", "receiver_account_id", *(keep or []))
    s, r = side("s"), side("r")
    return (
        legs.join(s, legs["sender_account_id"] == s["s_key"], "left")
        .join(r, legs["receiver_account_id"] == r["r_key"], "left")
        .drop("s_key", "r_key")
    )


def stage_counts(txn: DataFrame, account: DataFrame, customer: DataFrame) -> DataFrame:
    """Rows of the three silver inputs and after each of the four enrichment joins.

    A leg matched to ``a`` accounts gives ``a`` rows after the account join and
    ``p`` rows (its party multiplicity) after the customer join; the receiver
    stages multiply the sender's ``p``. The counts therefore follow from
    ``leg_weights`` without materialising any fan-out row.
    """
    w = leg_weights(txn, account, customer).select(
        F.coalesce("s_acc", F.lit(1)).alias("m1"),
        F.coalesce("s_party", F.lit(1)).alias("m2"),
        F.coalesce("r_acc", F.lit(1)).alias("ra"),
        F.coalesce("r_party", F.lit(1)).alias("rp"),
    )
    join_counts = w.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("m1").alias("after_sender_account"),
        F.sum("m2").alias("after_sender_customer"),
        F.sum(F.col("m2") * F.col("ra")).alias("after_receiver_account"),
        F.sum(F.col("m2") * F.col("rp")).alias("after_receiver_customer"),
    )
    join_stages = [s for s in STAGES if s not in ("accounts", "customers")]
    stacked = ", ".join(f"'{s}', coalesce(`{s}`, 0)" for s in join_stages)
    rows = join_counts.selectExpr(f"stack({len(join_stages)}, {stacked}) as (stage, row_count)")
    for stage, dim in (("accounts", account), ("customers", customer)):
        rows = rows.unionByName(
            dim.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        )
    return rows.select("stage", F.col("row_count").cast("long"))

