"""Distributed synthesis of related banking tables.

Every table is built from ``spark.range`` with column expressions: no row is
made on the driver, draws are hashes of the row's own key (see
``lakeledger.functions.draws``), and keys are unique by construction (affine
permutations) rather than by retrying against a set of used values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.draws import draw, permute, pick, uuid4

# Invented name parts and place words for generated customers.
FIRST_NAMES = [
    "An", "Bình", "Chi", "Dương", "Giang", "Hải", "Hạnh", "Hiếu", "Hoa", "Khoa", "Lan", "Long",
    "Mai", "Nam", "Nga", "Phúc", "Quỳnh", "Sơn", "Tâm", "Thanh", "Trang", "Tú", "Vân", "Yến",
]
MIDDLE_NAMES = ["Văn", "Thị", "Hữu", "Đức", "Minh", "Ngọc", "Quang", "Thu", "Xuân", "Kim"]
LAST_NAMES = ["Nguyễn", "Trần", "Lê", "Phạm", "Hoàng", "Huỳnh", "Phan", "Vũ", "Võ", "Đặng", "Bùi", "Đỗ", "Hồ", "Ngô"]
STREET_WORDS = ["Hoà Bình", "Lê Lợi", "Trần Phú", "Hùng Vương", "Quang Trung", "Bạch Đằng", "Nguyễn Trãi", "Hai Bà Trưng"]
WARD_WORDS = ["Bến Nghé", "Tân Định", "Cửa Nam", "Hàng Bạc", "Thạc Gián", "An Hải", "Phú Hội", "Vĩnh Ninh"]
CITY_WORDS = ["Hà Nội", "Hải Phòng", "Đà Nẵng", "Cần Thơ", "Huế", "Nghệ An", "Quảng Ninh", "Lâm Đồng"]
MAIL_HANDLES = ["user", "khach", "lienhe", "hello", "mail", "acct"]
MAIL_DOMAINS = ["example.com", "example.net", "mail.test", "hopthu.test"]

# Bank-code prefixes that open every generated account number, and the serial range after them.
ACCOUNT_PREFIXES = ["10", "11", "12", "13", "14", "15", "16", "17", "18", "21", "69", "79", "82", "87"]
ACCOUNT_SERIAL_LOW, ACCOUNT_SERIAL_HIGH = 100_000, 999_999

# Citizen ids: "0" followed by an integer in this range.
CCCD_LOW, CCCD_HIGH = 10**10, 10**11 - 1

DATE_SPAN_START, DATE_SPAN_DAYS = "1970-01-01", 20_000


def _date(seed: int, label: str, key: str) -> Column:
    start = F.lit(DATE_SPAN_START).cast("date")
    return F.date_format(F.date_add(start, draw(seed, label, key, n=DATE_SPAN_DAYS).cast("int")), "yyyy-MM-dd")


def value_rule(name: str, seed: int, key: str = "row_index") -> Column:
    """The generated value of column ``name`` for the row keyed by ``key``; null for an unknown name."""
    street = F.concat(F.lit("Đường "), pick(STREET_WORDS, seed, "street", key))
    city = F.concat(pick(["Thành phố ", "Tỉnh "], seed, "city_kind", key), pick(CITY_WORDS, seed, "city", key))
    rules = {
        "first_name": pick(FIRST_NAMES, seed, "first_name", key),
        "middle_name": pick(MIDDLE_NAMES, seed, "middle_name", key),
        "last_name": pick(LAST_NAMES, seed, "last_name", key),
        "address": street,
        "district": F.concat_ws(
            ", ",
            F.concat(F.lit("Số "), (draw(seed, "house", key, n=500) + 1).cast("string")),
            street,
            F.concat(F.lit("Phường "), pick(WARD_WORDS, seed, "ward", key)),
            city,
        ),
        "city": city,
        "country": F.lit("Việt Nam"),
        "number": F.format_string(
            "09%d %03d %04d",
            draw(seed, "phone1", key, n=10),
            draw(seed, "phone2", key, n=1000),
            draw(seed, "phone3", key, n=10000),
        ),
        "dob": _date(seed, "dob", key),
        "created_date": _date(seed, "created_date", key),
        "gender": pick(["M", "F"], seed, "gender", key),
        "email": F.concat(
            pick(MAIL_HANDLES, seed, "mail_handle", key),
            draw(seed, "mail_no", key, n=100_000).cast("string"),
            F.lit("@"),
            pick(MAIL_DOMAINS, seed, "mail_domain", key),
        ),
        "account_status": F.lit("active"),
    }
    return rules.get(name, F.lit(None).cast("string")).alias(name)


def synth_table(spark: SparkSession, columns: Sequence[str], n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` rows (``row_index`` 0..n-1) of ``columns``, each filled by the rule for its name."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    base = base.withColumnRenamed("id", "row_index")
    return base.select("row_index", *[value_rule(c, seed) for c in columns])


def cccd(index: Column, n: int, seed: int) -> Column:
    """Distinct citizen ids for distinct indexes below ``n``: "0" plus an integer in [1e10, 1e11)."""
    span = CCCD_HIGH - CCCD_LOW + 1
    if n > span:
        raise ValueError(f"cannot make {n} distinct citizen ids from {span}")
    return F.concat(F.lit("0"), (permute(index, span, seed) + F.lit(CCCD_LOW)).cast("string"))


def account_number(index: Column, n: int, seed: int) -> Column:
    """Distinct account numbers for distinct indexes below ``n``: a prefix plus six digits."""
    per_prefix = ACCOUNT_SERIAL_HIGH - ACCOUNT_SERIAL_LOW + 1
    span = per_prefix * len(ACCOUNT_PREFIXES)
    if n > span:
        raise ValueError(f"cannot make {n} distinct account numbers from {span}")
    j = permute(index, span, seed)
    prefixes = F.array(*[F.lit(p) for p in ACCOUNT_PREFIXES])
    prefix = F.element_at(prefixes, (F.floor(j / per_prefix) + 1).cast("int"))
    return F.concat(prefix, (F.pmod(j, F.lit(per_prefix)) + F.lit(ACCOUNT_SERIAL_LOW)).cast("string"))


def synth_customers(spark: SparkSession, columns: Sequence[str], n: int, seed: int) -> DataFrame:
    """Customers in document column order: ``u_id`` 0..n-1, distinct ``cccd``, the rest by rule."""
    base = spark.range(0, n).withColumnRenamed("id", "row_index")
    cols = []
    for c in columns:
        if c == "u_id":
            cols.append(F.col("row_index").alias("u_id"))
        elif c == "cccd":
            cols.append(cccd(F.col("row_index"), n, seed).alias("cccd"))
        else:
            cols.append(value_rule(c, seed))
    return base.select(*cols)


def synth_accounts(spark: SparkSession, columns: Sequence[str], owners: int, seed: int) -> DataFrame:
    """One or two accounts (equally likely) per owner ``u_id`` 0..owners-1, in document column order.

    Child ``c`` of owner ``u`` has index ``2u + c``: distinct without any
    numbering pass. ``a_id`` permutes those indexes within ``[0, 2 * owners)``,
    which lies inside ``[0, 2m)`` for ``m >= owners`` accounts; account numbers
    permute them within the prefix-and-serial space.
    """
    owner = spark.range(0, owners).withColumnRenamed("id", "u_id")
    children = owner.select(
        "u_id", F.explode(F.sequence(F.lit(0), draw(seed, "children", "u_id", n=2).cast("int"))).alias("child")
    )
    idx = (F.col("u_id") * 2 + F.col("child")).alias("row_index")
    keyed = children.select("u_id", idx)
    cols = []
    for c in columns:
        if c == "u_id":
            cols.append(F.col("u_id"))
        elif c == "a_id":
            cols.append(permute(F.col("row_index"), 2 * owners, seed).alias("a_id"))
        elif c == "account_id":
            cols.append(account_number(F.col("row_index"), 2 * owners, seed + 1).alias("account_id"))
        else:
            cols.append(value_rule(c, seed))
    return keyed.select(*cols)


def indexed_banks(banks: DataFrame) -> DataFrame:
    """The bank list numbered 0..n-1 by ``bank_id``.

    The list is a reference table of banks, one row each.
    """
    order = Window.orderBy("bank_id")
    return banks.select("bank_id", "currencies", (F.row_number().over(order) - 1).alias("bank_no"))


def assign_bank(accounts: DataFrame, banks: DataFrame, bank_count: int, seed: int) -> DataFrame:
    """Add a ``bank_id`` drawn uniformly from the bank list, as a function of ``account_id`` only.

    Rows with equal ``account_id`` (null included) get the same bank. Accounts
    that already have a column ``bank_id`` keep it as it is, nulls included.
    """
    if "bank_id" in accounts.columns:
        return accounts
    drawn = accounts.withColumn("bank_no", draw(seed, "bank", "account_id", n=bank_count))
    return drawn.join(indexed_banks(banks).select("bank_no", "bank_id"), on="bank_no").drop("bank_no")


POOL_BUCKETS = 256


def number_pool(accounts: DataFrame) -> DataFrame:
    """Dense ordinals 0..k-1 per pool (``home`` true/false) without a global sort.

    Accounts are spread over hash buckets, numbered within their bucket, and
    shifted by the running total of the smaller buckets. Only the small table
    of bucket counts (``2 * POOL_BUCKETS`` rows at most) is ordered globally.
    """
    b = accounts.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(POOL_BUCKETS)))
    inner = Window.partitionBy("home", "bucket").orderBy("account_id")
    numbered = b.withColumn("within", F.row_number().over(inner) - 1)
    counts = b.groupBy("home", "bucket").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("home").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("home", "bucket", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset"))
    return numbered.join(F.broadcast(offsets), on=["home", "bucket"]).select(
        "account_id", "bank_id", "home", (F.col("within") + F.col("offset")).alias("ordinal")
    )


KINDS = ("outbound", "inbound", "internal")


def sample_pairs(spark: SparkSession, pool: DataFrame, home_count: int, outside_count: int,
                 n: int, seed: int) -> DataFrame:
    """``n`` sender and receiver pairs drawn with replacement from a numbered pool.

    ``pool`` holds ``account_id``, ``bank_id``, ``home`` and a dense
    ``ordinal`` per side (see ``number_pool``). Outbound goes home to outside,
    inbound outside to home, internal home to a different home account:
    receiver = (sender + 1 + draw(k - 1)) mod k, uniform and never the sender.
    Each side is an equi-join on (home, ordinal).
    """
    if home_count < 2 or outside_count < 1:
        raise ValueError("the pool needs at least two home-bank accounts and one outside account")
    pairs = spark.range(0, n).withColumnRenamed("id", "pair_no")
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), (draw(seed, "kind", "pair_no", n=3) + 1).cast("int"))
    pairs = pairs.withColumn("kind", kind)
    s_home = F.col("kind") != "inbound"
    r_home = F.col("kind") != "outbound"
    s_ord = F.when(s_home, draw(seed, "sender", "pair_no", n=home_count)).otherwise(
        draw(seed, "sender", "pair_no", n=outside_count)
    )
    r_any = F.when(r_home, draw(seed, "receiver", "pair_no", n=home_count)).otherwise(
        draw(seed, "receiver", "pair_no", n=outside_count)
    )
    r_internal = F.pmod(F.col("s_ord") + 1 + draw(seed, "receiver", "pair_no", n=home_count - 1), F.lit(home_count))
    pairs = pairs.withColumns({"s_home": s_home, "r_home": r_home, "s_ord": s_ord}).withColumn(
        "r_ord", F.when(F.col("kind") == "internal", r_internal).otherwise(r_any)
    )

    def side(prefix: str) -> DataFrame:
        return pool.select(
            F.col("home").alias(f"{prefix}_home"),
            F.col("ordinal").alias(f"{prefix}_ord"),
            F.col("account_id").alias(f"{prefix}_account_id"),
            F.col("bank_id").alias(f"{prefix}_bank_id"),
        )

    sender = side("s")
    receiver = side("r")
    joined = pairs.join(sender, on=["s_home", "s_ord"]).join(receiver, on=["r_home", "r_ord"])
    return joined.select(
        "pair_no",
        "kind",
        F.col("s_account_id").alias("sender_account_id"),
        F.col("s_bank_id").alias("sender_bank_id"),
        F.col("r_account_id").alias("receiver_account_id"),
        F.col("r_bank_id").alias("receiver_bank_id"),
    )


MAX_AMOUNT = 50_000_000
SUCCESS_PER_MILLE = 970


def synth_transfers(pairs: DataFrame, banks: DataFrame, start: str, seed: int) -> DataFrame:
    """Add amount, times, type, outcome, currencies and description to each pair.

    Bounds are inclusive: amount 0..50,000,000; request 0..86,400 s after
    ``start``; completion 1..20 whole minutes later. Currencies come from each
    side's row of ``banks``.
    """
    t0 = F.to_timestamp_ntz(F.lit(start))
    req = t0 + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), draw(seed, "request", "pair_no", n=86_401).cast("decimal(18,6)"))
    done = F.col("request_time") + F.make_dt_interval(
        F.lit(0), F.lit(0), (draw(seed, "complete", "pair_no", n=20) + 1).cast("int")
    )
    cur = banks.select("bank_id", "currencies")
    s_cur = cur.select(F.col("bank_id").alias("sender_bank_id"), F.col("currencies").alias("s_cur"))
    r_cur = cur.select(F.col("bank_id").alias("receiver_bank_id"), F.col("currencies").alias("r_cur"))
    with_cur = pairs.join(s_cur, on="sender_bank_id", how="left").join(r_cur, on="receiver_bank_id", how="left")

    def currency(arr: str, label: str) -> Column:
        return F.element_at(F.col(arr), (draw(seed, label, "pair_no", n=F.greatest(F.size(arr), F.lit(1))) + 1).cast("int"))

    out = with_cur.withColumns(
        {
            "amount": draw(seed, "amount", "pair_no", n=MAX_AMOUNT + 1),
            "request_time": req,
        }
    ).withColumns(
        {
            "complete_time": done,
            "sender_currency": currency("s_cur", "sender_currency"),
            "receiver_currency": currency("r_cur", "receiver_currency"),
            "transaction_type": pick(["CASH", "WIRE"], seed, "type", "pair_no"),
            "status": draw(seed, "status", "pair_no", n=1000) < SUCCESS_PER_MILLE,
            "description": F.concat(F.lit("Transfer to "), F.col("receiver_account_id")),
        }
    )
    return out.select(
        "pair_no", "kind", "sender_account_id", "sender_bank_id", "receiver_account_id", "receiver_bank_id",
        "amount", "request_time", "complete_time", "sender_currency", "receiver_currency",
        "transaction_type", "status", "description",
    )


TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"


def ledger_legs(transfers: DataFrame, home: str, seed: int) -> DataFrame:
    """The home bank's postings: a DEBIT when it sends, a CREDIT when it receives, both when internal.

    The legs of one transfer differ only in ``transaction_id`` (a version-4
    UUID per leg) and ``direction``; both amounts equal the transfer amount.
    """
    directions = F.array_compact(
        F.array(
            F.when(F.col("sender_bank_id") == home, F.lit("DEBIT")),
            F.when(F.col("receiver_bank_id") == home, F.lit("CREDIT")),
        )
    )
    legs = transfers.withColumn("direction", F.explode(directions))
    return legs.select(
        "sender_bank_id", "sender_account_id", "receiver_bank_id", "receiver_account_id",
        "sender_currency", "receiver_currency",
        F.col("amount").alias("sender_amount"),
        F.col("amount").alias("receiver_amount"),
        F.date_format("request_time", TIME_FORMAT).alias("request_time"),
        F.date_format("complete_time", TIME_FORMAT).alias("complete_time"),
        "description", "status", "transaction_type",
        uuid4(seed, "leg", "pair_no", "direction").alias("transaction_id"),
        "direction",
    )
