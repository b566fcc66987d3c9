"""Synthesis jobs: generate customers, accounts and ledger legs and deliver them to landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import audit, synth
from lakeledger.schemas import ACCOUNT_RECORD, CUSTOMER_RECORD, DELIVERED_TRANSACTION
from lakeledger.session import run_dir
from lakeledger.sources.delivery import deliver_jsonl
from lakeledger.sources.jsonl import read_jsonl
from lakeledger.sources.tables import read_source

HOME_BANK = "B00"
TRANSFER_START = "2023-01-01 00:00:00"
DELIVERY_DAY = "2025-07-01"


def validated_columns(schema_columns: DataFrame, doc: str) -> list[audit.ColumnSpec]:
    """The columns of document ``doc`` in ordinal order; a ``ValueError`` if the document is invalid."""
    problems = audit.document_problems(schema_columns.filter(F.col("doc_name") == doc)).collect()
    if not problems:
        raise ValueError(f"schema document {doc!r} not found")
    p = problems[0]
    if not p.valid:
        raise ValueError(f"schema document {doc!r} is invalid: {p.error_kind} {p.error_column or ''}".strip())
    return audit.load_documents(schema_columns, [doc])[doc].columns


def bank_table(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The bank list and its size."""
    banks = read_source(spark, root, "bank_currency")
    count = banks.count()
    if not count:
        raise ValueError("the bank list is empty")
    return banks, count


def synth_table(spark: SparkSession, root: str) -> DataFrame:
    """1,000 rows of the customer document's non-key columns, seed 1."""
    cols = validated_columns(read_source(spark, root, "schema_columns"), "customer")
    ordinary = [c.name for c in cols if c.key_role not in ("primary", "alternate")]
    return synth.synth_table(spark, ordinary, 1000, seed=1)


def _assign(spark: SparkSession, root: str, accounts: DataFrame, seed: int) -> DataFrame:
    banks, count = bank_table(spark, root)
    return synth.assign_bank(accounts, banks, count, seed)


def assign_bank(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze account with a bank drawn uniformly from the bank list, seed 5."""
    accounts = read_source(spark, root, "account_bronze").select("a_id", "account_id")
    return _assign(spark, root, accounts, seed=5).select("a_id", "account_id", "bank_id")


def _pairs_from(spark: SparkSession, accounts_with_bank: DataFrame, n: int, seed: int) -> DataFrame:
    pool = accounts_with_bank.select(
        "account_id", "bank_id", (F.col("bank_id") == HOME_BANK).alias("home")
    )
    numbered = synth.number_pool(pool)
    sizes = {r.home: r.n for r in pool.groupBy("home").agg(F.count(F.lit(1)).alias("n")).collect()}
    return synth.sample_pairs(spark, numbered, sizes.get(True, 0), sizes.get(False, 0), n, seed)


def _bronze_pool(spark: SparkSession, root: str) -> DataFrame:
    accounts = (
        read_source(spark, root, "account_bronze")
        .select("account_id")
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )
    return _assign(spark, root, accounts, seed=5)


def sample_account_pairs(spark: SparkSession, root: str) -> DataFrame:
    """82,000 sender and receiver pairs over the bronze accounts, seed 6."""
    return _pairs_from(spark, _bronze_pool(spark, root), 82_000, seed=6)


def _transfers(spark: SparkSession, root: str, pairs: DataFrame, seed: int) -> DataFrame:
    banks, _ = bank_table(spark, root)
    return synth.synth_transfers(pairs, banks, TRANSFER_START, seed)


def synth_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The sampled pairs with amount, times, type, outcome, currencies and description, seed 7."""
    return _transfers(spark, root, sample_account_pairs(spark, root), seed=7)


def ledger_legs(spark: SparkSession, root: str) -> DataFrame:
    """The home bank's ledger legs of the synthetic transfers."""
    return synth.ledger_legs(synth_transfers(spark, root), HOME_BANK, seed=8)


def _landing(spark: SparkSession) -> str:
    return f"{run_dir(spark, 'synth')}/landing"


def synth_customer_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate 10,000 customers from the validated document and deliver ``customer_<DDMMYYYY>.json``."""
    cols = [c.name for c in validated_columns(read_source(spark, root, "schema_columns"), "customer")]
    customers = synth.synth_customers(spark, cols, 10_000, seed=11)
    paths = deliver_jsonl(spark, customers, _landing(spark), "customer", DELIVERY_DAY)
    return read_jsonl(spark, paths, CUSTOMER_RECORD).select(*cols)


def _accounts(spark: SparkSession, root: str, seed: int) -> tuple[DataFrame, list[str]]:
    cols = [c.name for c in validated_columns(read_source(spark, root, "schema_columns"), "account")]
    return synth.synth_accounts(spark, cols, 5_000, seed=seed), cols


def synth_account_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate one or two accounts for each of 5,000 owners and deliver ``account_<DDMMYYYY>.json``."""
    accounts, cols = _accounts(spark, root, seed=12)
    paths = deliver_jsonl(spark, accounts, _landing(spark), "account", DELIVERY_DAY)
    return read_jsonl(spark, paths, ACCOUNT_RECORD).select(*cols)


def synth_transaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Simulate 82,000 transfers over generated accounts and deliver the home bank's legs.

    Banks are drawn for the generated accounts in memory and never saved with
    them. The legs are delivered as one file dated ``DELIVERY_DAY``.
    """
    accounts, _ = _accounts(spark, root, seed=12)
    with_bank = _assign(spark, root, accounts.select("account_id"), seed=13)
    pairs = _pairs_from(spark, with_bank, 82_000, seed=6)
    legs = synth.ledger_legs(_transfers(spark, root, pairs, seed=7), HOME_BANK, seed=8)
    paths = deliver_jsonl(spark, legs, _landing(spark), "transaction", DELIVERY_DAY)
    return read_jsonl(spark, paths, DELIVERED_TRANSACTION)
