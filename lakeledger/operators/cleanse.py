"""Bronze to silver: drop incomplete rows, normalize codes, parse dates and times.

The null check reads the raw bronze values, before any parsing, so a row with
an unparseable date survives with a null date. Nothing is de-duplicated here:
repeated rows and repeated keys pass through to silver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import normalize_text, parse_date, parse_timestamp
from lakeledger.schemas import SILVER, TRANSACTION_RECORD

# Columns whose null makes a bronze row unusable, in the order they are checked.
REQUIRED = {
    "customer": ("u_id", "email", "dob"),
    "account": ("account_id", "u_id"),
    "transaction": tuple(f.name for f in TRANSACTION_RECORD.fields),
}

# The date and time columns each silver job parses.
PARSED = {
    "customer": ("dob",),
    "account": ("created_date",),
    "transaction": ("request_time", "complete_time"),
}


def all_present(cols: Sequence[str]) -> Column:
    """True when every listed column is non-null. Empty strings count as present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null.

    A conjunction of ``IsNotNull`` predicates reaches the Parquet scan as
    pushed filters; ``dropna`` would also drop NaN and is not pushed down.
    """
    return df.filter(all_present(cols))


def _silver_columns(table: str, keep: Sequence[str] = ()) -> list[str]:
    return [f.name for f in SILVER[table].fields] + list(keep)


def clean_customers(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver customers: require u_id, email and dob; normalize email and gender; parse dob.

    ``keep`` names further bronze columns to carry (such as ``delivery_file``).
    """
    kept = require_not_null(bronze, REQUIRED["customer"])
    return kept.withColumns(
        {
            "email": normalize_text("email"),
            "gender": normalize_text("gender"),
            "dob": parse_date("dob"),
        }
    ).select(*_silver_columns("customer", keep))


def clean_accounts(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver accounts: require account_id and u_id (not a_id); normalize status; parse created_date."""
    kept = require_not_null(bronze, REQUIRED["account"])
    return kept.withColumns(
        {
            "account_status": normalize_text("account_status"),
            "created_date": parse_date("created_date"),
        }
    ).select(*_silver_columns("account", keep))


def clean_transactions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver ledger legs: require all 15 record columns; normalize status; parse both times.

    ``status`` arrives as text or as a JSON boolean read as text, so the
    silver value is the string "true" or "false" (or whatever else was sent,
    trimmed and lower-cased). Direction, type, currencies and ids keep their case.
    """
    kept = require_not_null(bronze, REQUIRED["transaction"])
    return kept.withColumns(
        {
            "status": normalize_text("status"),
            "request_time": parse_timestamp("request_time"),
            "complete_time": parse_timestamp("complete_time"),
        }
    ).select(*_silver_columns("transaction", keep))


CLEANERS = {
    "customer": clean_customers,
    "account": clean_accounts,
    "transaction": clean_transactions,
}


def first_null_column(cols: Sequence[str]) -> Column:
    """Name of the first listed column that is null, or null when all are present."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def quarantined(bronze: DataFrame, table: str) -> DataFrame:
    """The bronze rows a silver job drops, each with ``table_name`` and its ``first_null_column``."""
    reason = first_null_column(REQUIRED[table])
    return (
        bronze.withColumn("first_null_column", reason)
        .filter(F.col("first_null_column").isNotNull())
        .withColumn("table_name", F.lit(table))
    )


def quarantine_counts(dropped: DataFrame) -> DataFrame:
    """Dropped rows per table and reason."""
    return dropped.groupBy("table_name", "first_null_column").agg(F.count(F.lit(1)).alias("rows"))


def unparsed_counts(bronze: DataFrame, table: str) -> DataFrame:
    """Per parsed column: silver rows whose raw value is present but did not parse.

    One aggregate pass over the kept rows; every column gets a row, zero included.
    """
    kept = require_not_null(bronze, REQUIRED[table])
    parsers = {"customer": parse_date, "account": parse_date, "transaction": parse_timestamp}
    parse = parsers[table]
    counts = kept.agg(
        *[
            F.count_if(F.col(c).isNotNull() & parse(c).isNull()).alias(c)
            for c in PARSED[table]
        ]
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in PARSED[table])
    return counts.selectExpr(
        f"stack({len(PARSED[table])}, {stacked}) as (column_name, rows)"
    ).select(F.lit(table).alias("table_name"), "column_name", F.col("rows").cast("long"))
