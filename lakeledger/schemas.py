"""Fixed layouts of every bronze, silver and gold table.

Bronze keeps the delivered text as it is; silver types dates and times; gold
adds both parties of each ledger leg. ``year`` and ``month`` are strings
everywhere ("7", never 7 or "07"): in bronze and silver they name the delivery,
in gold the event month.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "long": LongType(),
        "date": DateType(),
        "timestamp": TimestampNTZType(),
        "boolean": BooleanType(),
        "array<string>": ArrayType(StringType()),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


PARTITION_COLUMNS = ("year", "month")
DELIVERY = _struct("year string, month string")

CUSTOMER_RECORD = _struct(
    "u_id long, first_name string, middle_name string, last_name string, cccd string, "
    "address string, district string, city string, country string, number string, "
    "dob string, gender string, email string"
)
ACCOUNT_RECORD = _struct(
    "a_id long, account_id string, u_id long, account_status string, created_date string"
)
TRANSACTION_RECORD = _struct(
    "sender_bank_id string, sender_account_id string, receiver_bank_id string, "
    "receiver_account_id string, sender_currency string, receiver_currency string, "
    "sender_amount long, receiver_amount long, request_time string, complete_time string, "
    "description string, status string, transaction_type string, transaction_id string, "
    "direction string"
)

# Transaction records as generated and delivered: the outcome is a JSON boolean.
DELIVERED_TRANSACTION = StructType(
    [StructField("status", BooleanType(), True) if f.name == "status" else f for f in TRANSACTION_RECORD.fields]
)

RECORDS = {
    "customer": CUSTOMER_RECORD,
    "account": ACCOUNT_RECORD,
    "transaction": TRANSACTION_RECORD,
}


def bronze(table: str, with_file: bool = False) -> StructType:
    """Bronze layout: the record columns, the delivery partitions, optionally the file name."""
    fields = list(RECORDS[table].fields) + list(DELIVERY.fields)
    if with_file:
        fields.append(StructField("delivery_file", StringType(), True))
    return StructType(fields)


CUSTOMER_SILVER = _struct(
    "u_id long, first_name string, middle_name string, last_name string, cccd string, "
    "address string, district string, city string, country string, number string, "
    "dob date, gender string, email string, year string, month string"
)
ACCOUNT_SILVER = _struct(
    "a_id long, account_id string, u_id long, account_status string, created_date date, "
    "year string, month string"
)
TRANSACTION_SILVER = _struct(
    "sender_bank_id string, sender_account_id string, receiver_bank_id string, "
    "receiver_account_id string, sender_currency string, receiver_currency string, "
    "sender_amount long, receiver_amount long, request_time timestamp, complete_time timestamp, "
    "description string, status string, transaction_type string, transaction_id string, "
    "direction string, year string, month string"
)
SILVER = {
    "customer": CUSTOMER_SILVER,
    "account": ACCOUNT_SILVER,
    "transaction": TRANSACTION_SILVER,
}

GOLD_COLUMNS = (
    "transaction_id", "transaction_type", "status", "direction",
    "sender_account_id", "sender_u_id", "sender_first_name", "sender_middle_name",
    "sender_last_name", "sender_email", "sender_phone",
    "receiver_account_id", "receiver_u_id", "receiver_first_name", "receiver_middle_name",
    "receiver_last_name", "receiver_email", "receiver_phone",
    "sender_amount", "receiver_amount", "request_time", "complete_time",
)
GOLD = _struct(
    "transaction_id string, transaction_type string, status string, direction string, "
    "sender_account_id string, sender_u_id long, sender_first_name string, "
    "sender_middle_name string, sender_last_name string, sender_email string, "
    "sender_phone string, receiver_account_id string, receiver_u_id long, "
    "receiver_first_name string, receiver_middle_name string, receiver_last_name string, "
    "receiver_email string, receiver_phone string, sender_amount long, receiver_amount long, "
    "request_time timestamp, complete_time timestamp, year string, month string"
)

BANK_CURRENCY = _struct(
    "bank_id string, bank_name string, country string, currencies array<string>, is_home boolean"
)
SCHEMA_COLUMNS = _struct(
    "doc_name string, ordinal long, column_name string, sdtype string, ref_table string, "
    "ref_column string, key_role string"
)
