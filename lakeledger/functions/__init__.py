"""Column expressions shared by the jobs: text clean-up, strict date parsing, seeded draws."""

from lakeledger.functions.text import (
    event_partitions,
    normalize_text,
    parse_date,
    parse_timestamp,
    strict_pattern,
)

__all__ = [
    "event_partitions",
    "normalize_text",
    "parse_date",
    "parse_timestamp",
    "strict_pattern",
]
