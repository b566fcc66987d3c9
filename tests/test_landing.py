"""Landing: routing rule, winners, reports and JSON Lines parsing."""

from __future__ import annotations

import pytest
from lakeledger.operators.audit import schema_drift
from lakeledger.operators.parse import parse_records, typed_objects


ROUTES = [
    ("customer_05072025.json", "customer/year=2025/month=7/customer_05072025.json"),
    ("in/new+files%2Faccount_31122024.json", "account/year=2024/month=12/account_31122024.json"),
    ("card_txn_2_01102023.json", "card_txn_2/year=2023/month=10/card_txn_2_01102023.json"),
    ("t_99132023.json", "t/year=2023/month=13/t_99132023.json"),
    ("t_01002023.json", "t/year=2023/month=0/t_01002023.json"),
    ("t_20250705.json", "t/year=0705/month=25/t_20250705.json"),
    ("50%/t_01012023.json", "t/year=2023/month=1/t_01012023.json"),
    ("account.json", None),
    ("x-y_01012023.json", None),
    ("a+b_01012023.json", None),
    ("t_01012023.JSON", None),
    ("t_01012023.json.gz", None),
    ("t_01012023.json\n", None),
    ("t_０1012023.json", None),
]


def test_parse_records_keeps_corrupt_lines(spark):
    # Made-up landed lines: a number as account id, a boolean status, a truncated record, a blank line.
    landed = spark.createDataFrame(
        [
            ("k", 1, "transaction", "2025", "7", '{"sender_account_id": 10123456, "status": true, "sender_amount": 5, "channel": "app"}'),
            ("k", 2, "transaction", "2025", "7", '{"sender_account_id": "0012", "desc'),
            ("k", 3, "transaction", "2025", "7", "   "),
            ("k", 4, "transaction", "2025", "7", '{"description": "caf\\u00e9"}'),
        ],
        "dest_key string, line_no long, table_name string, year string, month string, line string",
    )
    rows = {r.line_no: r for r in parse_records(landed, "transaction").collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].sender_account_id == "10123456" and rows[1].status == "true" and rows[1].sender_amount == 5
    assert rows[1].corrupt_line is None
    assert rows[2].sender_account_id is None and rows[2].corrupt_line.startswith('{"sender_account_id"')
    assert rows[4].description == "café"


def test_parse_records_reads_values_exactly(spark):
    # Made-up landed lines: text after the object, two objects, single quotes, mistyped amounts, odd numbers.
    lines = [
        '{"sender_amount": 1} garbage', '{"sender_amount": 1}{"sender_amount": 2}', "{'sender_amount': 1}",
        '{"sender_amount": 1}, {"sender_amount": 2}', '{"sender_amount": 1}],[{}', '{"sender_amount": 1}, "x": {}',
        '[{"sender_amount": 1}]', "7",
        '{"sender_amount": "12", "receiver_amount": 12.5, "status": "ok"}',
        '{"sender_account_id": 1.10, "receiver_account_id": "1.10", "sender_amount": -3, "description": 12345678901234567890}',
    ]
    landed = spark.createDataFrame(
        [("k", i, "transaction", "2025", "7", line) for i, line in enumerate(lines)],
        "dest_key string, line_no long, table_name string, year string, month string, line string",
    )
    rows = {r.line_no: r for r in parse_records(landed, "transaction").collect()}
    for i in range(8):
        assert rows[i].corrupt_line == lines[i] and rows[i].sender_amount is None
    assert (rows[8].sender_amount, rows[8].receiver_amount, rows[8].status, rows[8].corrupt_line) == (None, None, "ok", None)
    assert (rows[9].sender_account_id, rows[9].receiver_account_id, rows[9].sender_amount) == ("1.10", "1.10", -3)
    assert rows[9].description == "12345678901234567890"


def test_nested_and_repeated_keys_change_no_field(spark):
    # Made-up landed lines.
    lines = [
        '{"meta":{"sender_account_id":99,"sender_amount":7.5},"sender_account_id":5,"sender_amount":8}',
        '{"sender_amount":8,"more":[[{"sender_amount":1}],"}"],"description":"a \\"{, \\"sender_amount\\": 3","sender_account_id":1.10}',
        '{"sender_amount":1,"sender_amount":2,"sender_account_id":7,"sender_account_id":"x"}',
    ]
    landed = spark.createDataFrame(
        [("k", i, "transaction", "2025", "7", line) for i, line in enumerate(lines)],
        "dest_key string, line_no long, table_name string, year string, month string, line string",
    )
    rows = sorted(parse_records(landed, "transaction").collect(), key=lambda row: row.line_no)
    assert [(row.sender_account_id, row.sender_amount) for row in rows] == [("5", 8), ("1.10", 8), ("x", 2)]
    assert rows[1].description == 'a "{, "sender_amount": 3'


def test_drift_tells_every_json_type(spark):
    # Made-up landed lines: every type, a repeated and an escaped key, nested keys, and lines that are no object.
    lines = [
        '{"a": 1, "b": -2.50, "c": {"x": [1, {"y": 2}], "a": "no"}, "d": [], "e": null, "f": false, "g": "1"}',
        '{"a": 1e3, "A": "", "a": 12345678901234567890, "\\u0062": "x,:{", "g": {"z": {}}}',
        "{}", "", "[1]", '{"a": 1} {"a": 2}', '{"a": NaN}', '{"a"',
    ]
    landed = spark.createDataFrame([("t", line) for line in lines] + [("u", '{"n": 1}')], "table_name string, line string")
    columns = spark.createDataFrame([("t", "a"), ("t", "h"), ("t", None), ("other", "a")], "doc_name string, column_name string")
    found = {tuple(row) for row in schema_drift(typed_objects(landed), columns).collect()}
    expected = {
        ("a", "integer", 2), ("a", "missing", 1), ("b", "number", 1), ("b", "string", 1), ("b", "missing", 1),
        ("c", "object", 1), ("c", "missing", 2), ("d", "array", 1), ("d", "missing", 2), ("e", "null", 1), ("e", "missing", 2),
        ("f", "boolean", 1), ("f", "missing", 2), ("g", "string", 1), ("g", "object", 1), ("g", "missing", 1),
        ("A", "string", 1), ("A", "missing", 2), ("h", "missing", 3),
    }
    assert found == {("t", *row, row[0] in "ah") for row in expected} | {("u", "n", "integer", 1, None)}
