"""Schema document validation and the contract audit."""

from __future__ import annotations

import pytest

from lakeledger.operators import audit as audit_ops
from lakeledger.plans import audit
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_schema_document_check_matches_sql(spark, request, which):
    table_dir = request.getfixturevalue(which)
    assert_matches_sql(audit.schema_document_check(spark, table_dir), table_dir, audit.SCHEMA_DOCUMENT_CHECK_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_contract_audit_matches_sql(spark, request, which):
    table_dir = request.getfixturevalue(which)
    assert_matches_sql(audit.contract_audit(spark, table_dir), table_dir, audit.CONTRACT_AUDIT_SQL)


def test_document_problems_on_built_documents(spark):
    rows = [
        ("good", 0, "a", "id"),
        ("good", 1, "b", "text"),
        ("late", 0, "a", "id"),
        ("late", 2, "c", "Text"),
        ("late", 1, "b", None),
        ("empty", 0, None, None),
        ("odd", 0, "x", "money"),
        ("odd", 0, "x", "money"),
    ]
    df = spark.createDataFrame(rows, "doc_name string, ordinal int, column_name string, sdtype string")
    got = {r.doc_name: (r.valid, r.error_kind, r.error_column) for r in audit_ops.document_problems(df).collect()}
    assert got == {
        "good": (True, None, None),
        "late": (False, "missing_sdtype", "b"),
        "empty": (False, "no_columns", None),
        "odd": (False, "unsupported_sdtype", "x"),
    }


def test_audit_reports_planted_problems(spark):
    doc = audit_ops.DocumentSpec(
        "account",
        [
            audit_ops.ColumnSpec("a_id", "id", "primary"),
            audit_ops.ColumnSpec("u_id", "id", None, "customer", "u_id"),
            audit_ops.ColumnSpec("gone", "text"),
        ],
    )
    accounts = spark.createDataFrame([(1, 10), (1, 10), (2, 99), (None, None)], "a_id long, u_id long")
    customers = spark.createDataFrame([(10,), (None,)], "u_id long")
    got = {
        (r.rule, r.column_name): r.violations
        for r in audit_ops.audit_table(spark, doc, accounts, {"customer": customers}).collect()
    }
    assert got == {
        ("missing_column", "a_id"): 0,
        ("missing_column", "u_id"): 0,
        ("missing_column", "gone"): 1,
        ("null_key", "a_id"): 1,
        ("duplicate_key", "a_id"): 2,
        ("orphan_reference", "u_id"): 1,
    }
