"""Round trips through the catalog, JSON Lines and partitioned Parquet keep values and types."""

from __future__ import annotations

import glob
import json

import pytest

from lakeledger.plans import storage
from lakeledger.plans.silver import silver_frame
from tests.oracle import assert_matches_sql, rows_of

@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bronze_table_scan(spark, request, which):
    table_dir = request.getfixturevalue(which)
    df = storage.bronze_table_scan(spark, table_dir)
    assert dict(df.dtypes)["year"] == "string" and dict(df.dtypes)["month"] == "string"
    assert_matches_sql(df, table_dir, storage.BRONZE_TABLE_SCAN_SQL)
    parts = spark.sql("SHOW PARTITIONS bronze.transaction").collect()
    assert len(parts) > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jsonl_export_round_trip(spark, request, which):
    table_dir = request.getfixturevalue(which)
    back = storage.jsonl_export(spark, table_dir)
    assert_matches_sql(back, table_dir, storage.JSONL_EXPORT_SQL)


def test_jsonl_writes_explicit_nulls_and_raw_utf8(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Việt Nam", None)], "u_id long, country string, email string")
    storage.write_jsonl(df, f"{scratch_dir}/out")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch_dir}/out/part-*"))
    assert "Việt Nam" in text and "\\u" not in text
    assert json.loads(text.strip()) == {"u_id": 1, "country": "Việt Nam", "email": None}


def test_partitioned_write_overwrites_and_appends(spark, small_dir, scratch_dir):
    legs = silver_frame(spark, small_dir, "transaction")
    path = f"{scratch_dir}/legs"
    once = rows_of(storage.write_silver_legs(spark, legs, path))
    again = rows_of(storage.write_silver_legs(spark, legs, path))
    assert once == again == rows_of(legs)
    doubled = rows_of(storage.write_silver_legs(spark, legs, path, mode="append"))
    assert doubled == once + once
    assert glob.glob(f"{path}/year=*/month=*/*.parquet")
