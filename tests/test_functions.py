"""Laws of the scalar clean-up functions, checked on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeledger.functions.text import normalize_text, parse_date, parse_timestamp, strict_pattern

TEXT = st.text(alphabet=st.sampled_from(list(" \t aAbBzZéÉ1@.-_")), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=80))
def test_normalize_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    rows = df.select(
        "v",
        normalize_text("v").alias("once"),
        normalize_text(normalize_text("v")).alias("twice"),
        normalize_text(F.concat(F.lit("  "), F.upper("v"), F.lit(" "))).alias("shouted"),
    ).collect()
    for r in rows:
        assert r.once == r.twice
        if r.v is None:
            assert r.once is None
        else:
            assert r.once == r.v.strip(" ").lower()
            assert r.shouted == r.once


def _expected_date(s):
    if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isascii():
        return None
    if not (s[:4] + s[5:7] + s[8:]).isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


DATES = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}"),
    st.from_regex(r"\A[0-9 ]{1,4}-[0-9]{1,2}-[0-9]{1,3}\Z"),
    st.sampled_from(["n/a", "", "2023-02-30", "2023-13-01", " 2023-01-05", "2023-1-5", "05-01-2023", "2023/01/05",
                     "２０２３-01-05", "2023-01-05\n"]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(DATES, min_size=60, max_size=80))
def test_parse_date_accepts_exactly_real_iso_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", parse_date("v").alias("d")).collect():
        assert r.d == _expected_date(r.v), r.v


def test_parse_timestamp_day_first(spark):
    cases = {
        "02-01-2024 03:04:05": dt.datetime(2024, 1, 2, 3, 4, 5),
        "29-02-2024 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "29-02-2023 10:00:00": None,
        "02-01-2024 24:00:00": None,
        "2024-01-02 03:04:05": None,
        "02-01-2024": None,
        "02/01/2024 03:04:05": None,
        " 02-01-2024 03:04:05": None,
        "n/a": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", parse_timestamp("v").alias("t")).collect()}
    assert got == cases


def test_strict_pattern_shapes():
    assert strict_pattern("yyyy-MM-dd") == r"\A[0-9]{4}\-[0-9]{2}\-[0-9]{2}\z"


def test_times_and_dates_that_no_clock_or_calendar_has(spark):
    times = ["31-12-2024 23:59:60", "31-12-2024 24:00:00", "01-01-0000 00:00:00", "31-12-2024 23:59:59"]
    found = spark.createDataFrame([(t,) for t in times], "v string").select("v", parse_timestamp("v").alias("t")).collect()
    assert {r.v for r in found if r.t is not None} == {"31-12-2024 23:59:59"}
    assert spark.createDataFrame([("0000-01-01",)], "v string").select(parse_date("v")).first()[0] is None
