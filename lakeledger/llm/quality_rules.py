"""Quality rules whose thresholds follow from the corpus itself, per language and source.

A fixed cutoff suits one kind of text and cuts away another: code has more symbols than prose, and German longer
words than English. So each document is compared with the others of its language and source:

1. Every whole text is measured once: words, symbols, repeated lines, repeated word windows.
2. Each measure's distribution within a language and source is kept as a quantile sketch, counts of values in
   buckets of equal relative width. Sketches of parts merge by adding counts, so a source that holds a third of
   the corpus is summed up where its rows lie, and the result is the same however the rows are split.
3. The sketches' quartiles give the thresholds, which are joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeledger.session import run_dir

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character in UTF-8: without them, one byte a character is left.
CONTINUATIONS = bytes(range(0x80, 0xC0))
WINDOW_WORDS = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUP = ["lang", "source"]

#: What is compared within a group: SQL expressions over a document's counts.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: The least distance, by measure, from the quartiles to a threshold: where nearly all documents of a group are
#: alike, small differences are no fault.
LEAST_MARGIN = {"word_length": 1.5, "symbols_per_word": 0.1, "repeated_lines": 0.5, "repeated_words": 0.2}
#: Thresholds lie this many interquartile ranges outside the quartiles.
RANGES = 3.0
#: Values in one bucket of a sketch differ by at most this factor; those below ``SMALLEST`` count as zero.
BUCKET_WIDTH = 1.02
SMALLEST = 1e-4


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more, the first one included."""
    windows = len(words) - window + 1
    if windows < 2:
        return 0
    first_seen: dict[bytes, int] = {}
    word = np.fromiter(map(first_seen.setdefault, words, count()), np.int64, len(words))
    key = word[:windows]
    for step in range(1, window):
        _, key = np.unique(key * len(words) + word[step : step + windows], return_inverse=True)
    twice = np.bincount(key)[key] > 1
    inside = np.zeros(len(words), bool)
    for step in range(window):
        inside[step : step + windows] |= twice
    return int(inside.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The numbers of ``COUNTS`` and the number of lines that hold a word, for one text in UTF-8."""
    text = text or b""
    words = text.split()  # of bytes: at exactly the characters in SPACES
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in [*COUNTS, "n_lines"]]))
def text_counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(text) for text in batch], columns=[*COUNTS, "n_lines"], dtype="int64")


def _bucket(value: Column) -> Column:
    """The sketch bucket of a value: whole steps of ``BUCKET_WIDTH`` on a logarithmic scale, null for zero."""
    return F.when(value >= SMALLEST, F.round(F.log(value) / math.log(BUCKET_WIDTH)).cast("int"))


def sketch(measured: DataFrame) -> DataFrame:
    """One row per language, source, measure and bucket that occurs, with its number of documents ``n``.

    Sketches of several tables merge by a sum of ``n`` over the other columns.
    """
    buckets = (F.struct(F.lit(m).alias("measure"), _bucket(F.expr(v)).alias("bucket")) for m, v in MEASURES.items())
    return measured.select(*GROUP, F.inline(F.array(*buckets))).groupBy(*GROUP, "measure", "bucket").agg(F.count(F.lit(1)).alias("n"))


def thresholds(sketches: DataFrame) -> DataFrame:
    """The lowest and highest accepted value of each measure, one row per language and source.

    Columns are ``lang``, ``source`` and, for each measure, ``<measure>_low`` and ``<measure>_high``.
    """
    group = Window.partitionBy(*GROUP, "measure")  # holds the buckets of one sketch, a few hundred rows at most
    so_far = F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first()))
    value = F.coalesce(F.pow(F.lit(BUCKET_WIDTH), F.col("bucket")), F.lit(0.0))
    ranked = sketches.withColumns({"share": so_far / F.sum("n").over(group), "value": value})

    def bounds(measure: str) -> list[Column]:
        def quantile(share: float) -> Column:
            return F.min(F.when((F.col("measure") == measure) & (F.col("share") >= share), F.col("value")))

        low, high = quantile(0.25), quantile(0.75)
        margin = F.greatest(RANGES * (high - low), F.lit(LEAST_MARGIN[measure]))
        return [(low - margin).alias(f"{measure}_low"), (high + margin).alias(f"{measure}_high")]

    return ranked.groupBy(*GROUP).agg(*(bound for measure in MEASURES for bound in bounds(measure)))


def apply_rules(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Measure every document and say which to keep: ``doc_id``, the columns ``COUNTS``, ``base_failed``, ``kept``.

    ``base_failed`` marks documents of under ``MIN_WORDS`` words, and those with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows. They are dropped, and take no part in the
    thresholds. Any other document is dropped if a measure lies outside the thresholds of its language and source.

    Null and empty texts count zero of everything and so fail. Documents with a null language or source form
    groups of their own; in a group of one, the document is its own standard and stays. Repeated rows and ids
    stay, each judged for itself. Other columns of ``docs`` don't matter, and an empty table gives an empty result.
    """
    stored = f"{run_dir(spark, 'quality-rules')}/measured"
    text = F.col("text").cast("binary")
    docs.select("doc_id", *GROUP, text_counts(text).alias("found")).select("doc_id", *GROUP, "found.*").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    ).write.parquet(stored)
    measured = spark.read.parquet(stored)
    limits = thresholds(sketch(measured.filter(~F.col("base_failed"))))
    limits = limits.withColumnsRenamed({name: f"group_{name}" for name in GROUP})
    same_group = reduce(and_, (F.col(name).eqNullSafe(F.col(f"group_{name}")) for name in GROUP))
    inside = reduce(and_, (F.expr(v).between(F.col(f"{m}_low"), F.col(f"{m}_high")) for m, v in MEASURES.items()))
    kept = F.when(F.col("base_failed"), False).otherwise(inside)
    return measured.join(limits, same_group, "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
