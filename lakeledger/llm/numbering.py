"""Consecutive numbers for the rows of large groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def numbered(rows: DataFrame, group: str, order: list[str], number: str) -> DataFrame:
    """Add column ``number``: 0, 1, 2 ... within each value of ``group``.

    Each group is dealt into bins by a hash of the ``order`` columns. Rows are numbered within a bin, in
    ``order``, and start from the sizes of the bins before it. The same rows always get the same numbers.
    Rows equal in ``order`` share a bin; which of them comes first is arbitrary.
    """
    bins = max(1, -(-rows.count() // ROWS_PER_TASK))
    dealt = rows.withColumn("__bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    sizes = dealt.groupBy(group, "__bin").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(group).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("__group"),
        F.col("__bin").alias("__of"),
        F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"),
    )
    within = Window.partitionBy(group, "__bin").orderBy(*order)
    return (
        dealt.withColumn("__row", F.row_number().over(within))
        .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bin") == F.col("__of")))
        .withColumn(number, F.col("__start") + F.col("__row") - 1)
        .drop("__bin", "__of", "__group", "__start", "__row")
    )
