"""Stable assignment of documents to shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone (Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm", 2014): no ring table is stored, and appending a shard to ``n`` moves about
one row in ``n + 1``, each of them into the new shard. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.numbering import numbered

#: The generator that the published algorithm steps through, and its modulus.
MULTIPLIER = 2862933555777941757
MODULUS = 2**64


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of an integer key, as the published algorithm gives it; null for null.

    The algorithm jumps from one shard to a higher one until it would leave the range, so ``shards`` steps
    always suffice. Its 64-bit products wrap around; decimals hold them without an overflow.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    whole = "decimal(20,0)"
    wrap = F.lit(str(MODULUS)).cast("decimal(21,0)")
    key = key.cast("long")
    start = F.struct(
        F.when(key < 0, key.cast(whole) + wrap).otherwise(key.cast(whole)).cast(whole).alias("state"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(str(MULTIPLIER)).cast("decimal(19,0)") + 1) % wrap).cast(whole)
        return F.transform(
            F.array(state),
            lambda state: F.struct(
                state.alias("state"),
                at["next"].alias("shard"),
                F.floor(
                    (at["next"] + 1)
                    * (F.lit(2.0**31) / (F.floor(state / F.lit(2**33)).cast("double") + 1))
                ).alias("next"),
            ),
        )[0]

    steps = F.sequence(F.lit(1), F.lit(shards))
    last = F.aggregate(steps, start, lambda at, i: F.when(at["next"] < shards, jump(at, i)).otherwise(at))
    return F.when(key.isNotNull(), last["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add to each row its ``shard``, its ``slot`` there (gapless from 0) and ``grown_shard``.

    ``grown_shard`` is the shard once one more is appended. Existing columns of these names are replaced. Rows
    with a null key go to shard 0. Equal keys always share a shard; all rows of a repeated key are kept.
    """
    placed = docs.drop("shard", "slot", "grown_shard")
    others = [name for name, kind in placed.dtypes if name != key and not kind.startswith(("map", "variant"))]
    placed = placed.withColumns(
        {
            "shard": F.coalesce(jump_hash(F.col(key), shards), F.lit(0)),
            "grown_shard": F.coalesce(jump_hash(F.col(key), shards + 1), F.lit(0)),
        }
    )
    return numbered(placed, "shard", [key, *others], "slot")
