"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has one bit for each of the 64 bits of a shingle's hash: set where over half the hashes have it
set. Two fingerprints within ``radius`` differing bits agree wholly in at least one of ``radius + 1`` bands of
bits, so each distinct fingerprint joins one bucket a band, and only buckets are searched.

Inside a bucket the fingerprints lie vertically: one row of bits for each of the 64 positions, so a single
machine word holds that bit of 64 fingerprints. Carry-save counters add up the differing bits of 64 pairs at a
time, and words whose pairs all exceed the radius are abandoned. A bucket passes on a spanning set of links,
never its pairs. Buckets over ``BLOCK`` fingerprints are compared block against block in separate groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeledger.operators.graph import connected_components
from lakeledger.session import run_dir

BITS = 64
#: Fingerprints in a block: what one group of a large bucket compares with another block.
BLOCK = 2048
HASHES_AT_ONCE = 1 << 17


def _majority_bits(hashes: list[int]) -> int:
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.array(hashes[at : at + HASHES_AT_ONCE], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero for a text without words.

    Words are lower-cased in A-Z and separated by ASCII white space. A text with fewer words than a shingle
    is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return _majority_bits([xxh64_intdigest(line, seed)])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: 1 - shingle_words or None].tolist()
    last = ends[shingle_words - 1 :].tolist()
    return _majority_bits([xxh64_intdigest(line[a:b], seed) for a, b in zip(starts, last)])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` as a column of type ``long``."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return F.arrow_udf(batch, "long")(text)


def _close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which fingerprints lie within ``radius`` bits of each: row, word of 64 columns, bits of the close ones."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, width * 64), np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits.T == 1, np.uint64(2**64 - 1), np.uint64(0))
    padding = np.zeros(width * 64, np.uint8)
    padding[n:] = 1
    row, word = np.divmod(np.arange(n * width), width)
    far = np.packbits(padding, bitorder="little").view("<u8")[word]
    # The counters start so high that the first difference over the radius carries out of the top one.
    levels = int(radius).bit_length()
    first = (1 << levels) - 1 - radius
    counters = [
        np.full(n * width, 2**64 - 1 if first >> level & 1 else 0, np.uint64) for level in range(levels)
    ]

    def add(carry: np.ndarray, level: int, far: np.ndarray) -> np.ndarray:
        for i in range(level, levels):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        return far | carry

    for position in range(0, BITS, 3):
        a, *rest = (planes[i, word] ^ flips[i, row] for i in range(position, min(position + 3, BITS)))
        if len(rest) == 2:  # a carry-save adder turns three planes into a sum and a carry
            b, c = rest
            half = a ^ b
            far = add((a & b) | (half & c), 1, far)
            far = add(half ^ c, 0, far)
        else:
            far = add(a, 0, far)
        if position % 12 == 9:
            alive = far != np.uint64(2**64 - 1)
            if alive.mean() < 0.7:
                row, word, far = row[alive], word[alive], far[alive]
                counters = [counter[alive] for counter in counters]
    return row, word, ~far


def link_bucket(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct fingerprints, the place of the first one that a chain of close ones reaches."""
    n = len(prints)
    row, word, close = _close_pairs(prints, radius)
    some = close != 0
    row, word, close = row[some], word[some], close[some]
    first_of = np.searchsorted(row, np.arange(n + 1))
    root = np.full(n, -1)
    unseen = np.full(-(-n // 64), 2**64 - 1, np.uint64)
    for start in range(n):
        if root[start] >= 0:
            continue
        reached = [start]
        root[start] = start
        unseen[start // 64] &= ~np.uint64(1 << (start % 64))
        while reached:
            at = slice(first_of[reached[-1]], first_of[reached.pop() + 1])
            new = close[at] & unseen[word[at]]
            for where in np.flatnonzero(new):
                column = word[at][where]
                unseen[column] &= ~new[where]
                found = 64 * column + np.flatnonzero(
                    np.unpackbits(new[where : where + 1].view(np.uint8), bitorder="little")
                )
                root[found] = start
                reached.extend(found.tolist())
    return root


def close_links(prints: DataFrame, radius: int, n_prints: int) -> DataFrame:
    """Links ``u``, ``v`` whose chains connect exactly what chains of close fingerprints connect.

    ``prints`` has the distinct fingerprints in column ``fingerprint``, ``n_prints`` of them.
    """
    # Bands may use fewer bits than they have: buckets near half a block in size keep the groups few.
    band_bits = BITS // (radius + 1)
    used = min(band_bits, max(0, (2 * n_prints // BLOCK).bit_length() - 1))
    bands = F.array(
        *(
            F.struct(
                F.lit(band).alias("band"),
                F.shiftrightunsigned("fingerprint", band * band_bits).bitwiseAND(F.lit((1 << used) - 1)).alias("key"),
            )
            for band in range(radius + 1)
        )
    )
    rows = prints.select("fingerprint", F.inline(bands))
    blocks = (
        rows.groupBy("band", "key")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        .hint("rebalance")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = (
        rows.join(blocks, ["band", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"
        )
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(group["fingerprint"].to_numpy())
        root = link_bucket(found, radius)
        linked = root != np.arange(len(found))
        return pd.DataFrame({"u": found[linked], "v": found[root[linked]]})

    return pairs.groupBy("band", "key", "low", "high").applyInPandas(search, "u long, v long").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """The group of near duplicates of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is the
    smallest ``doc_id`` that links reach, the document's own included. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows and ids stay; a null ``doc_id`` gets its group's id, and
    null if its group has no other.
    """
    stored = f"{run_dir(spark, 'simhash')}/fingerprints"
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(stored)
    prints = spark.read.parquet(stored)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_links(distinct.select("fingerprint"), radius, distinct.count())
    groups = connected_components(spark, links).select(F.col("node").alias("fingerprint"), F.col("component_id").alias("root"))
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("rebalance")
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id").hint("rebalance")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
