"""Pack tokenized documents into training sequences of one length with little padding.

Whole sequences are cut off long documents first. What remains of each document is shorter than a sequence, and
filling sequences with such remainders is a cutting-stock problem: a linear program over patterns (how many
remainders of each length share a sequence), whose columns a knapsack recursion generates (Gilmore and Gomory,
1961). The program sees only the histogram of lengths, which has a fixed size whatever the corpus.

Rounded down, the pattern counts say how many remainders of each length go where. The documents are ranked
within each length, and a document's rank and the histogram alone give its sequence and offset there. The few
remainders that rounding leaves over are laid end to end and cut where a sequence is full; the last cuts leave
lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.session import run_dir

#: Lengths are rounded up to so many parts of a sequence in the linear program.
UNITS = 256
#: Rank offsets (three integers each) that are sent to every task; more are joined.
BROADCAST_OFFSETS = 500_000


def best_pattern(values: np.ndarray) -> np.ndarray:
    """How often each size fits into a stock of ``len(values)`` units for the greatest total value.

    Size i takes i + 1 units.
    """
    n = len(values)
    total, choice = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        options = total[room - 1 :: -1] + values[:room]
        choice[room] = np.argmax(options)
        total[room] = options[choice[room]]
    pattern, room = np.zeros(n), n
    while room > 0 and total[room] > 0:
        pattern[choice[room]] += 1
        room -= choice[room] + 1
    return pattern


def cutting_stock(demand: np.ndarray, gap: float = 1e-3, max_steps: int = 20_000) -> list[tuple[dict[int, int], int]]:
    """Patterns for ``demand[i]`` pieces of i + 1 units from stocks of ``len(demand)`` units, and their whole uses.

    Solves the linear program by column generation, until it is within ``gap`` of its optimum or 500 steps improve
    it by less than that, and rounds each use down.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    n = len(demand)
    basis = np.diag(n // (sizes + 1)).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    # einsum keeps these small products on one thread, where a matrix library would start many.
    # Slightly uneven demands let each step improve the solution instead of exchanging equals for ever.
    wanted = demand[sizes] + 1e-3 * np.random.default_rng(0).random(len(sizes))
    uses = wanted / np.diag(basis)
    costs = np.ones(len(sizes))
    before = np.inf
    for step in range(max_steps):
        if step % 500 == 499:
            stocks = float((costs * uses).sum())
            if stocks > before * (1 - gap):
                break
            before = stocks
        prices = np.einsum("i,ij", costs, inverse)
        if prices.min() < -1e-9:  # better to cover this size more than once than to use it up exactly
            column, cost = np.zeros(len(sizes)), 0.0
            column[np.argmin(prices)] = -1
        else:
            values = np.zeros(n)
            values[sizes] = prices
            column, cost = best_pattern(values)[sizes], 1.0
            if prices @ column <= 1 + gap:
                break
        direction = np.einsum("ij,j", inverse, column)
        leaves = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(np.argmin(leaves))
        basis[:, out], costs[out] = column, cost
        # Rounding errors may add up here. They could cost a little padding; every use that comes out is possible.
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        uses = np.maximum(np.einsum("ij,j", inverse, wanted), 0)
    found = []
    for at in range(len(sizes)):
        whole = int(costs[at] * uses[at])
        if whole:
            found.append(({int(sizes[i]): int(basis[i, at]) for i in np.flatnonzero(basis[:, at])}, whole))
    return found


class PackingPlan:
    """Where each remainder goes, by its length and its rank among the remainders of that length."""

    def __init__(self, length: int, counts: dict[int, int], first_sequence: int = 0):
        """``counts``: how many documents leave each remainder of 1 to ``length - 1`` ids."""
        self.length = length
        units = min(UNITS, length)
        self._size = {r: -(-r * units // length) - 1 for r in counts}
        demand = np.zeros(units, np.int64)
        # Per size: its lengths, and the documents and ids before each of them.
        self._lengths: list[list[int]] = [[] for _ in range(units)]
        self._docs: list[list[int]] = [[0] for _ in range(units)]
        self._ids: list[list[int]] = [[0] for _ in range(units)]
        for r in sorted(counts):
            size = self._size[r]
            self._lengths[size].append(r)
            self._docs[size].append(self._docs[size][-1] + counts[r])
            self._ids[size].append(self._ids[size][-1] + counts[r] * r)
            demand[size] += counts[r]
        self._patterns = cutting_stock(demand)
        self._first_sequence: list[int] = []
        # Per size: the patterns that use it, and the rank of the first document in each.
        self._users: list[list[int]] = [[] for _ in range(units)]
        self._first: list[list[int]] = [[] for _ in range(units)]
        self._placed = [0] * units
        for at, (pattern, uses) in enumerate(self._patterns):
            self._first_sequence.append(first_sequence)
            first_sequence += uses
            for size, often in pattern.items():
                self._users[size].append(at)
                self._first[size].append(self._placed[size])
                self._placed[size] += often * uses
        self._rest_sequence = first_sequence
        self._rest_start, rest = [], 0
        for size in range(units):
            self._rest_start.append(rest)
            rest += self._ids[size][-1] - self._ids_before(size, self._placed[size])
        self._whole, last = divmod(rest, length)
        self._cuts = [self._whole * length]  # after the whole sequences: powers of two
        for power in reversed(range(last.bit_length())):
            if last >> power & 1:
                self._cuts.append(self._cuts[-1] + (1 << power))

    def _length_at(self, size: int, rank: int) -> int:
        at = bisect_right(self._docs[size], rank) - 1
        return self._lengths[size][at] if at < len(self._lengths[size]) else 0

    def _ids_before(self, size: int, rank: int) -> int:
        at = min(bisect_right(self._docs[size], rank) - 1, len(self._lengths[size]))
        over = (rank - self._docs[size][at]) * self._lengths[size][at] if at < len(self._lengths[size]) else 0
        return self._ids[size][at] + over

    def place(self, remainder: int, rank: int) -> list[tuple[int, int, int]]:
        """The pieces of one remainder in order: length, sequence, offset there."""
        size = self._size[remainder]
        rank += self._docs[size][self._lengths[size].index(remainder)]
        if rank < self._placed[size]:
            user = bisect_right(self._first[size], rank) - 1
            at = self._users[size][user]
            pattern, _ = self._patterns[at]
            copy, slot = divmod(rank - self._first[size][user], pattern[size])
            offset = self._ids_before(size, rank) - self._ids_before(size, rank - slot)
            for other, often in pattern.items():
                if other == size:
                    break
                first = self._first[other][self._users[other].index(at)] + copy * often
                offset += self._ids_before(other, first + often) - self._ids_before(other, first)
            return [(remainder, self._first_sequence[at] + copy, offset)]
        start = self._rest_start[size] + self._ids_before(size, rank) - self._ids_before(size, self._placed[size])
        end, pieces = start + remainder, []
        while start < end:
            if start < self._whole * self.length:
                sequence, offset = divmod(start, self.length)
                room = self.length - offset
            else:
                cut = bisect_right(self._cuts, start) - 1
                sequence, offset = self._whole + cut, start - self._cuts[cut]
                room = self._cuts[cut + 1] - start
            pieces.append((min(room, end - start), self._rest_sequence + sequence, offset))
            start += pieces[-1][0]
        return pieces


STAGED = "doc_id long, ids binary, n_tokens long, part int, remainder int, rank long, whole_before long"


def _stage(docs: DataFrame, path: str, make_encoder: Callable[[], Callable[[str | None], bytes]], length: int) -> None:
    """Write each document's ids with its rank among those of its task that leave the same remainder."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = make_encoder(), TaskContext.get().partitionId()
        ranks: Counter[int] = Counter()
        whole_before = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                some = batch.slice(at, 1000)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"]):
                    ids = encode(text.as_py())
                    whole, remainder = divmod(len(ids) // 4, length)
                    rows.append((doc_id, ids, len(ids) // 4, part, remainder, ranks[remainder], whole_before))
                    ranks[remainder] += 1
                    whole_before += whole
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                names = [field.split()[0] for field in STAGED.split(", ")]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(encoded, STAGED).write.option("compression", "zstd").parquet(path)


def pack(
    spark: SparkSession, docs: DataFrame, make_encoder: Callable[[], Callable[[str | None], bytes]], length: int = 2048
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    ``make_encoder`` runs once a task and returns a function from a text, which may be null, to packed
    little-endian 32-bit ids. Returns one row a piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Each id lies in exactly
    one piece; a document without ids has none. Repeated and null ``doc_id`` are packed like any other.
    """
    path = f"{run_dir(spark, 'packing')}/tokens"
    _stage(docs, path, make_encoder, length)
    staged = spark.read.schema(STAGED).parquet(path)
    groups = staged.groupBy("part", "remainder").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.expr(f"n_tokens div {length}")).alias("whole")
    )
    counts = groups.groupBy("remainder").agg(F.sum("docs").alias("docs"), F.sum("whole").alias("whole")).collect()
    whole_sequences = sum(row.whole for row in counts)
    plan = PackingPlan(length, {row.remainder: row.docs for row in counts if row.remainder}, whole_sequences)

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    # One row for each task that wrote.
    parts = groups.groupBy("part").agg(F.sum("whole").alias("whole"))
    parts = parts.select("part", F.coalesce(F.sum("whole").over(earlier()), F.lit(0)).alias("part_whole"))
    offsets = groups.withColumn("part_rank", F.coalesce(F.sum("docs").over(earlier("remainder")), F.lit(0)))
    offsets = offsets.join(parts, "part").select("part", "remainder", "part_rank", "part_whole")
    if groups.count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc in batch.slice(at, 1000).to_pylist():
                    sequence = doc["whole_before"] + doc["part_whole"]
                    cut = [(length, sequence + i, 0) for i in range(doc["n_tokens"] // length)]
                    if doc["remainder"]:
                        cut += plan.place(doc["remainder"], doc["rank"] + doc["part_rank"])
                    start = 0
                    for size, sequence, offset in cut:
                        ids = doc["ids"][4 * start : 4 * (start + size)]
                        rows.append((doc["doc_id"], start, size, ids, doc["n_tokens"], sequence, offset))
                        start += size
                if rows:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                    yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names=names)

    return staged.join(offsets, ["part", "remainder"]).mapInArrow(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
