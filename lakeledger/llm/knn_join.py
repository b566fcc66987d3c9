"""Exact search for the highest inner products, as a Voronoi join of queries with data.

Pivots divide the space into cells (Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", 2012). Inner products become distances by one more coordinate, which gives every data vector the
length of the longest: the nearest is then the one with the highest product. Each cell's data is summed up by
its size, its radius and its vectors nearest the pivot. These summaries bound how far a query group's k-th
neighbour can be, so a data vector is copied only to the query groups whose bound reaches it. Each group is
solved block by block, and the best k of the blocks are merged.

Cells with many vectors fall into blocks of bounded size, so no task gets a whole cell. Products are of
integers, so ties are exact; they go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakeledger.llm.vectors import matrix, usable

PIVOTS = 64
#: Data vectors in a block, and queries in a group: what one task compares at a time.
BLOCK = 20_000
GROUP = 2_000


def top_products(queries: np.ndarray, data: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query with the data, without the query's own id."""
    largest = max(1, np.abs(queries).max(initial=0)) * max(1, np.abs(data).max(initial=0)) * data.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # either way the integers are exact
    data = data.astype(kind)
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    parts = []
    for at in range(0, len(queries), 256):
        scores = (queries[at : at + 256].astype(kind) @ data.T).astype(np.int64)
        mine = ids[None, :] == own[at : at + 256, None]
        scores[mine] = np.iinfo(np.int64).min
        keep = min(k, len(ids))
        limit = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
        row, column = np.nonzero((scores >= limit[:, None]) & ~mine)
        found = pd.DataFrame({"query_id": own[at + row], "vec_id": ids[column], "score": scores[row, column]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
        parts.append(found.groupby("query_id").head(k))
    return pd.concat(parts)


class Voronoi:
    """Cells around pivots in the space where the nearest vector has the highest product."""

    def __init__(self, pivots: np.ndarray, longest: float):
        """``longest``: the length of the longest data vector; ``pivots`` are data vectors."""
        self.longest = longest
        self.pivots = self._lifted(pivots.astype(float), False)
        self.between = np.sqrt(((self.pivots[:, None] - self.pivots[None]) ** 2).sum(axis=2))

    def _lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        last = np.zeros(len(vectors)) if query else self.longest**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(last, 0))])

    def place(self, vectors: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and its distance from that cell's pivot."""
        full = self._lifted(vectors.astype(float), query)
        apart = (full**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * full @ self.pivots.T
        cell = apart.argmin(axis=1)
        return cell, np.sqrt(((full - self.pivots[cell]) ** 2).sum(axis=1))


def _cell_summaries(vectors: DataFrame, cells: Voronoi, query: bool, nearest: int) -> dict[int, Row]:
    """Of each cell: the vectors in it, the farthest one's distance and the ``nearest`` smallest distances."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near: dict[int, np.ndarray] = {}
        size, radius = np.zeros(len(cells.pivots), np.int64), np.zeros(len(cells.pivots))
        for batch in batches:
            if len(batch):
                cell, distance = cells.place(matrix(batch["vector"]), query)
                size += np.bincount(cell, minlength=len(size))
                np.maximum.at(radius, cell, distance)
                for one in np.unique(cell):
                    known = np.concatenate([near.get(one, []), distance[cell == one]])
                    near[one] = np.sort(known)[:nearest]
        yield pd.DataFrame(
            [(cell, size[cell], radius[cell], near[cell].tolist()) for cell in near],
            columns=["cell", "size", "radius", "near"],
        )

    rows = vectors.select("vector").mapInPandas(of_task, "cell int, size long, radius double, near array<double>")
    summed = rows.groupBy("cell").agg(
        F.sum("size").alias("size"),
        F.max("radius").alias("radius"),
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, nearest).alias("near"),
    )
    return {row.cell: row for row in summed.collect()}  # one row for each pivot


def _group_limits(
    cells: Voronoi, queries: dict[int, Row], data: dict[int, Row], k: int
) -> tuple[dict[int, list[int]], np.ndarray]:
    """The groups that each cell of queries is dealt to, and ``limits[group, data cell]``: how far from its pivot
    a vector of that cell must lie, at least, for the group to need it."""
    groups: dict[int, list[int]] = {}
    limits: list[np.ndarray] = []
    held = GROUP
    start = next(iter(queries), 0)
    for cell in sorted(queries, key=lambda cell: cells.between[start, cell]):  # neighbours share a group
        radius, size = queries[cell].radius, queries[cell].size
        # No query of the cell is farther than this from its k-th neighbour, or from one more with itself.
        bounds = np.sort(np.concatenate([cells.between[cell, at] + radius + np.array(row.near) for at, row in data.items()]))
        bound = bounds[k] if len(bounds) > k else np.inf
        needed = cells.between[cell] - radius - bound - 1e-6 * (1 + cells.longest)
        if held + size > GROUP:
            new = -(-size // GROUP)
            groups[cell] = [len(limits) + i for i in range(new)]
            limits += [needed] * new
            held = size if new == 1 else GROUP
        else:
            groups[cell] = [len(limits) - 1]
            limits[-1] = np.minimum(limits[-1], needed)
            held += size
    return groups, np.array(limits).reshape(len(limits), len(cells.pivots))


def _dealt(ids: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """An even share of the ids for each of the parts."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts


def search(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query: ``query_id``, ``rank``,
    ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers, all of one length; products and their sums
    must fit into 64 bits. A query's own ``vec_id`` is no candidate. Null vectors take no part, and an empty
    table on either side gives an empty result. Fewer candidates than ``k`` give fewer rows.
    """
    queries, data = (
        table.filter(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
        for table in (queries, data)
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, n = data.agg(F.sqrt(F.max(square)), F.count(F.lit(1))).first()
    if not n:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Any pivots give right results; vectors chosen by a hash spread over the data.
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    cells = Voronoi(matrix(chosen["vector"]), longest)
    groups, limits = _group_limits(
        cells, _cell_summaries(queries, cells, True, 1), _cell_summaries(data, cells, False, k + 1), k
    )
    blocks = -(-n // BLOCK)

    def to_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell, _ = cells.place(matrix(batch["vector"]), True)
                turn = _dealt(batch["vec_id"].to_numpy(), np.array([len(groups[one]) for one in cell]))
                group = np.array([groups[one][at] for one, at in zip(cell, turn)])
                for block in range(blocks):
                    yield batch.assign(group=group, block=block)

    def where_needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell, distance = cells.place(matrix(batch["vector"]), False)
                batch = batch.assign(block=_dealt(batch["vec_id"].to_numpy(), blocks))
                for group, limit in enumerate(limits):
                    yield batch[distance >= limit[cell]].assign(group=group)

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        wanted, known = matrix(queries["vector"], np.int64), matrix(data["vector"], np.int64)
        return top_products(wanted, known, data["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), k)

    layout = "vec_id long, vector array<long>, group int, block int"
    grouped = queries.mapInPandas(to_groups, layout).groupBy("group", "block")
    found = grouped.cogroup(data.mapInPandas(where_needed, layout).groupBy("group", "block")).applyInPandas(
        solve, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
