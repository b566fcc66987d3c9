"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

NN-descent (Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures",
2011) rests on one observation: a neighbour of a neighbour is likely a neighbour. The graph starts from the
nearest vectors within random groups. Each round then brings the neighbours of every vector together, in both
directions, compares those that have not met, and keeps each one's nearest, until few edges change. Queries
enter the graph at a sample of its vectors and repeatedly look at the neighbours of the few best they have found.
No vector is compared with a query twice, and each has a bounded number of neighbours, so a query's work hardly
grows with the table.

Equal vectors are one node of the graph, so thousands of copies neither crowd out other neighbours nor meet in
one task. Rounds are stored as tables: a lost executor costs no earlier round. Vectors travel as small integers
while the graph is built; reported distances are those of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.vectors import matrix, usable
from lakeledger.session import run_dir

NEIGHBOURS = 32
#: Vectors that a first random group holds, and that meet at one place in a round.
GROUP = 4_000
MEETING = 160
#: Candidates that one meeting may propose to each of its members in a round.
PROPOSALS = 8
#: Random groupings at the start: neighbours from one alone would never lead out of its groups.
DEALS = 2
#: The descent ends once a round changes a smaller share of the edges, however many rounds that takes.
SETTLED = 0.001
#: Vectors that have a vector as neighbour, and are looked at from there too: the nearest only.
BACK_LINKS = 32
ENTRIES = 1_024
#: A query looks at the neighbours of so many vectors nearest to it, so many in one step.
BEAM = 200
STEP = 40


def _packed(vectors: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Vectors as 8-bit integers and the scale of each."""
    scale = np.abs(vectors).max(axis=1) / 127
    return [row.tobytes() for row in np.rint(vectors / scale[:, None]).astype(np.int8)], scale


def _unpacked(rows: pd.DataFrame) -> np.ndarray:
    codes = np.frombuffer(b"".join(rows["code"]), np.int8).reshape(len(rows), -1)
    return codes * rows["scale"].to_numpy(np.float32)[:, None]


def _apart(vectors: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``vectors[..., row, :]``."""
    squares = (vectors**2).sum(axis=-1)
    return squares[..., :, None] + squares[..., None, :] - 2 * vectors @ np.swapaxes(vectors, -1, -2)


def _first_edges(group: pd.DataFrame) -> pd.DataFrame:
    ids = group["id"].to_numpy()
    apart = _apart(_unpacked(group))
    np.fill_diagonal(apart, np.inf)
    k = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(apart, max(k - 1, 0), axis=1)[:, :k]
    return pd.DataFrame(
        {"u": np.repeat(ids, k), "v": ids[near].ravel(), "distance": np.take_along_axis(apart, near, 1).ravel()}
    )


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Edges that the members of meetings propose to each other. ``rows`` is sorted by meeting."""
    starts = np.flatnonzero(np.r_[True, np.diff(rows["place"]) != 0])
    sizes = np.diff(np.r_[starts, len(rows)])
    vectors = _unpacked(rows)
    ids, new, worst = rows["id"].to_numpy(), rows["new"].to_numpy(bool), rows["worst"].to_numpy()
    found = []
    for size in np.unique(sizes[sizes > 1]):  # meetings of one size are compared together
        all_places = starts[sizes == size][:, None] + np.arange(size)
        for places in np.array_split(all_places, -(-len(all_places) * size * size // 2_000_000)):
            apart = _apart(vectors[places])
            useful = (new[places][:, :, None] | new[places][:, None, :]) & (apart < worst[places][:, :, None])
            apart[~useful | (ids[places][:, :, None] == ids[places][:, None, :])] = np.inf
            few = min(PROPOSALS, size)
            near = np.argpartition(apart, few - 1, axis=2)[:, :, :few]
            distance = np.take_along_axis(apart, near, 2)
            at, member, _ = kept = np.nonzero(np.isfinite(distance))
            found.append((ids[places[at, member]], ids[places[at, near[kept]]], distance[kept]))
    u, v, distance = (np.concatenate(part) for part in zip(*found)) if found else ([], [], [])
    return pd.DataFrame({"u": u, "v": v, "distance": distance}).drop_duplicates(["u", "v"])


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run meetings over sorted batches; one that a batch cuts off waits for its other members."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        whole = rows["place"] != rows["place"].iloc[-1]
        rest = rows[~whole]
        if whole.any():
            yield _meet(rows[whole])
    if rest is not None:
        yield _meet(rest)


def build_graph(nodes: DataFrame, folder: str) -> DataFrame:
    """Edges ``u``, ``v``, ``distance`` (squared) from each node to about its ``NEIGHBOURS`` nearest.

    ``nodes`` is a stored table of different vectors: ``id``, ``code``, ``scale``. Rounds are written to
    ``folder``.
    """
    spark = nodes.sparkSession
    edge = "u long, v long, distance float"
    n = nodes.count()
    groups = -(-n // GROUP)
    edges = (
        nodes.withColumn("deal", F.explode(F.array(*map(F.lit, range(DEALS if groups > 1 else 1)))))
        .groupBy("deal", F.pmod(F.xxhash64("deal", "id"), F.lit(groups)).alias("group"))
        .applyInPandas(_first_edges, edge)
        .groupBy("u", "v")
        .agg(F.min("distance").alias("distance"))
        .withColumn("new", F.lit(True))
    )
    edges.write.parquet(f"{folder}/round-0")
    nearest = Window.partitionBy("u").orderBy("distance", "v")
    done, settled = 0, groups == 1
    while not settled:
        edges = spark.read.parquet(f"{folder}/round-{done}")
        worst = edges.groupBy(F.col("u").alias("id")).agg(F.max("distance").alias("worst"))
        members = edges.select(F.col("u").alias("centre"), F.col("v").alias("id"), "new").union(
            edges.select(F.col("v").alias("centre"), F.col("u").alias("id"), "new")
        )
        members = members.groupBy("centre", "id").agg(F.max("new").alias("new"))
        # A vector that very many have as neighbour holds several meetings; one without new neighbours holds none, as
        # all of them have met.
        tables = F.ceil(F.count(F.lit(1)) / MEETING).alias("tables")
        split = members.groupBy("centre").agg(tables, F.max("new").alias("any_new")).filter("any_new").hint("rebalance")
        seated = members.join(split, "centre").select(
            F.xxhash64("centre", F.pmod(F.xxhash64("id"), F.col("tables"))).alias("place"), "id", "new"
        )
        proposals = (
            seated.join(nodes.join(worst, "id").hint("rebalance"), "id")
            .repartition("place")
            .sortWithinPartitions("place")
            .mapInPandas(_meetings, edge)
        )
        merged = (
            edges.select("u", "v", "distance", F.lit(False).alias("new"))
            .union(proposals.withColumn("new", F.lit(True)))
            .groupBy("u", "v")
            .agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
            .withColumn("place", F.row_number().over(nearest))
            .filter(F.col("place") <= NEIGHBOURS)
            .drop("place")
        )
        done += 1
        merged.write.parquet(f"{folder}/round-{done}")
        settled = spark.read.parquet(f"{folder}/round-{done}").filter("new").count() <= SETTLED * n * NEIGHBOURS
    return spark.read.parquet(f"{folder}/round-{done}").select("u", "v", "distance")


def _distance(pairs: DataFrame) -> DataFrame:
    """Add ``distance`` between the columns ``vector`` and ``query``, in double precision."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = matrix(batch["vector"]) - matrix(batch["query"])
                yield batch[["query_id", "id"]].assign(distance=np.sqrt((apart**2).sum(axis=1)))

    return pairs.select("query_id", "id", "vector", "query").mapInPandas(run, "query_id long, id long, distance double")


def search(data: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """About the ``k`` nearest rows of ``data`` for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a unique ``vec_id`` and ``vector``, an array of numbers, all of one length. ``score`` is the
    Euclidean distance in double precision; ties go to the smaller id. A query's own ``vec_id`` is no candidate.
    Vectors that are null, zero or hold null or non-finite components take no part. An empty table on either side
    gives an empty result.
    """
    spark = data.sparkSession
    folder = f"{run_dir(spark, 'nn-graph')}"
    clean = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = data.filter(clean).select("vec_id", F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector"))
    # Of equal vectors, one stands for all; a query needs the first k of them, and one more where it is among them.
    copies = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    copies.withColumn("id", F.first("vec_id").over(same)).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    points = copies.filter("copy = 1").select("id", "vector")
    if points.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                code, scale = _packed(matrix(batch["vector"]))
                yield pd.DataFrame({"id": batch["id"], "code": code, "scale": scale})

    points.mapInPandas(pack, "id long, code binary, scale float").write.parquet(f"{folder}/nodes")
    edges = build_graph(spark.read.parquet(f"{folder}/nodes"), folder)
    nearest = Window.partitionBy("v").orderBy("distance", "u")
    back = edges.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= BACK_LINKS)
    links = edges.select("u", "v").union(back.select("v", "u")).groupBy(F.col("u").alias("id"))
    links.agg(F.collect_set("v").alias("links")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    asked = queries.filter(clean).select(
        F.col("vec_id").alias("query_id"), F.transform("vector", lambda x: x.cast("double")).alias("query")
    )
    # Entries: a sample of fixed size.
    entries = points.orderBy(F.xxhash64("id"), "id").limit(ENTRIES).toPandas()
    entry_ids, entry_vectors = entries["id"].to_numpy(), matrix(entries["vector"])

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, query in zip(batch["query_id"], matrix(batch["query"])):
                distance = np.sqrt(((entry_vectors - query) ** 2).sum(axis=1))
                near = np.argsort(distance, kind="stable")[:STEP]
                yield pd.DataFrame({"query_id": query_id, "id": entry_ids[near], "distance": distance[near], "left": False})

    # All vectors that a query was compared with; those whose neighbours it has looked at are left.
    met_type = "query_id long, id long, distance double, left boolean"
    asked.mapInPandas(enter, met_type).write.parquet(f"{folder}/met-0")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    step = 0
    while True:
        met = spark.read.parquet(f"{folder}/met-{step}")
        beam = met.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= BEAM)
        ahead = beam.filter("not left").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= STEP)
        ahead.select("query_id", "id").write.parquet(f"{folder}/ahead-{step}")
        ahead = spark.read.parquet(f"{folder}/ahead-{step}")
        if ahead.isEmpty():
            break
        reached = ahead.join(links, "id").select("query_id", F.explode("links").alias("id")).distinct()
        new = reached.join(met.select("query_id", "id"), ["query_id", "id"], "left_anti")
        measured = _distance(new.join(points, "id").join(asked, "query_id"))
        leaving = ahead.withColumn("now", F.lit(True))
        step += 1
        (
            met.join(leaving, ["query_id", "id"], "left")
            .select("query_id", "id", "distance", (F.col("left") | F.coalesce("now", F.lit(False))).alias("left"))
            .union(measured.withColumn("left", F.lit(False)))
            .write.parquet(f"{folder}/met-{step}")
        )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        beam.join(copies.select("id", "vec_id"), "id")
        .filter(F.col("vec_id") != F.col("query_id"))
        .select("query_id", "vec_id", F.col("distance").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
