"""Connected components of the transfer graph, as iterated DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges so that every
node ends up linked to the smallest node of its component. The number of rounds
grows with the logarithm of the component size rather than with its diameter,
so long chains of transfers do not mean long loops.

Edges are kept once, from the larger to the smaller node, so a node's smallest
neighbour is a map-side combined ``min`` and both steps are joins with that
table. In a giant component nearly every edge ends in the same node. The table
of smallest neighbours is therefore rebalanced before each join: both sides are
then plain shuffles, whose skewed partitions adaptive execution splits. Each
round's edges are checkpointed, which cuts the lineage and lets a lost
executor's work be recomputed from the last round rather than from the start.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour below each node that has one."""
    return edges.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("low")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest neighbour of each of its smaller neighbours."""
    return (
        edges.join(_smallest(edges), F.col("small") == F.col("node"), "left")
        .select("big", F.coalesce("low", "small").alias("small"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    low = _smallest(edges)
    siblings = (
        edges.join(low, F.col("big") == F.col("node"))
        .filter(F.col("small") != F.col("low"))
        .select(F.col("small").alias("big"), F.col("low").alias("small"))
    )
    return low.select(F.col("node").alias("big"), F.col("low").alias("small")).union(siblings).distinct()


def _state(edges: DataFrame) -> Row:
    """Count and order-free checksums of the edges; a round that changes none of them changed no edge."""
    return edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("big", "small").cast("decimal(20,0)")),
        F.sum(F.xxhash64("small", "big").cast("decimal(20,0)")),
    ).first()


def connected_components(
    spark: SparkSession, edges: DataFrame, max_rounds: int = 64
) -> DataFrame:
    """Component of every node of an undirected edge list ``(u, v)``.

    Returns ``node``, ``component_id`` (the smallest node of its component,
    by the column type's ordering; binary order for strings) and
    ``component_size``. Nodes that only link to themselves form their own
    component; edges with a null end are ignored. Raises if ``max_rounds``
    rounds do not converge.
    """
    ensure_checkpoint_dir(spark)
    links = (
        edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull())
        .select(F.greatest("u", "v").alias("big"), F.least("u", "v").alias("small"))
        .distinct()
        .checkpoint()
    )
    current = links.filter(F.col("big") != F.col("small"))
    state = _state(current)
    for round_no in range(1, max_rounds + 1):
        current = _small_star(_large_star(current)).checkpoint()
        before, state = state, _state(current)
        log.info("components round %d: %s", round_no, "stable" if state == before else "changed")
        if state == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("small").alias("node")).union(
        links.filter(F.col("big") == F.col("small")).select(F.col("big").alias("node"))
    )
    members = current.select(F.col("big").alias("node"), F.col("small").alias("component_id"))
    labelled = members.union(
        roots.distinct()
        .join(members.select("node"), "node", "left_anti")
        .select("node", F.col("node").alias("component_id"))
    )
    sizes = (
        labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")).hint("rebalance")
    )
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def transfer_edges(legs: DataFrame) -> DataFrame:
    """Sender-receiver links of the legs, one per distinct pair (direction ignored later)."""
    return legs.select(
        F.col("sender_account_id").alias("u"), F.col("receiver_account_id").alias("v")
    ).distinct()
