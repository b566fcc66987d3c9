"""Connected components against a brute-force union-find; the failure model on held-out legs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import graph, model
from lakeledger.plans.silver import TRANSACTION_SILVER_SQL


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    out = {}
    for ns in members.values():
        root = min(ns)
        for n in ns:
            out[n] = (root, len(ns))
    return out


def test_components_on_built_graph(spark):
    # A long chain, a star, a self-loop-only node and a separate pair.
    pairs = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    pairs += [("hub", f"s{i}") for i in range(30)]
    pairs += [("solo", "solo"), ("z2", "z1"), ("c030", "c030")]
    df = spark.createDataFrame(pairs, "u string, v string")
    got = {r.node: (r.component_id, r.component_size) for r in graph.connected_components(spark, df).collect()}
    assert got == brute_components(pairs)


def test_components_on_random_graph(spark):
    rng = random.Random(7)
    pairs = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(260)]
    df = spark.createDataFrame(pairs, "u string, v string")
    got = {r.node: (r.component_id, r.component_size) for r in graph.connected_components(spark, df).collect()}
    assert got == brute_components(pairs)


def test_failure_model_learns_a_planted_rule(spark):
    # Made-up legs: large wire transfers fail, everything else succeeds.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        amount = rng.randrange(0, 50_000_000)
        kind = rng.choice(["CASH", "WIRE"])
        failed = kind == "WIRE" and amount > 40_000_000
        rows.append((f"t{i}", amount, kind, "B00", f"B{rng.randrange(20):02d}", "false" if failed else "true"))
    legs = spark.createDataFrame(
        rows, "transaction_id string, sender_amount long, transaction_type string, sender_bank_id string, "
        "receiver_bank_id string, status string"
    ).withColumn("request_time", F.to_timestamp_ntz(F.lit("2024-01-01 10:00:00")))
    train, test = model.held_out(model.labelled_legs(legs))
    scored = model.score(model.fit_failure_model(train), test)
    assert scored.count() == test.count() > 500
    assert model.area_under_roc(scored) > 0.85
