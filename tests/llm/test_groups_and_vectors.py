"""Near duplicates, shards and vector searches on small rows, against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import knn_join, nn_graph, sharding, simhash


def components(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (2**64 - 1)).bit_count() <= radius:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("n, radius", [(1, 4), (64, 3), (65, 4), (300, 1), (300, 7)])
def test_bit_sliced_links(n, radius):
    draw = random.Random(n + radius)
    base = [draw.getrandbits(64) for _ in range(max(1, n // 4))]
    near = {value ^ sum(1 << bit for bit in set(draw.choices(range(64), k=draw.randint(0, 6)))) for value in base * 6}
    prints = np.sort(np.array(sorted(near)[:n], np.uint64).view(np.int64))
    assert simhash.link_bucket(prints, radius).tolist() == components(prints.tolist(), radius)


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # large buckets are compared block by block
    draw = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts: list[str | None] = [None, "", "  ", "one", "ONE", "a b c"]
    for _ in range(20):
        text = draw.choices(words, k=200)
        texts += [" ".join(text), " ".join([*text[:-1], "end"]), " ".join(text).upper()]
    rows = [(i + 10, text, "x") for i, text in enumerate(texts)]
    found = simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    prints = [simhash.text_fingerprint(text, 4) for text in texts]
    expected = {(i + 10, p, root + 10) for i, (p, root) in enumerate(zip(prints, components(prints, 4)))}
    assert {tuple(row) for row in found.collect()} == expected
    assert simhash.near_duplicates(spark, found.select("doc_id", F.lit("").alias("text")).filter("false")).count() == 0


def jump(key: int, shards: int) -> int:
    key %= 2**64
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_shards(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), None, None, *range(300), 5, 5]
    rows = spark.createDataFrame([(key, "t", 1) for key in keys], "doc_id long, text string, slot int")
    found = sharding.assign_shards(rows, 24).collect()
    assert sorted(row.doc_id for row in found if row.doc_id is not None) == sorted(key for key in keys if key is not None)
    slots: dict[int, list[int]] = {}
    for row in found:
        assert row.shard == (0 if row.doc_id is None else jump(row.doc_id, 24))
        assert row.grown_shard in (row.shard, 24)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert sharding.assign_shards(rows.filter("false"), 24).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Half of the rows are one vector; some take no part."""
    draw = np.random.default_rng(4)
    rows = [(i, [1.0, 0.0, 0.5] if i % 2 else draw.normal(size=3).tolist()) for i in range(400)]
    rows += [(900, None), (1000, [0.0, 0.0, 0.0]), (1001, [1.0, float("nan"), 0.0]), (1002, [None, 1.0, 1.0])]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def test_exact_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(knn_join, "BLOCK", 90)
    monkeypatch.setattr(knn_join, "GROUP", 5)
    whole = vectors.filter("vec_id < 900").withColumn("vector", F.transform("vector", lambda x: F.floor(x * 10)))
    known = {row.vec_id: np.array(row.vector) for row in whole.collect()}
    found = knn_join.search(whole.filter("vec_id % 20 < 2"), whole, 5).collect()
    expected = set()
    for query in (i for i in known if i % 20 < 2):
        best = sorted((-int(known[query] @ vector), i) for i, vector in known.items() if i != query)[:5]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(row) for row in found} == expected
    assert knn_join.search(whole, whole.filter("false")).count() == 0
    assert knn_join.search(whole.limit(1), whole.limit(1)).count() == 0


def test_graph_search(spark, vectors, monkeypatch):
    monkeypatch.setattr(nn_graph, "GROUP", 60)
    found = nn_graph.search(vectors, vectors.filter("vec_id % 10 < 2"), 5).collect()
    known = {row.vec_id: np.array(row.vector) for row in vectors.filter("vec_id < 900").collect()}
    expected = set()
    for query in (i for i in known if i % 10 < 2):
        best = sorted((float(np.sqrt(((known[query] - vector) ** 2).sum())), i) for i, vector in known.items() if i != query)[:5]
        expected |= {(query, i) for _, i in best}
    assert len(found) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in found} & expected) >= 0.95 * len(expected)
    assert nn_graph.search(vectors.filter("false"), vectors).count() == 0


def test_search_follows_the_graph(spark, monkeypatch):
    """Eight entries among 3,000 vectors: without links, a query would find next to nothing."""
    for name, value in {"GROUP": 300, "NEIGHBOURS": 10, "BACK_LINKS": 10, "ENTRIES": 8, "BEAM": 24, "STEP": 6}.items():
        monkeypatch.setattr(nn_graph, name, value)
    points = np.random.default_rng(7).normal(size=(3000, 5))
    table = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id long, vector array<double>")
    found = nn_graph.search(table, table.filter("vec_id % 50 = 0"), 5).collect()
    assert len(found) == 60 * 5
    apart = np.sqrt(((points[::50, None] - points[None]) ** 2).sum(axis=2))
    nearest = np.argsort(apart, axis=1)[:, 1:6]
    assert np.mean([row.vec_id in nearest[row.query_id // 50] for row in found]) >= 0.9
    assert all(abs(row.score - apart[row.query_id // 50, row.vec_id]) < 1e-9 for row in found)

    def no_links(nodes, folder):
        return spark.createDataFrame([], "u long, v long, distance float")

    monkeypatch.setattr(nn_graph, "build_graph", no_links)
    lost = nn_graph.search(table, table.filter("vec_id % 50 = 0"), 5).collect()
    assert np.mean([row.vec_id in nearest[row.query_id // 50] for row in lost]) < 0.1


def test_graph_settles_from_small_groups(spark, scratch_dir, monkeypatch):
    """The first groups hold a hundredth of the vectors, so the descent has to go on until hardly an edge changes."""
    monkeypatch.setattr(nn_graph, "GROUP", 40)
    monkeypatch.setattr(nn_graph, "NEIGHBOURS", 8)
    points = np.random.default_rng(6).normal(size=(4000, 4))
    codes, scales = nn_graph._packed(points)
    rows = [(i, bytearray(code), float(scale)) for i, (code, scale) in enumerate(zip(codes, scales))]
    spark.createDataFrame(rows, "id long, code binary, scale float").write.parquet(f"{scratch_dir}/nodes")
    edges = nn_graph.build_graph(spark.read.parquet(f"{scratch_dir}/nodes"), scratch_dir).toPandas()
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    nearest = np.argsort(apart, axis=1)[:, :8]
    recall = np.mean([v in nearest[u] for u, v in zip(edges["u"], edges["v"])])
    assert len(edges) == 8 * len(points) and recall >= 0.9
    last = max(Path(scratch_dir).glob("round-*"), key=lambda path: int(path.name.split("-")[1]))
    assert spark.read.parquet(str(last)).filter("new").count() <= 0.002 * len(edges)


def test_only_meetings_with_new_neighbours_are_held(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(nn_graph, "GROUP", 300)
    hold = nn_graph._meetings

    def watched(batches):
        rows = list(batches)
        news = {}
        for batch in rows:
            for place, new in zip(batch["place"], batch["new"]):
                news[place] = news.get(place, False) or new
        assert all(news.values()), "all members of a meeting have met before"
        yield from hold(iter(rows))

    monkeypatch.setattr(nn_graph, "_meetings", watched)
    codes, scales = nn_graph._packed(np.random.default_rng(8).uniform(size=(1200, 3)))
    rows = [(i, bytearray(code), float(scale)) for i, (code, scale) in enumerate(zip(codes, scales))]
    spark.createDataFrame(rows, "id long, code binary, scale float").write.parquet(f"{scratch_dir}/nodes")
    edges = nn_graph.build_graph(spark.read.parquet(f"{scratch_dir}/nodes"), scratch_dir)
    assert edges.count() == 1200 * nn_graph.NEIGHBOURS
