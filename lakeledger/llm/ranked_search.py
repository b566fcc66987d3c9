"""The documents that match each query text best by their terms, found without scoring every document.

A document's score is the sum of an impact for each term that it shares with the query: the rarer the term and the
more often it occurs for the document's length, the higher. All scores are integers, so ties are real.

1. Documents are read once, whole, and leave one segment after another: for each query term its postings, the
   documents that hold it and how often.
2. The segments' totals give each term's weight. Each segment is stored again with impacts, and with the
   intersection lists of the term pairs that queries use: the documents that hold both terms, and the highest joint
   impact. Two rare terms seldom meet, so a pair's highest impact is mostly far below the sum of both terms' own.
3. A query's pairs are ordered by that bound. The pairs whose bounds together stay below the score to beat can't
   lift a document into the result alone, so only the postings of the others give candidates. The bounds of the
   pairs not added yet end each candidate's scoring early, and a segment that can't reach the score isn't read.
4. The score to beat comes from a first search of a share of the segments, and rises as results are found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.session import run_dir

#: Bytes that part terms become spaces, and A to Z small letters; all others stay.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SEGMENT_DOCS = 8192
SEGMENT_WORDS = 8_000_000
#: One in so many segments is searched first, for scores to beat.
FIRST_SHARE = 32
#: Queries searched together hold at most so many bytes of text, which bounds what every task receives of them.
GROUP_BYTES = 16_000_000

POSTINGS = "docs array<long>, lengths array<long>, terms array<int>, places array<int>, counts array<long>, words long"
INDEX = (
    "docs array<long>, terms array<int>, ends array<int>, places array<int>, impacts array<long>, pairs array<int>, "
    "joint array<long>"
)
FOUND = "query int, doc_id long, score long"


def split_terms(text: str | None) -> list[bytes]:
    """A text's terms in order: its longest runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


def write_postings(docs: DataFrame, known: dict[bytes, int], path: str) -> None:
    """Store segments of documents with the places and counts of the ``known`` terms in them."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, terms, sizes, words = [], [], [], [], 0

        def segment() -> pd.DataFrame:
            keys = np.array(terms, np.int64) * len(ids) + np.repeat(np.arange(len(ids)), sizes)
            keys, counts = np.unique(keys, return_counts=True)
            row = [np.array(ids), np.array(lengths), keys // len(ids), keys % len(ids), counts, words]
            return pd.DataFrame([row], columns=["docs", "lengths", "terms", "places", "counts", "words"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = split_terms(text)
                if not found:
                    continue
                held = [known[term] for term in found if term in known]
                ids.append(doc_id)
                lengths.append(len(found))
                terms += held
                sizes.append(len(held))
                words += len(found)
                if len(ids) == SEGMENT_DOCS or len(terms) >= SEGMENT_WORDS:
                    yield segment()
                    ids, lengths, terms, sizes, words = [], [], [], [], 0
        if ids:
            yield segment()

    numbered = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    numbered.mapInPandas(segments, POSTINGS).write.parquet(path)


def _pair_terms(queries: list[list[int]], weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each query's terms in pairs of similar rarity, as numbers into the list of all different pairs.

    An odd term out is paired with itself.
    """
    numbers: dict[tuple[int, int], int] = {}
    paired = []
    for terms in queries:
        ranked = sorted(terms, key=lambda term: (-weights[term], term))
        ranked += ranked[-1:] if len(ranked) % 2 else []
        pairs = zip(ranked[::2], ranked[1::2])
        paired.append(np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs], np.int64))
    return paired, np.array(list(numbers), np.int64).reshape(-1, 2)


def write_index(
    postings: DataFrame, weights: np.ndarray, pairs: np.ndarray, documents: int, words: int, path: str
) -> None:
    """Store each segment with its impacts, and the highest joint impact in the intersection of each of ``pairs``.

    ``pairs`` and ``joint`` of a segment list only pairs of which a document holds a term.
    """

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment in batch.itertuples():
                place, term, count = (np.asarray(x, np.int64) for x in (segment.places, segment.terms, segment.counts))
                damping = 10 + 90 * np.asarray(segment.lengths, np.int64) * documents // words
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[place]))
                present, starts = np.unique(term, return_index=True)
                ends = np.append(starts[1:], len(term))
                row = np.full(len(weights), -1)
                row[present] = np.arange(len(present))
                highest = np.zeros(len(weights), np.int64)
                if len(present):
                    highest[present] = np.maximum.reduceat(impact, starts)
                joint = highest[pairs].max(axis=1) if len(pairs) else np.zeros(0, np.int64)
                both = np.flatnonzero((row[pairs] >= 0).all(axis=1) & (pairs[:, 0] != pairs[:, 1]))
                sizes = np.zeros(len(weights), np.int64)
                sizes[present] = ends - starts
                rarer = np.where(sizes[pairs[both, 0]] <= sizes[pairs[both, 1]], 0, 1)
                a, b = pairs[both, rarer], pairs[both, 1 - rarer]
                of = np.repeat(np.arange(len(both)), sizes[a])
                within = np.arange(len(of)) - np.repeat(np.cumsum(sizes[a]) - sizes[a], sizes[a])
                entry = starts[row[a]][of] + within if len(both) else np.zeros(0, np.int64)
                keys = term * len(segment.docs) + place
                wanted = b[of] * len(segment.docs) + place[entry]
                other = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                meet = keys[other] == wanted if len(of) else np.zeros(0, bool)
                np.maximum.at(joint, both[of[meet]], impact[entry[meet]] + impact[other[meet]])
                used = np.flatnonzero(joint)
                stored = [segment.docs, present, ends, place, impact, used, joint[used]]
                names = ["docs", "terms", "ends", "places", "impacts", "pairs", "joint"]
                yield pd.DataFrame([stored], columns=names)

    postings.drop("words").mapInPandas(indexed, INDEX).write.parquet(path)


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        able = np.flatnonzero(scores >= least)
    else:
        able = np.arange(len(scores))
    return able[np.lexsort((docs[able], -scores[able]))[:k]]


def _searcher(
    queries: list[np.ndarray], pairs: np.ndarray, to_beat: list[int], k: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What finds the best documents of each query among a task's segments."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = list(to_beat)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        bounds = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for segment in batch.itertuples():
                docs = np.asarray(segment.docs)
                ends = np.append(0, segment.ends)
                row = {int(term): i for i, term in enumerate(segment.terms)}
                bounds[:] = 0
                bounds[np.asarray(segment.pairs, np.int64)] = segment.joint

                def postings(pair: int) -> list[tuple[np.ndarray, np.ndarray]]:
                    rows = [row[term] for term in dict.fromkeys(pairs[pair].tolist()) if term in row]
                    spans = [slice(ends[i], ends[i + 1]) for i in rows]
                    return [(segment.places[span], segment.impacts[span]) for span in spans]

                for number, own in enumerate(queries):
                    ranked = own[np.argsort(bounds[own], kind="stable")]
                    below = np.cumsum(bounds[ranked])
                    if not len(ranked) or below[-1] < max(least[number], 1):
                        continue
                    needed = int(np.searchsorted(below, max(least[number], 1)))
                    scores = np.zeros(len(docs), np.int64)
                    for pair in ranked[needed:]:
                        for places, impacts in postings(pair):
                            scores[places] += impacts
                    able = np.flatnonzero(scores)
                    for i in range(needed - 1, -1, -1):
                        able = able[scores[able] + below[i] >= least[number]]
                        for places, impacts in postings(ranked[i]):
                            at = np.minimum(np.searchsorted(places, able), len(places) - 1)
                            held = places[at] == able
                            scores[able[held]] += impacts[at[held]]
                    able = able[scores[able] >= max(least[number], 1)]
                    ids = np.concatenate([best[number][0], docs[able]])
                    sums = np.concatenate([best[number][1], scores[able]])
                    kept = _best(ids, sums, k)
                    best[number] = ids[kept], sums[kept]
                    if len(kept) == k:
                        least[number] = max(least[number], int(sums[kept[-1]]))
        for number, (ids, sums) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": number, "doc_id": ids, "score": sums})

    return search


def _group_queries(queries: DataFrame) -> Iterator[list[tuple]]:
    """The rows of ``queries`` in groups of bounded size."""
    group, size = [], 0
    for row in queries.toLocalIterator():
        group.append((row[0], row[1]))
        size += len(row[1] or "")
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search_group(spark: SparkSession, docs: DataFrame, group: list[tuple], k: int, folder: str) -> DataFrame:
    terms = [list(dict.fromkeys(split_terms(text))) for _, text in group]
    known = {term: number for number, term in enumerate(dict.fromkeys(term for own in terms for term in own))}
    write_postings(docs, known, f"{folder}/postings")
    postings = spark.read.schema(POSTINGS).parquet(f"{folder}/postings")
    documents, words = postings.agg(F.sum(F.size("docs")), F.sum("words")).first()
    holding = np.zeros(len(known), np.int64)
    # One row for each query term, so no more than the group of queries holds.
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    paired, pairs = _pair_terms([[known[term] for term in own] for own in terms], weights)
    write_index(postings, weights, pairs, documents or 0, words or 0, f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")

    def search(segments: DataFrame, to_beat: list[int]) -> DataFrame:
        found = segments.mapInPandas(_searcher(paired, pairs, to_beat, k), FOUND)
        place = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)

    first = search(index.filter(F.pmod(F.xxhash64(F.col("docs")[0]), F.lit(FIRST_SHARE)) == 0), [0] * len(group))
    to_beat = [0] * len(group)
    for number, score in first.filter(F.col("rank") == k).select("query", "score").collect():
        to_beat[number] = score
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], "query int, item_id long")
    return search(index, to_beat).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, query_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above zero for each row of ``queries``, equal scores by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and the text column. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; a query that shares no term with any document has no rows.

    Null, empty and termless texts hold no terms: they match nothing and don't count as documents. A document
    without an id can't be returned and doesn't count either. Repeated documents are ranked one by one, and repeated
    queries answered one by one. Other columns don't matter. Empty tables give an empty result.
    """
    folder = run_dir(spark, "ranked-search")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = queries.select(F.col("item_id").cast("long"), F.col(query_text))
    for number, group in enumerate(_group_queries(rows)):
        found = found.unionByName(_search_group(spark, docs, group, k, f"{folder}/{number}"))
    return found
