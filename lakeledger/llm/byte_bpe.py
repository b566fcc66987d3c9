"""Byte-level byte-pair encoding and decoding of whole texts by a file of ranked pieces.

Encoding splits a text into words, and folds the ranked merges over the bytes of each distinct word: the
adjacent pair whose joined bytes have the lowest rank becomes one piece, until no joined pair has a rank.
Words are cut out inside chunks (a run of white space and the characters after it), which no word can
straddle; a worker encodes a recurring chunk or word once. Decoding concatenates the pieces' bytes.

Both are column functions that run in Arrow batches, without a shuffle: an executor that is lost costs only
its own tasks.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.text_cache import WordCache, id_lists

#: How texts fall into words, as published with the vocabulary.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK_PATTERN = rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

#: Bytes above which a heap of merges is faster than looking through all of them.
LONG_WORD = 300


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file: one base64 piece and its rank a line."""
    lines = spark.read.text(path).collect()  # a vocabulary, whose size no corpus changes
    return "\n".join(row.value for row in lines).encode()


@lru_cache(maxsize=2)
def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines())}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_word`` with the open merges in a heap, so that a passage without blanks takes no quadratic time."""
    ends = list(range(1, len(word) + 1))  # of the piece that starts here; 0 if none does
    before = list(range(-1, len(word) - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has changed since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heappush(heap, (rank, before[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of the pieces that the ranked merges leave of one word."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return merge_long_word(word, ranks)
    none = len(ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    joined = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while joined and (lowest := min(joined)) != none:
        at = joined.index(lowest)
        parts[at] += parts.pop(at + 1)
        del joined[at]
        if at:
            joined[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(joined):
            joined[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


@lru_cache(maxsize=2)
def _chunk_ids(rank_file: bytes, word_pattern: str) -> WordCache:
    ranks = _ranks(rank_file)
    split = regex.compile(word_pattern).findall
    words = WordCache(lambda word: array("i", merge_word(word.encode(), ranks)).tobytes())
    return WordCache(lambda chunk: b"".join(map(words.__getitem__, split(chunk))))


def encode(text: Column, rank_file: bytes, word_pattern: str = WORD_PATTERN) -> Column:
    """Token ids of a text column, as ``array<int>``; special tokens get no ids of their own.

    A null or empty text gives an empty array. ``word_pattern`` may not match white space after any other
    character, which holds for the published patterns of byte-level vocabularies.
    """
    chunks = re.compile(CHUNK_PATTERN)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _chunk_ids(rank_file, word_pattern).__getitem__
        return id_lists(b"".join(map(ids, chunks.findall(text or ""))) for text in texts.to_pylist())

    return F.arrow_udf(encode_batch, "array<int>")(text)


def decode(token_ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null for null. An id outside the vocabulary is an error."""

    def decode_batch(rows: pa.Array) -> pa.Array:
        ranks = _ranks(rank_file)
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        offsets = rows.offsets.to_numpy()
        ids = rows.values.to_numpy(zero_copy_only=False)
        known = rows.is_valid().to_pylist()
        return pa.array(
            [
                b"".join(map(pieces.__getitem__, ids[start:end].tolist())) if there else None
                for start, end, there in zip(offsets, offsets[1:], known)
            ],
            pa.binary(),
        )

    return F.arrow_udf(decode_batch, "binary")(token_ids)
