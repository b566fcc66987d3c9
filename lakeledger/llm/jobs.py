"""The operators of this subpackage applied to the stored tables, as ``job(spark, root)``.

``root`` holds ``documents.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. Tokenizer files are looked up in the folder
``tokenizer_dir``, by default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import (
    byte_bpe,
    knn_join,
    language,
    nn_graph,
    packing,
    pseudonyms,
    quality_rules,
    ranked_search,
    secret_scan,
    sharding,
    simhash,
    text_cache,
    token_file,
    vectors,
    word_bpe,
)
from lakeledger.session import run_dir
from lakeledger.sources.tables import read_source

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return f"{folder if ':' in folder else f'file://{folder}'}/{name}"


def _word_encoder(
    spark: SparkSession, tokenizer_dir: str | None, end_id: int, cache_bytes: int = text_cache.MAX_BYTES
) -> Callable[[], Callable[[str | None], bytes]]:
    """What a task calls for a function from a text to its ids, ``end_id`` last."""
    tokenizer = word_bpe.read_tokenizer_file(spark, _tokenizer_path(tokenizer_dir, WORD_BPE_FILE))
    end = end_id.to_bytes(4, "little")

    def make_encoder() -> Callable[[str | None], bytes]:
        encode = word_bpe.word_tokenizer(tokenizer, cache_bytes).encode
        return lambda text: encode(text) + end

    return make_encoder


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
    length: int = 2048,
    cache_bytes: int = text_cache.MAX_BYTES,
) -> DataFrame:
    """Pack the token ids of ``docs``, each document's followed by ``end_id``, into training sequences.

    ``cache_bytes`` bounds what a worker remembers of words it has encoded: less memory costs more time.
    """
    return packing.pack(spark, docs, _word_encoder(spark, tokenizer_dir, end_id, cache_bytes), length)


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document by the byte-level vocabulary, and what they decode to, as digests.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256`` the decoded bytes. It shows
    that a corpus encodes as expected and comes back unchanged, without storing either.
    """
    ranks = byte_bpe.read_rank_file(spark, _tokenizer_path(tokenizer_dir, BYTE_BPE_FILE))
    ids = read_source(spark, root, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_file_offsets(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write every document's token ids and ``end_id`` to a token file, and read the file back.

    Returns where each document lies in the whole id array, and the CRC-32 of its ids as little-endian unsigned
    32-bit integers.
    """
    path = f"{run_dir(spark, 'token-file')}/segments"
    encoder = _word_encoder(spark, tokenizer_dir, end_id)
    token_file.write_token_file(read_source(spark, root, "documents"), path, encoder)
    return token_file.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    return simhash.near_duplicates(spark, read_source(spark, root, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_assignment(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document by its id alone, and its shard once one more is appended.

    ``size`` is the text's UTF-8 bytes and 8 more, ``text_crc32`` its checksum: what a writer of shard files
    needs to lay them out and check them. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_source(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def pseudonymized_documents(spark: SparkSession, root: str, key: str = "example key") -> DataFrame:
    """Every document's whole text with personal values put as pseudonyms, and how many of each kind it had.

    Pass a secret ``key`` of your own for data that leaves the company; one key links values across tables.
    """
    return pseudonyms.pseudonymize(read_source(spark, root, "documents").select("doc_id", "text"), key)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts of the known forms, a digest of their positions, and all spans.

    A span is written ``kind:start:end``; ``base_sha256`` covers those of the known forms, joined by commas.
    """

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = read_source(spark, root, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != secret_scan.RANDOM_KIND)
    return found.select(
        "doc_id", *map(count, secret_scan.KNOWN_FORMS), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("found")).alias("spans")
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of the labelled ones.

    ``held_out`` marks the documents, a quarter by the checksum of their ids, whose labels the model never saw:
    comparing ``lang_pred`` with their labels measures how good it is.
    """
    docs = read_source(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which piece of which document lies where in the packed sequences, with the CRC-32 of its ids."""
    pieces = pack_documents(spark, read_source(spark, root, "documents"), tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def highest_products(spark: SparkSession, root: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for every ``every``-th one, exactly.

    Components are compared in steps of 1/1024, so scores are integers and ties are real.
    """
    stored = read_source(spark, root, "embeddings").filter(vectors.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    data = stored.select("vec_id", steps.alias("vector"))
    return knn_join.search(data.filter(F.col("vec_id") % every == 0), data, k)


def nearest_embeddings(spark: SparkSession, root: str, every: int = 100, k: int = 10) -> DataFrame:
    """About the ``k`` embeddings nearest to every ``every``-th one, found in a neighbour graph of them all."""
    data = read_source(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nn_graph.search(data, data.filter(F.col("vec_id") % every == 0), k)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    return quality_rules.apply_rules(spark, read_source(spark, root, "documents"))


def best_matches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each benchmark item best by their terms, to find where it leaked into."""
    return ranked_search.search(spark, read_source(spark, root, "documents"), read_source(spark, root, "benchmark"), k=k)
