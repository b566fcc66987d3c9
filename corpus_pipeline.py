"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes what its predecessor kept, is written as Parquet and read again, so a lost executor costs no
earlier stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import jobs, language, secret_scan, simhash
from lakeledger.session import run_dir
from lakeledger.sources.tables import read_source

PACKING_CACHE_BYTES = 50_000_000


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's ``lang`` to the predicted language; those without a language go.

    Documents that have none are null, empty, or hold no letter. If no document is labelled, there is no language to
    predict: those with a letter stay as they are.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", language.predict_language(F.col("text"), model)["lang"])
    return found.filter(F.col("lang") != language.UNDETERMINED).select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Documents are told apart by their row, not by ``doc_id``, so repeated and null ids neither save nor cost one.
    """
    stored = f"{run_dir(spark, 'near-duplicates')}/numbered"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    groups = simhash.near_duplicates(spark, numbered.select(F.col("__row").alias("doc_id"), "text"))
    later = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("__row"))
    return numbered.join(later, "__row", "left_anti").select(*docs.columns)


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets inside the texts; every document stays, with ``n_chars`` brought up to date."""
    found = docs.withColumn("__secrets", secret_scan.find_secrets(F.col("text")))
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("__secrets"))).drop("__secrets")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked.select(*docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences: one row for each piece, with its token ids.

    Executors still hold what earlier stages left, so the tokenizer remembers fewer words than in a job of its own.
    """
    return jobs.pack_documents(spark, docs, cache_bytes=PACKING_CACHE_BYTES)


STAGES = [
    ("language", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one made."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
