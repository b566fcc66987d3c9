"""Streaming ledger jobs: cleansing, de-duplication, hourly volumes and gold enrichment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.cleanse import clean_transactions
from lakeledger.operators.enrich import build_gold
from lakeledger.operators.merge import DELIVERY_DATE, delivery_date, earliest_per_key
from lakeledger.schemas import GOLD, PARTITION_COLUMNS, SILVER, bronze
from lakeledger.sources.parquet import read_partitioned, write_partitioned
from lakeledger.streaming.common import file_stream, run_to_end

BRONZE_TRANSACTION_FILES = bronze("transaction", with_file=True)


def silver_legs_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze transaction files as they arrive, cleaned to silver (``delivery_file`` carried)."""
    raw = file_stream(spark, source, BRONZE_TRANSACTION_FILES, max_files_per_trigger=max_files_per_trigger)
    return clean_transactions(raw, keep=("delivery_file",))


def stream_transaction_silver(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean bronze legs as files arrive and append them to silver Parquet partitioned by year and month.

    The file sink records every committed batch in its metadata log, so a
    restart from ``checkpoint`` neither loses nor repeats a row.
    """
    legs = silver_legs_stream(spark, source, max_files_per_trigger).drop("delivery_file")
    writer = legs.writeStream.format("parquet").outputMode("append").partitionBy(*PARTITION_COLUMNS).option("path", out)
    run_to_end(writer, checkpoint)
    return read_partitioned(spark, out, SILVER["transaction"])


def _written_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """Ids that batches before ``batch_id`` wrote; None before the first write."""
    try:
        return spark.read.schema("transaction_id string, batch_id long").parquet(out).filter(F.col("batch_id") < batch_id)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_dedup_legs(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = 100
) -> DataFrame:
    """Append each transaction id once, from the earliest delivery that carries it.

    Delivery files are read oldest first, so a later batch never holds an
    earlier delivery. Each batch is reduced to the earliest delivery's row per
    id; ids that earlier batches wrote are left out, however long ago that was.
    A batch writes to its own folder ``batch_id=<n>``, which a retry replaces,
    so a restart writes no id twice.
    """
    legs = silver_legs_stream(spark, source, max_files_per_trigger)
    schema = SILVER["transaction"]
    columns = schema.fieldNames()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn(DELIVERY_DATE, delivery_date())
        first = earliest_per_key(dated, "transaction_id", columns).select(*columns)
        before = _written_before(spark, out, batch_id)
        if before is not None:
            first = first.join(before, "transaction_id", "left_anti").select(*columns)
        first.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_to_end(legs.writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.schema(schema).parquet(out).select(*columns)


HOURLY_SCHEMA = "window_start timestamp_ntz, direction string, legs long, amount_sum long, batch_id long"


def hourly_volume(legs: DataFrame) -> DataFrame:
    """Legs and amounts per hour of request time and direction; legs without a time are skipped."""
    return (
        legs.filter(F.col("request_time").isNotNull())
        .groupBy(F.window("request_time", "1 hour").alias("w"), "direction")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("sender_amount").cast("long").alias("amount_sum"))
        .select(F.col("w.start").alias("window_start"), "direction", "legs", "amount_sum")
    )


def latest_hourly(spark: SparkSession, out: str) -> DataFrame:
    """The current value of every window: its row from the latest batch that updated it."""
    updates = spark.read.schema(HOURLY_SCHEMA).parquet(out)
    best = F.max(F.struct("batch_id", "legs", "amount_sum"))
    return updates.groupBy("window_start", "direction").agg(best.alias("b")).select(
        "window_start", "direction", F.col("b.legs").alias("legs"), F.col("b.amount_sum").alias("amount_sum")
    )


def stream_hourly_volume(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running hourly leg counts and amounts per direction, updated by late legs too.

    No watermark closes a window, so a leg that arrives months late still
    updates its hour; the state is one row per hour and direction, small at
    any volume. Each batch's updated rows are written to ``batch_id=<n>``
    (replaced if the batch is retried) and the current table is the latest
    row per window.
    """
    legs = silver_legs_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )

    writer = hourly_volume(legs).writeStream.outputMode("update").foreachBatch(write_batch)
    run_to_end(writer, checkpoint)
    return latest_hourly(spark, out)


def stream_gold_enrichment(
    spark: SparkSession,
    source: str,
    dimensions: Callable[[], tuple[DataFrame, DataFrame]],
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich legs as they arrive against the current silver accounts and customers; append to gold.

    ``dimensions`` returns the silver accounts and customers. It is called for
    every batch, so a running stream sees files that were added meanwhile. A
    batch writes to its own folder ``batch_id=<n>``, which a retry replaces.
    """
    legs = silver_legs_stream(spark, source, max_files_per_trigger).drop("delivery_file")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        account, customer = dimensions()
        write_partitioned(build_gold(batch, account, customer), f"{out}/batch_id={batch_id}")

    run_to_end(legs.writeStream.foreachBatch(write_batch), checkpoint)
    return read_partitioned(spark, out, GOLD).select(*GOLD.fieldNames())


# Reference SQL (DuckDB dialect) for the final hourly table over the bronze legs.
def _hourly_sql() -> str:
    from lakeledger.plans.silver import TRANSACTION_SILVER_SQL

    return f"""
SELECT date_trunc('hour', request_time) AS window_start, direction, count(*) AS legs,
       sum(sender_amount)::BIGINT AS amount_sum
FROM ({TRANSACTION_SILVER_SQL}) WHERE request_time IS NOT NULL GROUP BY 1, 2
"""


HOURLY_VOLUME_SQL = _hourly_sql()
