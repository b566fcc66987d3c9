"""Registering stored tables in Spark's catalog by database and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    partition_columns: tuple[str, ...] = ("year", "month"),
    fmt: str = "parquet",
    database_location: str | None = None,
) -> None:
    """Register the partitioned folder at ``location`` as ``database.table`` and discover its partitions.

    SQL DDL is used because ``catalog.createTable`` with an explicit schema
    makes an unpartitioned table. Dropping and recreating the entry touches
    only catalog metadata: the table is external, so no file is removed.
    Database names take letters, digits and underscores only. A new database
    is created at ``database_location`` when given, otherwise in the session's
    warehouse folder.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_columns)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.sql(
        f"CREATE TABLE `{database}`.`{table}` ({columns}) USING {fmt} "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(f"{database}.{table}")


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole catalog table, partition columns included."""
    return spark.table(f"`{database}`.`{table}`")
