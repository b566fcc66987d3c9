"""JSON Lines input and output, the format of every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: StructType,
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON Lines with a fixed schema; no inference pass over the data.

    String fields take JSON numbers and booleans as their text, so account ids
    delivered as numbers keep their digits. With ``corrupt_column`` a line that
    is not a JSON object is kept in that column instead of failing the job.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per row, with every key present.

    Nulls are written as JSON null rather than dropped, and non-ASCII text is
    written as itself (Spark's JSON writer never escapes it). Dates are written
    as yyyy-MM-dd.
    """
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .json(path)
    )
