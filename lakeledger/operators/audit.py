"""Schema documents: validation and the checks they declare but nothing enforced.

A schema document is stored as rows of ``schema_columns``: one row per
declared column with its semantic type, key role and reference. The documents
are configuration (a handful of rows), so the audit reads them on the driver
to decide which checks to run; the checks themselves are Spark aggregations
and anti-joins over the full tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Semantic types a schema document may use.
SUPPORTED_SDTYPES = ("id", "text", "email", "datetime", "categorical", "numerical", "boolean", "integer")


def document_problems(schema_columns: DataFrame) -> DataFrame:
    """Validate every document: it needs columns, and every column a supported type.

    One row per document: ``valid``, and for the first problem in ordinal
    order its ``error_kind`` (``no_columns``, ``missing_sdtype`` or
    ``unsupported_sdtype``; type names are case-sensitive) and ``error_column``.
    """
    kind = (
        F.when(F.col("sdtype").isNull(), F.lit("missing_sdtype"))
        .when(~F.col("sdtype").isin(*SUPPORTED_SDTYPES), F.lit("unsupported_sdtype"))
    )
    declared = F.col("column_name").isNotNull()
    per_doc = schema_columns.groupBy("doc_name").agg(
        F.count_if(declared).alias("columns"),
        F.min(
            F.when(declared & kind.isNotNull(), F.struct(F.col("ordinal"), kind.alias("kind"), F.col("column_name")))
        ).alias("first"),
    )
    no_columns = F.col("columns") == 0
    return per_doc.select(
        "doc_name",
        (~no_columns & F.col("first").isNull()).alias("valid"),
        F.when(no_columns, F.lit("no_columns")).otherwise(F.col("first.kind")).alias("error_kind"),
        F.when(no_columns, F.lit(None).cast("string")).otherwise(F.col("first.column_name")).alias("error_column"),
    )


@dataclass
class ColumnSpec:
    name: str
    sdtype: str | None
    key_role: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None


@dataclass
class DocumentSpec:
    name: str
    columns: list[ColumnSpec] = field(default_factory=list)

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.key_role in ("primary", "alternate")]


def load_documents(schema_columns: DataFrame, names: list[str]) -> dict[str, DocumentSpec]:
    """Read the named documents (a few dozen rows of configuration) into specs, columns in ordinal order."""
    rows = (
        schema_columns.filter(F.col("doc_name").isin(*names) & F.col("column_name").isNotNull())
        .dropDuplicates(["doc_name", "ordinal"])
        .orderBy("doc_name", "ordinal")
        .collect()
    )
    docs = {n: DocumentSpec(n) for n in names}
    for r in rows:
        docs[r.doc_name].columns.append(
            ColumnSpec(r.column_name, r.sdtype, r.key_role, r.ref_table, r.ref_column)
        )
    return docs


def _rule(doc: str, rule: str, column: str, violations) -> DataFrame:
    return violations.select(
        F.lit(doc).alias("doc_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("violations").cast("long"),
    )


def audit_table(
    spark: SparkSession,
    doc: DocumentSpec,
    table: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Check ``table`` against ``doc``: missing columns, null and duplicate keys, orphan references.

    ``parents`` maps referenced table names to their DataFrames. One row per
    applicable (rule, column), zeros included. Null counts for all keys come
    from one aggregate pass, duplicate counts for all keys from one grouped
    pass over (key, value) pairs, and each reference check counts rows per
    referenced value first, so a hot value reaches its anti-join as one row.
    """
    present = set(table.columns)
    parts = []
    missing = [(c.name, 0 if c.name in present else 1) for c in doc.columns]
    parts.append(
        spark.createDataFrame(missing, "column_name string, violations long").select(
            F.lit(doc.name).alias("doc_name"), F.lit("missing_column").alias("rule"), "column_name", "violations"
        )
    )
    keys = [k for k in doc.keys if k in present]
    if keys:
        nulls = table.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
        stacked = ", ".join(f"'{k}', `{k}`" for k in keys)
        parts.append(
            nulls.selectExpr(f"stack({len(keys)}, {stacked}) as (column_name, violations)").select(
                F.lit(doc.name).alias("doc_name"), F.lit("null_key").alias("rule"), "column_name",
                F.col("violations").cast("long"),
            )
        )
    if keys:
        # All keys in one pass: each row contributes one (key column, value) pair per key.
        pairs = table.select(
            F.explode(
                F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).cast("string").alias("value")) for k in keys])
            ).alias("kv")
        ).select("kv.*").filter(F.col("value").isNotNull())
        repeated = (
            pairs.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .groupBy("column_name")
            .agg(F.sum("n").alias("violations"))
        )
        every_key = spark.createDataFrame([(k,) for k in keys], "column_name string")
        parts.append(
            every_key.join(repeated, on="column_name", how="left").select(
                F.lit(doc.name).alias("doc_name"), F.lit("duplicate_key").alias("rule"), "column_name",
                F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            )
        )
    for c in doc.columns:
        if not (c.ref_table and c.ref_column) or c.name not in present:
            continue
        parent = parents[c.ref_table]
        targets = parent.select(F.col(c.ref_column).alias("__ref")).filter(F.col("__ref").isNotNull())
        orphans = (
            table.select(F.col(c.name).alias("__ref"))
            .filter(F.col("__ref").isNotNull())
            .groupBy("__ref")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(targets.distinct(), on="__ref", how="left_anti")
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
        )
        parts.append(_rule(doc.name, "orphan_reference", c.name, orphans))
    return reduce(DataFrame.unionByName, parts)


def schema_drift(objects: DataFrame, schema_columns: DataFrame) -> DataFrame:
    """Which fields and JSON types delivered objects hold, against the schema document of their table's name.

    ``objects`` has ``table_name`` and ``types`` (see ``parse.typed_objects``). One row per table, field and type with its
    number of objects, ``lines``; the type is ``missing`` where objects lack the field. ``declared`` tells whether the
    document lists the field, null if there is no such document.
    """
    name = ["table_name", "field"]
    counted = objects.groupBy("table_name").agg(F.count(F.lit(1)).alias("objects"))
    found = (
        objects.select("table_name", F.inline("types"))
        .groupBy("table_name", "field", F.col("type").alias("json_type"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    documents = schema_columns.select(F.col("doc_name").alias("table_name"), F.col("column_name").alias("field"))
    columns = documents.filter("field is not null").distinct().withColumn("listed", F.lit(True))
    held = found.groupBy(*name).agg(F.sum("lines").alias("held")).join(columns, name, "full")
    missing = held.join(counted, "table_name").select(
        *name, F.lit("missing").alias("json_type"), (F.col("objects") - F.coalesce("held", F.lit(0))).alias("lines")
    )
    known = documents.select("table_name").distinct().withColumn("known", F.lit(True))
    rows = found.unionByName(missing.filter("lines > 0")).join(columns, name, "left").join(known, "table_name", "left")
    declared = F.when(F.col("known"), F.coalesce("listed", F.lit(False)))
    return rows.select(*name, "json_type", "lines", declared.alias("declared"))
