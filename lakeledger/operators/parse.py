"""Parse landed JSON Lines into the fixed bronze record layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lakeledger.schemas import RECORDS

CORRUPT_COLUMN = "corrupt_line"


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The parser's own limit on nested values.
MAX_DEPTH = 1000


def is_one_object(line: Column) -> Column:
    """Whether ``line`` is exactly one JSON object.

    Spark's parser stops after the first value, so text after it goes unseen. Set into an array, the line must
    give one element; set into an object, it can't close the array early.
    """
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", STRICT)
    field = F.from_json(F.concat(F.lit('{"r":'), line, F.lit("}")), "struct<r:map<string,string>>", STRICT)
    one = (F.size(items) == 1) & items[0].isNotNull() & field["r"].isNotNull()
    return F.coalesce(line.rlike(r"\A\s*\{[\s\S]*\}\s*\z") & one, F.lit(False))


def _written_values(line: Column) -> Column:
    """How each top-level value of a JSON object is written, in order: "" for strings, "o" and "a" for objects and arrays.

    Strings are emptied first, so that what is left is punctuation, numbers and words; then nested values shrink to
    one letter, the innermost first.
    """
    unescaped = F.regexp_replace(line, r"(?s)\\.", "__")
    bare = F.regexp_replace(unescaped, r'"[^"]*+"(\s*+:)?', "$1")
    inside = F.regexp_replace(bare, r"\A\s*+\{|\}\s*+\z", "")

    def shrink(text: Column, _: Column) -> Column:
        objects = F.regexp_replace(text, r"\{[^{}\[\]]*+\}", "o")
        return F.when(text.rlike(r"[{\[]"), F.regexp_replace(objects, r"\[[^{}\[\]]*+\]", "a")).otherwise(text)

    depth = F.least(F.regexp_count(inside, F.lit(r"[{\[]")), F.lit(MAX_DEPTH))
    flat = F.when(depth > 0, F.aggregate(F.sequence(F.lit(1), depth), inside, shrink)).otherwise(inside)
    return F.split(F.regexp_replace(flat, r"[\s:]+", ""), ",")


def top_level_fields(line: Column) -> Column:
    """The fields of a JSON object in order: ``key``, ``value`` as text, and ``written`` (see ``_written_values``).

    The parser rewrites numbers (``1.10`` becomes ``1.1``); ``written`` has them as they were sent. Keys inside
    nested values don't appear, repeated keys appear each time.
    """
    entries = F.map_entries(F.from_json(line, "map<string,string>", STRICT))
    bound = F.transform(  # both arrays are computed once, not once for each field
        F.array(F.struct(entries.alias("entries"), _written_values(line).alias("written"))),
        lambda both: F.transform(
            both["entries"],
            lambda entry, i: F.struct(entry["key"].alias("key"), entry["value"].alias("value"), both["written"][i].alias("written")),
        ),
    )
    return bound[0]


def json_type(written: Column, value: Column) -> Column:
    """The JSON type of a top-level value; a number without fraction or exponent is an ``integer``."""
    return (
        F.when(value.isNull(), "null")
        .when(written == "", "string")
        .when(written == "o", "object")
        .when(written == "a", "array")
        .when(written.isin("true", "false"), "boolean")
        .when(written.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def _field(fields: Column, field: StructField) -> Column:
    """One field's value, the last if its key is repeated. A number keeps the digits it was written with."""
    found = F.try_element_at(F.filter(fields, lambda entry: entry["key"] == field.name), F.lit(-1))
    written = found["written"]
    if field.dataType == StringType():
        return F.when(written.rlike(r"\A-?[0-9]"), written).otherwise(found["value"])
    return F.when(written.rlike(r"\A-?[0-9]+\z"), written.try_cast(field.dataType))


def parse_records(landed: DataFrame, table: str) -> DataFrame:
    """One row per non-blank landed line of ``table``, its fields parsed by key.

    The layout is fixed (no inference). Text fields take JSON strings as they
    are and JSON numbers or booleans as their text, so an account id sent as a
    number keeps its digits and a boolean status becomes "true"/"false".
    Number fields take JSON integers; anything else leaves that field alone
    null. Missing keys and nulls give null, unknown keys and
    those of nested objects are ignored. A line
    that is not one JSON object gives null fields and is kept whole in
    ``corrupt_line``.
    Columns: ``dest_key``, ``line_no``, the record fields, ``year``, ``month``, ``corrupt_line``.
    """
    record = RECORDS[table]
    parsed = (
        landed.filter((F.col("table_name") == table) & ~F.col("line").rlike(r"\A\s*\z"))
        .withColumn("__ok", is_one_object(F.col("line")))
        .withColumn("__fields", F.when(F.col("__ok"), top_level_fields(F.col("line"))))
    )
    fields = [_field(F.col("__fields"), field).alias(field.name) for field in record.fields]
    return parsed.select(
        "dest_key", "line_no", *fields, "year", "month", F.when(~F.col("__ok"), F.col("line")).alias(CORRUPT_COLUMN)
    )



def typed_objects(landed: DataFrame) -> DataFrame:
    """The landed lines that are one JSON object: ``table_name`` and ``types``, each field once with its JSON type.

    If an object repeats a key, its last value counts.
    """
    fields = F.transform(
        top_level_fields(F.col("line")),
        lambda entry, i: F.struct(entry["key"].alias("field"), i.alias("at"), json_type(entry["written"], entry["value"]).alias("type")),
    )
    last = F.transform(  # sorted once; a field counts where the next one has another key
        F.array(F.sort_array(fields)),
        lambda by_key: F.filter(by_key, lambda entry, i: ~F.coalesce(F.get(by_key, i + 1)["field"] == entry["field"], F.lit(False))),
    )
    return landed.filter(is_one_object(F.col("line"))).select("table_name", last[0].alias("types"))
