"""Profile the fields and value types that occur in a set of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_distinct,
    explode_outer,
    flatten,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    parse_json,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, VariantType

from lodgelake.functions.columns import column
from lodgelake.functions.json_text import parse_json_strict, strip_bom
from lodgelake.operators.frames import union_by_name
from lodgelake.session import configured
from lodgelake.sources.scratch import materialize

# Nesting levels expanded within the tasks of one pass. Deeper values are kept as JSON strings for the next pass.
_LEVELS_PER_PASS = 6
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def profile_json_fields(
    documents: DataFrame, json_col: str, seen_at_col: str
) -> DataFrame:
    """Return one row per `field_path` and `json_type` at any depth, ignoring documents that are not JSON objects.

    Paths have the form `root.page[].pageurl`. Documents are expanded level by level as variants, and only one count
    per document, path and type is shuffled.
    """
    members = parse_json_strict(
        strip_bom(column(json_col)), MapType(StringType(), VariantType())
    )
    with_ids = documents.select(
        monotonically_increasing_id(), column(seen_at_col), members, lit(1)
    )
    pending = with_ids.toDF("document", "seen_at", "members", "found").select(
        "document",
        "seen_at",
        "found",
        explode_outer("members").alias("field_path", "value"),
    )
    pass_results = []
    with configured(
        documents.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        while not pass_results or not pending.isEmpty():
            pass_results.append(materialize(_expand_levels(pending), "json-fields"))
            pending = (
                pass_results[-1]
                .where("rest IS NOT NULL")
                .withColumn("value", parse_json("rest"))
            )
    return (
        union_by_name(pass_results)
        .where("json_type IS NOT NULL")
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("found").alias("occurrences"),
            count_distinct("document").alias("files"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def _expand_levels(df: DataFrame) -> DataFrame:
    """Replace each `value` with its `json_type` and one row per child, for `_LEVELS_PER_PASS` levels."""
    expanded = df.withColumn("json_type", lit(None).cast("string"))
    value, path, members, elements = map(
        col, ("value", "field_path", "members", "elements")
    )

    def build_entry(
        field_path: Column, field_type: Column, field_value: Column
    ) -> Column:
        return struct(
            field_path.alias("field_path"),
            field_type.cast("string").alias("json_type"),
            field_value.alias("value"),
        )

    def build_child(path_suffix: Column, field_value: Column) -> Column:
        return build_entry(
            concat(path, path_suffix),
            lit(None),
            coalesce(field_value, parse_json(lit("null"))),
        )

    scalar_types = map_from_arrays(
        lit(list(_SCALAR_TYPES)), lit(list(_SCALAR_TYPES.values()))
    )
    json_type = (
        when(value.isNull(), col("json_type"))
        .when(members.isNotNull(), "object")
        .when(elements.isNotNull(), "array")
        .otherwise(coalesce(scalar_types[schema_of_variant(value)], lit("number")))
    )
    entry_arrays = array(
        array(build_entry(path, json_type, lit(None).cast("variant"))),
        transform(
            map_entries(members),
            lambda member: build_child(
                concat(lit("."), member["key"]), member["value"]
            ),
        ),
        transform(elements, lambda element: build_child(lit("[]"), element)),
    )
    container_casts = {
        "members": value.try_cast("map<string, variant>"),
        "elements": value.try_cast("array<variant>"),
    }
    for _ in range(_LEVELS_PER_PASS):
        entries = inline(flatten(array_compact(entry_arrays)))
        expanded = expanded.withColumns(container_casts).select(
            "document", "seen_at", "found", entries
        )
    grouped = expanded.groupBy(
        "document", "seen_at", "field_path", "json_type", to_json(value).alias("rest")
    )
    return grouped.agg(F.sum("found").alias("found"))
