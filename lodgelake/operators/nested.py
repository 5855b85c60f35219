"""Flatten nested documents into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode_outer,
    inline_outer,
    lit,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lodgelake.functions.columns import column, columns, quoted
from lodgelake.functions.json_text import (
    parse_json_strict,
    quote_numbers,
    with_string_leaves,
)


def unnest(df: DataFrame, *path: str, keep_empty: bool = False) -> DataFrame:
    """Flatten the nested columns along `path`, preserving column order and values.

    Arrays are exploded to one row per element and structs expanded to one column per field, so
    `unnest(documents, "root", "page", "record", "room_type")` returns one row per room. A row
    whose array is null or empty is dropped, unless `keep_empty` retains it with nulls.
    """
    explode = explode_outer if keep_empty else F.explode
    for name in path:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, (ArrayType, StructType)):
            raise TypeError(
                f"{name} is neither a list nor a struct but {dtype.simpleString()}"
            )
        while isinstance(dtype, ArrayType):
            df = _replace(df, name, explode(column(name)).alias(name))
            dtype = dtype.elementType
        if isinstance(dtype, StructType):
            df = _replace(df, name, col(f"{quoted(name)}.*"))
    return df


def unnested_count(
    schema: StructType, path: Sequence[str], filled: str | None = None
) -> Column:
    """Count the rows `unnest` would produce per input row, optionally only those where column `filled` is non-null."""

    def count_rows(
        fields: dict[str, tuple[Column, DataType]], remaining_path: Sequence[str]
    ) -> Column:
        if not remaining_path:
            return (
                lit(1) if filled is None else fields[filled][0].isNotNull().cast("int")
            )
        value, dtype = fields[remaining_path[0]]
        if isinstance(dtype, ArrayType):

            def add_element_count(acc: Column, element: Column) -> Column:
                return acc + count_rows(
                    fields | {remaining_path[0]: (element, dtype.elementType)},
                    remaining_path,
                )

            return coalesce(
                aggregate(value, lit(0).cast("bigint"), add_element_count), lit(0)
            )
        children = dtype if isinstance(dtype, StructType) else []
        return count_rows(
            fields
            | {child.name: (value[child.name], child.dataType) for child in children},
            remaining_path[1:],
        )

    return count_rows(
        {field.name: (column(field.name), field.dataType) for field in schema}, path
    )


def unnest_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Replace a column of JSON objects with the fields of `schema`, as strings. Invalid JSON yields nulls."""
    parsed = parse_json_strict(
        quote_numbers(column(json_col)), with_string_leaves(schema)
    )
    # The generator blocks predicate pushdown, which would parse the JSON again for each filter.
    return _replace(df, json_col, inline_outer(array(parsed)))


def _replace(df: DataFrame, name: str, replacement: Column) -> DataFrame:
    position = df.columns.index(name)
    return df.select(
        *columns(df.columns[:position]),
        replacement,
        *columns(df.columns[position + 1 :]),
    )
