"""Cast columns to their declared types. Values that cannot be converted become null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    map_from_entries,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lodgelake.functions.columns import all_of, column
from lodgelake.functions.dates import as_utc_instant, utc_date
from lodgelake.functions.parsing import (
    DATE_PATTERN,
    TIMESTAMP_PATTERN,
    parse_date,
    parse_instant,
    parse_real,
    parse_whole,
)

UNREADABLE_VALUES = "unreadable_values"

# Maps a column name to its (regex, replacement) pairs.
Rewrites = Mapping[str, Sequence[tuple[str, str]]]


def conform(
    df: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast the columns whose type differs from `schema`, leaving the others unchanged.

    `patterns` sets the datetime pattern for columns that do not use the crawler's format.
    """
    conversions = _build_conversions(df, schema, patterns or {})
    return df.withColumns(conversions) if conversions else df


def conform_nested(
    field: StructField,
    nested_names: Sequence[str],
    schema: StructType,
    patterns: Mapping[str, str],
) -> Column:
    """Cast a column as `conform` does, recursing into the structs and arrays listed in `nested_names`."""
    target_types = {target_field.name: target_field.dataType for target_field in schema}

    def convert(value: Column, name: str, dtype: DataType) -> Column:
        if name in nested_names and isinstance(dtype, ArrayType):
            return transform(
                value, lambda element: convert(element, name, dtype.elementType)
            )
        if name in nested_names and isinstance(dtype, StructType):
            children = [
                convert(value[child.name], child.name, child.dataType).alias(child.name)
                for child in dtype
            ]
            return when(value.isNotNull(), struct(children))
        return (
            value
            if target_types.get(name, dtype) == dtype
            else _convert(value, dtype, target_types[name], patterns.get(name))
        )

    return convert(column(field.name), field.name, field.dataType)


def is_readable(
    df: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> Column:
    """Return a predicate that is true when `conform` can convert every non-null value in the row."""
    conversions = _build_conversions(df, schema, patterns or {})
    return all_of(
        column(name).isNull() | value.isNotNull() for name, value in conversions.items()
    )


def mark_unreadable(
    df: DataFrame, schema: StructType, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `unreadable_values`, a map from column name to raw string for values that `conform` cannot convert."""
    cast_failures = [
        when(
            column(name).isNotNull() & value.isNull(),
            struct(lit(name), column(name).cast("string")),
        )
        for name, value in _build_conversions(df, schema, patterns or {}).items()
    ]
    entries = array_compact(array(*cast_failures)).cast(
        "array<struct<key: string, value: string>>"
    )
    return df.withColumn(UNREADABLE_VALUES, map_from_entries(entries))


def apply_rewrites(df: DataFrame, rewrites: Rewrites) -> DataFrame:
    """Apply each string column's regex replacements in order, normalizing other formats for `conform`."""
    exprs = {name: column(name) for name in rewrites}
    for name, rules in rewrites.items():
        for pattern, replacement in rules:
            exprs[name] = regexp_replace(exprs[name], pattern, replacement)
    return df.withColumns(exprs) if exprs else df


def _build_conversions(
    df: DataFrame, schema: StructType, patterns: Mapping[str, str]
) -> dict[str, Column]:
    target_types = {field.name: field.dataType for field in schema}
    return {
        field.name: _convert(
            column(field.name),
            field.dataType,
            target_types[field.name],
            patterns.get(field.name),
        )
        for field in df.schema
        if target_types.get(field.name, field.dataType) != field.dataType
    }


def _convert(
    value: Column, source_type: DataType, target_type: DataType, pattern: str | None
) -> Column:
    match source_type, target_type:
        case StringType(), IntegralType():
            return parse_whole(value, target_type)
        case StringType(), FractionalType():
            return parse_real(value, target_type)
        case StringType(), DateType():
            return parse_date(value, pattern or DATE_PATTERN)
        case StringType(), TimestampType():
            return parse_instant(value, pattern or TIMESTAMP_PATTERN)
        case TimestampNTZType() | DateType(), TimestampType():
            return as_utc_instant(value)
        case TimestampType(), DateType():
            return utc_date(value)
    return value.try_cast(target_type)
