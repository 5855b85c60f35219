"""128-bit row fingerprints, so counting duplicates shuffles 16 bytes per row instead of the full row.

Equal rows have equal fingerprints: null equals null, NaN equals NaN and -0.0 equals 0.0. The probability
of any collision among a trillion distinct rows is about 1 in 10**14. Fingerprints are used for counts
in reports; deduplication compares the actual rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    map_keys,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from lodgelake.functions.columns import column


def fingerprint(
    fields: Iterable[StructField], prefix: str = "row"
) -> dict[str, Column]:
    """Hash the fields, including nested values, into two 64-bit columns: `<prefix>_high` and `<prefix>_low`."""
    hash_inputs = [
        expr
        for field in fields
        for expr in _hash_inputs(column(field.name), field.dataType)
    ]
    return {
        f"{prefix}_{suffix}": xxhash64(lit(seed), *hash_inputs)
        for seed, suffix in enumerate(("high", "low"))
    }


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs with explicit null flags and array sizes, as Spark's hash ignores nulls and array boundaries."""
    match data_type:
        case ArrayType():
            elements = transform(
                value,
                lambda element: struct(*_hash_inputs(element, data_type.elementType)),
            )
            exprs = [array_size(value), elements]
        case StructType():
            exprs = [
                expr
                for field in data_type
                for expr in _hash_inputs(value[field.name], field.dataType)
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            keys = sort_array(map_keys(value))
            entries = transform(
                keys, lambda key: struct(key.alias("key"), value[key].alias("value"))
            )
            exprs = _hash_inputs(entries, ArrayType(entry_type))
        case VariantType():
            exprs = [to_json(value)]
        case _:
            exprs = [value]
    return [value.isNull(), *exprs]
