"""Strict JSON parsing on top of `from_json`, which otherwise ignores trailing text after the first value.

Spark's parser rejects values nested more than 1,000 levels deep, so they are treated as invalid here too.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# From the end of the previous match, capture everything before the next unquoted number, then the number itself.
_NEXT_NUMBER = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)"""
    r"""(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[ \t\r\n]*+(?:[,\]}]|\z))"""
)


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one valid JSON value matching `schema`."""
    # Wrap the text in an envelope so truncated or trailing content causes a syntax error before the `seal` field.
    # That field is a checksum of the text, which prevents the input from closing the envelope itself.
    envelope_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add("seal", LongType())
        .add("rejected", StringType())
    )

    def parse_single_value(raw_json: Column) -> Column:
        checksum = xxhash64(raw_json)
        wrapped_json = concat(
            lit('{"values":['),
            raw_json,
            lit('],"seal":'),
            checksum.cast("string"),
            lit("}"),
        )

        def unwrap_if_valid(parsed: Column) -> Column:
            is_valid = (
                (parsed["seal"] == checksum)
                & parsed["rejected"].isNull()
                & (size(parsed["values"]) == 1)
            )
            return when(is_valid, get(parsed["values"], 0))

        return get(
            transform(
                array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)),
                unwrap_if_valid,
            ),
            0,
        )

    # Bind values as lambda arguments so the text is evaluated and parsed once, however often it is referenced.
    return get(transform(array(text), parse_single_value), 0)


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value of any type."""
    return parse_json_strict(text, StringType()).isNotNull() | text.rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def quote_numbers(text: Column) -> Column:
    """Quote numeric literals to preserve their original formatting. Invalid JSON stays invalid.

    Otherwise the parser reads them as doubles, turning 1e3 into '1000.0' and 12345678.0 into '1.2345678E7'.
    """
    return regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def strip_bom(text: Column) -> Column:
    """Strip the byte order mark that some tools write at the start of a file."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def with_string_leaves(data_type: DataType) -> DataType:
    """Replace leaf types with `StringType`, preserving the nested structure and map key types."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_leaves(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, with_string_leaves(data_type.valueType))
    return StringType()
