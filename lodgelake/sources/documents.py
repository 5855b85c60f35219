"""Parse JSON documents into nested records and flatten them into typed rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    flatten,
    inline_outer,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lodgelake.functions.json_text import (
    is_valid_json,
    parse_json_strict,
    quote_numbers,
    with_string_leaves,
    strip_bom,
)
from lodgelake.operators.conform import conform, conform_nested
from lodgelake.operators.nested import unnest
from lodgelake.schemas import RECORD_FIELDS, ROOM_FIELDS

UNREADABLE = "unreadable"
WRONG_SHAPE = "wrong_shape"


@dataclass(frozen=True)
class DocumentLayout:
    """The structure of a dataset's JSON documents.

    `path` is the field path to the array of records, called pages. `page` is the target schema of a page.
    `nesting` lists the structs and arrays to unnest, outermost first. `patterns` gives the format of each
    date or timestamp field that does not use the crawler's default.
    """

    path: tuple[str, ...]
    page: StructType
    nesting: tuple[str, ...]
    patterns: Mapping[str, str] = field(default_factory=dict)

    def document(self, page_type: DataType) -> StructType:
        """Build the full document schema for the given page type."""
        data_type = ArrayType(page_type)
        for name in reversed(self.path):
            data_type = StructType([StructField(name, data_type)])
        return data_type

    def typed_pages(self, pages_df: DataFrame) -> DataFrame:
        """Cast nested string fields to their target types, so that `typed_rows` only has to flatten them."""
        leaf_schema = StructType(_get_leaf_fields(self.page))
        source_schema = pages_df.select(self.page.names).schema
        return pages_df.withColumns(
            {
                f.name: conform_nested(f, self.nesting, leaf_schema, self.patterns)
                for f in source_schema
            }
        )

    def typed_rows(self, pages_df: DataFrame) -> DataFrame:
        """Flatten pages, casting each level's remaining strings before exploding the next level duplicates them."""
        leaf_schema = StructType(_get_leaf_fields(self.page))
        df = conform(pages_df.select(self.page.names), leaf_schema, self.patterns)
        for name in self.nesting:
            df = conform(unnest(df, name), leaf_schema, self.patterns)
        return df


def _build_crawl_layout(room_type: DataType) -> DocumentLayout:
    record_schema = StructType(
        [*RECORD_FIELDS, StructField("room_type", ArrayType(room_type))]
    )
    page_schema = StructType(
        [StructField("pageurl", StringType()), StructField("record", record_schema)]
    )
    return DocumentLayout(("root", "page"), page_schema, ("record", "room_type"))


# Crawler document layout: {"root": {"page": [{"pageurl": ..., "record": {...}}]}}
CRAWL_LAYOUT = _build_crawl_layout(StructType(list(ROOM_FIELDS)))
# The same layout with each room parsed as a map, which preserves undeclared fields.
DYNAMIC_CRAWL_LAYOUT = _build_crawl_layout(MapType(StringType(), StringType()))
DOCUMENT_SCHEMA = CRAWL_LAYOUT.document(with_string_leaves(CRAWL_LAYOUT.page))


def read_documents(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Read each multi-line JSON file as one nested row. Pass `schema=None` to infer the schema."""
    return spark.read.json(paths, schema=schema, multiLine=True)


def parse_files(
    files_df: DataFrame, layout: DocumentLayout = CRAWL_LAYOUT
) -> DataFrame:
    """Parse each file into a `pages` column with string leaves. On failure, `problem` holds the reason."""
    json_text = strip_bom(col("file_text"))
    raw_page_schema = with_string_leaves(layout.page)

    def parse_pages(page_type: DataType) -> Column:
        pages = parse_json_strict(quote_numbers(json_text), layout.document(page_type))
        for name in layout.path:
            pages = pages[name]
        return pages.try_cast(ArrayType(raw_page_schema))

    # Fall back to slower VARIANT parsing on a type mismatch, so that only the mismatched value is lost.
    pages = coalesce(parse_pages(raw_page_schema), parse_pages(VariantType()))
    failure_reason = when(is_valid_json(json_text), WRONG_SHAPE).otherwise(UNREADABLE)
    return files_df.withColumn("pages", pages).withColumn(
        "problem", when(col("pages").isNull(), failure_reason)
    )


def explode_pages(
    files_df: DataFrame, layout: DocumentLayout = CRAWL_LAYOUT
) -> DataFrame:
    """Return one row per page with file path, modification time and `problem`. A file without pages keeps one row."""
    return parse_files(files_df, layout).select(
        "file_path", "modified_at", "problem", inline_outer("pages")
    )


def room_field_names() -> Column:
    """Return the distinct room field names in a `DYNAMIC_CRAWL_LAYOUT` page, or null if it has no room array."""
    return array_distinct(
        flatten(transform(array_compact("record.room_type"), map_keys))
    )


def with_room_columns(pages_df: DataFrame, new_fields: Sequence[str] = ()) -> DataFrame:
    """Convert `DYNAMIC_CRAWL_LAYOUT` room maps to `CRAWL_LAYOUT` structs extended with `new_fields`."""
    field_names = [*(room_field.name for room_field in ROOM_FIELDS), *new_fields]
    rooms = transform(
        "record.room_type",
        lambda room: struct(*(room[name].alias(name) for name in field_names)),
    )
    return pages_df.withColumn("record", col("record").withField("room_type", rooms))


def _get_leaf_fields(data_type: DataType, name: str = "") -> list[StructField]:
    if isinstance(data_type, ArrayType):
        return (
            _get_leaf_fields(data_type.elementType)
            if isinstance(data_type.elementType, ArrayType | StructType)
            else []
        )
    if isinstance(data_type, StructType):
        return [
            leaf
            for child in data_type
            for leaf in _get_leaf_fields(child.dataType, child.name)
        ]
    return [StructField(name, data_type)]
