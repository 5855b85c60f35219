"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lodgelake.functions.columns import column, quoted


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, in schema order. Missing columns are filled with null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def align_field(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return quoted(field.name)
        value = column(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return rows.select([align_field(field) for field in schema])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
