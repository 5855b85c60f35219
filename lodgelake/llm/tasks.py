"""Helpers for running NumPy code on Arrow batches in Spark tasks and splitting long jobs into materialized steps."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lodgelake.functions.columns import quoted
from lodgelake.llm.arrays import run_start_indices
from lodgelake.session import configured
from lodgelake.sources.scratch import create_scratch_folder, staged
from lodgelake.sources.storage import Storage

Step = Callable[..., DataFrame]

_ARCHIVE = "lodgelake-tasks.zip"
_STEP_SETTINGS = {
    # A materialized step's shuffle files are never read again, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so it does not have to be installed there."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    location = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
    Storage(spark, location).write_bytes(location, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location)


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Step]:
    """Yield a function that materializes a DataFrame in shared scratch storage until the `with` block exits."""

    def materialize_step(df: DataFrame, partition_by: str | None = None) -> DataFrame:
        release_jvm_memory(spark)
        return stack.enter_context(staged(df, label, partition_by))

    ship_library(spark)
    with configured(spark, _STEP_SETTINGS), ExitStack() as stack:
        yield materialize_step
    release_jvm_memory(spark)


def text_or_empty(name: str) -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return coalesce(col(quoted(name)).cast("string"), lit(""))


def with_computed(
    df: DataFrame,
    text_col: Column,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
    chunk_bytes: int = 1 << 18,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `text_col` is serialized to Python.

    `compute` receives about `chunk_bytes` of complete texts at a time and returns one sequence per output column.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def to_struct_array(columns: Iterable) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            to_struct_array(compute(chunk))
            for batch in batches
            for chunk in chunk_texts(batch, chunk_bytes)
        )
        release_memory()

    result = compute_udf(text_col)
    return df.withColumns({name: result[name] for name in output_schema.names})


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split an array of non-null texts into chunks of at most `chunk_bytes` bytes plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, end in pairwise(
        [*run_start_indices(end_offsets // chunk_bytes), len(texts)]
    ):
        yield texts[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric key columns so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_key_start := run_start_indices(
            *(batch[name].to_numpy() for name in key_cols)
        )[-1]:
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def release_memory() -> None:
    """Release freed memory to the OS. A Python worker outlives its job and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_jvm_memory(spark: SparkSession) -> str | None:
    """Trim the driver JVM's native heap, where the JIT compiler leaves freed memory behind with each new query plan.

    That memory counts against a container's limit. Returns the JVM's report, or None if the command is unsupported.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is not exported, so call it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        return invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
