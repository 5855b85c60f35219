"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing rows there cuts their lineage in a way that survives lost executors. It also tells Spark their
true size, so that a later join broadcasts them only if they are small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lodgelake.sources.storage import Storage


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the Spark application ends."""
    root = _get_scratch_root(spark)
    return Storage(spark, root).new_folder(root, f"lodgelake-{label}")


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a scratch folder and deletes it on exit."""
    root = _get_scratch_root(spark)
    return Storage(spark, root).temporary_folder(root, f"lodgelake-{label}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in scratch space. The result is valid until the Spark application ends."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def staged(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame in scratch space for the duration of the `with` block."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_reload(rows, folder, partition_by)


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgelake-"))
    return sc.getCheckpointDir()
