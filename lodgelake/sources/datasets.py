"""Parquet readers for exported tables (`<data_dir>/<table>.parquet`) and streaming inbox folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def stream_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(inbox_dir)
    )
