"""Readers for the landing folder, where the crawler writes one multi-line JSON document per export.

A landing location is a folder of raw files or, if its name ends in `.parquet`, a packed folder: a table
with one row per file, which avoids archiving millions of small files. Both are read as rows of
`file_path` (relative to the folder), `modified_at` and `file_text`. Loads ignore subfolders.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)

from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.sources.storage import FileEntry, Storage

_PACKED_COLUMNS = "file_path string, modified_at timestamp, file_text string"
_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SUFFIX = ".json"


def is_loadable() -> Column:
    """Return a predicate matching the files eligible for loading: top-level files ending in '.json'."""
    path = col("file_path")
    return path.endswith(_SUFFIX) & ~path.contains("/")


def read_landing(
    spark: SparkSession, location: str, only_loadable: bool = False
) -> DataFrame:
    """Return one row per file. Content is read only if `file_text` is selected and the path passes the filters.

    Spark skips zero-byte files and names starting with `_` or `.`. These files are returned with empty text.
    """
    if _is_packed(location):
        files_df = spark.read.schema(_PACKED_COLUMNS).parquet(location)
    else:
        files_df = _read_folder(spark, location, only_loadable)
    return files_df.where(is_loadable()) if only_loadable else files_df


def stream_landing(
    spark: SparkSession, location: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per loadable file. In a raw folder, empty and hidden files produce no row."""
    # By default the source ignores files more than a week older than the latest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if _is_packed(location):
        files_df = reader.schema(_PACKED_COLUMNS).parquet(
            location, recursiveFileLookup=True
        )
    else:
        folder = Storage(spark, location).qualified(location)
        files_df = _decode_binary_files(
            reader.load(
                f"{_escape_glob(folder)}/*{_SUFFIX}", "binaryFile", _BINARY_FILE_COLUMNS
            ),
            folder,
        )
    return files_df.where(is_loadable())


def get_latest_path(files_df: DataFrame) -> str | None:
    """Return the path of the most recently modified loadable file, or None. Break ties by descending path."""
    metadata_df = files_df.where(is_loadable()).select("file_path", "modified_at")
    latest_file = metadata_df.orderBy(desc("modified_at"), desc("file_path")).first()
    return latest_file.file_path if latest_file else None


def read_latest_file(
    spark: SparkSession, location: str
) -> tuple[str, DataFrame] | None:
    """Return the path and single-row DataFrame of the file that `get_latest_path` would select, or None.

    Raises DataQualityError if Spark treats that file as hidden, since an older file must not be loaded instead.
    """
    if _is_packed(location):
        files_df = read_landing(spark, location)
        path = get_latest_path(files_df)
        return (
            None if path is None else (path, files_df.where(col("file_path") == path))
        )

    storage = Storage(spark, location)
    folder = storage.qualified(location)
    loadable_files = (
        entry for entry in storage.files(folder) if entry.path.endswith(_SUFFIX)
    )
    latest_file = max(
        loadable_files,
        key=lambda entry: (entry.modified_millis, entry.path),
        default=None,
    )
    if latest_file is None:
        return None
    if _is_hidden(latest_file):
        raise DataQualityError(
            f"the newest file is {latest_file.path}, but Spark reads no name that starts with _ or ."
        )
    if not latest_file.size:
        return latest_file.path, _create_empty_file_rows(spark, [latest_file])
    return latest_file.path, _decode_binary_files(
        spark.read.load(_escape_glob(f"{folder}/{latest_file.path}"), "binaryFile"),
        folder,
    )


def _read_folder(spark: SparkSession, location: str, only_loadable: bool) -> DataFrame:
    storage = Storage(spark, location)
    folder = storage.qualified(location)
    skipped_files = []
    has_readable_files = False
    for entry in storage.files(folder, recursive=not only_loadable):
        if only_loadable and not entry.path.endswith(_SUFFIX):
            continue
        if entry.size and not _is_hidden(entry):
            has_readable_files = True
        else:
            skipped_files.append(entry)
    files_df = _create_empty_file_rows(spark, skipped_files)
    if has_readable_files:
        pattern = _escape_glob(folder) + (f"/*{_SUFFIX}" if only_loadable else "")
        files_df = _decode_binary_files(
            spark.read.load(pattern, "binaryFile", recursiveFileLookup=True), folder
        ).union(files_df)
    return files_df


def _is_packed(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _is_hidden(entry: FileEntry) -> bool:
    return any(
        part.startswith(".") or (part.startswith("_") and "=" not in part)
        for part in entry.path.split("/")
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _decode_binary_files(binary_df: DataFrame, folder: str) -> DataFrame:
    """Convert file URIs to paths relative to `folder` and decode the binary content as text."""
    depth = len([part for part in folder.split("/") if part])
    # Filters on the metadata column prune files before any of them is opened.
    relative_path = regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
    )
    return binary_df.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )


def _create_empty_file_rows(spark: SparkSession, entries: list[FileEntry]) -> DataFrame:
    metadata_df = create_local_dataframe(
        spark, entries, "file_path string, millis bigint, size bigint"
    )
    return metadata_df.select(
        "file_path",
        timestamp_millis("millis").alias("modified_at"),
        lit("").alias("file_text"),
    )
