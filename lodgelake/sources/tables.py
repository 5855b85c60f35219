"""Writers for standard catalog tables that preserve existing data if a job fails.

The catalog is the source of truth for a table's schema, partitions and location, so any SQL user may query,
alter or overwrite it between jobs. Concurrent writes to a table are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import assert_true, collect_set, count_if, lit, when
from pyspark.sql.types import StructField, StructType

from lodgelake.functions.columns import all_not_null, column, quoted
from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.sources.scratch import create_scratch_folder
from lodgelake.sources.storage import Storage

log = logging.getLogger(__name__)

_PROGRESS_FILE = "_progress.json"
_REQUIRED_PROPERTY = "lodgelake.required"
_KEY_PROPERTY = "lodgelake.declared_key"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Non-nullable fields are required; the key is not enforced."""

    name: str
    schema: StructType
    declared_key: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


@dataclass(frozen=True)
class WriteResult:
    """Row counts and output folder of a single write. `refused` counts rows with a null in a required column."""

    stored: int
    refused: int
    folder: str


class Table:
    """A catalog table, possibly defined elsewhere. Rows are fully materialized before Spark inserts them.

    Columns are matched by name and cast to the table's types; values that cannot be cast become null.
    """

    _format = "parquet"

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    @property
    def schema(self) -> StructType:
        """The current schema, which may differ from the declared one."""
        return self.spark.table(self.name).schema

    @property
    def location(self) -> str:
        """The table's current storage location."""
        return get_table_location(self.spark, self.name)

    def required_columns(self) -> list[str]:
        """Return the required columns recorded in the table properties."""
        return json.loads(
            _describe_table(self.spark, self.name)
            .get("table_properties", {})
            .get(_REQUIRED_PROPERTY, "[]")
        )

    def progress(self) -> Mapping[str, Any]:
        """Return the progress metadata that the last job saved with the data, used to resume after a restart."""
        path = f"{self.location}/{_PROGRESS_FILE}"
        storage = Storage(self.spark, path)
        return (
            json.loads(storage.read_text(path) or "{}") if storage.exists(path) else {}
        )

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def read_so_far(self) -> DataFrame:
        """Read the current rows. Later appends may or may not be visible in the returned DataFrame."""
        return self.read()

    def read_written(self, result: WriteResult) -> DataFrame:
        """Read only the rows stored by the given write."""
        if not result.stored:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.load(result.folder, self._format, self.schema)

    def append(self, df: DataFrame, load_id: str | None = None) -> WriteResult:
        """Append rows without changing the table definition."""
        if load_id:
            raise ValueError(
                f"{self.name} was defined elsewhere, so it cannot tell whether it has a load already"
            )
        result = self._write(
            df, self.schema, f"{create_scratch_folder(self.spark, 'load')}/rows"
        )
        self.read_written(result).write.insertInto(self.name)
        return result

    def overwrite(
        self, df: DataFrame, progress: Mapping | None = None, filled: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Columns missing from `df` are set to null, and new columns are added to the schema. If a column listed in
        `filled` would contain a null, raises DataQualityError and leaves the table unchanged.
        """
        schema, new_fields = self._widened(df)
        result = self._write(
            df, schema, f"{create_scratch_folder(self.spark, 'load')}/rows", filled
        )
        self._add_columns(new_fields)
        self.read_written(result).write.insertInto(self.name, overwrite=True)
        self._note(self.location, progress)
        return result

    def _write(
        self, df: DataFrame, schema: StructType, folder: str, filled: Sequence[str] = ()
    ) -> WriteResult:
        """Write rows with no nulls in required columns to a new folder, collecting row counts in the same pass."""
        is_valid = all_not_null(self.spec.required)
        observation = Observation()
        metric_conditions = {
            "stored": is_valid,
            "refused": ~is_valid,
            "gaps": is_valid & ~all_not_null(filled),
        }
        observed_df = _conform_to_schema(df, schema).observe(
            observation,
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        observed_df.where(is_valid).write.save(folder, self._format)
        written_count, rejected_count, incomplete_count = observation.get.values()
        if incomplete_count:
            raise DataQualityError(
                f"{self.name} would hold nulls in {incomplete_count} rows"
            )
        if rejected_count:
            log.warning(
                "%s: refused %d rows that lack one of %s",
                self.spec.name,
                rejected_count,
                self.spec.required,
            )
        return WriteResult(written_count, rejected_count, folder)

    def _widened(self, df: DataFrame) -> tuple[StructType, list[StructField]]:
        """Return the table schema with the new fields of `df` appended, and the list of those new fields."""
        schema = self.schema
        new_fields = _get_new_fields(df.schema, schema)
        return StructType([*schema, *new_fields]), new_fields

    def _add_columns(self, new_fields: list[StructField]) -> None:
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def _note(self, folder: str, progress: Mapping | None) -> None:
        if progress:
            Storage(self.spark, folder).write_text(
                f"{folder}/{_PROGRESS_FILE}", json.dumps(progress), replace=True
            )

    def _create(self, schema: StructType, ddl_clauses: str, folder: str) -> None:
        properties = {
            _REQUIRED_PROPERTY: self.spec.required,
            _KEY_PROPERTY: self.spec.declared_key,
        }
        properties_sql = ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(json.dumps(value))}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING {self._format} {ddl_clauses} "
            f"LOCATION {to_sql_literal(folder)} TBLPROPERTIES ({properties_sql})"
        )


class SnapshotTable(Table):
    """A table stored as snapshots under `base_dir`. Opening it registers it in the catalog if needed.

    Spark's built-in overwrite deletes the old files first. This class stages each write and publishes it with a
    single rename: an append becomes a subfolder of the table location, and an overwrite becomes the new location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        base_dir: str,
        file_format: str,
    ):
        super().__init__(spark, name, spec)
        self._format = file_format
        self._storage = Storage(spark, base_dir)
        self._home = self._storage.qualified(base_dir)
        if not spark.catalog.tableExists(name):
            self._list_in_catalog()

    def read_so_far(self) -> DataFrame:
        """Read only the files that currently exist. A read by table name would be refreshed by the next append."""
        return self.spark.read.load(
            self.location, self._format, self.schema, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> WriteResult:
        """Append rows atomically. This is a no-op if `load_id` has already been committed."""
        folder = f"{self.location}/load={load_id or uuid.uuid4().hex}"
        if self._storage.exists(folder):
            return WriteResult(0, 0, folder)
        with self._staging() as staging_dir:
            result = self._write(df, self.schema, staging_dir)
            if result.stored:
                self._storage.rename(staging_dir, folder)
                self.spark.catalog.refreshTable(self.name)
        return WriteResult(result.stored, result.refused, folder)

    def overwrite(
        self, df: DataFrame, progress: Mapping | None = None, filled: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite like `Table.overwrite`, publishing `progress` and the data in one rename to keep them consistent.

        The previous snapshot is retained for active readers. Older snapshots are deleted if this process wrote them.
        """
        schema, new_fields = self._widened(df)
        old_snapshots = self.superseded_folders()
        folder = self._next_snapshot()
        with self._staging() as staging_dir:
            result = self._write(df, schema, f"{staging_dir}/load=snapshot", filled)
            self._note(staging_dir, progress)
            self._storage.publish(staging_dir, folder)
        self._add_columns(new_fields)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(folder)}")
        for snapshot in old_snapshots:
            self._storage.retire(snapshot)
        return WriteResult(result.stored, result.refused, f"{folder}/load=snapshot")

    def superseded_folders(self) -> list[str]:
        """List the inactive snapshot folders, oldest first, for a retention job to delete."""
        location = self.location
        return [folder for folder in self._snapshots() if folder != location]

    def _snapshots(self) -> list[str]:
        names = self._storage.names(self._home)
        return [
            f"{self._home}/{name}"
            for name in names
            if re.fullmatch(r"snapshot-\d{10}", name)
        ]

    def _next_snapshot(self) -> str:
        next_version = (
            max(
                (int(folder.rpartition("-")[2]) for folder in self._snapshots()),
                default=-1,
            )
            + 1
        )
        return f"{self._home}/snapshot-{next_version:010d}"

    def _list_in_catalog(self) -> None:
        """Register the table. Sessions without a metastore recover the latest existing snapshot and its columns."""
        new_fields = []
        if snapshots := self._snapshots():
            folder = snapshots[-1]
            if any(
                not name.startswith(("_", ".")) for name in self._storage.names(folder)
            ):
                existing_df = self.spark.read.load(
                    folder, self._format, recursiveFileLookup=True
                )
                new_fields = _get_new_fields(existing_df.schema, self.spec.schema)
        else:
            self._storage.make_folder(folder := self._next_snapshot())
        self._create(
            StructType([*self.spec.schema, *new_fields]),
            "OPTIONS (recursiveFileLookup 'true')",
            folder,
        )

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a staging path and delete any unpublished data on exit."""
        with self._storage.temporary_folder(self._home, "_staging") as folder:
            yield f"{folder}/content"


class PartitionedTable(Table):
    """A table in `folder`, partitioned by the date column `by` and written with dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        folder: str,
        file_format: str,
        by: str,
    ):
        super().__init__(spark, name, spec)
        self.by = by
        self._format = file_format
        self._storage = Storage(spark, folder)
        self._folder = self._storage.qualified(folder)
        if not spark.catalog.tableExists(name):
            self._storage.make_folder(self._folder)
            ddl_clauses = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({quoted(by)})"
            self._create(spec.schema, ddl_clauses, self._folder)
            if self.partitions():
                spark.catalog.recoverPartitions(name)
        elif self.location != self._folder:
            raise ValueError(
                f"{name} exists already and is not the table kept in {self._folder}"
            )

    def partitions(self) -> dict[date, str]:
        """Return a mapping from partition date to folder."""
        names = (
            name
            for name in self._storage.names(self._folder)
            if name.startswith(f"{self.by}=")
        )
        return {
            date.fromisoformat(name.partition("=")[2]): f"{self._folder}/{name}"
            for name in names
        }

    def read(self, partition_dates: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only `partition_dates`. File listing is limited to the selected partitions."""
        folders = [
            folder
            for day, folder in self.partitions().items()
            if partition_dates is None or day in partition_dates
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema.toNullable())
        return self.spark.read.load(
            folders, self._format, self.schema, basePath=self._folder
        )

    def replace(
        self,
        df: DataFrame,
        partition_dates: Collection[date],
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, truncating those for which it has no rows.

        No partition changes until all rows are computed. `progress` is saved last, so an interrupted job
        retries the step and must produce the same rows when it does.
        """
        partition_col = column(self.by)
        schema = self.schema
        observation = Observation()
        partition_check = assert_true(
            partition_col.isin(list(partition_dates)),
            f"{self.spec.name}: rows outside the partitions to replace",
        )
        valid_df = (
            _conform_to_schema(df, schema)
            .where(all_not_null(self.spec.required))
            .hint("rebalance", partition_col)
        )
        checked_df = valid_df.withColumn(
            self.by, when(partition_check.isNull(), partition_col)
        )
        checked_df.observe(
            observation, collect_set(partition_col.cast("string")).alias("days")
        ).write.insertInto(self.name, True)
        null_literals = ", ".join(["NULL"] * (len(schema) - 1))
        for stale_date in {
            str(day) for day in self.partitions() if day in partition_dates
        } - set(observation.get["days"]):
            partition_spec = f"PARTITION ({quoted(self.by)} = '{stale_date}')"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {null_literals} WHERE false"
            )
        self.spark.catalog.refreshTable(self.name)
        self._note(self._folder, progress)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's fully qualified location from the catalog."""
    location = _describe_table(spark, name)["location"]
    return Storage(spark, location).qualified(location)


def to_sql_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def _get_new_fields(schema: StructType, known: StructType) -> list[StructField]:
    known_names = {name.lower() for name in known.names}
    return [
        StructField(field.name, field.dataType)
        for field in schema
        if field.name.lower() not in known_names
    ]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns and values that cannot be cast become null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(field: StructField):
        source_field = source_fields.get(field.name.lower())
        if source_field and (source_field.name, source_field.dataType) == (
            field.name,
            field.dataType,
        ):
            return quoted(field.name)
        return (
            (column(source_field.name) if source_field else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
        )

    return df.select([conform_column(field) for field in schema])
