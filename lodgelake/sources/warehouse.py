"""The databases that the jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelake.functions.columns import quoted
from lodgelake.sources.scratch import create_scratch_folder
from lodgelake.sources.storage import Storage
from lodgelake.sources.tables import (
    PartitionedTable,
    SnapshotTable,
    Table,
    TableSpec,
    to_sql_literal,
    get_table_location,
)


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored under `location`. It is created on first use."""

    spark: SparkSession
    name: str
    location: str
    file_format: str = "parquet"

    def table(self, spec: TableSpec) -> Table:
        """Get or create a table. A table defined elsewhere keeps its existing location."""
        self._create()
        name, base_dir = self._name_and_folder(spec)
        if self.spark.catalog.tableExists(name):
            if not get_table_location(self.spark, name).startswith(
                f"{Storage(self.spark, base_dir).qualified(base_dir)}/"
            ):
                return Table(self.spark, name, spec)
        return SnapshotTable(self.spark, name, spec, base_dir, self.file_format)

    def partitioned_table(self, spec: TableSpec, partition_by: str) -> PartitionedTable:
        """Get or create a table partitioned by the date column `partition_by`."""
        self._create()
        name, folder = self._name_and_folder(spec)
        return PartitionedTable(
            self.spark, name, spec, folder, self.file_format, partition_by
        )

    def attach(self, name: str, path: str) -> None:
        """Register existing files as an external table without copying or taking ownership of them."""
        self._create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(self.name)}.{quoted(name)} "
            f"USING {self.file_format} LOCATION {self._sql_location(path)}"
        )

    def _name_and_folder(self, spec: TableSpec) -> tuple[str, str]:
        return (
            f"{quoted(self.name)}.{quoted(spec.name)}",
            f"{self.location}/{spec.name}",
        )

    def _create(self) -> None:
        # Dropping a database deletes its managed location, so table data is stored outside it.
        managed_location = self._sql_location(f"{self.location}/_managed")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {managed_location}"
        )

    def _sql_location(self, path: str) -> str:
        return to_sql_literal(Storage(self.spark, path).qualified(path))


@dataclass(frozen=True)
class Warehouse:
    """The warehouse layers: silver for cleaned data, gold for reports, audit for quarantined data and job records."""

    silver: Database
    gold: Database
    audit: Database

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ) -> Warehouse:
        """Return a warehouse with the databases `<prefix>silver`, `<prefix>gold` and `<prefix>audit` under `root`."""
        layers = ("silver", "gold", "audit")
        return cls(
            *(
                Database(spark, prefix + layer, f"{root}/{layer}", file_format)
                for layer in layers
            )
        )

    @property
    def spark(self) -> SparkSession:
        return self.silver.spark


@contextmanager
def trial_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse in scratch space for running a job without affecting production tables.

    Its databases are dropped on exit. DataFrames read from its tables remain valid until the
    Spark application ends.
    """
    warehouse = Warehouse.at(
        spark, create_scratch_folder(spark, "trial"), f"trial_{uuid.uuid4().hex}_"
    )
    try:
        yield warehouse
    finally:
        for database in (warehouse.silver, warehouse.gold, warehouse.audit):
            spark.sql(f"DROP DATABASE IF EXISTS {quoted(database.name)} CASCADE")


def read_database_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return all tables in a catalog database as DataFrames keyed by name, excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    table_names = sorted(row.tableName for row in table_rows if not row.isTemporary)
    return {
        name: spark.table(f"{quoted(database)}.{quoted(name)}") for name in table_names
    }
