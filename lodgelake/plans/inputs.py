"""Input helpers shared by several plans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.jobs.gold import GoldTables, get_gold_table, get_gold_tables
from lodgelake.reports.gold import GOLD_REPORTS, GoldReport, union_reports
from lodgelake.schemas import OFFERS
from lodgelake.sources.datasets import read_table, get_table_path
from lodgelake.sources.tables import Table
from lodgelake.sources.warehouse import Warehouse


def landing_folder(data_dir: str) -> str:
    """Return the path of the exported landing files, which the jobs read as a packed folder."""
    return get_table_path(data_dir, "landing_files")


def read_raw_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw offer rows without the delivery date column."""
    return read_table(spark, data_dir, "offer_rows").select(OFFERS.names)


def read_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the exported gold tables, keyed by report name."""
    return {
        report.name: read_table(spark, data_dir, f"stored_{report.name}")
        for report in GOLD_REPORTS
    }


def seed_gold_table(warehouse: Warehouse, data_dir: str, report: GoldReport) -> Table:
    """Create one gold table and populate it from its export."""
    table = get_gold_table(warehouse, report)
    table.append(read_table(warehouse.spark, data_dir, f"stored_{report.name}"))
    return table


def seed_gold_tables(warehouse: Warehouse, data_dir: str) -> GoldTables:
    """Create the three gold tables and populate them from their exports."""
    spark = warehouse.spark
    tables = get_gold_tables(warehouse)
    run_concurrently(
        spark,
        [
            partial(tables[name].append, df)
            for name, df in read_gold_tables(spark, data_dir).items()
        ],
    )
    return tables


def union_gold_tables(tables: GoldTables, *trailing_cols: str) -> DataFrame:
    """Read the three gold tables and union them into one DataFrame."""
    return union_reports(
        {name: table.read() for name, table in tables.items()}, *trailing_cols
    )
