"""Jobs that load the gold tables from silver rows.

Scheduled loads are append-only and never update an existing hotel's metrics. Each load checks its
own target and commits atomically, so an interrupted job is safe to rerun.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.operators.joins import anti_join
from lodgelake.reports.gold import (
    DEMAND_REPORT,
    GOLD_REPORTS,
    REVENUE_REPORT,
    ROOMS_REPORT,
    GoldReport,
)
from lodgelake.schemas import HOTEL_KEY
from lodgelake.sources.scratch import materialize
from lodgelake.sources.tables import Table, TableSpec, WriteResult
from lodgelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_KEY = ("hotel_id",)

GoldTables = dict[str, Table]


def get_gold_table(
    warehouse: Warehouse, report: GoldReport, *extra_fields: StructField
) -> Table:
    """Return a report's table, creating it with the report schema plus `extra_fields` if it does not exist."""
    return warehouse.gold.table(
        TableSpec(report.name, StructType([*report.schema, *extra_fields]), GOLD_KEY)
    )


def get_gold_tables(warehouse: Warehouse, *extra_fields: StructField) -> GoldTables:
    """Return the three gold tables, keyed by report name."""
    return {
        report.name: get_gold_table(warehouse, report, *extra_fields)
        for report in GOLD_REPORTS
    }


def insert_if_absent(rows: DataFrame, target: Table, key: Sequence[str]) -> WriteResult:
    """Append rows whose key is not already in the target, using null-safe key comparison."""
    return target.append(anti_join(rows, target.read(), key))


def load_report(offers: DataFrame, report: GoldReport, target: Table) -> WriteResult:
    """Append report rows for hotels that are not yet in the target table."""
    return target.append(report.missing_from(target.read(), offers))


def iter_gold_loads(
    offers: DataFrame, tables: GoldTables, attempt: int = 1
) -> Iterator[tuple[str, WriteResult]]:
    """Lazily load revenue, demand and rooms in that order, yielding each report name and write result."""
    for report in GOLD_REPORTS:
        result = load_report(offers, report, tables[report.name])
        log.info(
            "attempt %d: appended %d rows to %s", attempt, result.stored, report.name
        )
        yield report.name, result


def load_all(
    offers: DataFrame, tables: GoldTables, attempt: int = 1
) -> dict[str, WriteResult]:
    """Run all three gold loads and return their write results, keyed by report name."""
    return dict(iter_gold_loads(offers, tables, attempt))


def load_existing_tables(
    spark: SparkSession, source: str, targets: Mapping[str, str]
) -> dict[str, WriteResult]:
    """Run the gold loads against user-defined catalog tables. `targets` maps each report to load to a table name.

    Columns are matched by name and keep the target's order and types. Extra target columns are null in appended rows.
    """
    reports = {report.name: report for report in GOLD_REPORTS}
    if unknown_reports := sorted(set(targets) - set(reports)):
        raise ValueError(f"not gold reports: {unknown_reports}")
    for name in (source, *targets.values()):
        spark.catalog.refreshTable(name)
    tables = {
        name: Table(spark, target, TableSpec(name, reports[name].schema))
        for name, target in targets.items()
    }
    loads = [
        partial(load_report, spark.table(source), reports[name], table)
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, loads)))


def overwrite_gold_tables(offers: DataFrame, tables: GoldTables) -> None:
    """Overwrite the three gold tables with reports computed from `offers`."""
    writes = [
        partial(tables[report.name].overwrite, report.of(offers))
        for report in GOLD_REPORTS
    ]
    run_concurrently(offers.sparkSession, writes)


def refresh_hotels(offers: DataFrame, report: GoldReport, target: Table) -> WriteResult:
    """Atomically replace all rows for the hotel ids in `offers` with recomputed report rows."""
    unaffected_df = anti_join(target.read(), offers, GOLD_KEY)
    return target.overwrite(
        unaffected_df.unionByName(report.of(offers), allowMissingColumns=True)
    )


def merge_revenue(offers: DataFrame, target: Table) -> DataFrame:
    """Upsert into the revenue table, leaving one row per hotel id and name.

    Returns each row's `old_revenue`, `revenue` and `action`: inserted, updated, unchanged, or kept
    (no match in `offers`). If the target has duplicate keys, the maximum revenue is used as `old_revenue`.
    """
    existing_df = (
        target.read()
        .groupBy(*HOTEL_KEY)
        .agg(F.max("revenue").alias("old_revenue"), lit(True).alias("stored"))
    )
    incoming_df = REVENUE_REPORT.of(offers).withColumn("fresh", lit(True))
    old_revenue = col("old_revenue")
    new_revenue = col("revenue")
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("fresh").isNull(), "kept")
        .when(old_revenue.eqNullSafe(new_revenue), "unchanged")
        .otherwise("updated")
    )
    merged_df = existing_df.join(incoming_df, list(HOTEL_KEY), "full").select(
        *HOTEL_KEY,
        old_revenue,
        when(col("fresh"), new_revenue).otherwise(old_revenue).alias("revenue"),
        action.alias("action"),
    )
    changes_df = materialize(merged_df, "revenue-changes")
    target.overwrite(changes_df.select(REVENUE_REPORT.schema.names))
    return changes_df


def reconcile_gold_tables(offers: DataFrame, tables: GoldTables) -> DataFrame:
    """Reconcile gold with `offers`, including existing hotels that scheduled loads skip, and return revenue changes.

    Upserts revenue, inserts missing demand months and replaces the room rows of every hotel in `offers`.
    """
    changes_df, _, _ = run_concurrently(
        offers.sparkSession,
        [
            partial(merge_revenue, offers, tables[REVENUE_REPORT.name]),
            partial(
                insert_if_absent,
                DEMAND_REPORT.of(offers),
                tables[DEMAND_REPORT.name],
                DEMAND_REPORT.grain,
            ),
            partial(refresh_hotels, offers, ROOMS_REPORT, tables[ROOMS_REPORT.name]),
        ],
    )
    return changes_df
