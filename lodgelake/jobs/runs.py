"""End-to-end pipeline runs from raw pages through silver to gold."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lodgelake.jobs import incremental
from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.jobs.gold import get_gold_tables, load_all, overwrite_gold_tables
from lodgelake.jobs.silver import (
    SILVER_TABLE,
    get_history_table,
    load_history,
    load_newest_file,
    write_cleaned_rows,
)
from lodgelake.offers import OFFER_RULES, deliveries, parse_offers
from lodgelake.operators.cleaning import (
    CleaningRun,
    CleaningReport,
    CleaningRules,
    clean_by_day,
)
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.quality import profile_tables
from lodgelake.reports.gold import GOLD_REPORTS
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, TableSpec, WriteResult
from lodgelake.sources.warehouse import Warehouse, read_database_tables

log = logging.getLogger(__name__)

FINISHED_DELIVERIES = TableSpec(
    "finished_deliveries",
    StructType(
        [DELIVERY_FIELD, StructField("dropped_columns", ArrayType(StringType()))]
    ),
)


@dataclass(frozen=True)
class ScheduledRunResult:
    """A scheduled run's cleaning report, append result per gold table and data quality findings."""

    cleaning: CleaningReport
    appended: dict[str, WriteResult]
    findings: DataFrame


def create_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Create the silver table and the three gold tables if they do not exist. Existing rows are preserved."""
    return {
        "silver": warehouse.silver.table(SILVER_TABLE),
        **get_gold_tables(warehouse),
    }


def sweep_layers(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Profile nulls and duplicate rows for every catalog table in the given layers' databases."""
    spark = warehouse.spark
    return profile_tables(
        spark,
        {
            layer: read_database_tables(spark, getattr(warehouse, layer).name)
            for layer in layers
        },
    )


def run_scheduled(
    landing: str, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> ScheduledRunResult | None:
    """Overwrite silver with the latest landing file and append new hotels to gold.

    Check and profiling findings are logged and do not fail the run. If the latest file is missing
    or unusable, no rows are written and None is returned.
    """
    tables = create_tables(warehouse)
    cleaning_report = load_newest_file(landing, warehouse, rules)
    if cleaning_report is None:
        return None
    silver_findings, appended = run_concurrently(
        warehouse.spark,
        [
            partial(sweep_layers, warehouse, "silver"),
            partial(load_all, tables["silver"].read(), tables),
        ],
    )
    return ScheduledRunResult(
        cleaning_report,
        appended,
        silver_findings.unionByName(sweep_layers(warehouse, "gold")),
    )


def run_full_refresh(
    pages: DataFrame, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> DataFrame:
    """Rebuild silver as one snapshot of all pages, overwrite gold from it and return the profile of both layers."""
    tables = create_tables(warehouse)
    write_cleaned_rows(
        CleaningRun(
            parse_offers(pages.select("pageurl", "record")), rules, "all pages"
        ),
        tables["silver"],
    )
    overwrite_gold_tables(tables["silver"].read(), tables)
    return sweep_layers(warehouse, "silver", "gold")


def backfill_deliveries(
    pages: DataFrame, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> list[date]:
    """Backfill silver and gold as if each pending delivery had its own scheduled run, and return their dates.

    Batching avoids per-delivery overhead: all deliveries are cleaned together, each using its own null
    ratios, and each hotel's metrics come from the first delivery that contains it. Gold tables created
    here record that delivery in `delivered_on`. Deliveries are marked as finished last and all earlier
    steps are idempotent, so the job can be interrupted safely at any point.
    """
    checkpoint_table = warehouse.audit.table(FINISHED_DELIVERIES)
    silver = warehouse.silver.table(SILVER_TABLE)
    gold = get_gold_tables(warehouse, DELIVERY_FIELD)
    finished_days = deliveries(checkpoint_table.read())
    pending = pages.where(~col(DELIVERY).isin(finished_days)).select(
        "pageurl", "record", DELIVERY
    )
    cleaned, dropped_columns_by_day = clean_by_day(
        parse_offers(pending), DELIVERY, rules
    )
    if not dropped_columns_by_day:
        return []

    with staged(cleaned, "snapshots") as snapshots:
        writes = []
        for report in GOLD_REPORTS:
            target = gold[report.name]
            writes.append(
                partial(
                    target.append, report.first_seen(target.read(), snapshots, DELIVERY)
                )
            )
        latest_day = max([*finished_days, *dropped_columns_by_day])
        if latest_day in dropped_columns_by_day:
            snapshot = snapshots.where(col(DELIVERY) == latest_day).drop(
                DELIVERY, *dropped_columns_by_day[latest_day]
            )
            writes.append(partial(silver.overwrite, snapshot))
        run_concurrently(warehouse.spark, writes)

    checkpoint_table.append(
        create_local_dataframe(
            warehouse.spark, dropped_columns_by_day.items(), FINISHED_DELIVERIES.schema
        )
    )
    log.info(
        "caught up on %d deliveries, through %s",
        len(dropped_columns_by_day),
        max(dropped_columns_by_day),
    )
    return list(dropped_columns_by_day)


def ingest_deliveries(
    pages: DataFrame, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> None:
    """Ingest complete deliveries into the offer history, current offers, all-time rooms and coverage sketch tables.

    Each table update is idempotent per delivery, so an interrupted run is safe to retry.
    """
    history = get_history_table(warehouse)
    current = incremental.get_current_offers_table(warehouse)
    rooms = warehouse.gold.table(incremental.ALL_TIME_ROOMS)
    coverage = incremental.get_coverage_table(warehouse)
    with staged(parse_offers(pages), "offers") as offers:
        updates = [
            partial(load_history, offers, history, rules),
            partial(incremental.merge_current_offers, offers, current),
            partial(incremental.accumulate_rooms, offers, rooms),
            partial(incremental.sketch_coverage, offers, coverage),
        ]
        run_concurrently(warehouse.spark, updates)
