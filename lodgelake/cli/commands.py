"""CLI command handlers. Each docstring is used as help text, and any returned DataFrame is shown or saved."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgelake.jobs import compaction, gold, publishing, runs, silver
from lodgelake.jobs import quarantine as quarantining
from lodgelake.jobs.star import StarSchema
from lodgelake.offers import OFFER_RULES, parse_offers
from lodgelake.operators import quality
from lodgelake.operators.cleaning import CleaningRules
from lodgelake.plans import all_plans
from lodgelake.session import configured, get_file_listing_settings
from lodgelake.sources.warehouse import Warehouse, read_database_tables
from lodgelake.streaming.runner import StreamOptions
from lodgelake.streaming.silver import start_ingest
from lodgelake.streaming.watches import start_monitor


def create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create the silver table and the three gold tables if they do not exist."""
    runs.create_tables(_get_warehouse(spark, options))


def run(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run the scheduled load: overwrite silver with the latest landing file and append new hotels to gold."""
    result = runs.run_scheduled(
        options.landing, _get_warehouse(spark, options), _build_cleaning_rules(options)
    )
    return result.findings if result else None


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Overwrite silver with all JSON files in the landing directory."""
    silver.backfill(
        options.landing, _get_warehouse(spark, options), _build_cleaning_rules(options)
    )


def load_new_fields(spark: SparkSession, options: Namespace) -> None:
    """Load each landing file separately, evolving the table schema to include new room fields."""
    silver.load_with_schema_evolution(
        options.landing, _get_warehouse(spark, options), _build_cleaning_rules(options)
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming landing files into silver, appending only previously unseen rows."""
    with configured(spark, get_file_listing_settings(spark)):
        start_ingest(
            options.landing,
            _get_warehouse(spark, options),
            _build_stream_options(options),
            options.max_files,
        ).awaitTermination()


def watch(spark: SparkSession, options: Namespace) -> None:
    """Update a live table from a stream of Parquet files of crawled pages."""
    start_monitor(
        options.table,
        options.inbox,
        _get_warehouse(spark, options),
        _build_stream_options(options),
    ).awaitTermination()


def load_gold(spark: SparkSession, options: Namespace) -> None:
    """Append hotels from silver that are not yet in gold."""
    tables = runs.create_tables(_get_warehouse(spark, options))
    gold.load_all(tables["silver"].read(), tables)


def load_tables(spark: SparkSession, options: Namespace) -> None:
    """Run the gold loads using existing catalog tables as the source and targets."""
    gold.load_existing_tables(spark, options.source, dict(options.into))


def correct_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile existing hotels in gold with silver: upsert revenue, insert missing months and replace rooms."""
    tables = runs.create_tables(_get_warehouse(spark, options))
    return gold.reconcile_gold_tables(tables["silver"].read(), tables)


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Backfill deliveries that have not been loaded yet from a table of crawled pages."""
    runs.backfill_deliveries(
        spark.read.parquet(options.pages),
        _get_warehouse(spark, options),
        _build_cleaning_rules(options),
    )


def rebuild(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a full refresh of silver and gold from a table of all crawled pages."""
    return runs.run_full_refresh(
        spark.read.parquet(options.pages),
        _get_warehouse(spark, options),
        _build_cleaning_rules(options),
    )


def record(spark: SparkSession, options: Namespace) -> None:
    """Ingest complete deliveries of crawled pages into the history tables."""
    runs.ingest_deliveries(
        spark.read.parquet(options.pages),
        _get_warehouse(spark, options),
        _build_cleaning_rules(options),
    )


def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite silver with each new delivery that passes the quality checks, leaving the rest unpublished."""
    offers = parse_offers(spark.read.parquet(options.pages))
    return publishing.publish_deliveries(
        offers, _get_warehouse(spark, options), _build_cleaning_rules(options)
    ).read()


def load_star(spark: SparkSession, options: Namespace) -> None:
    """Load deliveries of crawled pages into the fact table and its hotel and room dimensions."""
    StarSchema(_get_warehouse(spark, options)).add_deliveries(
        parse_offers(spark.read.parquet(options.pages))
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split crawled room records into accepted and quarantined rows, then repair quarantined rows where possible."""
    warehouse = _get_warehouse(spark, options)
    _, quarantine_table = quarantining.quarantine_invalid_rows(
        spark.read.parquet(options.pages), warehouse
    )
    quarantining.repair(quarantine_table.read(), warehouse)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the silver table and the three gold tables into fewer files, sorted by hotel."""
    for name, table in runs.create_tables(_get_warehouse(spark, options)).items():
        compaction.compact(
            table, compaction.SILVER_SORT_COLUMNS if name == "silver" else gold.GOLD_KEY
        )


def sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile every silver and gold table for nulls and duplicate rows."""
    warehouse = _get_warehouse(spark, options)
    # Without a metastore, a new session's catalog only lists tables that have been opened.
    runs.create_tables(warehouse)
    return runs.sweep_layers(warehouse, "silver", "gold")


def sweep_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile every table in the given catalog databases for nulls and duplicate rows."""
    return quality.profile_tables(
        spark, {name: read_database_tables(spark, name) for name in options.databases}
    )


def load_json(spark: SparkSession, options: Namespace) -> None:
    """Unnest, cast and clean JSON files from an arbitrary dataset and load them into a silver table."""
    cast_schema = StructType.fromDDL(options.types) if options.types else StructType()
    rules = _build_cleaning_rules(
        options, CleaningRules(protected=tuple(options.protect))
    )
    warehouse = _get_warehouse(spark, options)
    patterns = dict(options.pattern)
    silver.load_json_files(
        options.files,
        options.unnest,
        cast_schema,
        warehouse,
        options.table,
        rules,
        patterns,
    )


def plan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, a model or a trial job against a directory of exported tables."""
    return all_plans()[options.name](spark, options.data)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.at(spark, options.warehouse, options.prefix, options.format)


def _build_cleaning_rules(
    options: Namespace, defaults: CleaningRules = OFFER_RULES
) -> CleaningRules:
    return replace(defaults, threshold=options.threshold, strict=options.strict)


def _build_stream_options(options: Namespace) -> StreamOptions:
    return StreamOptions(options.checkpoint, options.interval)
