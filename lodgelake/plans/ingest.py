"""Plans that ingest landing files and crawled pages into the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import LongType, StringType, StructType

from lodgelake.functions.columns import column
from lodgelake.jobs import silver
from lodgelake.jobs.compaction import SILVER_SORT_COLUMNS, compact
from lodgelake.jobs.publishing import publish_deliveries
from lodgelake.jobs.quarantine import quarantine_invalid_rows, repair
from lodgelake.offers import OFFER_RULES, flatten_rooms, parse_offers
from lodgelake.operators.cleaning import CleaningRun, CleaningRules
from lodgelake.operators.frames import align_to_schema
from lodgelake.operators.quality import profile_columns
from lodgelake.plans.inputs import landing_folder
from lodgelake.reports import deliveries
from lodgelake.schemas import DELIVERY, OFFERS, SILVER
from lodgelake.sources.datasets import read_table
from lodgelake.sources.warehouse import trial_warehouse


def latest_file_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest JSON landing file and return silver; dropped columns are null."""
    with trial_warehouse(spark) as warehouse:
        silver.load_newest_file(landing_folder(data_dir), warehouse)
        return align_to_schema(
            warehouse.silver.table(silver.SILVER_TABLE).read(), OFFERS
        )


def backfill_folder_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from every readable JSON landing file and return silver; dropped columns are null."""
    with trial_warehouse(spark) as warehouse:
        silver.backfill(landing_folder(data_dir), warehouse)
        return align_to_schema(
            warehouse.silver.table(silver.SILVER_TABLE).read(), OFFERS
        )


def new_room_fields_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each landing file separately and load it with schema evolution, listing new room fields as 'name=value'."""
    with trial_warehouse(spark) as warehouse:
        silver_df = silver.load_with_schema_evolution(
            landing_folder(data_dir), warehouse
        ).read()
    output_schema = StructType([silver_df.schema["file_path"], *OFFERS])
    new_field_pairs = [
        concat(lit(f"{name}="), column(name))
        for name in sorted(set(silver_df.columns) - set(output_schema.names))
    ]
    return align_to_schema(
        silver_df.withColumn("new_fields", concat_ws(",", *new_field_pairs)),
        output_schema.add("new_fields", StringType()),
    )


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file is loadable, what it contains and whether it is a duplicate."""
    return deliveries.audit_files(read_table(spark, data_dir, "landing_files"))


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the landing documents to reveal added fields, missing fields and type changes."""
    return deliveries.profile_document_fields(
        read_table(spark, data_dir, "landing_files")
    )


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled pages to one row per room, leaving values unchanged."""
    return flatten_rooms(read_table(spark, data_dir, "crawl_pages"))


def flatten_pages_keeping_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled pages to one row per room; a page without rooms yields one row with null room columns."""
    return flatten_rooms(read_table(spark, data_dir, "crawl_pages"), keep_roomless=True)


def roomless_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that flattening drops, per delivery and booking site."""
    return deliveries.roomless_pages(read_table(spark, data_dir, "crawl_pages"))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawled rooms' strings into numbers, dates and timestamps; unparseable values become null."""
    return parse_offers(read_table(spark, data_dir, "crawl_pages").drop(DELIVERY))


def quarantine_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail type conversion, and list the unparseable values per column."""
    with trial_warehouse(spark) as warehouse:
        _, quarantine_table = quarantine_invalid_rows(
            read_table(spark, data_dir, "crawl_pages"), warehouse
        )
        return deliveries.unreadable_values(quarantine_table.read())


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows recovered by parsing formats such as '1,200', '#111' or '24/02/2019'."""
    with trial_warehouse(spark) as warehouse:
        _, quarantine_table = quarantine_invalid_rows(
            read_table(spark, data_dir, "crawl_pages"), warehouse
        )
        return repair(quarantine_table.read(), warehouse).read()


def overwrite_silver_merging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver with the cleaned latest delivery, and return each column's profile and origin."""
    offers_df = read_table(spark, data_dir, "offer_rows")
    latest_df = offers_df.where(
        col(DELIVERY) == offers_df.agg(F.max(DELIVERY)).first()[0]
    ).select(OFFERS.names)
    with trial_warehouse(spark) as warehouse:
        table = warehouse.silver.table(silver.SILVER_TABLE)
        table.append(read_table(spark, data_dir, "silver_offers"))
        report = silver.write_cleaned_rows(
            CleaningRun(latest_df, OFFER_RULES, "newest delivery"), table
        )
        profile_df = profile_columns(table.read())
    in_table, in_snapshot = (
        col("column_name").isin(names) for names in (SILVER.names, report.kept_columns)
    )
    origin = (
        when(in_table & in_snapshot, "both")
        .when(in_table, "table_only")
        .otherwise("snapshot_only")
    )
    return profile_df.select(
        "column_name",
        origin.alias("origin"),
        "row_count",
        "null_count",
        "distinct_values",
    )


def silver_history_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery's cleaned snapshot into the history table, reload the latest one, and return all rows."""
    offers_df = read_table(spark, data_dir, "offer_rows")
    with trial_warehouse(spark) as warehouse:
        history_table = silver.get_history_table(warehouse)
        if loaded_deliveries := silver.load_history(offers_df, history_table):
            silver.load_history(
                offers_df.where(col(DELIVERY) == max(loaded_deliveries)), history_table
            )
        return history_table.read()


def publish_checked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver only with deliveries that pass validation; report the status and silver's state per delivery."""
    with trial_warehouse(spark) as warehouse:
        return publish_deliveries(
            read_table(spark, data_dir, "offer_rows"), warehouse
        ).read()


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into files sorted by hotel and crawl time, and return its rows, which are unchanged."""
    with trial_warehouse(spark) as warehouse:
        table = warehouse.silver.table(silver.SILVER_TABLE)
        table.append(read_table(spark, data_dir, "silver_offers"))
        return table.read_written(compact(table, SILVER_SORT_COLUMNS))


def late_and_redelivered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, redelivered, duplicate and late-arriving pages in each delivery."""
    return deliveries.page_arrivals(read_table(spark, data_dir, "crawl_pages"))


def events_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, cast and clean events with a JSON payload in the same way as offers; dropped columns are null."""
    events_df = read_table(spark, data_dir, "events")
    payload_schema = StructType().add("k", LongType())
    rules = CleaningRules(protected=("event_id",))
    with trial_warehouse(spark) as warehouse:
        silver_df = silver.load_json_rows(
            events_df, "props", payload_schema, warehouse, "events", rules
        ).read()
    return align_to_schema(
        silver_df, StructType([*events_df.drop("props").schema, *payload_schema])
    )
