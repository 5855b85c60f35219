"""Plans for data cleaning and data quality reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lodgelake.jobs.gold import GOLD_KEY
from lodgelake.jobs.runs import sweep_layers
from lodgelake.jobs.silver import SILVER_TABLE, write_cleaned_rows
from lodgelake.offers import OFFER_RULES, fill_sparse_columns
from lodgelake.operators import cleaning, nulls
from lodgelake.operators.frames import align_to_schema, union_by_name
from lodgelake.operators.quality import audit_keys, profile_tables
from lodgelake.plans.inputs import read_raw_offers
from lodgelake.reports.audits import cleaning_loss, count_implausible_values
from lodgelake.reports.deliveries import price_drift, site_volumes
from lodgelake.reports.gold import GOLD_REPORTS
from lodgelake.schemas import DELIVERY, OFFERS
from lodgelake.sources.datasets import read_table, get_table_path
from lodgelake.sources.tables import TableSpec
from lodgelake.sources.warehouse import trial_warehouse

CANDIDATE_THRESHOLDS = (0, 1, 5, 10, 15, 25, 100)
OTHER_TABLES = ("customer", "orders", "lineitem", "events", "documents", "embeddings")

_SILVER_GRAIN = (
    "uniq_id",
    "room_type_name",
    "room_type_breakfast",
    "room_type_cancellation",
)


def clean_offers(
    spark: SparkSession, data_dir: str, rules: cleaning.CleaningRules = OFFER_RULES
) -> DataFrame:
    """Drop sparse columns, rows with nulls and duplicates from the offers. Dropped columns are returned as null."""
    cleaning_run = cleaning.CleaningRun(
        read_raw_offers(spark, data_dir), rules, "offer_rows"
    )
    with trial_warehouse(spark) as warehouse:
        table = warehouse.silver.table(
            TableSpec("clean_offers", cleaning_run.rows.schema)
        )
        write_cleaned_rows(cleaning_run, table)
        return align_to_schema(table.read(), OFFERS)


def cleaning_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results and removal counts for each cleaning stage."""
    report = cleaning.CleaningRun(
        read_raw_offers(spark, data_dir), OFFER_RULES, "offer_rows"
    ).measure()
    return report.stages(spark, final_columns=len(SILVER_TABLE.schema))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per offer column and compare each null rate with 0% and the cleaning threshold."""
    return nulls.null_profile(
        read_raw_offers(spark, data_dir), (0, OFFER_RULES.threshold), "offer_rows"
    )


def null_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offer columns by null rate: above the cleaning threshold, below it, or no nulls."""
    return nulls.null_status(read_raw_offers(spark, data_dir), OFFER_RULES.threshold)


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all offer rows without their sparse columns. Dropped columns are returned as null."""
    offers = read_table(spark, data_dir, "offer_rows")
    pruned_offers = cleaning.drop_sparse_columns(offers, OFFER_RULES, "offer_rows")
    with trial_warehouse(spark) as warehouse:
        table = warehouse.silver.table(
            TableSpec("narrowed_offers", pruned_offers.schema)
        )
        table.overwrite(pruned_offers)
        return align_to_schema(table.read(), offers.schema)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop offer rows with a null in any non-sparse column, leaving sparse columns unchanged."""
    offers = read_table(spark, data_dir, "offer_rows")
    return cleaning.drop_rows_with_rare_nulls(
        offers, OFFER_RULES.threshold, "offer_rows"
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers across deliveries, adding each row's occurrence count and first delivery date."""
    first_delivery = F.min(DELIVERY).alias("first_delivered_on")
    return cleaning.drop_duplicate_rows(
        read_table(spark, data_dir, "offer_rows"), OFFERS.names, first_delivery
    )


def null_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns dropped and rows retained at each candidate null threshold."""
    return cleaning.threshold_tradeoff(
        read_raw_offers(spark, data_dir), OFFER_RULES, CANDIDATE_THRESHOLDS
    )


def null_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track null rates across deliveries, flagging columns that would be added to or dropped from silver."""
    return nulls.null_drift(
        read_table(spark, data_dir, "offer_rows"), DELIVERY, OFFER_RULES.threshold
    )


def volume_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per site and delivery, flagging counts under half or over twice the mean of the previous three."""
    return site_volumes(read_table(spark, data_dir, "offer_rows"))


def price_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's price drift for matching rooms between consecutive deliveries."""
    return price_drift(read_table(spark, data_dir, "offer_rows"))


def cleaning_loss_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue removed by the cleaning rules for each hotel."""
    return cleaning_loss(read_raw_offers(spark, data_dir))


def offer_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid non-null values per delivery: prices, occupancies, ratings, ranks, dates and blank strings."""
    return count_implausible_values(read_table(spark, data_dir, "offer_rows"))


def fill_from_earlier_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each crawl's review count, rating and ranks from earlier crawls of the same hotel and site."""
    return fill_sparse_columns(read_table(spark, data_dir, "offer_rows"))


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared keys and actual grains of silver and gold for nulls, duplicates and conflicts."""
    keys = {
        "silver_offers": {"declared": SILVER_TABLE.declared_key, "grain": _SILVER_GRAIN}
    }
    keys |= {
        f"stored_{report.name}": {"declared": GOLD_KEY, "grain": report.grain}
        for report in GOLD_REPORTS
    }
    return union_by_name(
        audit_keys(read_table(spark, data_dir, name), keys_by_kind).select(
            lit(name).alias("table_name"), "*"
        )
        for name, keys_by_kind in keys.items()
    )


def database_quality_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and duplicate rows for every table in the silver and gold databases."""
    with trial_warehouse(spark) as warehouse:
        warehouse.silver.attach(
            "silver_offers", get_table_path(data_dir, "silver_offers")
        )
        for name in (f"stored_{report.name}" for report in GOLD_REPORTS):
            warehouse.gold.attach(name, get_table_path(data_dir, name))
        return sweep_layers(warehouse, "silver", "gold")


def shared_tables_quality_sweep(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = OTHER_TABLES
) -> DataFrame:
    """Profile nulls and duplicate rows for non-hotel tables, including long text and array columns."""
    profiles = profile_tables(
        spark, {"shared": {name: read_table(spark, data_dir, name) for name in tables}}
    )
    return profiles.drop("layer", "has_nulls", "duplicate_percent")
