"""Jobs that load landing files and crawled pages into silver tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    lower,
    when,
)
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lodgelake.offers import OFFER_RULES, parse_offers
from lodgelake.operators.checks import (
    CORRUPTED_INPUT,
    TOO_FEW_COLUMNS,
    TOO_MANY_COLUMNS,
    Check,
    check_column_count,
)
from lodgelake.operators.cleaning import (
    CleaningRun,
    CleaningReport,
    CleaningRules,
    clean_by_day,
    clean_by_group,
)
from lodgelake.operators.conform import conform
from lodgelake.operators.nested import unnest, unnest_json
from lodgelake.operators.nulls import nested_count_aggs
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD, OFFERS, ROOM_FIELDS, SILVER
from lodgelake.sources.documents import (
    CRAWL_LAYOUT,
    DYNAMIC_CRAWL_LAYOUT,
    DocumentLayout,
    explode_pages,
    read_documents,
    room_field_names,
    with_room_columns,
)
from lodgelake.sources.landing import read_landing, read_latest_file
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import PartitionedTable, Table, TableSpec
from lodgelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER_TABLE = TableSpec("offers", SILVER, declared_key=("uniq_id",))
HISTORY_TABLE = TableSpec("offer_history", StructType([*OFFERS, DELIVERY_FIELD]))
UNREADABLE_FILES = TableSpec(
    "unreadable_files",
    StructType()
    .add("file_path", StringType())
    .add("modified_at", TimestampType())
    .add("problem", StringType()),
)
OFFERS_BY_FILE = TableSpec(
    "offers_by_file", StructType([StructField("file_path", StringType()), *SILVER])
)
UNUSUAL_FILES = TableSpec(
    "unusual_files",
    StructType()
    .add("file_path", StringType())
    .add("column_count", IntegerType())
    .add("status", StringType()),
)

_PAGE_COLUMN_COUNT = len(OFFERS) - len(ROOM_FIELDS)


def write_cleaned_rows(cleaning_run: CleaningRun, table: Table) -> CleaningReport:
    """Overwrite a table with the cleaned rows, enforcing during the write that retained columns have no nulls."""
    report = cleaning_run.write(
        partial(table.overwrite, filled=cleaning_run.rules.kept(cleaning_run.counts))
    )
    log.info(
        "%s: stored %d rows, no nulls in the kept columns",
        table.spec.name,
        report.clean_rows,
    )
    return report


def load_newest_file(
    landing: str, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> CleaningReport | None:
    """Overwrite the silver snapshot with the latest JSON file in the landing folder.

    If there is no such file, or it yields no rooms, leave silver unchanged and return None.
    """
    latest_file = read_latest_file(warehouse.spark, landing)
    if latest_file is None:
        Check(False, CORRUPTED_INPUT, "no JSON file").report(landing, rules.strict)
        return None

    (path, file), parse_metrics = latest_file, Observation()
    room_field_count = array_size(array_distinct(flatten(collect_set("room_fields"))))
    pages = explode_pages(file, DYNAMIC_CRAWL_LAYOUT).withColumn(
        "room_fields", room_field_names()
    )
    pages = pages.observe(
        parse_metrics,
        F.max("problem").alias("problem"),
        room_field_count.alias("room_fields"),
    )
    # Parsing runs in a single task. Stage the rebalanced pages so it runs once and later steps run in parallel.
    with staged(
        with_room_columns(pages).select("pageurl", "record").hint("rebalance"), "pages"
    ) as parsed:
        if parse_error := parse_metrics.get["problem"]:
            Check(False, CORRUPTED_INPUT, parse_error).report(path, rules.strict)
            return None
        cleaning_run = CleaningRun(parse_offers(parsed), rules, path)
        if not cleaning_run.counts.rows:
            return None
        column_count_check = check_column_count(
            _PAGE_COLUMN_COUNT + parse_metrics.get["room_fields"], len(OFFERS)
        )
        column_count_check.report(f"fields of {path}", rules.strict)
        return write_cleaned_rows(cleaning_run, warehouse.silver.table(SILVER_TABLE))


def backfill(
    landing: str,
    warehouse: Warehouse,
    rules: CleaningRules = OFFER_RULES,
    layout: DocumentLayout = CRAWL_LAYOUT,
    target: TableSpec = SILVER_TABLE,
) -> CleaningReport | None:
    """Overwrite a silver table with all JSON files in the landing folder, parsing each once.

    Pass a different `layout` and `target` to load another dataset. Unreadable files are recorded in the
    audit table `unreadable_files`. If no file yields any rows, leave silver unchanged and return None.
    """
    files = read_landing(warehouse.spark, landing, only_loadable=True)
    typed = layout.typed_pages(explode_pages(files, layout))
    count_metrics = Observation()
    parse_metrics = Observation()
    # Parse, cast and collect counts in one pass, so cleaning only has to scan the pages to write its output.
    typed = typed.observe(
        count_metrics,
        *nested_count_aggs(
            typed.schema, layout.nesting, layout.typed_rows(typed).columns
        ),
    )
    with staged(
        typed.observe(parse_metrics, F.count("problem").alias("problems")), "pages"
    ) as pages:
        _audit_unreadable_files(
            pages if parse_metrics.get["problems"] else pages.limit(0), warehouse
        )
        cleaning_run = CleaningRun(
            layout.typed_rows(pages), rules, "backfill", count_metrics
        )
        return (
            write_cleaned_rows(cleaning_run, warehouse.silver.table(target))
            if cleaning_run.counts.rows
            else None
        )


def load_with_schema_evolution(
    landing: str, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> Table:
    """Overwrite `silver.offers_by_file` with all JSON files, cleaning each separately and allowing new room fields.

    A new room field that is retained in any file is added as a string column. Files with an unexpected column
    count are recorded in the audit table `unusual_files`. A field whose name is empty, or differs from another
    column's only in case, cannot become a column and is skipped.
    """
    files = read_landing(warehouse.spark, landing, only_loadable=True)
    table = warehouse.silver.table(OFFERS_BY_FILE)
    with staged(explode_pages(files, DYNAMIC_CRAWL_LAYOUT), "pages") as pages:
        _audit_unreadable_files(pages, warehouse)
        fields = pages.select("file_path", explode(room_field_names()).alias("name"))
        _audit_column_count_mismatches(fields, warehouse)
        distinct_fields = fields.groupBy(lower("name").alias("folded")).agg(
            F.min("name").alias("name")
        )
        new_fields = distinct_fields.where(
            ~col("folded").isin("", "file_path", *OFFERS.names)
        )
        rooms = with_room_columns(
            pages, sorted(row.name for row in new_fields.collect())
        )
        table.overwrite(
            clean_by_group(
                parse_offers(rooms.select("file_path", "pageurl", "record")),
                "file_path",
                rules,
            )
        )
    return table


def load_json_rows(
    df: DataFrame,
    json_column: str,
    schema: StructType,
    warehouse: Warehouse,
    table_name: str,
    rules: CleaningRules,
    formats: Mapping[str, str] | None = None,
) -> Table:
    """Flatten, cast and clean any dataset with JSON objects in `json_column`, and write it to a silver table.

    `formats` gives the pattern of each date or timestamp column that does not use the crawler's format.
    """
    return _load_typed_rows(
        conform(unnest_json(df, json_column, schema), schema, formats),
        warehouse,
        table_name,
        rules,
    )


def load_json_files(
    paths: str | list[str],
    nested_columns: Sequence[str],
    schema: StructType,
    warehouse: Warehouse,
    table_name: str,
    rules: CleaningRules,
    formats: Mapping[str, str] | None = None,
) -> Table:
    """Load multi-line JSON files into a silver table like `load_json_rows`, inferring the source schema.

    `nested_columns` lists the structs and arrays to flatten, outermost first. `schema` declares the columns to cast.
    """
    documents = read_documents(warehouse.spark, paths, schema=None)
    return _load_typed_rows(
        conform(unnest(documents, *nested_columns), schema, formats),
        warehouse,
        table_name,
        rules,
    )


def get_history_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table that holds every delivery's cleaned snapshot."""
    return warehouse.silver.partitioned_table(HISTORY_TABLE, DELIVERY)


def load_history(
    offers: DataFrame, history: PartitionedTable, rules: CleaningRules = OFFER_RULES
) -> list[date]:
    """Clean each delivery in `offers` separately, overwrite only those partitions and return their dates."""
    cleaned, dropped_columns_by_day = clean_by_day(
        offers.select(HISTORY_TABLE.schema.names), DELIVERY, rules
    )
    if dropped_columns_by_day:
        recorded = {
            day.isoformat(): names
            for day, names in (
                get_dropped_columns_by_delivery(history) | dropped_columns_by_day
            ).items()
        }
        history.replace(
            cleaned,
            list(dropped_columns_by_day),
            progress={"dropped_columns": recorded},
        )
    return list(dropped_columns_by_day)


def get_dropped_columns_by_delivery(history: PartitionedTable) -> dict[date, list[str]]:
    """Return the columns dropped from each stored delivery because of a high null ratio."""
    recorded = history.progress().get("dropped_columns", {})
    return {date.fromisoformat(day): names for day, names in recorded.items()}


def _audit_unreadable_files(pages: DataFrame, warehouse: Warehouse) -> None:
    unreadable = pages.where(col("problem").isNotNull()).select(
        UNREADABLE_FILES.schema.names
    )
    if count := warehouse.audit.table(UNREADABLE_FILES).overwrite(unreadable).stored:
        log.warning("set %d unreadable files aside", count)


def _audit_column_count_mismatches(fields: DataFrame, warehouse: Warehouse) -> None:
    column_count = col("column_count")
    counts_by_file = fields.groupBy("file_path").agg(
        (_PAGE_COLUMN_COUNT + count_distinct("name")).alias("column_count")
    )
    status = when(column_count > len(OFFERS), TOO_MANY_COLUMNS).otherwise(
        TOO_FEW_COLUMNS
    )
    mismatches = counts_by_file.where(column_count != len(OFFERS)).withColumn(
        "status", status
    )
    if count := warehouse.audit.table(UNUSUAL_FILES).overwrite(mismatches).stored:
        log.warning("%d files have more or fewer than %d columns", count, len(OFFERS))


def _load_typed_rows(
    df: DataFrame, warehouse: Warehouse, table_name: str, rules: CleaningRules
) -> Table:
    # Stage the typed rows for both cleaning passes, which is much cheaper than parsing twice.
    with staged(df, "typed") as typed:
        cleaning_run = CleaningRun(typed, rules, table_name)
        target = warehouse.silver.table(TableSpec(table_name, cleaning_run.rows.schema))
        write_cleaned_rows(cleaning_run, target)
    return target
