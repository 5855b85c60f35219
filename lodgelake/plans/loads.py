"""Plans that load, merge into and audit the gold tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodgelake.jobs import gold, incremental, runs
from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.jobs.star import StarSchema
from lodgelake.offers import map_to_offers
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.nulls import count_nulls
from lodgelake.plans.inputs import (
    union_gold_tables,
    seed_gold_tables,
    seed_gold_table,
    landing_folder,
    read_gold_tables,
)
from lodgelake.reports import audits
from lodgelake.reports.gold import (
    DEMAND_REPORT,
    REVENUE_REPORT,
    ROOMS_REPORT,
    GoldReport,
    union_reports,
)
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD, ROOMS
from lodgelake.sources.datasets import read_table
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, WriteResult
from lodgelake.sources.warehouse import trial_warehouse

# Maps each offer column to its source column, so that order lines can be treated as bookings.
ORDER_LINE_COLUMNS = {
    "hotel_id": "l_suppkey",
    "hotel_name": "s_name",
    "checkin_date": "l_shipdate",
    "crawled_date": "o_orderdate",
    "room_type_breakfast": "l_linestatus",
    "room_type_cancellation": "o_orderpriority",
    "room_type_name": "l_returnflag",
    "room_type_occupancy": "l_quantity",
    "room_type_price": "l_extendedprice",
}


def latest_file_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline from the latest landing file through silver and return the rows appended to gold."""
    with trial_warehouse(spark) as warehouse:
        tables = seed_gold_tables(warehouse, data_dir)
        run = runs.run_scheduled(landing_folder(data_dir), warehouse)
        if run is None:
            return union_gold_tables(tables).where(lit(False))
        return union_reports(
            {
                name: tables[name].read_written(result)
                for name, result in run.appended.items()
            }
        )


def load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append revenue for new (hotel_id, hotel_name) pairs and return the updated table."""
    return _run_report_load(spark, data_dir, REVENUE_REPORT)


def load_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly demand for new (hotel_id, hotel_name) pairs and return the updated table."""
    return _run_report_load(spark, data_dir, DEMAND_REPORT)


def load_rooms_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rooms for new hotels, matching on hotel_id only, and return the updated table."""
    return _run_report_load(spark, data_dir, ROOMS_REPORT)


def gold_loads_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after the revenue load, retry it to completion and return all gold rows."""
    offers = read_table(spark, data_dir, "silver_offers")
    with trial_warehouse(spark) as warehouse:
        next(
            gold.iter_gold_loads(
                offers, seed_gold_tables(warehouse, data_dir), attempt=1
            )
        )
        reopened_tables = gold.get_gold_tables(warehouse)
        gold.load_all(offers, reopened_tables, attempt=2)
        return union_gold_tables(reopened_tables)


def create_tables_with_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load silver and gold, rerun table creation, and report column statistics and rejected row counts."""
    sources = {
        "silver": read_table(spark, data_dir, "offer_rows"),
        **read_gold_tables(spark, data_dir),
    }
    with trial_warehouse(spark) as warehouse:
        tables = runs.create_tables(warehouse)
        loads = run_concurrently(
            spark, [partial(tables[name].append, df) for name, df in sources.items()]
        )
        tables = runs.create_tables(warehouse)
        table_profiles = run_concurrently(
            spark,
            [
                partial(_describe_columns, name, tables[name], load)
                for name, load in zip(sources, loads)
            ],
        )
    return create_local_dataframe(
        spark,
        [column_stats for profile in table_profiles for column_stats in profile],
        "table_name string, column_name string, data_type string, required boolean, filled_values bigint, "
        "stored_rows bigint, refused_rows bigint",
    )


def replay_deliveries_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries in order and return the gold rows, each tagged with its source delivery."""
    with trial_warehouse(spark) as warehouse:
        runs.backfill_deliveries(read_table(spark, data_dir, "crawl_pages"), warehouse)
        return union_gold_tables(
            gold.get_gold_tables(warehouse, DELIVERY_FIELD), DELIVERY
        )


def rebuild_gold_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from all crawled pages and return the gold rows."""
    with trial_warehouse(spark) as warehouse:
        runs.run_full_refresh(read_table(spark, data_dir, "crawl_pages"), warehouse)
        return union_gold_tables(gold.get_gold_tables(warehouse))


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return new demand rows, matching on the full grain so that existing hotels also get new months."""
    monthly_demand = DEMAND_REPORT.of(read_table(spark, data_dir, "silver_offers"))
    with trial_warehouse(spark) as warehouse:
        table = seed_gold_table(warehouse, data_dir, DEMAND_REPORT)
        return table.read_written(
            gold.insert_if_absent(monthly_demand, table, DEMAND_REPORT.grain)
        )


def upsert_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current revenue into its gold table and return each hotel's old and new revenue."""
    with trial_warehouse(spark) as warehouse:
        table = seed_gold_table(warehouse, data_dir, REVENUE_REPORT)
        return gold.merge_revenue(read_table(spark, data_dir, "silver_offers"), table)


def refresh_rooms_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms table after replacing the rows of every hotel in silver, leaving other hotels unchanged."""
    with trial_warehouse(spark) as warehouse:
        table = seed_gold_table(warehouse, data_dir, ROOMS_REPORT)
        gold.refresh_hotels(
            read_table(spark, data_dir, "silver_offers"), ROOMS_REPORT, table
        )
        return table.read()


def accumulate_rooms_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time room overview incrementally by delivery, replaying the last one to exercise idempotency."""
    offers = read_table(spark, data_dir, "offer_rows")
    with trial_warehouse(spark) as warehouse:
        overview = warehouse.gold.table(incremental.ALL_TIME_ROOMS)
        if loaded_deliveries := incremental.accumulate_rooms(offers, overview):
            incremental.accumulate_rooms(
                offers.where(col(DELIVERY) == max(loaded_deliveries)), overview
            )
        return overview.read().select(*ROOMS.names, "deliveries")


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries in order and return each offer's latest price."""
    with trial_warehouse(spark) as warehouse:
        table = incremental.get_current_offers_table(warehouse)
        incremental.merge_current_offers(
            read_table(spark, data_dir, "offer_rows"), table
        )
        return table.read().drop(incremental.CHECKIN_MONTH)


def deliveries_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct, complete offer rows as facts with stable surrogate keys for hotel and room."""
    with trial_warehouse(spark) as warehouse:
        star_schema = StarSchema(warehouse)
        star_schema.add_deliveries(read_table(spark, data_dir, "offer_rows"))
        return star_schema.read()


def gold_reports_for_suppliers(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = ORDER_LINE_COLUMNS
) -> DataFrame:
    """Build the three gold reports per supplier from order lines mapped to the offer columns."""
    # Both join keys are unique on the right side, so AQE can split partitions skewed by a hot order or supplier key.
    order_lines = (
        read_table(spark, data_dir, "lineitem")
        .join(
            read_table(spark, data_dir, "orders"),
            col("l_orderkey") == col("o_orderkey"),
        )
        .join(
            read_table(spark, data_dir, "supplier"),
            col("l_suppkey") == col("s_suppkey"),
        )
        .where(col("s_name").isNotNull())
    )
    with trial_warehouse(spark) as warehouse, staged(
        map_to_offers(order_lines, mapping), "order-lines"
    ) as offers:
        tables = gold.get_gold_tables(warehouse)
        gold.overwrite_gold_tables(offers, tables)
        return union_gold_tables(tables)


def load_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each insert-if-absent rule would insert and the new rows it would skip."""
    return audits.audit_load_keys(
        read_table(spark, data_dir, "silver_offers"), read_gold_tables(spark, data_dir)
    )


def gold_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gold tables with each other and with silver, per hotel."""
    return audits.reconcile(
        read_table(spark, data_dir, "silver_offers"), read_gold_tables(spark, data_dir)
    )


def _run_report_load(
    spark: SparkSession, data_dir: str, report: GoldReport
) -> DataFrame:
    with trial_warehouse(spark) as warehouse:
        table = seed_gold_table(warehouse, data_dir, report)
        gold.load_report(read_table(spark, data_dir, "silver_offers"), report, table)
        return table.read()


def _describe_columns(label: str, table: Table, load: WriteResult) -> list[tuple]:
    df = table.spark.table(table.name)
    counts = count_nulls(df)
    required = table.required_columns()
    return [
        (
            label,
            name,
            data_type,
            name in required,
            counts.rows - counts.nulls[name],
            counts.rows,
            load.refused,
        )
        for name, data_type in df.dtypes
    ]
