"""Run the streaming jobs on exported tables replayed in arrival order.

Each input batch is one micro-batch. The query stops after each batch and resumes from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from lodgelake.jobs.silver import SILVER_TABLE
from lodgelake.schemas import DELIVERY, HOTEL_KEY, OFFER_KEY, SILVER
from lodgelake.session import estimate_shuffle_partitions
from lodgelake.sources.datasets import read_table, stream_inbox, get_table_path
from lodgelake.sources.replay import replay_rows
from lodgelake.sources.scratch import create_scratch_folder
from lodgelake.sources.storage import Storage
from lodgelake.sources.warehouse import trial_warehouse
from lodgelake.streaming import hotels, monitors, prices
from lodgelake.streaming.runner import StreamOptions
from lodgelake.streaming.silver import start_ingest

WAVES = 3


def stream_folder_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return the silver table, with each complete row exactly once."""
    options = _build_stream_options(spark, get_table_path(data_dir, "landing_files"))
    with trial_warehouse(spark) as warehouse:
        for landing_dir in replay_rows(
            read_table(spark, data_dir, "landing_files"),
            unix_seconds("modified_at"),
            WAVES,
        ):
            start_ingest(landing_dir, warehouse, options).awaitTermination()
        return warehouse.silver.table(SILVER_TABLE).read()


def stream_pages_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and revenue per hotel from a stream of raw pages, deduplicating redelivered pages."""
    with trial_warehouse(spark) as warehouse:
        revenue_table = warehouse.gold.table(hotels.LIVE_REVENUE)
        _replay_deliveries(
            spark,
            data_dir,
            "crawl_pages",
            ["pageurl", "record"],
            partial(hotels.start_revenue, revenue=revenue_table),
        )
        return revenue_table.read().drop("unrounded")


def stream_new_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotels and hotel names that appear in the stream but are missing from gold."""
    known_hotels_df = read_table(spark, data_dir, "stored_revenue")
    with trial_warehouse(spark) as warehouse:
        new_hotels_table = warehouse.gold.table(hotels.NEW_HOTELS)
        start = partial(
            hotels.start_register, known=known_hotels_df, register=new_hotels_table
        )
        _replay_deliveries(spark, data_dir, "offer_rows", [*HOTEL_KEY], start)
        return new_hotels_table.read()


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows per site over a seven-day sliding window, alerting above ten percent."""
    with trial_warehouse(spark) as warehouse:
        windows_table = warehouse.audit.table(monitors.NULL_WINDOWS)
        _replay_deliveries(
            spark,
            data_dir,
            "offer_rows",
            SILVER.names,
            partial(monitors.start_null_monitor, windows=windows_table),
        )
        return windows_table.read()


def stream_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers whose price changed in their latest crawl."""
    with trial_warehouse(spark) as warehouse:
        latest_prices_table = prices.get_latest_prices_table(warehouse)
        start = partial(prices.start_price_tracker, latest_prices=latest_prices_table)
        _replay_deliveries(
            spark,
            data_dir,
            "offer_rows",
            [*OFFER_KEY, "crawled_date", "room_type_price"],
            start,
        )
        return prices.get_price_changes(latest_prices_table)


def stream_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawler runs for each site, to help detect short or broken runs."""
    with trial_warehouse(spark) as warehouse:
        runs_table = warehouse.audit.table(monitors.CRAWL_RUNS)
        start = partial(monitors.start_run_tracker, runs=runs_table)
        _replay_deliveries(
            spark,
            data_dir,
            "offer_rows",
            ["ota", "crawled_date", "room_type_price"],
            start,
        )
        return runs_table.read()


def _replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    table: str,
    names: list[str],
    start: Callable[..., StreamingQuery],
) -> None:
    """Replay the given columns of a table through a streaming job in delivery order."""
    source_df = read_table(spark, data_dir, table).select(*names, DELIVERY)
    options = _build_stream_options(spark, get_table_path(data_dir, table))
    for inbox_dir in replay_rows(source_df, unix_date(DELIVERY), WAVES):
        start(
            stream_inbox(spark, inbox_dir, source_df.schema), options=options
        ).awaitTermination()


def _build_stream_options(spark: SparkSession, source: str) -> StreamOptions:
    """Build options with a new checkpoint and a state partition count sized to the input (at least one per core)."""
    num_partitions = estimate_shuffle_partitions(
        Storage(spark, source).size(source), spark.sparkContext.defaultParallelism
    )
    return StreamOptions(
        create_scratch_folder(spark, "checkpoint"), state_partitions=num_partitions
    )
