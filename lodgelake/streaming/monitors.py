"""Streaming monitors for crawler health. State grows with site count and time range, not with row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import utc_date
from lodgelake.functions.numbers import exceeds_percent, is_finite
from lodgelake.operators.frames import cached
from lodgelake.operators.joins import upsert
from lodgelake.operators.timeline import aggregate_activity_slots, extend_sessions
from lodgelake.schemas import SILVER
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.streaming.runner import MicroBatch, StreamOptions, start_stream

NULL_WINDOWS = TableSpec(
    "null_windows",
    StructType(
        [
            StructField("window_start", DateType()),
            StructField("ota", StringType()),
            StructField("row_count", LongType()),
            StructField("incomplete_rows", LongType()),
            StructField("null_prices", LongType()),
            StructField("alert", BooleanType()),
        ]
    ),
    ("window_start", "ota"),
)

CRAWL_RUNS = TableSpec(
    "crawl_runs",
    StructType(
        [
            StructField("ota", StringType()),
            StructField("run_start", TimestampType()),
            StructField("run_end", TimestampType()),
            StructField("row_count", LongType()),
            StructField("priced_rows", LongType()),
        ]
    ),
    ("ota", "run_start"),
)


def start_null_monitor(
    offers: DataFrame,
    windows: Table,
    options: StreamOptions,
    days: int = 7,
    threshold: float = 10,
) -> StreamingQuery:
    """Count incomplete rows per site and sliding window, flagging windows above `threshold` percent.

    A window starts at every UTC midnight. There is no watermark, so late rows update their stored windows.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates:
            windows.overwrite(
                upsert(windows.read(), updates, NULL_WINDOWS.declared_key)
            )

    flags = offers.select(
        "ota",
        "crawled_date",
        (~all_not_null(SILVER.names)).alias("incomplete"),
        col("room_type_price").isNull().alias("unpriced"),
    )
    counts = (
        flags.groupBy(window("crawled_date", f"{days} days", "1 day"), "ota")
        .agg(
            count("*").alias("row_count"),
            count_if("incomplete").alias("incomplete_rows"),
            count_if("unpriced").alias("null_prices"),
        )
        .withColumn("window_start", utc_date(col("window.start")))
        .withColumn(
            "alert",
            exceeds_percent(col("incomplete_rows"), col("row_count"), threshold),
        )
    )
    return start_stream(
        counts.select(NULL_WINDOWS.schema.names), process_batch, options, mode="update"
    )


def start_run_tracker(
    offers: DataFrame, runs: Table, options: StreamOptions, pause_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each site's crawls into runs, split by gaps over `pause_minutes`. A late row may merge two runs.

    A session window would shuffle all rows of the largest site to one task. Instead, each batch is pre-aggregated
    by site and time slot, then merged only with the stored runs near those slots. The table is the stream's only state.
    """
    gap_seconds = pause_minutes * 60
    counts = count("*").alias("row_count"), count_if(
        is_finite(col("room_type_price"))
    ).alias("priced_rows")

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_counted_in(runs):
            return
        stored_sessions = runs.read().withColumnsRenamed(
            {"run_start": "first_seen", "run_end": "last_seen"}
        )
        with staged(
            aggregate_activity_slots(
                batch.rows, ["ota"], "crawled_date", gap_seconds, *counts
            ),
            "slots",
        ) as slots:
            merged_sessions = extend_sessions(
                stored_sessions, slots, ["ota"], gap_seconds
            )
            updated_runs = merged_sessions.withColumnsRenamed(
                {"first_seen": "run_start", "last_seen": "run_end"}
            )
            runs.overwrite(updated_runs, progress=batch.progress)

    crawls = offers.select("ota", "crawled_date", "room_type_price").where(
        all_not_null(["ota", "crawled_date"])
    )
    return start_stream(crawls, process_batch, options)
