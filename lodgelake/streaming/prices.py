"""Streaming job that tracks price changes per offer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lodgelake.jobs.incremental import CHECKIN_MONTH, CHECKIN_MONTH_FIELD, checkin_month
from lodgelake.offers import filter_priced_offers
from lodgelake.operators.joins import merge
from lodgelake.schemas import OFFER_KEY, OFFER_KEY_FIELDS
from lodgelake.sources.tables import PartitionedTable, TableSpec
from lodgelake.sources.warehouse import Warehouse
from lodgelake.streaming.runner import MicroBatch, StreamOptions, start_stream

LATEST_PRICES = TableSpec(
    "latest_prices",
    StructType(
        [
            *OFFER_KEY_FIELDS,
            StructField("crawled_date", TimestampType()),
            StructField("price", FloatType()),
            StructField("previous_crawled", TimestampType()),
            StructField("previous_price", FloatType()),
            StructField("direction", StringType()),
            CHECKIN_MONTH_FIELD,
        ]
    ),
    OFFER_KEY,
)


def get_latest_prices_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of each offer's two latest crawls. `direction` is null unless their prices differ."""
    return warehouse.gold.partitioned_table(LATEST_PRICES, CHECKIN_MONTH)


def get_price_changes(latest_prices: PartitionedTable) -> DataFrame:
    """Return the offers whose price changed in their latest crawl."""
    return latest_prices.read().where(col("direction").isNotNull()).drop(CHECKIN_MONTH)


def start_price_tracker(
    offers: DataFrame, latest_prices: PartitionedTable, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that keeps each offer's two latest crawls, ordered by crawl time rather than arrival time.

    The table is the stream's only state. Each batch rewrites only the affected check-in month
    partitions, and the merge is idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        months = [
            row[CHECKIN_MONTH]
            for row in batch.rows.select(checkin_month()).distinct().collect()
        ]
        if months:
            latest_prices.replace(
                merge(
                    latest_prices.read(months),
                    batch.rows,
                    OFFER_KEY,
                    _merge_latest_prices,
                ),
                months,
            )

    priced_offers = filter_priced_offers(offers, "crawled_date")
    return start_stream(
        priced_offers.selectExpr(
            *OFFER_KEY, "crawled_date", "room_type_price AS price"
        ),
        process_batch,
        options,
    )


def _merge_latest_prices(stored: DataFrame, crawls: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, crawled_date, price, previous_crawled, previous_price) AS (crawled_date, price)"
    observations = (
        stored.selectExpr(*OFFER_KEY, unpivot_expr)
        .where("crawled_date IS NOT NULL")
        .unionByName(crawls)
    )
    # Spark applies the top-2 limit in each task before the shuffle, limiting skew from frequently crawled offers.
    recency_window = Window.partitionBy(*OFFER_KEY).orderBy(desc("crawled_date"))
    price = col("price")
    previous_price = col("previous_price")
    return (
        observations.groupBy(*OFFER_KEY, "crawled_date")
        .agg(F.min(price).alias("price"))
        .withColumn("recency", row_number().over(recency_window))
        .where("recency <= 2")
        .withColumn("previous_crawled", lead("crawled_date").over(recency_window))
        .withColumn("previous_price", lead(price).over(recency_window))
        .where("recency = 1")
        .withColumn(
            "direction",
            when(price > previous_price, "up").when(price < previous_price, "down"),
        )
        .select("*", checkin_month())
        .drop("recency")
    )
