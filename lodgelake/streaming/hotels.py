"""Streaming jobs that maintain per-hotel tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.numbers import is_finite, rounded
from lodgelake.functions.parsing import parse_real, parse_whole
from lodgelake.operators.frames import union_by_name
from lodgelake.operators.joins import anti_join
from lodgelake.schemas import HOTEL_FIELDS, HOTEL_KEY
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.streaming.runner import MicroBatch, StreamOptions, start_stream

LIVE_REVENUE = TableSpec(
    "live_revenue",
    StructType([*HOTEL_FIELDS])
    .add("bookings", LongType())
    .add("revenue", LongType())
    .add("unrounded", DoubleType()),
    HOTEL_KEY,
)
NEW_HOTELS = TableSpec(
    "new_hotels", StructType([*HOTEL_FIELDS]).add("kind", StringType()), HOTEL_KEY
)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires 'update' output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if and only if all its occurrences have the same batch timestamp.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def start_revenue(
    pages: DataFrame, revenue: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that deduplicates raw pages and accumulates bookings and revenue per hotel."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_counted_in(revenue):
            # The batch is already committed to the table, but must still run to update the state store.
            batch.rows.write.format("noop").mode("append").save()
            return
        totals = (
            union_by_name([revenue.read(), batch.rows])
            .groupBy(*HOTEL_KEY)
            .agg(
                F.sum("bookings").alias("bookings"),
                F.sum("unrounded").alias("unrounded"),
            )
            .withColumn("revenue", rounded(col("unrounded")))
        )
        revenue.overwrite(totals, progress=batch.progress)

    # Keep the state small by storing a hash and four small values instead of the full page.
    summaries = pages.select(
        unhex(sha2(to_json(struct("pageurl", "record")), 256)).alias("page"),
        parse_whole(col("record.hotel_id")).alias("hotel_id"),
        "record.hotel_name",
        array_size("record.room_type").alias("bookings"),
        _sum_finite_prices(col("record.room_type.room_type_price")).alias("unrounded"),
    )
    valid_summaries = summaries.where(all_not_null(HOTEL_KEY) & (col("bookings") > 0))
    return start_stream(
        deduplicate_stream(valid_summaries).drop("page"),
        process_batch,
        options,
        mode="update",
    )


def start_register(
    offers: DataFrame, known: DataFrame, register: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that registers each (hotel ID, name) pair missing from `known` exactly once.

    A pair is labeled 'new_name' if its ID is in `known`, and 'new_hotel' otherwise.
    """
    known_ids = known.select("hotel_id").distinct().withColumn("kind", lit("new_name"))

    def process_batch(batch: MicroBatch) -> None:
        new_hotels = anti_join(
            batch.rows.distinct(), union_by_name([known, register.read()]), HOTEL_KEY
        )
        register.append(
            new_hotels.join(known_ids, "hotel_id", "left").fillna(
                {"kind": "new_hotel"}
            ),
            batch.load_id,
        )

    return start_stream(
        offers.select(*HOTEL_KEY).where(all_not_null(HOTEL_KEY)), process_batch, options
    )


def _sum_finite_prices(raw_prices: Column) -> Column:
    """Parse an array of price strings and sum the finite values. Return null if there are none."""
    prices = F.filter(transform(raw_prices, lambda text: parse_real(text)), is_finite)
    return aggregate(
        prices,
        lit(None).cast("double"),
        lambda total, price: coalesce(total, lit(0.0)) + price,
    )
