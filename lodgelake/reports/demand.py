"""Demand reports: bookings by calendar month, bookings by lead time, and sold-out nights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import lead_days, month_number, month_start
from lodgelake.functions.numbers import finite, percent
from lodgelake.offers import room_count
from lodgelake.operators.conform import conform
from lodgelake.schemas import OFFERS


def by_calendar_month(offers: DataFrame) -> DataFrame:
    """Count bookings per hotel and calendar month, filling gaps with zero, and compare with earlier months."""
    month = col("month")
    bookings = col("bookings")
    hotel_window = Window.partitionBy("hotel_id").orderBy(month)
    gap_fill_months = sequence(
        month, coalesce(lead(month).over(hotel_window) - 1, month)
    )
    monthly_df = (
        offers.where(col("checkin_date").isNotNull())
        .groupBy("hotel_id", month_number(col("checkin_date")).alias("month"))
        .agg(count("*").alias("bookings"))
        .withColumn("stretch", gap_fill_months)
        .select("hotel_id", "bookings", posexplode("stretch").alias("step", "month"))
        .withColumn("bookings", when(col("step") == 0, bookings).otherwise(0))
    )
    return monthly_df.select(
        "hotel_id",
        month_start(month).alias("month_start"),
        "bookings",
        (bookings - lag(bookings, default=0).over(hotel_window)).alias("demand"),
        F.sum(bookings)
        .over(hotel_window.rowsBetween(-2, Window.currentRow))
        .alias("trailing_bookings"),
        lag(bookings, 12).over(hotel_window).alias("year_ago_bookings"),
    )


def by_lead_week(offers: DataFrame) -> DataFrame:
    """Compute bookings, mean price and cumulative booking share per hotel and lead time in whole weeks."""
    hotel_window = Window.partitionBy("hotel_id")
    cumulative_bookings = F.sum("bookings").over(
        hotel_window.orderBy(desc("lead_week"))
    )
    return (
        offers.where(all_not_null(["checkin_date", "crawled_date"]))
        .groupBy("hotel_id", floor(lead_days() / 7).cast("int").alias("lead_week"))
        .agg(
            count("*").alias("bookings"),
            avg(finite(col("room_type_price"))).alias("avg_price"),
        )
        .withColumn(
            "cumulative_share",
            cumulative_bookings / F.sum("bookings").over(hotel_window),
        )
    )


def sold_out(pages: DataFrame) -> DataFrame:
    """Count sold-out crawler visits and sold-out nights per hotel and check-in month.

    Sold-out pages produce no silver rows, so peak demand appears as no demand in gold. Redelivered visits
    are deduplicated. A night counts as sold out if its latest visit across all sites found no rooms.
    """
    visit_key = ["hotel_id", "checkin_date", "ota", "crawled_date"]
    has_rooms = col("has_rooms")
    crawled_date = col("crawled_date")
    return (
        conform(
            pages.select(
                *(f"record.{name}" for name in visit_key), room_count().alias("rooms")
            ),
            OFFERS,
        )
        .where(all_not_null(visit_key))
        .groupBy(visit_key)
        .agg(bool_or(coalesce("rooms", lit(0)) > 0).alias("has_rooms"))
        .groupBy("hotel_id", "checkin_date")
        .agg(
            count("*").alias("visits"),
            count_if(~has_rooms).alias("sold_out_visits"),
            F.max(when(has_rooms, crawled_date))
            .eqNullSafe(F.max(crawled_date))
            .alias("ended_open"),
        )
        .groupBy("hotel_id", trunc("checkin_date", "month").alias("month_start"))
        .agg(
            count("*").alias("nights"),
            count_if(~col("ended_open")).alias("sold_out_nights"),
            F.sum("visits").alias("visits"),
            F.sum("sold_out_visits").alias("sold_out_visits"),
        )
        .withColumn("sold_out_percent", percent(col("sold_out_visits"), col("visits")))
    )
