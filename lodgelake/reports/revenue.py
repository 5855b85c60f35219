"""Revenue reports by rank, period, room, site and group of relisted hotels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    min_by,
    quarter,
    row_number,
    struct,
    trunc,
    year,
)

from lodgelake.functions.numbers import is_finite, percent, rounded
from lodgelake.operators.ordering import rank_descending
from lodgelake.operators.rollup import roll_up
from lodgelake.reports.gold import REVENUE_REPORT, price_total
from lodgelake.reports.hotels import identity_groups
from lodgelake.schemas import HOTEL_KEY

_PERIOD_LEVELS = {
    "hotel_quarter": ("hotel_id", "checkin_year", "checkin_quarter"),
    "hotel_year": ("hotel_id", "checkin_year"),
    "year": ("checkin_year",),
    "total": (),
}


def rank_hotels(offers: DataFrame) -> DataFrame:
    """Rank hotels by revenue, with `revenue_rank` 1 for the highest."""
    return rank_descending(REVENUE_REPORT.of(offers), "revenue", "revenue_rank")


def by_period(offers: DataFrame) -> DataFrame:
    """Roll up bookings and revenue by hotel and check-in quarter, by hotel and year, by year, and overall."""
    checkin_date = col("checkin_date")
    quarterly_df = (
        offers.where(checkin_date.isNotNull())
        .groupBy(
            "hotel_id",
            year(checkin_date).alias("checkin_year"),
            quarter(checkin_date).alias("checkin_quarter"),
        )
        .agg(count("*").alias("bookings"), price_total().alias("total"))
    )
    measures = F.sum("bookings").alias("bookings"), rounded(F.sum("total")).alias(
        "revenue"
    )
    return roll_up(quarterly_df, _PERIOD_LEVELS, *measures)


def top_rooms(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each hotel's `top_n` rooms by revenue, along with the total revenue of all its rooms."""
    totals_df = (
        offers.withColumnRenamed("room_type_name", "room_name")
        .where(col("room_name").isNotNull() & is_finite(col("room_type_price")))
        .groupingSets(
            [["hotel_id", "room_name"], ["hotel_id"]], "hotel_id", "room_name"
        )
        .agg(count("*").alias("bookings"), rounded(price_total()).alias("revenue"))
    )
    # The hotel subtotal sorts first. Spark applies the window group limit in each task before the shuffle.
    is_room = col("room_name").isNotNull()
    rank_window = Window.partitionBy("hotel_id").orderBy(
        is_room, desc("revenue"), "room_name"
    )
    return (
        totals_df.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n + 1)
        .withColumns(
            {
                "place": col("position") - 1,
                "hotel_revenue": first("revenue").over(rank_window),
            }
        )
        .where(is_room)
        .select(
            "hotel_id", "place", "room_name", "bookings", "revenue", "hotel_revenue"
        )
    )


def by_site(offers: DataFrame) -> DataFrame:
    """Compute hotel count, bookings and revenue per check-in month and site, with percentages of the monthly totals."""
    month_window = Window.partitionBy("month_start")
    bookings = col("bookings")
    revenue = col("revenue").cast("double")
    return (
        offers.where(col("checkin_date").isNotNull())
        .groupBy(trunc("checkin_date", "month").alias("month_start"), "ota")
        .agg(
            count_distinct("hotel_id").alias("hotels"),
            count("*").alias("bookings"),
            rounded(price_total()).alias("revenue"),
        )
        .withColumn(
            "booking_percent", percent(bookings, F.sum(bookings).over(month_window))
        )
        .withColumn(
            "revenue_percent", percent(revenue, F.sum(revenue).over(month_window))
        )
    )


def by_hotel_group(offers: DataFrame) -> DataFrame:
    """Sum bookings and revenue across each hotel's ids and names, labelled by its smallest id and most booked name."""
    name_totals_df = offers.groupBy(*HOTEL_KEY).agg(
        count("*").alias("bookings"), price_total().alias("total")
    )
    return (
        name_totals_df.join(identity_groups(offers), "hotel_id")
        .groupBy("group_id", "group_size", "hotel_name")
        .agg(F.sum("bookings").alias("bookings"), F.sum("total").alias("total"))
        .groupBy("group_id", "group_size")
        .agg(
            min_by("hotel_name", struct(-col("bookings"), "hotel_name")).alias(
                "group_name"
            ),
            F.sum("bookings").alias("bookings"),
            rounded(F.sum("total")).alias("revenue"),
        )
    )
