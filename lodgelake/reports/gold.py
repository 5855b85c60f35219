"""The three gold reports: revenue per hotel, demand per month, and a room overview.

Each is a single aggregation over silver, with map-side partial aggregation before the shuffle, followed by a
cheap step on the aggregated rows. Skew therefore adds no cost, even if one hotel has a third of all rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit
from pyspark.sql.types import StructType

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import lead_days, month_quarter_label, quarter_label
from lodgelake.functions.numbers import finite, rounded, rounded_mean
from lodgelake.operators.frames import union_by_name
from lodgelake.operators.joins import anti_join, attach
from lodgelake.schemas import DEMAND, HOTEL_KEY, REVENUE, ROOMS

ROOM_KEY = (*HOTEL_KEY, "breakfast", "cancelation", "room_name")

# Maps each average in the room overview to the measure whose total and count it is computed from.
ROOM_AVERAGES = {
    "avg_price": "price",
    "avg_num_persons": "persons",
    "avg_days_dif": "lead",
}

_ROOM_COLUMNS = {
    "room_type_breakfast": "breakfast",
    "room_type_cancellation": "cancelation",
    "room_type_name": "room_name",
}


def price_total() -> Column:
    """Return the unrounded sum of finite prices, or null if there are none."""
    return F.sum(finite(col("room_type_price")))


def revenue_totals(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum prices per hotel id and name across all years."""
    return offers.groupBy(*by, *HOTEL_KEY).agg(rounded(price_total()).alias("revenue"))


def month_totals(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count bookings per hotel id, name and check-in month, combining the same month across years."""
    return offers.groupBy(*by, *HOTEL_KEY, F.month("checkin_date").alias("month")).agg(
        count("*").alias("bookings")
    )


def demand_columns(by: Sequence[str] = ()) -> dict[str, Column]:
    """Return period labels for `month_totals` and the change in bookings from the hotel id's previous row.

    Each window partition holds at most 13 rows per spelling of the hotel's name.
    """
    hotel_window = Window.partitionBy(*by, "hotel_id").orderBy("month", "hotel_name")
    bookings = col("bookings")
    month = col("month")
    return {
        "bookings": bookings.try_cast("int"),
        "quarter": quarter_label(month),
        "month_quarter": month_quarter_label(month),
        "demand": (bookings - lag(bookings, default=0).over(hotel_window)).try_cast(
            "int"
        ),
    }


def room_totals(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals and counts per hotel, terms and room. Unlike averages, these are additive across deliveries."""
    measures = {
        "price": finite(col("room_type_price")),
        "persons": col("room_type_occupancy").cast(
            _sum_type(offers, "room_type_occupancy")
        ),
        "lead": lead_days(),
    }
    return (
        offers.withColumnsRenamed(_ROOM_COLUMNS)
        .where(all_not_null(ROOM_KEY))
        .groupBy(*by, *ROOM_KEY)
        .agg(
            count("crawled_date").alias("crawled_count"),
            *(
                F.sum(value).cast("double").alias(f"{name}_total")
                for name, value in measures.items()
            ),
            *(count(value).alias(f"{name}_count") for name, value in measures.items()),
        )
    )


def room_columns() -> dict[str, Column]:
    """Return the booking count and rounded average columns derived from `room_totals`."""
    averages = {
        name: rounded_mean(col(f"{measure}_total"), col(f"{measure}_count"))
        for name, measure in ROOM_AVERAGES.items()
    }
    return {**averages, "bookings": col("crawled_count").try_cast("int")}


@dataclass(frozen=True)
class GoldReport:
    """Definition of how a gold table is computed and loaded.

    The table has one row per `grain`. A load inserts only rows whose `guard` key is not already in the table.
    `totals` aggregates offers and `derived` returns the remaining columns; both accept extra grouping columns.
    """

    name: str
    schema: StructType
    grain: tuple[str, ...]
    guard: tuple[str, ...]
    totals: Callable[[DataFrame, Sequence[str]], DataFrame]
    derived: Callable[[Sequence[str]], dict[str, Column]]

    def of(self, offers: DataFrame) -> DataFrame:
        """Compute the full report from `offers`."""
        return self._finish(self.totals(offers, ()))

    def missing_from(self, target: DataFrame, offers: DataFrame) -> DataFrame:
        """Return the rows that a load would insert into `target`."""
        return self._finish(anti_join(self.totals(offers, ()), target, self.guard))

    def first_seen(
        self, target: DataFrame, snapshots: DataFrame, date_column: str
    ) -> DataFrame:
        """Compute in one pass the rows that loading the snapshots in date order would insert, with their load date."""
        totals_df = self.totals(snapshots, [date_column])
        first_seen_df = anti_join(
            totals_df.groupBy(*self.guard).agg(F.min(date_column).alias(date_column)),
            target,
            self.guard,
        )
        return self._finish(
            attach(totals_df, first_seen_df, [*self.guard, date_column], "left_semi"),
            date_column,
        )

    def _finish(self, totals: DataFrame, *by: str) -> DataFrame:
        derived_columns = self.derived(by)
        output_columns = [
            derived_columns[name].alias(name) if name in derived_columns else name
            for name in self.schema.names
        ]
        return totals.select(*output_columns, *by)


REVENUE_REPORT = GoldReport(
    "revenue", REVENUE, HOTEL_KEY, HOTEL_KEY, revenue_totals, lambda by: {}
)
DEMAND_REPORT = GoldReport(
    "demand", DEMAND, (*HOTEL_KEY, "month"), HOTEL_KEY, month_totals, demand_columns
)
ROOMS_REPORT = GoldReport(
    "rooms", ROOMS, ROOM_KEY, ("hotel_id",), room_totals, lambda by: room_columns()
)

GOLD_REPORTS = (REVENUE_REPORT, DEMAND_REPORT, ROOMS_REPORT)


def union_reports(
    reports: Mapping[str, DataFrame], *trailing_columns: str
) -> DataFrame:
    """Union the reports by column name, labelling each row's source in `report`. Missing columns are null."""
    combined_df = union_by_name(
        report.select(lit(name).alias("report"), "*")
        for name, report in reports.items()
    )
    return combined_df.select(
        *(name for name in combined_df.columns if name not in trailing_columns),
        *trailing_columns,
    )


def _sum_type(df: DataFrame, column_name: str) -> str:
    """Return the type to sum a column as: decimals keep theirs to stay exact; others use double to avoid overflow."""
    dtype = dict(df.dtypes)[column_name]
    return dtype if dtype.startswith("decimal") else "double"
