"""Build offer rows from crawled pages or other datasets, and provide the offer transformations shared by jobs."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    expr,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lodgelake.functions.columns import all_not_null, column
from lodgelake.functions.dates import SECONDS_PER_DAY, time_bucket
from lodgelake.functions.numbers import is_finite
from lodgelake.operators.cleaning import CleaningRules
from lodgelake.operators.conform import conform
from lodgelake.operators.nested import unnest
from lodgelake.operators.timeline import forward_fill, min_per_timestamp
from lodgelake.schemas import DELIVERY, HOTEL_KEY, OFFER_KEY, OFFERS, SPARSE_COLUMNS

OFFER_RULES = CleaningRules(
    threshold=10, protected=HOTEL_KEY, expected_columns=len(OFFERS)
)

_AMOUNT_COLUMNS = ("room_type_price", "room_type_occupancy")
# Sentinel for amounts that overflow the decimal type. It is used for both signs, so that overflowed
# amounts cannot cancel out and their total is null.
_OVERFLOW_AMOUNT = 9e25


def room_count() -> Column:
    """Return the size of a page's room array, or null if it is missing. Reads only one small nested field."""
    return array_size("record.room_type.room_type_occupancy")


def flatten_rooms(pages: DataFrame, keep_roomless: bool = False) -> DataFrame:
    """Explode pages into one row per room, with values unchanged. `keep_roomless` keeps a sold-out page as one row."""
    return unnest(pages, "record", "room_type", keep_empty=keep_roomless)


def parse_offers(pages: DataFrame) -> DataFrame:
    """Flatten pages like `flatten_rooms`, parsing numbers, dates and timestamps from strings.

    Page-level fields are cast before the rooms are exploded, so they are parsed once per page.
    """
    parsed_pages = conform(unnest(pages, "record"), OFFERS)
    return conform(unnest(parsed_pages, "room_type"), OFFERS)


def map_to_offers(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Map another dataset to the offer schema. `mapping` gives the source column for each required offer column.

    Prices and occupancies are cast to decimals with a scale of 2, so that monetary sums are exact.
    """
    if unknown_cols := sorted(set(mapping) - set(OFFERS.names)):
        raise ValueError(f"not offer columns: {unknown_cols}")
    renamed = df.select(
        [column(source).alias(name) for name, source in mapping.items()]
    )
    typed = conform(
        renamed,
        StructType([field for field in OFFERS if field.name not in _AMOUNT_COLUMNS]),
    )
    return typed.withColumns(
        {
            name: _to_decimal_amount(col(name))
            for name in _AMOUNT_COLUMNS
            if name in mapping
        }
    )


def filter_priced_offers(offers: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a finite price and no nulls in the offer key or `required_cols`."""
    return offers.where(
        all_not_null([*OFFER_KEY, *required_cols]) & is_finite(col("room_type_price"))
    )


def price_observations(offers: DataFrame) -> DataFrame:
    """Return the `price` and time `slice` per offer and crawl timestamp. If retries conflict, use the lowest price."""
    min_prices = min_per_timestamp(
        filter_priced_offers(offers, "crawled_date"),
        OFFER_KEY,
        "crawled_date",
        "room_type_price",
    )
    return min_prices.withColumnRenamed("room_type_price", "price")


def fill_sparse_columns(offers: DataFrame) -> DataFrame:
    """Return the reviews, rating and ranks per hotel, site and crawl timestamp, forward-filling missing values."""
    listing_key = ["hotel_id", "ota"]
    max_aggs = [
        F.max(when(~isnan(name), col(name))).alias(name) for name in SPARSE_COLUMNS
    ]
    crawls = (
        offers.where(all_not_null([*listing_key, "crawled_date"]))
        .groupBy(*listing_key, "crawled_date")
        .agg(*max_aggs)
    )
    return forward_fill(crawls, listing_key, "crawled_date", SPARSE_COLUMNS)


def deliveries(df: DataFrame) -> list[date]:
    """Collect the distinct delivery dates in ascending order. There is at most one per calendar day."""
    return sorted(row[DELIVERY] for row in df.select(DELIVERY).distinct().collect())


def crawl_days(per: str | None = None) -> Column:
    """Aggregate the distinct crawl days as UTC epoch days. The result size is bounded by the date range.

    If the date column `per` is given, collect (`per`, day) pairs instead, since an `Observation` cannot group.
    """
    day = time_bucket(col("crawled_date"), SECONDS_PER_DAY)
    return collect_set(struct(column(per), day) if per else day)


def crawled_on(days: Iterable[int]) -> Column:
    """Build a predicate for rows crawled on the given `crawl_days`, using timestamp ranges to allow data skipping."""
    days = set(days)
    start_days = sorted(days - {day + 1 for day in days})
    end_days = sorted(days - {day - 1 for day in days})
    range_predicates = [
        f"crawled_date >= timestamp_seconds({start_day * SECONDS_PER_DAY}) "
        f"AND crawled_date < timestamp_seconds({(end_day + 1) * SECONDS_PER_DAY})"
        for start_day, end_day in zip(start_days, end_days)
    ]
    return expr(" OR ".join(range_predicates) or "false")


def _to_decimal_amount(value: Column) -> Column:
    as_double = value.try_cast("double")
    as_decimal = value.try_cast("decimal(28, 2)")
    overflow_sentinel = lit(_OVERFLOW_AMOUNT).cast("decimal(28, 2)")
    return when(F.abs(as_double) < _OVERFLOW_AMOUNT / 10, as_decimal).when(
        is_finite(as_double), overflow_sentinel
    )
