"""Tables that are updated incrementally, one delivery at a time, without rescanning earlier deliveries.

Each job aggregates its new input in one scan and then merges the deliveries in order. The list of merged
deliveries is stored with the data, so a restart neither skips nor duplicates a delivery.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, trunc
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.offers import deliveries, filter_priced_offers
from lodgelake.operators.frames import union_by_name
from lodgelake.operators.rollup import roll_up
from lodgelake.operators.sketches import distinct_sketch, merged_estimate
from lodgelake.reports.gold import ROOM_AVERAGES, ROOM_KEY, room_columns, room_totals
from lodgelake.schemas import (
    DELIVERY,
    DELIVERY_FIELD,
    OFFER_KEY,
    OFFER_KEY_FIELDS,
    OFFERS,
    ROOMS,
)
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import PartitionedTable, Table, TableSpec
from lodgelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECKIN_MONTH = "checkin_month"
CHECKIN_MONTH_FIELD = StructField(CHECKIN_MONTH, DateType())

_ROOM_SUM_FIELDS = [
    StructField("deliveries", IntegerType()),
    StructField("crawled_count", LongType()),
    *(
        StructField(f"{measure}_total", DoubleType())
        for measure in ROOM_AVERAGES.values()
    ),
    *(
        StructField(f"{measure}_count", LongType())
        for measure in ROOM_AVERAGES.values()
    ),
]
ALL_TIME_ROOMS = TableSpec(
    "all_time_rooms", StructType([*ROOMS, *_ROOM_SUM_FIELDS]), ROOM_KEY
)

_LATEST_FIELDS = [OFFERS["crawled_date"], OFFERS["room_type_price"], DELIVERY_FIELD]
# Sort key whose minimum is an offer's latest crawl. Ties are broken by lowest price, then earliest delivery.
_CRAWL_STRUCT_SQL = f"struct(-unix_micros(crawled_date) AS age, {', '.join(field.name for field in _LATEST_FIELDS)})"
CURRENT_OFFERS = TableSpec(
    "current_offers",
    StructType([*OFFER_KEY_FIELDS, *_LATEST_FIELDS])
    .add("first_crawled", TimestampType())
    .add(CHECKIN_MONTH_FIELD),
    OFFER_KEY,
)

_SKETCH_KEYS = {"hotels": ("hotel_id",), "hotel_nights": ("hotel_id", "checkin_date")}
_SKETCH_FIELDS = [StructField(name, BinaryType()) for name in _SKETCH_KEYS]
COVERAGE_SKETCHES = TableSpec(
    "coverage_sketches",
    StructType(
        [
            OFFERS["ota"],
            StructField("row_count", LongType()),
            *_SKETCH_FIELDS,
            DELIVERY_FIELD,
        ]
    ),
    ("ota", DELIVERY),
)
_COVERAGE_GROUPING_SETS = {
    "site_delivery": ("ota", DELIVERY),
    "site": ("ota",),
    "delivery": (DELIVERY,),
    "total": (),
}


def get_merged_deliveries(table: Table | PartitionedTable) -> list[date]:
    """Return the dates of the deliveries already merged into an incremental table."""
    return [date.fromisoformat(day) for day in table.progress().get("deliveries", [])]


def accumulate_rooms(offers: DataFrame, overview: Table) -> list[date]:
    """Merge new deliveries into the all-time room overview and return their dates.

    The table stores totals and counts alongside the rounded averages, so the result matches a full recompute.
    """
    merged_days = get_merged_deliveries(overview)
    pending = offers.where(~col(DELIVERY).isin(merged_days))
    pending_days = deliveries(pending)
    if not pending_days:
        return []
    delivery_totals = room_totals(pending, [DELIVERY]).withColumn("deliveries", lit(1))
    sums = [F.sum(field.name).alias(field.name) for field in _ROOM_SUM_FIELDS]
    averages = room_columns()
    with staged(delivery_totals, "room-totals", partition_by=DELIVERY) as increments:
        for day in pending_days:
            merged_days.append(day)
            totals = (
                union_by_name([overview.read(), increments.where(col(DELIVERY) == day)])
                .groupBy(*ROOM_KEY)
                .agg(*sums)
            )
            overview.overwrite(
                totals.withColumns(averages), progress=_progress(merged_days)
            )
            log.info("%s: added the delivery of %s", overview.spec.name, day)
    return pending_days


def checkin_month() -> Column:
    """Return the first day of the check-in month. Offer tables are partitioned by it to avoid rewriting past months."""
    return trunc("checkin_date", "month").alias(CHECKIN_MONTH)


def get_current_offers_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table that holds each offer's latest price."""
    return warehouse.silver.partitioned_table(CURRENT_OFFERS, CHECKIN_MONTH)


def merge_current_offers(offers: DataFrame, current: PartitionedTable) -> list[date]:
    """Upsert new deliveries into the table and return the dates of those that had usable rows.

    Each merge rewrites only the affected check-in month partitions. Late-arriving rows never overwrite newer ones.
    """
    merged_days = get_merged_deliveries(current)
    pending = filter_priced_offers(offers, "crawled_date").where(
        ~col(DELIVERY).isin(merged_days)
    )
    with staged(
        _get_latest_per_batch(pending), "latest-offers", partition_by="batch"
    ) as batches:
        months_per_batch = sorted(
            batches.groupBy("batch").agg(collect_set(CHECKIN_MONTH)).collect()
        )
        for day, months in months_per_batch:
            merged_days.append(day)
            updated = _merged(current.read(months), batches.where(col("batch") == day))
            current.replace(updated, months, progress=_progress(merged_days))
            log.info("%s: merged the delivery of %s", current.spec.name, day)
    return [day for day, _ in months_per_batch]


def get_coverage_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the coverage sketch table, which has one fixed-size row per site and delivery."""
    return warehouse.audit.partitioned_table(COVERAGE_SKETCHES, DELIVERY)


def sketch_coverage(offers: DataFrame, sketches: PartitionedTable) -> None:
    """Write sketches of distinct hotels and hotel nights per site and delivery, overwriting only those deliveries."""
    coverage = (
        offers.where(all_not_null(["hotel_id", "ota", "checkin_date"]))
        .groupBy("ota", DELIVERY)
        .agg(
            count("*").alias("row_count"),
            *(
                distinct_sketch(*cols).alias(name)
                for name, cols in _SKETCH_KEYS.items()
            ),
        )
    )
    sketches.replace(coverage, deliveries(offers))


def estimate_coverage(sketches: PartitionedTable) -> DataFrame:
    """Merge sketches to estimate distinct hotels and hotel nights by site, by delivery, by both and in total."""
    estimates = [merged_estimate(name).alias(name) for name in _SKETCH_KEYS]
    return roll_up(
        sketches.read(),
        _COVERAGE_GROUPING_SETS,
        F.sum("row_count").alias("row_count"),
        *estimates,
    )


def _get_latest_per_batch(offers: DataFrame) -> DataFrame:
    """Return each offer's latest crawl per delivery, with the delivery date in `batch`."""
    return (
        offers.groupBy(col(DELIVERY).alias("batch"), *OFFER_KEY)
        .agg(
            expr(f"min({_CRAWL_STRUCT_SQL}) AS winner"),
            F.min("crawled_date").alias("first_crawled"),
        )
        .select("batch", *OFFER_KEY, "winner.*", "first_crawled", checkin_month())
        .drop("age")
    )


def _merged(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep each offer's latest crawl. Keys are unique per side, so one join suffices, with no aggregation or skew."""
    old = existing.selectExpr(
        *OFFER_KEY, f"{_CRAWL_STRUCT_SQL} AS old", "first_crawled AS old_first"
    )
    new = batch.selectExpr(
        *OFFER_KEY, f"{_CRAWL_STRUCT_SQL} AS new", "first_crawled AS new_first"
    )
    return (
        old.join(new, list(OFFER_KEY), "full")
        .selectExpr(
            *OFFER_KEY,
            "least(old, new) AS winner",
            "least(old_first, new_first) AS first_crawled",
        )
        .select(*OFFER_KEY, "winner.*", "first_crawled", checkin_month())
        .drop("age")
    )


def _progress(days: list[date]) -> dict[str, list[str]]:
    return {"deliveries": [day.isoformat() for day in sorted(days)]}
