"""Data quality gate for silver: hold back deliveries that fail the checks and keep the last good snapshot."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from lodgelake.jobs.silver import SILVER_TABLE
from lodgelake.offers import OFFER_RULES, deliveries
from lodgelake.operators.cleaning import CleaningRules, clean_by_day
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD, OFFERS, SILVER
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
NO_ROWS = "no_rows"
COLUMNS_LOST = "columns_lost"

HELD_OFFERS = TableSpec(
    "held_offers",
    StructType([*OFFERS, StructField("reason", StringType()), DELIVERY_FIELD]),
)
DELIVERY_CHECKS = TableSpec(
    "delivery_checks",
    StructType([DELIVERY_FIELD])
    .add("status", StringType())
    .add("rows_in", LongType())
    .add("rows_clean", LongType())
    .add("lost_columns", StringType())
    .add("silver_delivery", DateType())
    .add("silver_rows", LongType())
    .add("silver_hotels", LongType()),
    (DELIVERY,),
)


def publish_deliveries(
    offers: DataFrame, warehouse: Warehouse, rules: CleaningRules = OFFER_RULES
) -> Table:
    """Clean and validate each unchecked delivery, overwriting silver in order with those that pass.

    A delivery is held if cleaning leaves no rows or drops a column of the silver schema. Its uncleaned rows are
    then written to `audit.held_offers` with the reason. Returns `audit.delivery_checks`, which has each delivery's
    status and the resulting silver stats. Check results are written last, so an interrupted run is safe to retry.
    """
    checks_table = warehouse.audit.table(DELIVERY_CHECKS)
    silver = warehouse.silver.table(SILVER_TABLE)
    previous_checks = checks_table.read()
    latest_published = max(
        deliveries(previous_checks.where(col("status") == PUBLISHED)), default=date.min
    )
    pending = offers.select(*OFFERS.names, DELIVERY).where(
        ~col(DELIVERY).isin(deliveries(previous_checks))
    )
    cleaned, dropped_columns_by_day = clean_by_day(pending, DELIVERY, rules)

    results, hold_reasons = [], {}
    with staged(cleaned, "snapshots", partition_by=DELIVERY) as snapshots:
        rows_in, rows_clean = (
            dict(df.groupBy(DELIVERY).count().collect()) for df in (pending, snapshots)
        )
        silver_stats = _get_silver_stats(silver)
        for day, dropped_columns in dropped_columns_by_day.items():
            lost_columns = [name for name in dropped_columns if name in SILVER.names]
            status = (
                NO_ROWS
                if day not in rows_clean
                else COLUMNS_LOST if lost_columns else PUBLISHED
            )
            if status != PUBLISHED:
                hold_reasons[day] = status
                log.warning(
                    "held back the delivery of %s: %s %s",
                    day,
                    status,
                    ", ".join(lost_columns),
                )
            # A late-arriving delivery must not overwrite a newer snapshot, even if it passes the checks.
            elif day >= latest_published:
                snapshot = snapshots.where(col(DELIVERY) == day).drop(
                    DELIVERY, *dropped_columns
                )
                silver.overwrite(
                    snapshot,
                    progress={"delivery": day.isoformat()},
                    filled=SILVER.names,
                )
                silver_stats = _get_silver_stats(silver)
            results.append(
                (
                    day,
                    status,
                    rows_in[day],
                    rows_clean.get(day, 0),
                    ",".join(lost_columns),
                    *silver_stats,
                )
            )

    if hold_reasons:
        reason = map_from_arrays(
            lit(list(hold_reasons)), lit(list(hold_reasons.values()))
        )[col(DELIVERY)]
        held_offers = pending.where(col(DELIVERY).isin(list(hold_reasons))).withColumn(
            "reason", reason
        )
        warehouse.audit.partitioned_table(HELD_OFFERS, DELIVERY).replace(
            held_offers, hold_reasons
        )
    checks_table.append(
        create_local_dataframe(warehouse.spark, results, DELIVERY_CHECKS.schema)
    )
    return checks_table


def _get_silver_stats(silver: Table) -> tuple[date | None, int, int]:
    """Read silver and return its current delivery date, row count and distinct hotel count."""
    day = silver.progress().get("delivery")
    row_count, hotel_count = (
        silver.read().agg(count("*"), count_distinct("hotel_id")).first()
    )
    return date.fromisoformat(day) if day else None, row_count, hotel_count
