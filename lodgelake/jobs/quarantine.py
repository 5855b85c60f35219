"""Quarantine rows that would lose a value in type conversion, and recover those that can be repaired."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, map_keys

from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.operators.conform import (
    UNREADABLE_VALUES,
    Rewrites,
    conform,
    is_readable,
    mark_unreadable,
    apply_rewrites,
)
from lodgelake.operators.nested import unnest
from lodgelake.schemas import OFFERS
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NUMBER_SIGN = (r"\A#", "")
_EURO_SIGN = (r"\A€", "")
_THOUSANDS_COMMA = (r"\A([1-9]\d{0,2}),(\d{3}(?:\.\d+)?)\z", "$1$2")
_DECIMAL_COMMA = (r"\A(\d+),(\d{1,2})\z", "$1.$2")

# Normalize unambiguous booking site formats, such as '#111', '€1,200', '8,9' or '24/02/2019'.
# Placeholders like 'on request' and timestamps without an offset are excluded because their value is unknown.
OFFER_REWRITES = {
    "hotel_id": [_NUMBER_SIGN],
    "review_count": [(r" reviews?\z", ""), _THOUSANDS_COMMA],
    "rating_count": [(r"/10\z", ""), _DECIMAL_COMMA],
    "default_rank": [_NUMBER_SIGN],
    "price_rank": [_NUMBER_SIGN],
    "checkin_date": [(r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")],
    "crawled_date": [(r"\A([\d-]{10})T([\d:]{8})Z\z", "$1 $2 +0000")],
    "room_type_price": [
        _EURO_SIGN,
        (r" per night\z", ""),
        _THOUSANDS_COMMA,
        _DECIMAL_COMMA,
    ],
}


def quarantine_invalid_rows(
    pages: DataFrame, warehouse: Warehouse
) -> tuple[Table, Table]:
    """Split the rooms into a typed table of accepted rows and a quarantine table of rows with unparseable values.

    Quarantined rows keep their raw strings for repair and list the failing columns in `unreadable_values`.
    """
    # Validate and cast page-level fields before exploding the rooms, to avoid repeating the work per room.
    records = unnest(pages, "record")
    is_valid_record = is_readable(records, OFFERS)
    rooms = unnest(conform(records.where(is_valid_record), OFFERS), "room_type")
    is_valid_room = is_readable(rooms, OFFERS)
    accepted = conform(rooms.where(is_valid_room), OFFERS)
    raw_rooms = unnest(
        records.withColumn("readable_visit", is_valid_record), "room_type"
    )
    rejected = raw_rooms.where(~(col("readable_visit") & is_valid_room)).drop(
        "readable_visit"
    )
    rejected = mark_unreadable(rejected, OFFERS)

    accepted_table = warehouse.silver.table(
        TableSpec("accepted_offers", accepted.schema.toNullable())
    )
    quarantine_table = warehouse.audit.table(
        TableSpec("quarantined_offers", rejected.schema.toNullable())
    )
    writes = [
        partial(accepted_table.overwrite, accepted),
        partial(quarantine_table.overwrite, rejected),
    ]
    accepted_result, quarantine_result = run_concurrently(warehouse.spark, writes)
    log.info(
        "accepted %d rows and quarantined %d",
        accepted_result.stored,
        quarantine_result.stored,
    )
    return accepted_table, quarantine_table


def repair(
    quarantined: DataFrame, warehouse: Warehouse, rewrites: Rewrites = OFFER_REWRITES
) -> Table:
    """Normalize known formats in quarantined rows, then cast and write the rows whose values all parse.

    `repaired_columns` lists the rewritten columns. The quarantine is unchanged, so it can be retried with more rules.
    """
    normalized = apply_rewrites(quarantined, rewrites)
    repaired = (
        conform(normalized.where(is_readable(normalized, OFFERS)), OFFERS)
        .withColumn("repaired_columns", array_join(map_keys(UNREADABLE_VALUES), ","))
        .drop(UNREADABLE_VALUES)
    )
    table = warehouse.silver.table(
        TableSpec("repaired_offers", repaired.schema.toNullable())
    )
    log.info("repaired %d quarantined rows", table.overwrite(repaired).stored)
    return table
