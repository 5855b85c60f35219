"""Ingest landing files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lodgelake.functions.columns import all_not_null
from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.jobs.silver import SILVER_TABLE, UNREADABLE_FILES
from lodgelake.offers import crawl_days, crawled_on, parse_offers
from lodgelake.operators.frames import cached
from lodgelake.schemas import SILVER
from lodgelake.sources.documents import explode_pages
from lodgelake.sources.landing import stream_landing
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.sources.warehouse import Warehouse
from lodgelake.streaming.runner import MicroBatch, StreamOptions, start_stream

INCOMPLETE_OFFERS = TableSpec(
    "incomplete_offers",
    StructType([StructField("file_path", StringType()), *SILVER.toNullable()]),
)

_CRAWL_KEY = ["hotel_id", "crawled_date"]


def start_ingest(
    landing_path: str,
    warehouse: Warehouse,
    options: StreamOptions,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends new, complete rows to silver, deduplicating them however late they arrive.

    Unreadable files and rows with nulls go to the audit tables `unreadable_files` and `incomplete_offers`.
    """
    silver = warehouse.silver.table(SILVER_TABLE)
    unreadable_files = warehouse.audit.table(UNREADABLE_FILES)
    incomplete_offers = warehouse.audit.table(INCOMPLETE_OFFERS)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as pages:
            offers = parse_offers(pages)
            is_complete = all_not_null(SILVER.names)
            writes = [
                partial(
                    _append_new_offers,
                    offers.where(is_complete).select(SILVER.names),
                    silver,
                    batch.load_id,
                ),
                partial(
                    incomplete_offers.append,
                    offers.where(~is_complete).hint("rebalance"),
                    batch.load_id,
                ),
                partial(
                    unreadable_files.append,
                    pages.where(col("problem").isNotNull()),
                    batch.load_id,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    files = stream_landing(warehouse.spark, landing_path, max_files_per_batch)
    return start_stream(explode_pages(files), process_batch, options)


def _append_new_offers(offers: DataFrame, silver: Table, load_id: str) -> None:
    """Append new offers, deduplicating against silver itself to avoid a second copy in a state store.

    Only stored rows that share a crawl key with the batch can be duplicates. File statistics prune other days,
    and as long as the crawl keys are small enough to broadcast, the rest of silver is never shuffled.
    """
    observation = Observation()
    with staged(
        offers.select(_CRAWL_KEY)
        .distinct()
        .observe(observation, crawl_days().alias("days")),
        "visits",
    ) as batch_keys:
        existing_offers = (
            silver.read()
            .where(crawled_on(observation.get["days"]))
            .join(batch_keys, _CRAWL_KEY, "left_semi")
        )
        new_offers = offers.distinct().join(existing_offers, SILVER.names, "left_anti")
        silver.append(new_offers.sortWithinPartitions("crawled_date"), load_id)
