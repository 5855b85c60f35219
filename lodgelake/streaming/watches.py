"""Start the streaming job for a monitor table, reading from an inbox of crawled pages."""

from pyspark.sql.streaming import StreamingQuery

from lodgelake.jobs.gold import get_gold_table
from lodgelake.offers import parse_offers
from lodgelake.reports.gold import REVENUE_REPORT
from lodgelake.schemas import PAGES
from lodgelake.sources.datasets import stream_inbox
from lodgelake.sources.warehouse import Warehouse
from lodgelake.streaming import hotels, monitors, prices
from lodgelake.streaming.runner import StreamOptions

MONITOR_TABLES = (
    "live_revenue",
    "new_hotels",
    "latest_prices",
    "null_windows",
    "crawl_runs",
)


def start_monitor(
    table_name: str, inbox_path: str, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Start the stream that maintains one of `MONITOR_TABLES`. Each table requires its own checkpoint."""
    pages = stream_inbox(warehouse.spark, inbox_path, PAGES)
    offers = parse_offers(pages)
    match table_name:
        case "live_revenue":
            return hotels.start_revenue(
                pages, warehouse.gold.table(hotels.LIVE_REVENUE), options
            )
        case "new_hotels":
            known_hotels = get_gold_table(warehouse, REVENUE_REPORT).read()
            return hotels.start_register(
                offers, known_hotels, warehouse.gold.table(hotels.NEW_HOTELS), options
            )
        case "latest_prices":
            return prices.start_price_tracker(
                offers, prices.get_latest_prices_table(warehouse), options
            )
        case "null_windows":
            return monitors.start_null_monitor(
                offers, warehouse.audit.table(monitors.NULL_WINDOWS), options
            )
        case "crawl_runs":
            return monitors.start_run_tracker(
                offers, warehouse.audit.table(monitors.CRAWL_RUNS), options
            )
    raise ValueError(f"{table_name} is not one of {MONITOR_TABLES}")
