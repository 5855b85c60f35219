"""Low-cost approximate statistics for tables too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from lodgelake.jobs.incremental import (
    get_coverage_table,
    estimate_coverage,
    sketch_coverage,
)
from lodgelake.operators.sketches import approx_profile
from lodgelake.reports import hotels, prices
from lodgelake.sources.datasets import read_table
from lodgelake.sources.warehouse import trial_warehouse


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and approximate distinct count of each silver column."""
    return approx_profile(read_table(spark, data_dir, "silver_offers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per booking site and check-in month."""
    return prices.quantiles(read_table(spark, data_dir, "silver_offers"))


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hotels and hotel nights per site and delivery, with subtotals and a grand total."""
    with trial_warehouse(spark) as warehouse:
        sketch_table = get_coverage_table(warehouse)
        sketch_coverage(read_table(spark, data_dir, "offer_rows"), sketch_table)
        return estimate_coverage(sketch_table)


def approx_heavy_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: hotels that account for a disproportionate share of crawled rows."""
    return hotels.find_heavy_hitter_hotels(read_table(spark, data_dir, "silver_offers"))
