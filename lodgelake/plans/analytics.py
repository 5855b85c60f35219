"""Reports on revenue, demand, prices and hotels."""

from pyspark.sql import DataFrame, SparkSession

from lodgelake.reports import deliveries, demand, hotels, prices, revenue
from lodgelake.reports.gold import DEMAND_REPORT, ROOMS_REPORT
from lodgelake.sources.datasets import read_table


def revenue_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotels by total revenue, highest first."""
    return revenue.rank_hotels(read_table(spark, data_dir, "silver_offers"))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per hotel and month of the year, with quarter labels and the month-over-month change."""
    return DEMAND_REPORT.of(read_table(spark, data_dir, "silver_offers"))


def rooms_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking count and average price, occupancy and lead time per hotel, room and terms."""
    return ROOMS_REPORT.of(read_table(spark, data_dir, "silver_offers"))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and bookings per hotel by check-in quarter and year, with yearly totals and a grand total."""
    return revenue.by_period(read_table(spark, data_dir, "silver_offers"))


def top_rooms_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's top three rooms by revenue."""
    return revenue.top_rooms(read_table(spark, data_dir, "silver_offers"))


def site_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking site's share of bookings and revenue per check-in month."""
    return revenue.by_site(read_table(spark, data_dir, "silver_offers"))


def revenue_by_hotel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue to one row per hotel, even if it was renamed or relisted."""
    return revenue.by_hotel_group(read_table(spark, data_dir, "silver_offers"))


def revenue_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's revenue with and without invalid and outlier prices."""
    return prices.outlier_impact(read_table(spark, data_dir, "silver_offers"))


def sold_out_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sold-out rate per hotel and check-in month, which bookings alone do not show."""
    return demand.sold_out(read_table(spark, data_dir, "crawl_pages"))


def calendar_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per hotel, year and month, filling missing months with zero bookings."""
    return demand.by_calendar_month(read_table(spark, data_dir, "silver_offers"))


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hotel's bookings and prices by lead time in weeks."""
    return demand.by_lead_week(read_table(spark, data_dir, "silver_offers"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid and outlier prices, which pass the null checks but distort revenue."""
    return prices.find_outliers(read_table(spark, data_dir, "silver_offers"))


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price history as validity periods."""
    return prices.history(read_table(spark, data_dir, "silver_offers"))


def site_price_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across booking sites for the same room, terms, night and crawl day."""
    return prices.site_parity(read_table(spark, data_dir, "silver_offers"))


def best_available_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest rate across sites for each hotel night, as of each crawl day."""
    return prices.best_rates(read_table(spark, data_dir, "crawl_pages"))


def breakfast_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's price premium for breakfast by comparing otherwise identical offers."""
    offers_df = read_table(spark, data_dir, "silver_offers")
    return prices.terms_premium(
        offers_df, "room_type_breakfast", better="Breakfast included", basic="Room only"
    )


def refund_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's price premium for free cancellation by comparing otherwise identical offers."""
    offers_df = read_table(spark, data_dir, "silver_offers")
    return prices.terms_premium(
        offers_df,
        "room_type_cancellation",
        better="Free cancellation",
        basic="Non-refundable",
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's added, removed and repriced offers between consecutive deliveries."""
    return deliveries.offer_changes(read_table(spark, data_dir, "offer_rows"))


def hotel_retention_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotel retention across deliveries, with cohorts defined by each hotel's first delivery."""
    return deliveries.hotel_retention(read_table(spark, data_dir, "offer_rows"))


def hotel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants that split a hotel across gold rows, and its preferred name for reporting."""
    return hotels.name_history(read_table(spark, data_dir, "silver_offers"))


def similar_hotel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicate listings: different hotel IDs with identical or nearly identical names."""
    return hotels.similar_names(read_table(spark, data_dir, "silver_offers"))


def hotel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs under which the same hotel was listed and relisted."""
    return hotels.identity_groups(read_table(spark, data_dir, "silver_offers"))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in each hotel's crawl history, which would look like falling demand in reports."""
    return hotels.find_crawl_gaps(read_table(spark, data_dir, "silver_offers"))
