"""Plans that train, save and evaluate models on the exported tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lodgelake.models.forecast import forecast_month
from lodgelake.models.occupancy import backtest_occupancy
from lodgelake.models.price import backtest_prices
from lodgelake.models.price_index import price_index
from lodgelake.models.room_catalog import build_catalog, overview_by_catalog
from lodgelake.models.segments import SEGMENT_CENTRES, segment_hotels
from lodgelake.sources.datasets import read_table
from lodgelake.sources.scratch import materialize, create_scratch_folder
from lodgelake.sources.warehouse import trial_warehouse

TRAINING_CUTOFF = date(2019, 10, 1)
FORECAST_MONTH = date(2019, 12, 1)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index by check-in month, controlling for changes in the hotel and room mix."""
    return price_index(read_table(spark, data_dir, "silver_offers"))


def price_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict missing prices and backtest on rows crawled on or after the cutoff."""
    offers = read_table(spark, data_dir, "silver_offers")
    return backtest_prices(
        offers, cutoff, create_scratch_folder(spark, "price-model")
    ).rows.drop("baseline_price")


def impute_occupancy(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict missing occupancy and backtest on rows crawled on or after the cutoff."""
    output_columns = [
        "uniq_id",
        "hotel_id",
        "crawled_date",
        "room_type_name",
        "room_type_occupancy",
    ]
    offers = read_table(spark, data_dir, "offer_rows").select(
        *output_columns, "room_type_breakfast", "room_type_cancellation"
    )
    predictions = backtest_occupancy(
        offers, cutoff, f"{create_scratch_folder(spark, 'occupancy-model')}/rules"
    ).rows
    return predictions.select(*output_columns, "role", "predicted_occupancy")


def demand_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each hotel's bookings for a month, alongside known, previous-month and actual bookings."""
    previous_month = f"{month.replace(day=1) - timedelta(days=1):%B}".lower()
    forecasts = forecast_month(read_table(spark, data_dir, "silver_offers"), month).rows
    return forecasts.withColumnRenamed(
        "previous_bookings", f"{previous_month}_bookings"
    )


def hotel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into five segments by price level, lead time and room occupancy."""
    with trial_warehouse(spark) as warehouse:
        return segment_hotels(
            read_table(spark, data_dir, "silver_offers"),
            warehouse.gold.table(SEGMENT_CENTRES),
        )


def room_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site's room names to a catalog of canonical room types."""
    return build_catalog(read_table(spark, data_dir, "silver_offers"))


def rooms_overview_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the room overview by canonical room name, merging spelling variants across sites into one row."""
    offers = read_table(spark, data_dir, "silver_offers")
    return overview_by_catalog(offers, materialize(build_catalog(offers), "catalog"))
