"""Price comparisons within a room type, over time, across sites and across booking terms."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    percentile_approx,
    struct,
    transform,
    trunc,
    when,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import utc_date
from lodgelake.functions.numbers import finite, is_finite, is_positive, rounded
from lodgelake.functions.parsing import parse_real
from lodgelake.offers import price_observations
from lodgelake.operators.conform import conform
from lodgelake.operators.joins import skewed_left_join
from lodgelake.operators.nested import unnest
from lodgelake.operators.ordering import lower_median
from lodgelake.operators.timeline import build_value_periods
from lodgelake.schemas import OFFER_KEY, OFFERS
from lodgelake.sources.scratch import materialize

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def flag_price_outliers(offers: DataFrame, factor: float = 5) -> DataFrame:
    """Add each room's `median_price` and a `reason` for any outlier price. Null prices are not flagged.

    The reason is 'invalid', or 'high' or 'low' if the price is more than `factor` times above or below the median.
    """
    room_key = ["hotel_id", "room_type_name"]
    is_valid = is_positive(col("room_type_price"))
    medians_df = materialize(
        lower_median(
            offers.where(is_valid), room_key, "room_type_price", "median_price"
        ),
        "medians",
    )
    price = col("room_type_price").cast("double")
    median = col("median_price").cast("double")
    reason = (
        when(~is_valid, "invalid")
        .when(price > median * factor, "high")
        .when(price * factor < median, "low")
    )
    return skewed_left_join(
        offers, medians_df, room_key, weight="value_count"
    ).withColumn("reason", reason)


def find_outliers(offers: DataFrame, factor: float = 5) -> DataFrame:
    """Return the rows flagged by `flag_price_outliers`."""
    prices_df = offers.select(
        "uniq_id",
        "hotel_id",
        "room_type_name",
        "checkin_date",
        "crawled_date",
        "room_type_price",
    )
    return flag_price_outliers(prices_df, factor).where(col("reason").isNotNull())


def outlier_impact(offers: DataFrame, factor: float = 5) -> DataFrame:
    """Compute revenue per hotel id, both as reported in gold and with outlier prices excluded.

    Hotels with no prices are included, with null for both values.
    """
    price = finite(col("room_type_price"))
    is_plausible = col("reason").isNull()
    return (
        flag_price_outliers(
            offers.select("hotel_id", "room_type_name", "room_type_price"), factor
        )
        .groupBy("hotel_id")
        .agg(
            count("room_type_price").alias("priced_rows"),
            count("reason").alias("outlier_rows"),
            rounded(F.sum(price)).alias("revenue"),
            rounded(F.sum(when(is_plausible, price))).alias("plausible_revenue"),
        )
    )


def history(offers: DataFrame) -> DataFrame:
    """Return each offer's periods of constant price, with the number of crawls in each period."""
    periods_df = build_value_periods(
        price_observations(offers),
        OFFER_KEY,
        "crawled_date",
        "price",
        sliced_by="slice",
    )
    return periods_df.withColumnRenamed("instants", "crawls")


def site_parity(offers: DataFrame) -> DataFrame:
    """Compare the lowest prices of each pair of sites for the same room, terms, check-in date and crawl day."""
    quotes_df = _collect_site_quotes(offers)
    price_a = col("a.price")
    price_b = col("b.price")
    comparisons = {
        "a_cheaper": price_a < price_b,
        "b_cheaper": price_b < price_a,
        "same_price": price_a == price_b,
    }
    return (
        quotes_df.select("hotel_id", "quotes", explode("quotes").alias("a"))
        .select("hotel_id", "a", explode("quotes").alias("b"))
        .where(col("a.ota") < col("b.ota"))
        .groupBy(col("a.ota").alias("ota_a"), col("b.ota").alias("ota_b"))
        .agg(
            count("*").alias("points"),
            count_distinct("hotel_id").alias("hotels"),
            *(
                count_if(condition).alias(name)
                for name, condition in comparisons.items()
            ),
            avg(price_b / price_a).alias("mean_ratio"),
        )
    )


def terms_premium(
    offers: DataFrame, term_column: str, better: str, basic: str
) -> DataFrame:
    """Compare mean prices per hotel for offers listed under both values of `term_column` in the same crawl.

    `better` and `basic` are matched case-insensitively (ASCII only). The lowest price is used for each value.
    """
    comparison_key = [
        *(name for name in OFFER_KEY if name != term_column),
        "crawled_date",
    ]

    def get_min_price(term_value: str) -> Column:
        # Unlike `lower`, the (?i) flag case-folds ASCII letters only.
        return F.min(
            when(
                col(term_column).rlike(rf"(?i)\A{re.escape(term_value)}\z"),
                col("room_type_price"),
            )
        )

    return (
        offers.where(all_not_null(comparison_key) & is_positive(col("room_type_price")))
        .groupBy(comparison_key)
        .agg(get_min_price(better).alias("better"), get_min_price(basic).alias("basic"))
        .where(all_not_null(["better", "basic"]))
        .groupBy("hotel_id")
        .agg(
            count("*").alias("pairs"),
            avg("better").alias("avg_with"),
            avg("basic").alias("avg_without"),
        )
        .withColumn("premium_ratio", col("avg_with") / col("avg_without"))
    )


def best_rates(pages: DataFrame) -> DataFrame:
    """Return the lowest rate across sites for each hotel night, as of the end of each day it was crawled.

    A site's latest visit stays in effect until its next, so withdrawn rooms and sold-out sites no longer count.
    Ties are broken by site name. Each window partition covers one hotel night with one row per site and day,
    so its size is bounded by the date range.
    """
    night_key = ["hotel_id", "checkin_date"]
    visit_key = ["hotel_id", "checkin_date", "ota", "crawled_date"]
    prices = transform(
        "room_type.room_type_price", lambda raw_price: parse_real(raw_price)
    )
    visits_df = conform(unnest(pages.select("record"), "record"), OFFERS).where(
        all_not_null(visit_key)
    )
    visits_df = visits_df.select(
        *visit_key, array_min(F.filter(prices, is_positive)).alias("rate")
    )
    # Nulls sort first, so this picks the lowest non-null rate, if any, among the pages of the latest visit.
    latest_rate = -F.max(struct("crawled_date", (-col("rate")).alias("negated")))[
        "negated"
    ]
    daily_rates_df = visits_df.groupBy(
        *night_key, "ota", utc_date(col("crawled_date")).alias("day")
    ).agg(latest_rate.alias("rate"))

    def is_effective_on(day: Column) -> Column:
        return (day >= col("day")) & coalesce(day < col("replaced_on"), lit(True))

    best_quote = F.min(when(col("rate").isNotNull(), struct("rate", "ota")))
    return (
        daily_rates_df.withColumn(
            "days", collect_set("day").over(Window.partitionBy(*night_key))
        )
        .withColumn(
            "replaced_on",
            lead("day").over(Window.partitionBy(*night_key, "ota").orderBy("day")),
        )
        .withColumn("as_of", explode(F.filter("days", is_effective_on)))
        .groupBy(*night_key, "as_of")
        .agg(
            count("*").alias("sites_seen"),
            count("rate").alias("sites_open"),
            best_quote["rate"].alias("best_rate"),
            best_quote["ota"].alias("best_ota"),
        )
    )


def quantiles(offers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p05, p50 and p95 prices per site and check-in month, with rank error at most 1 / `accuracy`."""
    price = col("room_type_price")
    return (
        offers.where(col("checkin_date").isNotNull() & is_finite(price))
        .groupBy("ota", trunc("checkin_date", "month").alias("month_start"))
        .agg(
            count("*").alias("prices"),
            percentile_approx(price, list(_QUANTILES.values()), accuracy).alias("at"),
        )
        .select(
            "ota",
            "month_start",
            "prices",
            *(col("at")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def _collect_site_quotes(offers: DataFrame) -> DataFrame:
    """Collect each site's lowest price into a `quotes` array per room, terms, check-in date and crawl day."""
    comparison_key = [*(name for name in OFFER_KEY if name != "ota"), "crawl_day"]
    site = col("ota")
    price = col("room_type_price").cast("double")
    valid_df = offers.where(
        all_not_null([*OFFER_KEY, "crawled_date"]) & is_positive(col("room_type_price"))
    )
    valid_df = valid_df.withColumn("crawl_day", utc_date(col("crawled_date")))
    site_prices_df = valid_df.groupBy(*comparison_key, site).agg(
        F.min(price).alias("price")
    )
    return site_prices_df.groupBy(comparison_key).agg(
        collect_list(struct(site, "price")).alias("quotes")
    )
