"""Hotel identity reports: name history, duplicate listings, relistings and crawl gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    lead,
    substring_index,
)

from lodgelake.functions.dates import utc_date
from lodgelake.functions.text import normal_name
from lodgelake.operators.components import connected_components
from lodgelake.operators.joins import skewed_left_join
from lodgelake.operators.near_match import within_one_edit
from lodgelake.operators.sketches import find_heavy_hitters
from lodgelake.schemas import HOTEL_KEY
from lodgelake.sources.scratch import materialize


def name_history(offers: DataFrame) -> DataFrame:
    """Summarise name usage per hotel id and pick a preferred name: most used, then latest, then alphabetical."""
    names_df = offers.groupBy(*HOTEL_KEY).agg(
        count("*").alias("bookings"),
        F.min("crawled_date").alias("first_crawled"),
        F.max("crawled_date").alias("last_crawled"),
    )
    preference_window = (
        Window.partitionBy("hotel_id")
        .orderBy(desc("bookings"), desc("last_crawled"), "hotel_name")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return names_df.withColumns(
        {
            "name_count": count("*").over(preference_window),
            "preferred_name": first("hotel_name").over(preference_window),
        }
    )


def similar_names(offers: DataFrame) -> DataFrame:
    """Find pairs of hotel ids whose normalised names have an edit `distance` of 0 or 1."""
    names_df = (
        offers.select(*HOTEL_KEY)
        .distinct()
        .withColumn("hotel_name", normal_name(col("hotel_name")))
    )
    return within_one_edit(names_df, *HOTEL_KEY).withColumnsRenamed(
        {"id_a": "hotel_a", "id_b": "hotel_b"}
    )


def identity_groups(offers: DataFrame) -> DataFrame:
    """Group hotel ids into connected components by shared page URL, using the smallest id as the group id."""
    base_url = substring_index("pageurl", "?", 1).alias("address")
    listings_df = materialize(
        offers.groupBy("hotel_id", base_url).agg(count("*").alias("bookings")),
        "listings",
    )

    # Linking each id to the smallest id for its URL gives the same components as linking every pair.
    hotel_urls_df = listings_df.where(col("address") != "").select(
        "hotel_id", "address"
    )
    min_ids_df = hotel_urls_df.groupBy("address").agg(
        F.min("hotel_id").alias("first_id"), count("*").alias("ids")
    )
    edges_df = skewed_left_join(
        hotel_urls_df, min_ids_df, ["address"], weight="ids"
    ).select("hotel_id", "first_id")
    components_df = connected_components(edges_df).withColumnRenamed("node", "hotel_id")

    hotels_df = (
        listings_df.groupBy("hotel_id")
        .agg(F.sum("bookings").alias("bookings"))
        .join(components_df, "hotel_id", "left")
    )
    members_df = hotels_df.select(
        "hotel_id", coalesce("root", "hotel_id").alias("group_id"), "bookings"
    )
    members_df = materialize(members_df, "members")
    groups_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.sum("bookings").alias("group_bookings"),
        count("*").alias("ids"),
    )
    return skewed_left_join(
        members_df.drop("bookings"), groups_df, ["group_id"], weight="ids"
    )


def find_crawl_gaps(offers: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Find each hotel's crawl gaps over `threshold_days`, including from its last crawl to the latest overall."""
    crawled_df = offers.where(col("crawled_date").isNotNull())
    crawl_dates_df = crawled_df.select(
        "hotel_id", utc_date(col("crawled_date")).alias("last_seen")
    ).distinct()
    latest_crawl_date = crawled_df.select(utc_date(F.max("crawled_date"))).scalar()
    return (
        crawl_dates_df.withColumn(
            "next_seen",
            lead("last_seen").over(Window.partitionBy("hotel_id").orderBy("last_seen")),
        )
        .withColumn(
            "gap_days", datediff(coalesce("next_seen", latest_crawl_date), "last_seen")
        )
        .where(col("gap_days") > threshold_days)
    )


def find_heavy_hitter_hotels(
    offers: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find hotels that account for roughly `min_share` or more of all rows, and estimate their bookings."""
    return find_heavy_hitters(offers, "hotel_id", min_share, error).withColumnRenamed(
        "estimate", "bookings_estimate"
    )
