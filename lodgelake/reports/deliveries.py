"""Reports on crawler deliveries: files, pages, unparseable values and changes between consecutive deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    lit,
    map_from_entries,
    nullif,
    sha2,
    struct,
    transform,
    when,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import utc_date
from lodgelake.functions.numbers import is_positive, percent
from lodgelake.functions.parsing import parse_instant
from lodgelake.offers import deliveries, filter_priced_offers, room_count
from lodgelake.operators.conform import UNREADABLE_VALUES
from lodgelake.operators.drift import level_drift, pair_with_previous_day, volume_drift
from lodgelake.operators.joins import skewed_left_join
from lodgelake.operators.json_fields import profile_json_fields
from lodgelake.schemas import DELIVERY, OFFER_KEY
from lodgelake.sources.documents import parse_files
from lodgelake.sources.landing import is_loadable, get_latest_path
from lodgelake.sources.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Report whether each landing file is loadable, its page and room counts, and which file it duplicates."""
    room_counts = transform(
        "pages", lambda page: coalesce(array_size(page["record"]["room_type"]), lit(0))
    )
    file_stats_df = parse_files(files.where(is_loadable())).select(
        "file_path",
        "modified_at",
        "problem",
        array_size("pages").cast("bigint").alias("pages"),
        aggregate(
            room_counts, lit(0).cast("bigint"), lambda acc, count: acc + count
        ).alias("rooms"),
        sha2("file_text", 256).alias("digest"),
    )
    file_stats_df = materialize(file_stats_df, "files")
    originals_df = file_stats_df.groupBy("digest").agg(
        F.min("file_path").alias("original"), F.count("*").alias("copies")
    )
    loadable_df = skewed_left_join(
        file_stats_df, originals_df, ["digest"], weight="copies"
    ).select(
        "file_path",
        coalesce("problem", when(col("rooms") == 0, "no_rooms").otherwise("ok")).alias(
            "status"
        ),
        "pages",
        "rooms",
        col("file_path").eqNullSafe(get_latest_path(file_stats_df)).alias("is_newest"),
        nullif("original", "file_path").alias("copy_of"),
    )
    ignored_df = files.where(~is_loadable()).selectExpr(
        "file_path", "'ignored' AS status", "false AS is_newest"
    )
    return loadable_df.unionByName(ignored_df, allowMissingColumns=True)


def profile_document_fields(files: DataFrame) -> DataFrame:
    """Profile the fields and value types in loadable documents, including when each was first and last seen."""
    return profile_json_fields(files.where(is_loadable()), "file_text", "modified_at")


def roomless_pages(pages: DataFrame) -> DataFrame:
    """Count the pages that produce no rows when flattened, by delivery, site and cause."""
    record, num_rooms = col("record"), room_count()
    causes = {
        "no_record": record.isNull(),
        "null_list": record.isNotNull() & num_rooms.isNull(),
        "empty_list": num_rooms == 0,
    }
    room_rows = coalesce(num_rooms, lit(0))
    return pages.groupBy(DELIVERY, col("record.ota").alias("ota")).agg(
        F.count("*").alias("pages"),
        *(count_if(condition).alias(name) for name, condition in causes.items()),
        percent(count_if(room_rows == 0), F.count("*")).alias("lost_percent"),
        F.sum(room_rows).alias("room_rows"),
    )


def page_arrivals(pages: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Count the pages in each delivery that are new, redelivered, duplicated within the delivery, or late."""
    delay_days = datediff(DELIVERY, utc_date(parse_instant(col("record.crawled_date"))))
    arrivals_df = (
        pages.select(DELIVERY, "record.uniq_id", delay_days.alias("delay"))
        .groupBy(DELIVERY, "uniq_id")
        .agg(
            F.count("*").alias("copies"),
            count_if(col("delay") > late_after_days).alias("late"),
            F.max("delay").alias("delay"),
        )
        .withColumn(
            "is_first",
            col(DELIVERY) == F.min(DELIVERY).over(Window.partitionBy("uniq_id")),
        )
    )
    has_id = col("uniq_id").isNotNull()
    is_first = col("is_first")
    copies = col("copies")
    return arrivals_df.groupBy(DELIVERY).agg(
        F.sum(copies).alias("pages"),
        F.sum(when(has_id, 0).otherwise(copies)).alias("without_id"),
        count_if(has_id & is_first).alias("first_seen"),
        count_if(has_id & ~is_first).alias("redelivered"),
        F.sum(when(has_id, copies - 1).otherwise(0)).alias("repeated"),
        F.sum("late").alias("late_pages"),
        F.max("delay").alias("max_delay_days"),
    )


def unreadable_values(quarantined: DataFrame) -> DataFrame:
    """List each column's unparseable values with their quarantined row count and first and last delivery dates."""
    values_df = quarantined.select(
        DELIVERY, explode(UNREADABLE_VALUES).alias("column_name", "raw_text")
    )
    return values_df.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("room_rows"),
        F.min(DELIVERY).alias("first_delivered_on"),
        F.max(DELIVERY).alias("last_delivered_on"),
    )


def offer_changes(offers: DataFrame) -> DataFrame:
    """Count the offers added, removed or repriced since the previous delivery, per delivery and hotel."""
    price = col("room_type_price")
    is_later = col("is_later")
    old_price = col("old")
    new_price = col("new")
    change_conditions = {
        "added": old_price.isNull(),
        "removed": new_price.isNull(),
        "dearer": new_price > old_price,
        "cheaper": new_price < old_price,
        "unchanged": new_price == old_price,
    }
    return (
        pair_with_previous_day(
            filter_priced_offers(offers), DELIVERY, deliveries(offers)
        )
        .groupBy(DELIVERY, *OFFER_KEY)
        .agg(
            F.min(when(~is_later, price)).alias("old"),
            F.min(when(is_later, price)).alias("new"),
        )
        .groupBy(DELIVERY, "hotel_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )


def site_volumes(offers: DataFrame, lookback: int = 3, factor: float = 2) -> DataFrame:
    """Count rows per site and delivery, setting `alert` if more than `factor` times above or below the baseline."""
    row_count = col("row_count")
    baseline = col("usual_rows")
    volumes_df = volume_drift(offers, ["ota"], DELIVERY, deliveries(offers), lookback)
    return volumes_df.withColumn(
        "alert",
        coalesce(
            (row_count > baseline * factor) | (row_count * factor < baseline),
            lit(False),
        ),
    )


def price_drift(
    offers: DataFrame, factor: float = 1.5, min_rooms: int = 10
) -> DataFrame:
    """Compare each site's prices with the previous delivery, using the `rooms` present in both.

    `alert` is set if at least `min_rooms` rooms match and their `median_ratio` is outside [1 / `factor`, `factor`].
    This catches a site that changes currency or starts quoting whole stays, which row-level checks miss.
    """
    room_key = ["hotel_id", "room_type_name"]
    priced_df = offers.where(
        is_positive(col("room_type_price")) & all_not_null(["ota", *room_key])
    )
    drift_df = level_drift(
        priced_df, ["ota"], room_key, DELIVERY, deliveries(offers), "room_type_price"
    )
    should_alert = (col("rooms") >= min_rooms) & ~col("median_ratio").between(
        1 / factor, factor
    )
    return drift_df.withColumnRenamed("items", "rooms").withColumn(
        "alert", should_alert
    )


def hotel_retention(offers: DataFrame) -> DataFrame:
    """Compute hotel id retention per delivery for each first-delivery cohort, including zero counts.

    Each window partition and map holds at most one entry per delivery.
    """
    cohort_date = col("first_delivered_on")
    counts_by_delivery = col("seen")
    retention_dates = F.filter(
        lit(deliveries(offers)).cast("array<date>"), lambda day: day >= cohort_date
    )
    return (
        offers.where(col("hotel_id").isNotNull())
        .select("hotel_id", DELIVERY)
        .distinct()
        .withColumn(
            "first_delivered_on", F.min(DELIVERY).over(Window.partitionBy("hotel_id"))
        )
        .groupBy(cohort_date, DELIVERY)
        .count()
        .groupBy(cohort_date)
        .agg(map_from_entries(collect_list(struct(DELIVERY, "count"))).alias("seen"))
        .withColumn(DELIVERY, explode(retention_dates))
        .withColumns(
            {
                "hotels": coalesce(counts_by_delivery[col(DELIVERY)], lit(0)),
                "cohort_size": counts_by_delivery[cohort_date],
            }
        )
        .withColumn("retained_percent", percent(col("hotels"), col("cohort_size")))
        .drop("seen")
    )
