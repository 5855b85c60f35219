"""Audits of how cleaning and loading affect hotel data, and of the quality issues they miss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    trim,
    when,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import lead_days, utc_date
from lodgelake.functions.fingerprints import fingerprint
from lodgelake.functions.numbers import finite, is_positive, rounded
from lodgelake.offers import OFFER_RULES
from lodgelake.operators.cleaning import CleaningRules
from lodgelake.operators.frames import create_local_dataframe, union_by_name
from lodgelake.operators.nulls import count_nulls
from lodgelake.operators.quality import count_violations
from lodgelake.reports.gold import GOLD_REPORTS
from lodgelake.schemas import DELIVERY, HOTEL_KEY


def cleaning_loss(offers: DataFrame, rules: CleaningRules = OFFER_RULES) -> DataFrame:
    """Report, per hotel id, the rows that cleaning drops for nulls or as duplicates, and the revenue lost to nulls."""
    retained_columns = rules.kept(count_nulls(offers))
    is_complete = col("complete")
    copies = col("copies")
    # Null the fingerprint of incomplete rows so they aggregate to one row per hotel before the shuffle.
    fingerprint_parts = fingerprint(offers.schema[name] for name in retained_columns)
    dedup_keys = [
        when(is_complete, part).alias(name) for name, part in fingerprint_parts.items()
    ]
    lost_price = when(~is_complete, finite(col("room_type_price")))
    return (
        offers.withColumn("complete", all_not_null(retained_columns))
        .groupBy("hotel_id", is_complete, *dedup_keys)
        .agg(count("*").alias("copies"), F.sum(lost_price).alias("lost"))
        .groupBy("hotel_id")
        .agg(
            F.sum(copies).alias("rows_in"),
            F.sum(when(is_complete, 0).otherwise(copies)).alias("lost_to_nulls"),
            F.sum(when(is_complete, copies - 1).otherwise(0)).alias("lost_as_repeats"),
            count_if(is_complete).alias("rows_kept"),
            rounded(coalesce(F.sum("lost"), lit(0.0))).alias("revenue_lost"),
        )
    )


def count_implausible_values(offers: DataFrame) -> DataFrame:
    """Count, per delivery and rule, the invalid values that pass cleaning because they are non-null."""
    rules = {
        "price_above_zero": is_positive(col("room_type_price")),
        "occupancy_above_zero": col("room_type_occupancy") > 0,
        "rating_from_0_to_10": col("rating_count").between(0, 10),
        "ranks_from_one": least("default_rank", "price_rank") >= 1,
        "checkin_not_before_crawl": lead_days() >= 0,
        "crawl_not_after_delivery": utc_date(col("crawled_date")) <= col(DELIVERY),
        "hotel_name_not_blank": trim("hotel_name") != "",
        "breakfast_not_blank": trim("room_type_breakfast") != "",
    }
    return count_violations(offers, rules, [DELIVERY])


def audit_load_keys(
    offers: DataFrame, gold_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows an insert-if-absent load would insert, miss or duplicate, per report and match key.

    Depending on the key, a row is skipped if the target contains its `hotel_id`, its `hotel_pair` (id and name)
    or its full `grain`, or if the revenue table contains its id and name (`revenue_pair`).
    `gold_tables` maps report names to target tables.
    """

    def select_keys(
        df: DataFrame, report_name: str, grain: tuple[str, ...], is_stored: bool
    ) -> DataFrame:
        return df.select(
            lit(report_name).alias("report"), *grain, lit(is_stored).alias("stored")
        )

    all_keys_df = union_by_name(
        [
            select_keys(report.totals(offers, ()), report.name, report.grain, False)
            for report in GOLD_REPORTS
        ]
        + [
            select_keys(gold_tables[report.name], report.name, report.grain, True)
            for report in GOLD_REPORTS
        ]
    )
    exists_in_target = col("present")
    skip_conditions = {
        "hotel_id": bool_or(exists_in_target).over(
            Window.partitionBy("hotel_id", "report")
        ),
        "hotel_pair": bool_or(exists_in_target).over(
            Window.partitionBy(*HOTEL_KEY, "report")
        ),
        "revenue_pair": bool_or(exists_in_target & (col("report") == "revenue")).over(
            Window.partitionBy(*HOTEL_KEY)
        ),
        "grain": exists_in_target,
    }
    # The windows share a single shuffle of at most six rows per hotel id and name.
    candidate_counts_df = (
        all_keys_df.groupBy(all_keys_df.drop("stored").columns)
        .agg(
            bool_or("stored").alias("present"), bool_or(~col("stored")).alias("wanted")
        )
        .groupBy("report", *HOTEL_KEY, exists_in_target)
        .agg(count_if("wanted").alias("candidates"))
        .repartition("hotel_id")
        .withColumns(
            {
                f"blocked_by_{match_key}": is_skipped
                for match_key, is_skipped in skip_conditions.items()
            }
        )
    )

    def count_candidates_where(condition: Column) -> Column:
        return F.sum(when(condition, col("candidates")).otherwise(0))

    def build_load_metrics(match_key: str) -> Column:
        is_skipped = col(f"blocked_by_{match_key}")
        return struct(
            lit(match_key).alias("guard"),
            F.sum("candidates").alias("candidates"),
            count_candidates_where(~is_skipped).alias("inserted"),
            count_candidates_where(is_skipped & ~exists_in_target).alias("missed"),
            count_candidates_where(~is_skipped & exists_in_target).alias("doubled"),
        )

    zero_count_rows = [(report.name, 0) for report in GOLD_REPORTS]
    return (
        union_by_name(
            [
                candidate_counts_df,
                create_local_dataframe(
                    offers.sparkSession,
                    zero_count_rows,
                    "report string, candidates bigint",
                ),
            ]
        )
        .groupBy("report")
        .agg(array(*map(build_load_metrics, skip_conditions)).alias("outcomes"))
        .select("report", inline("outcomes"))
    )


def reconcile(offers: DataFrame, gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts in silver and each gold table, with a reconciliation status, per hotel id and name."""

    def select_measures(df: DataFrame, table_name: str) -> DataFrame:
        booking_columns = (
            [col("bookings").alias(f"{table_name}_bookings")]
            if "bookings" in df.columns
            else []
        )
        return df.select(
            *HOTEL_KEY, lit(1).alias(f"{table_name}_rows"), *booking_columns
        )

    gold_count_columns = [f"{report.name}_rows" for report in GOLD_REPORTS]
    measures = ["silver_rows", *gold_count_columns, "demand_bookings", "rooms_bookings"]
    status = (
        when(greatest(*gold_count_columns) == 0, "not_loaded")
        .when(least(*gold_count_columns) == 0, "half_loaded")
        .when(
            expr("revenue_rows > 1 OR demand_bookings != rooms_bookings"),
            "inconsistent",
        )
        .when(expr("silver_rows = 0"), "gone")
        .when(expr("demand_bookings != silver_rows"), "stale")
        .otherwise("ok")
    )
    return (
        union_by_name(
            select_measures(df, table_name)
            for table_name, df in {"silver": offers, **gold_tables}.items()
        )
        .groupBy(*HOTEL_KEY)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
        .withColumn("status", status)
    )
