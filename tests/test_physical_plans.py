"""Check physical plans for issues that small datasets hide: redundant scans, unpruned columns and single-task stages."""

import io
import re
from contextlib import redirect_stdout

import pytest

from lodgelake.plans import all_plans
from lodgelake.plans.inputs import read_gold_tables
from lodgelake.reports.gold import REVENUE_REPORT
from lodgelake.sources.datasets import read_table

pytestmark = pytest.mark.usefixtures("planned_for_scale")

# Maximum number of shuffles allowed for each single-scan report.
EXPECTED_SHUFFLES = {
    "flatten_pages": 0,
    "conform_types": 0,
    "roomless_pages_report": 1,
    "offer_rule_violations": 1,
    "rooms_overview": 1,
    "approx_price_quantiles": 1,
    "monthly_demand": 2,
    "calendar_demand": 2,
    "lead_time_curve": 2,
    "revenue_by_period": 2,
    "top_rooms_per_hotel": 2,
    "hotel_name_history": 2,
    "breakfast_premium": 2,
    "null_drift_by_delivery": 2,
    "delivery_diff": 2,
    "late_and_redelivered_pages": 3,
    "sold_out_rate": 3,
    "best_available_rate": 2,
    "offer_price_history": 2,
    "site_price_parity": 4,
    "fill_from_earlier_crawls": 4,
}

EXPECTED_FIELDS_READ = {
    "monthly_demand": {"hotel_id", "hotel_name", "checkin_date"},
    "top_rooms_per_hotel": {"hotel_id", "room_type_name", "room_type_price"},
    "roomless_pages_report": {
        "delivered_on",
        "record",
        "ota",
        "room_type",
        "room_type_occupancy",
    },
    "late_and_redelivered_pages": {"delivered_on", "record", "uniq_id", "crawled_date"},
    "approx_heavy_hotels": {"hotel_id"},
}


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_physical_operators(df):
    """Return the operator names in the physical plan, such as 'Scan parquet' and 'Exchange'."""
    return re.findall(
        r"^\(\d+\) (\w+(?: parquet)?)", get_explain_output(df), re.MULTILINE
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_report_scans_once_and_avoids_single_partition_shuffle(spark, folders, name):
    report_df = all_plans()[name](spark, folders["small"])
    operators = get_physical_operators(report_df)
    assert operators.count("Scan parquet") == 1
    assert operators.count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython",
        get_explain_output(report_df),
    )


@pytest.mark.parametrize("name", EXPECTED_FIELDS_READ)
def test_report_prunes_unused_columns(spark, folders, name):
    [read_schema] = re.findall(
        "ReadSchema: (.*)",
        get_explain_output(all_plans()[name](spark, folders["small"])),
    )
    assert set(re.findall(r"(\w+):", read_schema)) == EXPECTED_FIELDS_READ[name]


def test_rooms_overview_pushes_down_null_key_filters(spark, folders):
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)",
        get_explain_output(all_plans()["rooms_overview"](spark, folders["small"])),
    )
    assert pushed_filters.count("IsNotNull") == 5


def test_top_rooms_applies_window_group_limit_before_shuffle_by_hotel(spark, folders):
    assert (
        get_physical_operators(
            all_plans()["top_rooms_per_hotel"](spark, folders["small"])
        ).count("WindowGroupLimit")
        == 2
    )


def test_price_history_deduplicates_before_first_shuffle_without_hash_aggregation(
    spark, folders
):
    operators = get_physical_operators(
        all_plans()["offer_price_history"](spark, folders["small"])
    )
    assert operators.index("SortAggregate") < operators.index("Exchange")
    assert not {"HashAggregate", "ObjectHashAggregate"} & set(operators)


def test_revenue_aggregates_before_joining_existing_hotels(spark, folders):
    silver_df = read_table(spark, folders["small"], "silver_offers")
    gold_tables = read_gold_tables(spark, folders["small"])
    operators = get_physical_operators(
        REVENUE_REPORT.missing_from(gold_tables["revenue"], silver_df)
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )
