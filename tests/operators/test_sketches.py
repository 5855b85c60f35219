"""Verify that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from lodgelake.operators.sketches import approx_profile, find_heavy_hitters
from lodgelake.plans import estimates, estimates_sql
from tests.builders import collect_sorted_rows
from tests.compare import fetch_sql_rows

DATASET_KINDS = ["large", "awkward", "empty"]


def within_tolerance(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_column_profile(spark, folders, kind):
    exact = sorted(fetch_sql_rows(estimates_sql.EXACT_COLUMN_PROFILE, folders[kind]))
    expected = [
        (name, non_null_count, within_tolerance(distinct_count))
        for name, non_null_count, distinct_count in exact
    ]
    assert (
        collect_sorted_rows(estimates.approx_column_profile(spark, folders[kind]))
        == expected
    )


def test_approx_profile_merges_sketches_across_partitions(spark):
    df = spark.range(60_000, numPartitions=300).selectExpr(
        "id % 5000 AS `a.b`", "CAST(NULL AS STRING) AS never"
    )
    assert collect_sorted_rows(approx_profile(df)) == [
        ("a.b", 60_000, within_tolerance(5000)),
        ("never", 0, 0),
    ]


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_price_quantiles(spark, folders, kind):
    exact = fetch_sql_rows(
        estimates_sql.SORTED_PRICES_PER_SITE_AND_MONTH, folders[kind]
    )
    groups = {(site, month): prices for site, month, prices in exact}
    result = collect_sorted_rows(estimates.approx_price_quantiles(spark, folders[kind]))
    assert len(result) == len(groups)
    for site, month, count, *quantiles in result:
        prices = groups[site, month]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            lower_rank = bisect_left(prices, price)
            upper_rank = bisect_right(prices, price)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= probability + 0.01
                and upper_rank / count >= probability - 0.01
            )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_crawl_coverage(spark, folders, kind):
    exact = fetch_sql_rows(estimates_sql.EXACT_CRAWL_COVERAGE, folders[kind])
    expected = [
        (*group, within_tolerance(hotels), within_tolerance(nights))
        for *group, hotels, nights in exact
    ]
    assert (
        collect_sorted_rows(estimates.approx_crawl_coverage(spark, folders[kind]))
        == expected
    )


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_heavy_hitter_hotels(spark, folders, kind):
    exact = dict(fetch_sql_rows(estimates_sql.BOOKINGS_PER_HOTEL, folders[kind]))
    total = sum(exact.values())
    result = collect_sorted_rows(estimates.approx_heavy_hotels(spark, folders[kind]))
    assert {hotel for hotel, count in exact.items() if count >= 0.002 * total} <= {
        hotel for hotel, _, _ in result
    }
    for hotel, estimate, total_rows in result:
        assert total_rows == total and exact[hotel] >= 0.001 * total
        assert abs(estimate - exact[hotel]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") < 1000, -1).when(col("id") % 400 == 0, -2).otherwise(col("id"))
    )
    df = spark.range(500_000, numPartitions=4).select(value.alias("value"))
    result = collect_sorted_rows(
        find_heavy_hitters(df, "value", share=0.002, error=0.001), "value", "estimate"
    )
    assert result == [
        (-2, pytest.approx(1247, abs=250)),
        (-1, pytest.approx(1000, abs=250)),
    ]
