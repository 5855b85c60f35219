"""Check that every plan with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, get_plans_with_sql, run_sql

PLANS = get_plans_with_sql()
DATASET_KINDS = ("small", "awkward", "empty")


@pytest.fixture(scope="module", params=PLANS)
def outcomes(request, spark, folders):
    """Yield a plan's SQL and a result future for each dataset kind. Running them concurrently saves minutes."""
    plan, sql = PLANS[request.param]

    def run_plan(kind):
        return plan(spark, folders[kind]).toArrow()

    with ThreadPoolExecutor(len(DATASET_KINDS)) as pool:
        yield sql, {kind: pool.submit(run_plan, kind) for kind in DATASET_KINDS}


@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_plan_matches_reference_sql(outcomes, folders, kind):
    sql, futures = outcomes
    expected = run_sql(sql, folders[kind])
    assert_same_table(futures[kind].result(), expected)
