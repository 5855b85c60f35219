import pytest

from lodgelake.llm import queries, queries_sql
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize(
    "name",
    ["nearest_vectors", "deduplicated_lines", "near_duplicates", "benchmark_leaks"],
)
def test_query_matches_reference_sql(spark, folders, name):
    expected = run_sql(getattr(queries_sql, name.upper()), folders["medium"])
    assert len(expected)
    assert_same_table(
        getattr(queries, name)(spark, folders["medium"]).toArrow(), expected
    )
