import math

from pyspark.sql.functions import col

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.quality import (
    audit_keys,
    profile_columns,
    count_violations,
    profile_tables,
)
from tests.builders import collect_sorted_rows


def test_profile_tables_counts_nulls_and_duplicates_and_warns_only_on_issues(
    spark, caplog
):
    dirty_df = create_local_dataframe(
        spark, [(1, None), (1, None), (1, None), (2, "a")], "id int, `a.b` string"
    )
    tables = {
        "dirty": dirty_df,
        "sound": dirty_df.where("id = 2"),
        "void": dirty_df.where("false"),
    }
    profile_df = (
        profile_tables(spark, {"shop": tables})
        .where("column_name = 'a.b'")
        .drop("layer", "column_name")
    )
    assert collect_sorted_rows(profile_df) == [
        ("dirty", 4, 3, 75.0, True, 2, 50.0),
        ("sound", 1, 0, 0.0, False, 0, 0.0),
        ("void", 0, 0, None, False, 0, None),
    ]
    assert caplog.messages == [
        "shop.dirty: columns over 0% null: a.b (75.00%)",
        "shop.dirty: 2 duplicate rows",
    ]


def test_profile_tables_handles_wide_table(spark):
    wide_df = spark.range(130).selectExpr(
        *(f"if(id < {n}, NULL, 1) AS c{n}" for n in range(130))
    )
    profile_df = profile_tables(spark, {"shop": {"wide": wide_df}})
    assert dict(collect_sorted_rows(profile_df, "column_name", "null_count")) == {
        f"c{n}": n for n in range(130)
    }


def test_profile_tables_returns_empty_result_without_tables(spark):
    assert profile_tables(spark, {"shop": {}}).count() == 0


def test_audit_keys_distinguishes_duplicate_from_conflicting_keys(spark):
    rows = [(1, "a", math.nan)] * 3 + [
        (2, "a", 1.0),
        (2, "a", None),
        (3, None, 1.0),
        (None, "a", 1.0),
    ]
    audit_df = audit_keys(
        create_local_dataframe(spark, rows, "id int, name string, x float"),
        {"id": ["id"], "both": ["id", "name"]},
    )
    assert collect_sorted_rows(audit_df) == [
        ("both", 7, 2, 2, 2, 1, 3),
        ("id", 7, 1, 3, 2, 1, 3),
    ]


def test_count_violations_skips_rows_where_rule_evaluates_to_null(spark):
    df = create_local_dataframe(
        spark, [(1, None), (-1, None), (None, None)], "a int, b int"
    )
    violations_df = count_violations(
        df, {"a_positive": col("a") > 0, "b_positive": col("b") > 0}
    )
    assert collect_sorted_rows(violations_df) == [
        ("a_positive", 2, 1, 50.0),
        ("b_positive", 0, 0, None),
    ]


def test_profile_columns_counts_nan_and_signed_zero_once_each(spark):
    df = create_local_dataframe(
        spark, [(math.nan,), (math.nan,), (0.0,), (-0.0,), (None,)], "x float"
    )
    assert collect_sorted_rows(profile_columns(df)) == [("x", 5, 1, 2)]
