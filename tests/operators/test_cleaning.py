import math

import pytest

from lodgelake.operators import cleaning
from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.cleaning import CleaningRun, CleaningRules
from lodgelake.operators.frames import create_local_dataframe
from tests.builders import FEBRUARY, MARCH, collect_sorted_rows


@pytest.fixture
def sales(spark):
    """Return ten rows where `note` is 20% null and `amount` exactly 10%. The first two differ only in `note`."""
    rows = [
        (1, 5.0, "a"),
        (1, 5.0, "b"),
        (2, None, "a"),
        (3, math.nan, None),
        (3, math.nan, None),
    ]
    rows += [(4, 0.0, "a"), (4, -0.0, "a"), (5, 1.0, ""), (6, 1.0, "a"), (7, 1.0, "a")]
    return create_local_dataframe(spark, rows, "copies int, amount float, note string")


def test_drops_sparse_columns_then_null_rows_then_duplicates(sales):
    cleaned_df = CleaningRun(sales, CleaningRules()).rows
    assert cleaned_df.columns == ["copies", "amount"]
    assert collect_sorted_rows(cleaned_df, "copies") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_keeps_protected_column_and_drops_its_null_rows(sales):
    cleaned_df = CleaningRun(sales, CleaningRules(protected=("note",))).rows
    assert collect_sorted_rows(cleaned_df, "copies", "note") == [
        (1, "a"),
        (1, "b"),
        (4, "a"),
        (5, ""),
        (6, "a"),
        (7, "a"),
    ]


def test_write_and_measure_report_same_counts(sales, caplog):
    job = CleaningRun(sales, CleaningRules(), "sales")
    report = job.write(lambda df: df.write.format("noop").mode("append").save())
    assert (
        report.dropped_columns,
        report.counts.rows,
        report.complete_rows,
        report.clean_rows,
    ) == (["note"], 10, 9, 6)
    assert "sales: removed 1 rows with nulls, 10.00% of 10" in caplog.messages
    assert "sales: removed 3 duplicate rows, 33.33% of 9" in caplog.messages
    assert job.measure() == report


def test_stages_report_check_results_per_step(spark, sales):
    stages_df = (
        CleaningRun(sales, CleaningRules(expected_columns=4))
        .measure()
        .stages(spark, final_columns=1)
    )
    assert [
        (row.stage, row.row_count, row.null_columns, row.column_status)
        for row in stages_df.collect()
    ] == [
        ("input", 10, 2, "Less than number of valid columns"),
        ("columns_dropped", 10, 1, "Less than number of valid columns"),
        ("nulls_dropped", 9, 0, "Less than number of valid columns"),
        ("deduplicated", 6, 0, "Exceeded number of valid columns"),
    ]


def test_empty_input_is_logged_without_raising(sales, caplog):
    report = CleaningRun(sales.where("false"), CleaningRules(), "sales").measure()
    assert (report.dropped_columns, report.clean_rows) == ([], 0)
    assert "sales: Corrupted input (0 rows)" in caplog.messages


def test_strict_mode_raises_on_failed_checks(sales):
    with pytest.raises(DataQualityError, match="Corrupted input"):
        CleaningRun(sales.where("false"), CleaningRules(strict=True))
    with pytest.raises(DataQualityError, match="Exceeded number of valid columns"):
        CleaningRun(sales, CleaningRules(expected_columns=2, strict=True))


def test_raises_when_all_columns_would_be_dropped(sales):
    with pytest.raises(DataQualityError, match="every column"):
        CleaningRun(sales.select("note"), CleaningRules())


def test_cleaning_steps_run_independently(sales):
    pruned_df = cleaning.drop_sparse_columns(sales, CleaningRules())
    assert (pruned_df.columns, pruned_df.count()) == (["copies", "amount"], 10)
    filtered_df = cleaning.drop_rows_with_rare_nulls(sales, threshold=10)
    assert (filtered_df.columns, filtered_df.count()) == (sales.columns, 9)
    assert collect_sorted_rows(cleaning.drop_duplicate_rows(sales, ["note"])) == [
        (None, 2),
        ("", 1),
        ("a", 6),
        ("b", 1),
    ]


def test_clean_by_day_uses_daily_null_rates(spark):
    sparse_rows = [(FEBRUARY, 1, "a"), (FEBRUARY, 1, None)]
    dense_rows = [(MARCH, n, "a" if n else None) for n in range(10)]
    df = create_local_dataframe(
        spark, sparse_rows + dense_rows, "day date, id int, note string"
    )
    cleaned_df, dropped_columns = cleaning.clean_by_day(df, "day", CleaningRules())
    assert dropped_columns == {FEBRUARY: ["note"], MARCH: []}
    assert collect_sorted_rows(cleaned_df) == [(FEBRUARY, 1, None), *dense_rows[1:]]


def test_threshold_tradeoff_matches_cleaning_results(sales):
    tradeoff_df = cleaning.threshold_tradeoff(sales, CleaningRules(), [0, 10, 15, 20])
    for threshold, dropped_columns, row_count in collect_sorted_rows(
        tradeoff_df, "threshold", "dropped_columns", "clean_rows"
    ):
        cleaned_df = CleaningRun(sales, CleaningRules(threshold)).rows
        assert dropped_columns == ",".join(
            name for name in sales.columns if name not in cleaned_df.columns
        )
        assert row_count == cleaned_df.count()
