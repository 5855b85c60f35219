"""Clean a table: drop columns above a null threshold, drop rows with nulls, then deduplicate.

Cleaning takes two passes. The first counts nulls and selects the columns to keep. The second filters and
deduplicates the rows, collecting the report metrics in the same pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lodgelake.functions.columns import (
    all_not_null,
    all_of,
    column,
    columns,
    unique_column_name,
)
from lodgelake.functions.fingerprints import fingerprint
from lodgelake.functions.numbers import exceeds_percent
from lodgelake.operators.checks import (
    DataQualityError,
    check_column_count,
    check_row_count,
)
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.joins import attach
from lodgelake.operators.nulls import (
    ABOVE,
    NullCounts,
    count_nulls,
    count_nulls_by,
    percentage,
)
from lodgelake.sources.scratch import materialize

log = logging.getLogger(__name__)

KeptColumns = tuple[str, ...]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings. Columns more than `threshold` percent null are dropped unless they are `protected`.

    `expected_columns` is the expected input column count. Failed checks are logged; with `strict`
    they abort the run before anything is written.
    """

    threshold: float = 10
    protected: tuple[str, ...] = ()
    expected_columns: int | None = None
    strict: bool = False

    def dropped(self, null_counts: NullCounts) -> list[str]:
        """Return the columns to drop, in schema order."""
        return [
            name
            for name in null_counts.columns_in(ABOVE, self.threshold)
            if name not in self.protected
        ]

    def kept(self, null_counts: NullCounts) -> list[str]:
        """Return the columns to keep, in schema order."""
        dropped_cols = self.dropped(null_counts)
        return [name for name in null_counts.nulls if name not in dropped_cols]


@dataclass(frozen=True)
class CleaningReport:
    """Null counts, row counts and dropped columns for a cleaning run."""

    rules: CleaningRules
    counts: NullCounts
    complete_rows: int
    clean_rows: int

    @property
    def dropped_columns(self) -> list[str]:
        return self.rules.dropped(self.counts)

    @property
    def kept_columns(self) -> list[str]:
        return self.rules.kept(self.counts)

    def log(self, dataset_name: str) -> None:
        log.info(
            "%s: dropped columns: %s",
            dataset_name,
            self.counts.describe(self.dropped_columns),
        )
        log_removed_rows(
            dataset_name, "rows with nulls", self.counts.rows, self.complete_rows
        )
        log_removed_rows(
            dataset_name, "duplicate rows", self.complete_rows, self.clean_rows
        )

    def stages(self, spark: SparkSession, final_columns: int) -> DataFrame:
        """Return the output counts and check statuses per stage. `final_columns` is the expected final column count."""
        counts, kept_cols = self.counts, self.kept_columns
        input_width = self.rules.expected_columns or len(counts.nulls)
        pruned_width = input_width - len(self.dropped_columns)

        def build_row(
            name: str,
            before: int,
            after: int,
            col_names: Sequence[str],
            expected_width: int,
            has_nulls: bool,
        ) -> tuple:
            return (
                name,
                after,
                len(col_names),
                sum(counts.nulls[name] > 0 for name in col_names) if has_nulls else 0,
                before - after,
                0.0 if name == "input" else percentage(before - after, before),
                check_row_count(after).status,
                check_column_count(len(col_names), expected_width).status,
            )

        return create_local_dataframe(
            spark,
            [
                build_row(
                    "input",
                    counts.rows,
                    counts.rows,
                    list(counts.nulls),
                    input_width,
                    has_nulls=True,
                ),
                build_row(
                    "columns_dropped",
                    counts.rows,
                    counts.rows,
                    kept_cols,
                    pruned_width,
                    has_nulls=True,
                ),
                build_row(
                    "nulls_dropped",
                    counts.rows,
                    self.complete_rows,
                    kept_cols,
                    pruned_width,
                    has_nulls=False,
                ),
                build_row(
                    "deduplicated",
                    self.complete_rows,
                    self.clean_rows,
                    kept_cols,
                    final_columns,
                    has_nulls=False,
                ),
            ],
            "stage string, row_count bigint, column_count int, null_columns int, rows_removed bigint, "
            "removed_percent double, row_status string, column_status string",
        )


class CleaningRun:
    """A cleaning run for one table. The constructor runs the first pass and validates the input.

    The first pass is skipped if `observation` already collected the `count_nulls` metrics upstream.
    """

    def __init__(
        self,
        rows: DataFrame,
        rules: CleaningRules,
        dataset_name: str = "input",
        observation: Observation | None = None,
    ):
        self.rules = rules
        self.subject = dataset_name
        self.counts = count_nulls(rows, observation)
        check_row_count(self.counts.rows).report(dataset_name, rules.strict)
        if rules.expected_columns is not None:
            check_column_count(len(rows.columns), rules.expected_columns).report(
                dataset_name, rules.strict
            )
        self.counts.report(dataset_name, rules.threshold)
        kept_cols = rules.kept(self.counts)
        if not kept_cols:
            raise DataQualityError(
                f"{dataset_name}: every column is more than {rules.threshold}% null"
            )
        self._copies = unique_column_name("copies", kept_cols)
        self._input = rows
        self._distinct = deduplicate_with_counts(
            drop_incomplete_rows(rows, kept_cols), kept_cols, alias=self._copies
        )

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows, without the dropped columns."""
        return self._distinct.drop(self._copies)

    def write(self, sink: Callable[[DataFrame], object]) -> CleaningReport:
        """Pass the cleaned rows to `sink`, which must read them once, and return the report without an extra pass."""
        observation = Observation()
        sink(
            self._distinct.observe(observation, *dedup_count_aggs(self._copies)).drop(
                self._copies
            )
        )
        return self._report(*observation.get.values())

    def measure(self) -> CleaningReport:
        """Compute the cleaning report as a dry run, without writing any output."""
        kept_cols = tuple(self.rules.kept(self.counts))
        return self._report(*count_retained_rows(self._input, [kept_cols])[kept_cols])

    def _report(self, complete_rows: int, clean_rows: int) -> CleaningReport:
        report = CleaningReport(self.rules, self.counts, complete_rows, clean_rows)
        report.log(self.subject)
        return report


def drop_sparse_columns(
    rows: DataFrame, rules: CleaningRules, dataset_name: str = "input"
) -> DataFrame:
    """Drop unprotected columns above the null threshold, keeping all rows (first cleaning step only)."""
    null_counts = count_nulls(rows)
    dropped_cols = rules.dropped(null_counts)
    log.log(
        logging.WARNING if dropped_cols else logging.INFO,
        "%s: dropped columns: %s",
        dataset_name,
        null_counts.describe(dropped_cols),
    )
    return rows.select(columns(rules.kept(null_counts)))


def drop_incomplete_rows(rows: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `required_cols`."""
    return rows.where(all_not_null(required_cols))


def drop_rows_with_rare_nulls(
    rows: DataFrame, threshold: float, dataset_name: str = "input"
) -> DataFrame:
    """Drop rows with nulls (second cleaning step only). Columns above the threshold are kept but not checked."""
    null_counts = count_nulls(rows)
    complete_df = drop_incomplete_rows(rows, CleaningRules(threshold).kept(null_counts))
    log_removed_rows(
        dataset_name, "rows with nulls", null_counts.rows, complete_df.count()
    )
    return complete_df


def drop_duplicate_rows(
    rows: DataFrame, key_cols: Sequence[str], *aggs: Column, dataset_name: str = "input"
) -> DataFrame:
    """Materialize `deduplicate_with_counts` and log the number of rows removed (third cleaning step only)."""
    observation = Observation()
    deduped_df = materialize(
        deduplicate_with_counts(rows, key_cols, *aggs).observe(
            observation, *dedup_count_aggs()
        ),
        "distinct",
    )
    log_removed_rows(dataset_name, "duplicate rows", *observation.get.values())
    return deduped_df


def deduplicate_with_counts(
    rows: DataFrame, key_cols: Sequence[str], *aggs: Column, alias: str = "copies"
) -> DataFrame:
    """Return one row per distinct combination of `key_cols`, with its row count and any additional aggregates.

    Null equals null, NaN equals NaN and -0.0 equals 0.0. Partial aggregation combines duplicates before
    the shuffle, so heavily duplicated rows do not cause skew.
    """
    return rows.groupBy(columns(key_cols)).agg(F.count("*").alias(alias), *aggs)


def dedup_count_aggs(count_col: str = "copies") -> list[Column]:
    """Build aggregates over `deduplicate_with_counts` output for the row counts before and after deduplication."""
    return [
        coalesce(F.sum(column(count_col)), lit(0)).alias("before"),
        F.count("*").alias("after"),
    ]


def log_removed_rows(
    dataset_name: str, description: str, before: int, after: int
) -> None:
    """Log the number and percentage of rows that a step removed."""
    removed = before - after
    level = logging.WARNING if removed else logging.INFO
    log.log(
        level,
        "%s: removed %d %s, %.2f%% of %d",
        dataset_name,
        removed,
        description,
        percentage(removed, before) or 0,
        before,
    )


def clean_by_day(
    rows: DataFrame, date_col: str, rules: CleaningRules
) -> tuple[DataFrame, dict[date, list[str]]]:
    """Clean the rows for each date in `date_col` independently, using two passes in total.

    Returns the cleaned rows and the dropped columns per date. A column is set to null on dates where it is dropped.
    """
    dropped_by_day = {
        value: rules.dropped(null_counts)
        for value, null_counts in count_nulls_by(rows, date_col).items()
    }
    select_exprs, conditions = [], []
    for name in rows.columns:
        days = [
            value
            for value, dropped_cols in dropped_by_day.items()
            if name in dropped_cols
        ]
        value, is_valid = column(name), column(name).isNotNull()
        if days:
            is_dropped = column(date_col).isin(days)
            value, is_valid = (
                when(~is_dropped, value).alias(name),
                is_dropped | is_valid,
            )
        select_exprs.append(value)
        conditions.append(is_valid)
    return (
        rows.where(all_of(conditions)).select(select_exprs).distinct(),
        dropped_by_day,
    )


def clean_by_group(rows: DataFrame, group_col: str, rules: CleaningRules) -> DataFrame:
    """Clean each `group_col` group independently. Supports high-cardinality keys.

    Returns the cleaned rows. A column is set to null in groups that drop it, and removed if all groups drop it.
    """
    value_cols = [name for name in rows.columns if name != group_col]
    drop_list_col = unique_column_name("dropped", rows.columns)
    unprotected_cols = [name for name in value_cols if name not in rules.protected]

    def name_if_sparse(name: str) -> Column:
        return when(
            exceeds_percent(
                count_if(column(name).isNull()), F.count("*"), rules.threshold
            ),
            name,
        )

    def is_dropped(name: str) -> Column:
        return array_contains(column(drop_list_col), name)

    drop_list = array_compact(
        array(*map(name_if_sparse, unprotected_cols)).cast("array<string>")
    )
    groups = materialize(
        rows.groupBy(column(group_col)).agg(drop_list.alias(drop_list_col)),
        "dropped-columns",
    )
    keep_counts = groups.agg(
        *(count_if(~is_dropped(name)) for name in value_cols)
    ).first()
    kept_cols = [name for name, count in zip(value_cols, keep_counts) if count]
    complete_df = attach(rows, groups, [group_col]).where(
        all_of(is_dropped(name) | column(name).isNotNull() for name in kept_cols)
    )
    select_exprs = [
        when(~is_dropped(name), column(name)).alias(name) for name in kept_cols
    ]
    return complete_df.select(column(group_col), *select_exprs).distinct()


def count_retained_rows(
    rows: DataFrame, subsets: Iterable[KeptColumns]
) -> dict[KeptColumns, tuple[int, int]]:
    """For each column subset, return the total and distinct counts of rows with no nulls in those columns."""
    subsets = list(dict.fromkeys(subsets))

    def fingerprint_if_complete(index: int, kept_cols: KeptColumns) -> Column:
        hash_parts = [
            part.alias(name)
            for name, part in fingerprint(
                rows.schema[name] for name in kept_cols
            ).items()
        ]
        return when(
            all_not_null(kept_cols), struct(lit(index).alias("choice"), *hash_parts)
        )

    fingerprints = rows.select(
        inline(array(*starmap(fingerprint_if_complete, enumerate(subsets))))
    ).where("choice IS NOT NULL")
    totals = (
        deduplicate_with_counts(fingerprints, fingerprints.columns)
        .groupBy("choice")
        .agg(*dedup_count_aggs())
        .collect()
    )
    return dict.fromkeys(subsets, (0, 0)) | {
        subsets[index]: (before, after) for index, before, after in totals
    }


def threshold_tradeoff(
    rows: DataFrame, rules: CleaningRules, thresholds: Sequence[int]
) -> DataFrame:
    """Report the dropped columns and retained rows per threshold. Identical column subsets are evaluated only once."""
    null_counts = count_nulls(rows)
    rule_variants = [replace(rules, threshold=threshold) for threshold in thresholds]
    retained_counts = count_retained_rows(
        rows, (tuple(variant.kept(null_counts)) for variant in rule_variants)
    )
    report_rows = []
    for variant in rule_variants:
        complete_count, clean_count = retained_counts[tuple(variant.kept(null_counts))]
        dropped_cols = ",".join(variant.dropped(null_counts))
        report_rows.append(
            (
                variant.threshold,
                dropped_cols,
                complete_count,
                clean_count,
                percentage(clean_count, null_counts.rows),
            )
        )
    return create_local_dataframe(
        rows.sparkSession,
        report_rows,
        "threshold int, dropped_columns string, complete_rows bigint, clean_rows bigint, kept_percent double",
    )
