from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.types import StructType

from lodgelake.operators.checks import DataQualityError
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.sources.tables import TableSpec
from lodgelake.sources.warehouse import Database, read_database_tables
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    with_task_failure,
    collect_sorted_rows,
)

SALES = TableSpec(
    "sales",
    StructType().add("id", "long", nullable=False).add("note", "string"),
    ("id",),
)
DAILY = TableSpec("daily", StructType().add("id", "long").add("day", "date"))


def sales(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, note string")


def daily(spark, *rows):
    return create_local_dataframe(spark, rows, DAILY.schema)


def stored(table):
    """Return the table's sorted rows, asserting that Spark SQL and the table API return the same data."""
    rows = collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.spark.sql(f"SELECT * FROM {table.name}")) == rows
    return rows


@pytest.fixture
def table(spark, warehouse):
    sales_table = warehouse.silver.table(SALES)
    sales_table.append(sales(spark, (1, "old")))
    return sales_table


def test_table_creation_is_idempotent(warehouse, table):
    reopened_table = warehouse.silver.table(SALES)
    assert stored(reopened_table) == [(1, "old")]
    assert reopened_table.required_columns() == ["id"]


def test_append_rejects_and_counts_rows_with_null_required_column(spark, table):
    write_result = table.append(sales(spark, (1, None), (None, "nobody")))
    assert (write_result.stored, write_result.refused) == (1, 1)
    assert collect_sorted_rows(table.read_written(write_result)) == [(1, None)]
    assert stored(table) == [(1, None), (1, "old")]


def test_append_is_idempotent_per_load_id(spark, table):
    assert [
        table.append(sales(spark, (2, "new")), "monday").stored for _ in range(2)
    ] == [1, 0]
    assert stored(table) == [(1, "old"), (2, "new")]


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = sales(spark, (2, "written")).union(
        with_task_failure(spark.range(1).selectExpr("id", "'lost' AS note"))
    )
    with pytest.raises(Exception, match="made up"):
        getattr(table, write)(failing_df)
    assert stored(table) == [(1, "old")]


def test_empty_append_leaves_no_files(spark, tmp_path, warehouse):
    empty_table = Database(spark, warehouse.gold.name, str(tmp_path)).table(SALES)
    paths_before = set(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(empty_table.read_written(empty_table.append(sales(spark))))
        == []
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_writes_from_another_table_instance_are_visible(spark, warehouse, table):
    warehouse.silver.table(SALES).overwrite(sales(spark, (2, "replaced")))
    table.append(sales(spark, (3, "added")))
    assert stored(table) == [(2, "replaced"), (3, "added")]


def test_crash_before_catalog_update_keeps_old_rows_and_retry_succeeds(
    spark, warehouse, table
):
    original_sql = spark.sql

    def fail_on_set_location(statement):
        if "SET LOCATION" in statement:
            raise InterruptedError
        return original_sql(statement)

    with patch.object(spark, "sql", fail_on_set_location), pytest.raises(
        InterruptedError
    ):
        table.overwrite(sales(spark, (2, "new")), progress={"step": 1})
    reopened_table = warehouse.silver.table(SALES)
    assert (stored(reopened_table), reopened_table.progress()) == ([(1, "old")], {})
    reopened_table.overwrite(sales(spark, (2, "new")))
    assert stored(reopened_table) == [(2, "new")]


def test_append_succeeds_after_manual_insert_overwrite(spark, warehouse, table):
    spark.sql(f"INSERT OVERWRITE {table.name} VALUES (5, 'by hand')")
    warehouse.silver.table(SALES).append(sales(spark, (6, "loaded")))
    assert stored(table) == [(5, "by hand"), (6, "loaded")]


def test_table_location_is_readable_as_plain_parquet(spark, table):
    table.overwrite(sales(spark, (2, "new")))
    table.append(sales(spark, (3, "more")))
    assert collect_sorted_rows(spark.read.parquet(table.location), "id", "note") == [
        (2, "new"),
        (3, "more"),
    ]


def test_not_null_violation_aborts_overwrite(spark, table):
    with pytest.raises(DataQualityError, match="nulls in 1 rows"):
        table.overwrite(sales(spark, (2, "new"), (3, None)), filled=["note"])
    assert stored(table) == [(1, "old")]


def test_overwrite_cleans_up_old_snapshots_but_keeps_those_from_other_runs(
    spark, warehouse, tmp_path
):
    previous_snapshot = tmp_path / "sales" / "snapshot-0000000007"
    sales(spark, (1, "earlier run")).selectExpr(
        "bigint(id) AS id", "note"
    ).write.parquet(str(previous_snapshot))
    table = Database(spark, warehouse.gold.name, str(tmp_path)).table(SALES)
    assert stored(table) == [(1, "earlier run")]
    for sale_id in range(4):
        table.overwrite(sales(spark, (sale_id, "new")))
    assert sorted(path.name[-2:] for path in previous_snapshot.parent.iterdir()) == [
        "07",
        "10",
        "11",
    ]


def test_overwrite_keeps_old_columns_and_adds_new_ones(spark, table):
    table.overwrite(create_local_dataframe(spark, [(1.5, 2)], "rating float, id int"))
    assert spark.table(table.name).dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("rating", "float"),
    ]
    assert stored(table) == [(2, None, 1.5)]


def test_overwrite_from_same_table_keeps_previous_snapshot_readable(table):
    original_df = table.read()
    assert stored(table) == [(1, "old")]
    table.overwrite(
        original_df.selectExpr("id + 1 AS id", "note"), progress={"step": 1}
    )
    assert (stored(table), table.progress()) == ([(2, "old")], {"step": 1})
    assert collect_sorted_rows(original_df) == [(1, "old")]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "snapshot-0000000000"
    ]


def test_opening_table_restores_missing_catalog_entry(spark, warehouse, table):
    table.overwrite(create_local_dataframe(spark, [(2, 1.5)], "id int, rating float"))
    spark.sql(f"DROP DATABASE {warehouse.silver.name} CASCADE")
    assert stored(warehouse.silver.table(SALES)) == [(2, None, 1.5)]


def test_writes_to_external_table_respect_its_location_format_and_schema(
    spark, warehouse, table, tmp_path
):
    table_name = f"{warehouse.silver.name}.theirs"
    spark.sql(
        f"CREATE TABLE {table_name} (extra date, ID tinyint, note string) USING orc LOCATION '{tmp_path}'"
    )
    external_table = warehouse.silver.table(TableSpec("theirs", SALES.schema))
    write_result = external_table.append(sales(spark, (1, "fits"), (300, "too large")))
    assert (write_result.stored, write_result.refused, stored(external_table)) == (
        1,
        1,
        [(None, 1, "fits")],
    )

    with pytest.raises(Exception, match="made up"):
        external_table.overwrite(with_task_failure(external_table.read()))
    external_table.overwrite(
        external_table.read().selectExpr("id + 1 AS id", "true AS new")
    )
    assert stored(external_table) == [(None, 2, None, True)]
    assert list(tmp_path.glob("*.orc"))


def test_orc_table_supports_special_characters_in_path(spark, warehouse, tmp_path):
    orc_table = Database(
        spark, warehouse.gold.name, str(tmp_path / "it's here"), "orc"
    ).table(SALES)
    orc_table.overwrite(sales(spark, (1, "a")))
    assert stored(orc_table) == [(1, "a")]
    assert list(tmp_path.rglob("*.orc"))


def test_read_database_tables_excludes_temporary_views(spark, warehouse, table):
    table.read().createOrReplaceTempView("passing_view")
    assert list(read_database_tables(spark, warehouse.silver.name)) == ["sales"]
    spark.catalog.dropTempView("passing_view")


def test_replace_does_not_rewrite_other_partitions(spark, warehouse):
    daily_table = warehouse.silver.partitioned_table(DAILY, "day")
    daily_table.replace(
        daily(spark, (1, FEBRUARY), (2, MARCH), (3, APRIL)), [FEBRUARY, MARCH, APRIL]
    )
    february_files = daily_table.read([FEBRUARY]).inputFiles()
    assert len(stored(daily_table)) == 3

    daily_table.replace(daily(spark, (4, MARCH)), [MARCH, APRIL])
    assert stored(daily_table) == [(1, FEBRUARY), (4, MARCH)]
    assert daily_table.read([FEBRUARY]).inputFiles() == february_files

    spark.sql(f"DROP DATABASE {warehouse.silver.name} CASCADE")
    assert stored(warehouse.silver.partitioned_table(DAILY, "day")) == [
        (1, FEBRUARY),
        (4, MARCH),
    ]


def test_replace_raises_on_rows_outside_target_partitions(spark, warehouse):
    daily_table = warehouse.silver.partitioned_table(DAILY, "day")
    with pytest.raises(Exception, match="outside the partitions"):
        daily_table.replace(daily(spark, (1, FEBRUARY), (2, MARCH)), [FEBRUARY])
    assert stored(daily_table) == []


def test_failed_replace_leaves_partitions_unchanged(spark, warehouse):
    daily_table = warehouse.silver.partitioned_table(DAILY, "day")
    daily_table.replace(daily(spark, (1, FEBRUARY)), [FEBRUARY], progress={"step": 1})
    with pytest.raises(Exception, match="made up"):
        daily_table.replace(
            daily(spark, (2, MARCH)).union(with_task_failure(daily_table.read())),
            [FEBRUARY, MARCH],
            progress={"step": 2},
        )
    assert (stored(daily_table), daily_table.progress()) == (
        [(1, FEBRUARY)],
        {"step": 1},
    )
