import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lodgelake.jobs.compaction import compact
from lodgelake.sources.tables import TableSpec
from tests.builders import collect_sorted_rows

NUMBERS = TableSpec("numbers", StructType().add("id", "long"))


def test_compacts_into_one_sorted_file_preserving_rows_and_progress(spark, warehouse):
    table = warehouse.silver.table(NUMBERS)
    table.overwrite(spark.range(20, 0, -1), progress={"step": 7})
    table.append(spark.range(10))
    expected_rows = collect_sorted_rows(table.read())
    compact(table, ["id"])
    assert len(table.read().inputFiles()) == 1
    assert [tuple(row) for row in table.read().collect()] == expected_rows
    assert table.progress() == {"step": 7}


@pytest.mark.usefixtures("planned_for_scale")
def test_distributes_duplicate_rows_across_files(spark, warehouse):
    table = warehouse.silver.table(NUMBERS)
    table.append(spark.range(6400, numPartitions=64).select(lit(1).alias("id")))
    assert compact(table, ["id"]).stored == 6400
    assert max(
        collect_sorted_rows(
            table.read().groupBy("_metadata.file_name").count(), "count"
        )
    ) <= (3200,)
