from pyspark.sql.functions import col

from lodgelake.sources.replay import replay_rows
from tests.builders import collect_sorted_rows


def test_replay_delivers_each_row_exactly_once_in_order(spark):
    source_df = spark.range(90)
    snapshots = [
        collect_sorted_rows(
            spark.read.option("recursiveFileLookup", True).parquet(inbox)
        )
        for inbox in replay_rows(source_df, col("id"), waves=3)
    ]
    assert len(snapshots) == 3 and snapshots[-1] == collect_sorted_rows(source_df)
    assert all(snapshot == snapshots[-1][: len(snapshot)] for snapshot in snapshots)
