import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.joins import anti_join, attach, skewed_left_join, upsert
from lodgelake.session import configured
from tests.builders import collect_sorted_rows


def create_names_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, name string")


def test_anti_join_uses_all_join_keys_and_is_null_safe(spark):
    df = create_names_df(spark, (1, "A"), (1, "B"), (1, "B"), (2, None), (3, None))
    existing_df = create_names_df(spark, (1, "A"), (1, "A"), (2, None))
    assert collect_sorted_rows(anti_join(df, existing_df, ["id", "name"])) == [
        (1, "B"),
        (1, "B"),
        (3, None),
    ]
    assert collect_sorted_rows(anti_join(df, existing_df, ["id"])) == [(3, None)]


def test_anti_join_splits_skewed_partition(spark, capsys):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    existing_df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        unmatched_df = anti_join(df, existing_df, ["key"])
        assert unmatched_df.toArrow().num_rows == 200_000 - 49
        unmatched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_anti_join_requires_join_key(spark):
    with pytest.raises(ValueError, match="at least one key"):
        anti_join(create_names_df(spark), create_names_df(spark), [])


def test_upsert_updates_and_inserts_rows(spark):
    merged_df = upsert(
        create_names_df(spark, (1, "old"), (None, "old")),
        create_names_df(spark, (None, "new"), (2, "new")),
        ["id"],
    )
    assert collect_sorted_rows(merged_df) == [(None, "new"), (1, "old"), (2, "new")]


@pytest.mark.parametrize("heavy_keys", [0, 2, 100])
def test_skewed_left_join_matches_plain_left_join(spark, heavy_keys):
    df = create_names_df(
        spark, *[(1, "x")] * 5, (2, "x"), (3, "x"), (4, "x"), (None, "x")
    )
    lookup_df = create_local_dataframe(
        spark,
        [(1, None, 5), (2, "b", 1), (3, "c", 1), (None, "n", 1)],
        "id int, v string, uses int",
    )
    expected = collect_sorted_rows(attach(df, lookup_df.drop("uses"), ["id"]))
    assert len(expected) == 9
    assert (
        collect_sorted_rows(skewed_left_join(df, lookup_df, ["id"], "uses", heavy_keys))
        == expected
    )


@pytest.mark.usefixtures("planned_for_scale")
def test_skewed_left_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(40_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = df.groupBy("key").agg(
        count("*").alias("uses"), F.max("key").alias("value")
    )
    joined_df = skewed_left_join(df, lookup_df, ["key"], "uses").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy("task").agg(count("value").alias("size")), "size"
        )
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000
