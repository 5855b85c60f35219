from types import SimpleNamespace

import pytest

from lodgelake.session import configured
from lodgelake.sources.scratch import materialize, create_scratch_folder, staged
from tests.builders import with_task_failure, collect_sorted_rows


@pytest.fixture
def shared(spark, tmp_path):
    """Yield the session's checkpoint directory, seeded with a file from another application."""
    (tmp_path / "foreign.txt").write_text("not ours")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield tmp_path


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark, shared):
    materialized_df = materialize(
        spark.range(3).selectExpr("id", "current_timestamp() AS computed_at"), "clock"
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)
    assert all(str(shared) in uri for uri in materialized_df.inputFiles())


def test_staged_cleans_up_only_its_own_files_on_exit(spark, shared):
    with staged(spark.range(3), "numbers") as staged_df:
        assert staged_df.count() == 3
    with pytest.raises(Exception, match="made up"), staged(
        with_task_failure(spark.range(1, numPartitions=1)), "numbers"
    ):
        pass
    assert [path.name for path in shared.iterdir()] == ["foreign.txt"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "anything"
        )
