import pytest

from lodgelake.sources.datasets import stream_inbox
from lodgelake.streaming.runner import StreamOptions


class StreamHarness:
    """Manage a test stream's inbox and checkpoint. Each run restarts the query and processes all available input."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._inbox = str(folder / "inbox")
        self._commits = folder / "checkpoint" / "commits"
        self._schema = None
        self.options = StreamOptions(str(self._commits.parent), state_partitions=2)

    def deliver(self, df, start_query):
        df.write.mode("append").parquet(self._inbox)
        self._schema = df.schema
        self.run(start_query)

    def run(self, start_query):
        start_query(
            stream_inbox(self._spark, self._inbox, self._schema), options=self.options
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_batch_id = max(
            int(path.name) for path in self._commits.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self._commits / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)
