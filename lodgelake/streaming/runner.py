"""Run streaming queries with a `foreachBatch` sink."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgelake.session import configured
from lodgelake.sources.tables import Table

# Rows can arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. Restarting with the same `checkpoint` resumes the query.

    Without a trigger `interval` such as '5 minutes', the query processes the available data and stops.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, the last batch may be replayed with the same number and rows."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        """The idempotency key that prevents a table from loading this batch twice."""
        return f"{self.stream_id}-{self.number}"

    @property
    def progress(self) -> dict[str, str | int]:
        """The progress metadata to commit with this batch to a table of running totals."""
        return {"stream": self.stream_id, "batch": self.number}

    def is_counted_in(self, table: Table) -> bool:
        """Return whether the table's progress metadata shows this batch as already committed."""
        last_commit = table.progress()
        if last_commit and last_commit["stream"] != self.stream_id:
            raise RuntimeError(
                f"{table.name} was filled under another checkpoint; its input would count twice"
            )
        return bool(last_commit) and last_commit["batch"] >= self.number


def start_stream(
    df: DataFrame,
    sink: Callable[[MicroBatch], object],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query in the given output mode, passing each micro-batch to `sink`."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(
            MicroBatch(
                batch_df,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
        )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
    )
    settings = dict(_STATE_STORE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # The query copies the session configuration at startup.
    with _STREAM_START_LOCK, configured(spark, settings):
        return writer.foreachBatch(process_batch).start()
