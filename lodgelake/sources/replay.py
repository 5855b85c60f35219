"""Replay an exported table as incoming files to run streaming jobs on historical data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

from lodgelake.sources.scratch import temporary_folder
from lodgelake.sources.storage import Storage

_BATCH_COLUMN = "replay_wave"


def replay_rows(df: DataFrame, arrival_order: Column, waves: int) -> Iterator[str]:
    """Write all rows to a new inbox in up to `waves` batches, ordered by the numeric `arrival_order` column.

    Yields the inbox path after each batch so that the caller's stream can process it.
    """
    with temporary_folder(df.sparkSession, "replay") as root:
        storage = Storage(df.sparkSession, root)
        staging_dir = f"{root}/waiting"
        inbox_dir = f"{root}/inbox.parquet"
        storage.make_folder(inbox_dir)
        df.withColumn(
            _BATCH_COLUMN, _assign_batch_number(df, arrival_order, waves)
        ).write.parquet(staging_dir, partitionBy=_BATCH_COLUMN)
        for batch_number in range(waves):
            if storage.exists(f"{staging_dir}/{_BATCH_COLUMN}={batch_number}"):
                storage.rename(
                    f"{staging_dir}/{_BATCH_COLUMN}={batch_number}",
                    f"{inbox_dir}/wave-{batch_number}",
                )
                yield inbox_dir


def _assign_batch_number(df: DataFrame, arrival_order: Column, waves: int) -> Column:
    """Assign zero-based batch numbers, using approximate quantiles to balance batch sizes."""
    probabilities = [i / waves for i in range(1, waves + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_order, probabilities, 100)).first()[0] or []
    )
    return sum(
        (when(arrival_order > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        lit(0),
    )
