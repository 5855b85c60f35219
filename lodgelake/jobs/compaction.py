"""Compact the small files left by repeated appends to a table."""

import logging
from collections.abc import Sequence

from pyspark.sql.functions import spark_partition_id

from lodgelake.functions.columns import columns
from lodgelake.sources.tables import Table, WriteResult

log = logging.getLogger(__name__)

# With this sort order each task reads few hotels, so partial aggregation in the gold jobs greatly reduces the shuffle.
SILVER_SORT_COLUMNS = ("hotel_id", "crawled_date")


def compact(table: Table, sort_columns: Sequence[str]) -> WriteResult:
    """Rewrite the table range-partitioned and sorted by `sort_columns`, so filters on them can skip files.

    Load ids do not survive compaction, so let any stream appending to the table finish its batch and stop first.
    """
    # Use the input partition id as a tiebreaker so that even duplicate rows are spread across files.
    partitioned_df = (
        table.read()
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(*columns(sort_columns), "_origin")
    )
    result = table.overwrite(
        partitioned_df.drop("_origin").sortWithinPartitions(columns(sort_columns)),
        progress=table.progress(),
    )
    log.info("%s: compacted %d rows", table.spec.name, result.stored)
    return result
