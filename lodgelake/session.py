"""SparkSession creation and default configuration.

Results do not depend on these settings: the library works in any time zone and with ANSI mode on or off.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so filters on crawl time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans. These two settings let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Data expands about 4x when decompressed, so this input size keeps each partition within task memory.
_TARGET_BYTES_PER_PARTITION = 128 << 20
# Beyond this many partitions, tracking shuffle blocks costs more than spilling does.
_MAX_PARTITIONS = 200_000


def build_session(
    app_name: str = "lodgelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_shuffle_partitions(input_bytes: int, at_least: int) -> int:
    """Estimate the shuffle partition count from the input size. AQE coalesces any small partitions."""
    return max(
        at_least, min(input_bytes // _TARGET_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    )


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the setting that makes a file stream list each batch with one task per core instead of per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
