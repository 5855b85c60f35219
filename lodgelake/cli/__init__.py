"""The `lodgelake` CLI: run a job against a warehouse or a plan against exported tables."""

import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lodgelake.cli.parser import build_parser
from lodgelake.operators.checks import DataQualityError
from lodgelake.session import build_session, configured, estimate_shuffle_partitions
from lodgelake.sources.storage import Storage

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Entry point for the console script and `python -m lodgelake`."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("lodgelake").setLevel(logging.INFO)
    with build_session(settings=dict(options.conf)) as spark:
        return execute(spark, options)


def execute(spark: SparkSession, options: Namespace) -> int:
    """Run a parsed command, save or show its result, and return the exit code."""
    with configured(spark, _shuffle_partition_config(spark, options)):
        try:
            result = options.command(spark, options)
        except DataQualityError as error:
            log.error("%s", error)
            return 1
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.show, truncate=40)
    return 0


def _shuffle_partition_config(
    spark: SparkSession, options: Namespace
) -> dict[str, str]:
    """Return a config override that increases shuffle partitions if the command's input size requires it."""
    input_dir = vars(options).get(options.bulk_input)
    if input_dir is None or not Storage(spark, input_dir).exists(input_dir):
        return {}
    config_key = "spark.sql.shuffle.partitions"
    return {
        config_key: str(
            estimate_shuffle_partitions(
                Storage(spark, input_dir).size(input_dir),
                int(spark.conf.get(config_key)),
            )
        )
    }
