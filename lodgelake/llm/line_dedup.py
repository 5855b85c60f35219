"""Remove lines that occur in many documents, using an index built incrementally in batches.

The index is a set of sorted runs of line hashes and their document counts. Each batch is sort-merge anti-joined
against the runs to drop lines already known to be frequent, and the remainder is written as a level-0 run.
Whenever a level has `fan_in` runs they are compacted into one run at the next level, so a hash is rewritten only
a logarithmic number of times. Runs share the same bucketing and sort order, so Spark merges them without a shuffle.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from lodgelake.functions.columns import column, quoted
from lodgelake.llm.tasks import steps, text_or_empty
from lodgelake.session import configured
from lodgelake.sources.scratch import materialize, staged, temporary_folder
from lodgelake.sources.storage import Storage
from lodgelake.sources.tables import to_sql_literal

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RUN_SCHEMA = "line binary, documents bigint"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-min-(\d+)")
_MERGE_CONFIG = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """A run of counts for batches `first` to `last`. Its folder name encodes all the metadata needed to read it."""

    first: int
    last: int
    level: int
    buckets: int
    min_documents: int

    @property
    def name(self) -> str:
        return "batches-{}-{}-level-{}-buckets-{}-min-{}".format(*self)


class LineIndex:
    """An index of sorted runs in a shared folder. Supports one writer at a time; new instances resume from its state.

    A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A non-empty key is
    frequent once it occurs in `min_documents` documents. `buckets` is fixed by the first run; it defaults to the
    number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("compaction needs a fan-in of at least 2")
        self.spark = spark
        self.min_documents = min_documents
        self.fan_in = fan_in
        self._storage = Storage(spark, folder)
        self.folder = self._storage.qualified(folder)
        runs = self.runs()
        if any(run.min_documents != min_documents for run in runs):
            raise ValueError(
                f"{folder} was counted for another min_documents than {min_documents}"
            )
        self.buckets = (
            runs[0].buckets
            if runs
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first, excluding those superseded by a compacted run."""
        matches = filter(
            None, map(_RUN_NAME.fullmatch, self._storage.names(self.folder))
        )
        active_runs: list[SortedRun] = []
        for run in sorted(
            (SortedRun(*map(int, m.groups())) for m in matches),
            key=lambda run: (run.first, -run.level),
        ):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(
        self, docs: DataFrame, batch_id: int, id: str = "doc_id", text: str = "text"
    ) -> None:
        """Index a batch of new documents. Batch IDs must increase, and already indexed batches are skipped.

        This makes it idempotent for `foreachBatch`, which may replay a batch after a failure.
        """
        self.add_lines(explode_line_hashes(docs, id, text), batch_id)

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Like `add`, but takes the output of `explode_line_hashes`."""
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        # Avoid skew: the first aggregation spreads a hot line across tasks; the second receives one row per task.
        counts = (
            lines.select("line", "document")
            .distinct()
            .groupBy("line")
            .agg(count("*").alias("documents"))
        )
        counts = counts.repartition(self.buckets, "line")
        for run in runs:
            frequent_lines = self._read([run]).where(
                col("documents") >= self.min_documents
            )
            counts = counts.join(frequent_lines.hint("merge"), "line", "left_anti")
        self._write(
            counts, SortedRun(batch_id, batch_id, 0, self.buckets, self.min_documents)
        )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of the frequent keys in a `line` column."""
        return (
            self._merged(self.runs())
            .where(col("documents") >= self.min_documents)
            .select("line")
        )

    def strip(
        self, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Like `drop_frequent_lines`, but uses the counts currently in the index."""
        return _remove_lines(
            docs, self.places_of_frequent(explode_line_hashes(docs, id, text)), id, text
        )

    def places_of_frequent(self, lines: DataFrame) -> DataFrame:
        """Given `explode_line_hashes` output, return each `document` with frequent lines and their positions (`places`)."""
        with staged(self.frequent(), "frequent-lines") as frequent_lines:
            positions = (
                lines.join(frequent_lines, "line", "left_semi")
                .groupBy("document")
                .agg(collect_set("place"))
            )
            return materialize(positions.toDF("document", "places"), "frequent-lines")

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self.fan_in:
                return
            compacted_run = level_runs[0]._replace(
                last=level_runs[-1].last, level=level_runs[0].level + 1
            )
            self._write(self._merged(level_runs), compacted_run)
            for run in level_runs:
                self._storage.retire(f"{self.folder}/{run.name}")

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _RUN_SCHEMA)
        return (
            self._read(runs).groupBy("line").agg(F.sum("documents").alias("documents"))
        )

    def _write(self, counts: DataFrame, run: SortedRun) -> None:
        with self._storage.temporary_folder(
            self.folder, "_staging"
        ) as staging, self._table_name() as table:
            writer = (
                counts.write.format("parquet")
                .bucketBy(run.buckets, "line")
                .sortBy("line")
            )
            with configured(counts.sparkSession, _MERGE_CONFIG):
                writer.saveAsTable(table, path=f"{staging}/run")
            self._storage.publish(f"{staging}/run", f"{self.folder}/{run.name}")

    def _read(self, runs: list[SortedRun]) -> DataFrame:
        """Read the runs in a single bucketed scan, where each task reads the same bucket of every run."""
        location = self.folder + "/{" + ",".join(run.name for run in runs) + "}"
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION {to_sql_literal(location)}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_frequent_lines(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_documents: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Remove lines whose key occurs in at least `min_documents` documents.

    All documents are added to a new `LineIndex` in `batches` batches; the batch count does not affect the result.
    Every row is preserved, with its remaining lines joined by newlines. Adds or replaces `n_lines` (the original line
    count) and `n_dropped`. A null text counts as one empty line and stays null. Blank lines are never dropped.
    Rows with the same id and text, including nulls, count as one document and get the same result.
    """
    spark = docs.sparkSession
    with steps(spark, "lines") as step, temporary_folder(spark, "line-index") as folder:
        lines = step(
            explode_line_hashes(docs, id, text).withColumn(
                "batch", pmod(F.hash("document"), batches)
            ),
            "batch",
        )
        index = LineIndex(spark, folder, min_documents)
        for batch_id in range(batches):
            index.add_lines(lines.where(col("batch") == batch_id), batch_id)
        return _remove_lines(docs, index.places_of_frequent(lines), id, text)


def drop_frequent_lines_keep_schema(
    docs: DataFrame, id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Like `drop_frequent_lines`, but returns exactly the input columns, whatever their names. Only the text changes."""
    wrapped = docs.select(
        struct("*").alias("row"), column(id).alias("doc_id"), column(text).alias("text")
    )
    cleaned = drop_frequent_lines(wrapped, **options)
    return cleaned.select(
        col("row").withField(quoted(text), col("text")).alias("row")
    ).select("row.*")


def explode_line_hashes(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per non-blank line, with its `document`, position (`place`) and 128-bit key hash (`line`)."""
    lines = docs.select(
        _document_key(id, text), split(text_or_empty(text), "\n").alias("lines")
    )
    lines = lines.select("document", posexplode("lines").alias("place", "raw"))
    trimmed = btrim("raw", lit(_ASCII_WHITESPACE))
    key = translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return lines.where(trimmed != "").select(
        "document", "place", unhex(md5(key)).alias("line")
    )


def _document_key(id: str, text: str) -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        xxhash64(column(id)).alias("id"), xxhash64(text_or_empty(text)).alias("text")
    ).alias("document")


def _remove_lines(
    docs: DataFrame, positions: DataFrame, id: str, text: str
) -> DataFrame:
    joined = docs.select(struct("*").alias("row"), _document_key(id, text)).join(
        positions, "document", "left"
    )
    original_text = col("row")[text]
    joined = joined.withColumn("lines", split(coalesce(original_text, lit("")), "\n"))
    remaining_positions = array_except(sequence(lit(0), size("lines") - 1), "places")
    cleaned_text = array_join(
        transform(remaining_positions, lambda position: col("lines")[position]), "\n"
    )
    row = (
        col("row")
        .withField(
            quoted(text),
            when(col("places").isNull(), original_text).otherwise(cleaned_text),
        )
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", coalesce(array_size("places"), lit(0)).cast("bigint"))
    )
    # `inline` evaluates the struct once, whereas star expansion would evaluate it once per field.
    return joined.select(inline(array(row)))
