"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data directory.
Every stage except the last preserves its input columns, including any beyond `doc_id`, `text`, `lang` and
`n_chars`. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from lodgelake.llm import bpe
from lodgelake.llm.decontamination import drop_contaminated
from lodgelake.llm.language_id import drop_rejected, train_identifier
from lodgelake.llm.line_dedup import drop_frequent_lines_keep_schema
from lodgelake.llm.near_duplicates import drop_near_duplicates
from lodgelake.llm.queries import load_multilingual_tokenizer
from lodgelake.llm.tasks import steps, text_or_empty
from lodgelake.sources.datasets import read_table
from lodgelake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    Documents whose text is null or has no letters are dropped; a null `lang` is allowed. If there are no
    labelled documents to train on, the input is returned unchanged.
    """
    model = train_identifier(docs)
    return drop_rejected(docs, model) if model.languages else docs


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    All rows are kept, even if every line is removed. Null text stays null and has a null `n_chars`.
    """
    return drop_frequent_lines_keep_schema(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    Documents with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` flag for whether the ids decode back to the text.

    Null text is treated as empty. Existing columns with the same names are overwritten.
    """
    tokenizer = load_multilingual_tokenizer()
    decoded = tokenizer.decoded(col("token_ids"))
    metrics = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": decoded == text_or_empty("text").cast("binary"),
    }
    return bpe.encode(docs, tokenizer).withColumns(metrics).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output in shared scratch storage."""
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with steps(spark, "corpus") as step:
        for _, stage in cleaning_stages:
            docs = step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
