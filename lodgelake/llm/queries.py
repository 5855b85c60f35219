"""Predefined queries that run each corpus operator over a full table. Each takes `(spark, data_dir)`.

`data_dir` contains the tables `documents`, `pages`, `embeddings` and `benchmark`. When an operator's output is as
large as its input, the query returns digests instead, which are enough to compare two runs.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from lodgelake.llm import bpe, warc
from lodgelake.llm.arrays import RaggedArray
from lodgelake.llm.decontamination import find_leaks
from lodgelake.llm.html_text import extract_main_text
from lodgelake.llm.language_id import identify_languages, train_identifier
from lodgelake.llm.line_dedup import drop_frequent_lines
from lodgelake.llm.near_duplicates import find_near_duplicate_groups
from lodgelake.llm.ngram_model import score_texts, train_ngram_model
from lodgelake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from lodgelake.llm.tasks import text_or_empty
from lodgelake.llm.top_k import top_inner_products
from lodgelake.sources.datasets import read_table
from lodgelake.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The 25% flagged `held_out` are excluded from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = train_identifier(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th vector, with components quantized to units of 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < 2.0**56, floor(64 * value))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return per-document line counts and a digest of the remaining text."""
    deduplicated = drop_frequent_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains the item."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model of the corpus. The 10% flagged `held_out` are excluded from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(0, 10))
    model = train_ngram_model(
        docs.where(~col("held_out")), create_scratch_folder(spark, "ngram-model")
    )
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        ids = RaggedArray.from_arrow(token_ids)
        return pa.array(
            [
                hashlib.sha256(ids[row].astype("<u4")).hexdigest()
                for row in range(len(ids))
            ],
            pa.string(),
        )

    tokenizer = load_multilingual_tokenizer()
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC and read the records back, resolving revisit records to their original response."""
    with temporary_folder(spark, "archives") as folder:
        warc.write_archives(read_table(spark, data_dir, "pages"), folder)
        records = warc.read_archives(spark, folder).withColumn(
            "payload_bytes", length("payload").cast("bigint")
        )
        record_metadata = materialize(
            records.drop("headers", "payload", "url"), "archive-listing"
        )
    return warc.resolve_revisits(record_metadata, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "status",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def load_multilingual_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
