"""Training and perplexity scoring for an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark builds the vocabulary, counts the highest-order n-grams, then derives each lower order from the distinct n-grams
of the order above. Nothing is pruned. Every shuffle is keyed on the hash of the full n-gram and follows a map-side
aggregation, so frequent words or contexts cause no skew. Each order is written as sorted hash arrays to a shared
folder, and scoring tasks memory-map them.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lodgelake.llm.arrays import (
    RaggedArray,
    distinct_keys,
    hash_rows,
    mix64,
    concat_ranges,
    sort_with_indices,
)
from lodgelake.llm.count_blocks import (
    Batches,
    CountShuffle,
    count_dtype,
    pack_counts,
    required_shard_count,
    unpack_counts,
)
from lodgelake.llm.hash_arrays import (
    ShardedHashTable,
    build_bucket_index,
    distribute_for_mmap,
    find_candidate_rows,
    shard_column,
    write_shard,
)
from lodgelake.llm.tasks import chunk_texts, steps, text_or_empty, with_computed
from lodgelake.llm.words import word_hashes
from lodgelake.sources.storage import Storage

_UNKNOWN, _START, _END, _FIRST_WORD = range(4)
_CHUNK_BYTES = 4 << 20
# Used when the counts of counts are too sparse or irregular to give valid discount estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Values per n-gram: its own count, the total count of its continuations, and how many of those have count 1, 2 and 3+.
_AMOUNTS = 5
_TOTALS = "shard long, block binary, ngrams long, total long, once long, twice long, thrice long, four_times long"


@dataclass(frozen=True)
class NgramOrderStats:
    """Statistics for one order: the number of n-grams with a nonzero count, their total, and counts of counts 1 to 4.

    The highest order counts occurrences; lower orders count the distinct words that precede each n-gram.
    """

    shards: int = 0
    ngrams: int = 0
    total: int = 0
    counts_of_counts: Sequence[int] = (0, 0, 0, 0)

    @property
    def discounts(self) -> tuple[float, ...]:
        """The Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
        frequencies = self.counts_of_counts
        if not all(frequencies):
            return _FALLBACK_DISCOUNTS
        base = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        estimates = tuple(
            count - (count + 1) * base * frequencies[count] / frequencies[count - 1]
            for count in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class NgramModel:
    """Storage location and statistics of a trained model. Token counts include one end token per text."""

    folder: str
    texts: int
    tokens: int
    distinct_tokens: int
    word_shards: int
    orders: tuple[NgramOrderStats, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that `train_ngram_model` saved to `folder`."""
        storage = Storage(spark, folder)
        metadata = json.loads(storage.read_text(f"{folder}/model.json"))
        orders = tuple(NgramOrderStats(**stats) for stats in metadata["orders"])
        return cls(
            **{**metadata, "folder": storage.qualified(folder), "orders": orders}
        )


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    text: str = "text",
    order: int = 3,
    shard_rows: int = 1 << 20,
    fan_out: int = 256,
) -> NgramModel:
    """Train a model on the full texts, tokenized by `lodgelake.llm.words`, and save it to a new shared `folder`.

    A null or empty text contributes only its end token, and duplicate rows are counted each time. With no input rows,
    every token gets probability 1. Each task holds about `shard_rows` n-grams; neither that nor `fan_out` affects scores.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession, folder)
    if order < 1:
        raise ValueError("the order must be at least 1")
    if storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = storage.qualified(folder)
    texts = docs.select(text_or_empty(text).alias("text"))

    text_count = texts.count()
    word_count, vocab_size, word_shards = _write_vocabulary(
        texts, f"{folder}/words", shard_rows
    )
    token_count = word_count + text_count
    order_stats = [NgramOrderStats()] * order
    with steps(spark, "ngrams") as step:
        df, max_entries, totals_by_order = texts, token_count, {}
        count_partition = _make_occurrence_counter(
            _open(spark, f"{folder}/words", word_shards), order
        )
        for length in range(order, 0, -1) if text_count else ():
            shuffle = CountShuffle(
                length,
                required_shard_count(max_entries, shard_rows),
                fan_out,
                1 if length == order else _AMOUNTS,
            )
            df = totals_by_order[length] = step(
                shuffle.sum(df, count_partition, _make_totals_packer(length), _TOTALS)
            )
            ngram_count, total, *counts_of_counts = (
                df.drop("shard", "block").groupBy().sum().first()
            )
            order_stats[length - 1] = NgramOrderStats(
                shuffle.shards, ngram_count, total, tuple(counts_of_counts)
            )
            count_partition, max_entries = (
                _make_lower_order_counter(length),
                2 * ngram_count,
            )
        # The arrays are larger than the packed totals, so write them only after all shuffle files are cleaned up.
        for length, df in totals_by_order.items():
            df.mapInArrow(
                _make_shard_writer(f"{folder}/{length}-grams", length), "shard long"
            ).count()

    model = NgramModel(
        folder,
        text_count,
        token_count,
        vocab_size + bool(text_count),
        word_shards,
        tuple(order_stats),
    )
    storage.write_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, text: str = "text", additive: float = 0.1
) -> DataFrame:
    """Add `score` (the log10 probability of the full text), `perplexity`, `n_tokens` and `n_known` (in-vocabulary tokens).

    `base_score` is the log10 probability under a unigram model with `additive` smoothing; the gap between the two
    scores shows how much word order explains. A null or empty text is scored as just its end token. All rows are
    preserved, including duplicates, and no shuffle is needed. Existing columns with the output names are replaced.
    """
    spark = docs.sparkSession
    vocabulary = _open(spark, f"{model.folder}/words", model.word_shards)
    tables = [
        _open(spark, f"{model.folder}/{length}-grams", stats.shards)
        for length, stats in enumerate(model.orders, 1)
    ]
    smoothed_total = model.tokens + additive * (model.distinct_tokens + 1)

    def score_batch(texts: pa.Array):
        ids, counts, stream, positions = _build_token_stream(
            texts, vocabulary, len(tables)
        )
        counts = np.where(ids == _END, model.texts, counts)
        token_indices = stream.take(positions.values)
        scores = positions.sums(
            np.log10(
                _compute_token_probabilities(ids, stream, model, tables).take(
                    positions.values
                )
            )
        )
        base_scores = positions.sums(
            np.log10((counts + additive) / smoothed_total).take(token_indices)
        )
        n_known = positions.sums((counts > 0).take(token_indices), np.int64)
        return (
            positions.lengths,
            n_known,
            base_scores,
            scores,
            10 ** (-scores / positions.lengths),
        )

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_computed(docs, text_or_empty(text), score_batch, schema, _CHUNK_BYTES)


def _compute_token_probabilities(
    ids: np.ndarray,
    stream: np.ndarray,
    model: NgramModel,
    tables: list[ShardedHashTable],
) -> np.ndarray:
    """Return the probability at each stream position, interpolating from the uniform distribution through all orders.

    Each distinct n-gram is looked up and discounted once, however often it occurs.
    """
    probabilities = np.full(len(stream), 1 / (model.distinct_tokens + 1))
    unigram_stats = model.orders[0]
    n1, n2 = unigram_stats.counts_of_counts[:2]
    context_stats = np.array(
        [[unigram_stats.total], [n1], [n2], [unigram_stats.ngrams - n1 - n2]]
    )
    keys = hash_rows([ids])
    last_ids = ids.take(stream).view(np.uint64)
    context_indices = 0
    for length, (stats, table) in enumerate(zip(model.orders, tables), 1):
        if length > 1:
            # Apply one more `hash_rows` step: extend the (n-1)-gram ending at the previous position with the current word.
            keys = mix64(np.roll(keys, 1) + last_ids)
        values, inverse = _lookup_values(
            table, keys, 1 if length == len(tables) else _AMOUNTS
        )
        if length == 1:
            keys = keys.take(stream)
            inverse = inverse.take(stream)
        counts = values[0]
        context_totals = context_stats[0].take(context_indices)
        discounts = np.array([0, *stats.discounts])
        numerators = (counts - discounts.take(counts, mode="clip")).take(inverse)
        numerators += (discounts[1:] @ context_stats[1:]).take(
            context_indices
        ) * probabilities
        probabilities = np.where(
            context_totals > 0,
            numerators / np.maximum(context_totals, 1),
            probabilities,
        )
        context_stats = values[1:]
        context_indices = np.roll(inverse, 1)
    return probabilities


def _build_token_stream(
    texts: pa.Array, words: ShardedHashTable, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, RaggedArray]:
    """Return the ids and counts of special tokens and distinct words, a stream of indices into them, and each text's positions.

    Each text in the stream is padded with start tokens and an end token. Its positions cover its words and end token.
    """
    hashes = word_hashes(texts)
    fields, inverse = _lookup_values(words, hashes.values, 2)
    ids, counts = np.hstack([[range(_FIRST_WORD), [0] * _FIRST_WORD], fields])
    starts = hashes.offsets[:-1] + order * np.arange(len(hashes)) + order - 1
    stream = np.full(len(hashes.values) + order * len(hashes), _START)
    stream[concat_ranges(starts, hashes.lengths)] = inverse + _FIRST_WORD
    stream[starts + hashes.lengths] = _END
    return (
        ids,
        counts,
        stream,
        RaggedArray.of_lengths(
            concat_ranges(starts, hashes.lengths + 1), hashes.lengths + 1
        ),
    )


def _write_vocabulary(
    texts: DataFrame, folder: str, shard_rows: int
) -> tuple[int, int, int]:
    """Write each word's id and count, and return the total word count, vocabulary size and shard count."""

    def count_partition(batches: Batches) -> Batches:
        for chunk in _iter_text_chunks(batches):
            hashes, counts = np.unique(word_hashes(chunk).values, return_counts=True)
            yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})

    def write_vocab_shard(shard: tuple[pa.Scalar, ...], words: pa.Table) -> pa.Table:
        # Frequent words get small ids, which pack into fewer bytes.
        words = words.sort_by([("count", "descending"), ("word", "ascending")])
        ids = _FIRST_WORD + shard[0].as_py() + shards * np.arange(len(words))
        _write_ngram_shard(
            folder,
            shard[0].as_py(),
            words["word"].to_numpy().view(np.uint64),
            np.stack([ids, words["count"]]),
        )
        return pa.table({"shard": [shard[0].as_py()]})

    with steps(texts.sparkSession, "words") as step:
        partial_counts = texts.mapInArrow(count_partition, "word long, count long")
        counts = step(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
        word_count, vocab_size = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        if shards := required_shard_count(vocab_size, shard_rows):
            sharded = counts.withColumn(
                "shard", shard_column("word", shards)
            ).repartition(shards, "shard")
            sharded.groupBy("shard").applyInArrow(
                write_vocab_shard, "shard long"
            ).count()
    return word_count, vocab_size, shards


def _make_occurrence_counter(words: ShardedHashTable, order: int):
    """Return a function that emits a count of 1 for the n-gram ending at each token."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in _iter_text_chunks(batches):
            ids, _, stream, positions = _build_token_stream(chunk, words, order)
            ids = ids.astype(count_dtype(ids.max())).take(stream)
            ngrams = [
                ids[positions.values - offset] for offset in reversed(range(order))
            ]
            yield np.stack([*ngrams, np.ones_like(ngrams[0])])

    return count_partition


def _make_lower_order_counter(length: int):
    """Return a function that emits a predecessor count for each n-gram's suffix and continuation counts for its context."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        for _, totals in _iter_shard_totals(batches):
            totals = totals[: length + 1].compress(totals[length] > 0, axis=1)
            ids, counts = totals[:length], totals[length]
            zeros = np.zeros_like(counts)
            yield np.stack([*ids[1:], zeros + 1])
            yield np.stack(
                [*ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
            )

    return count_partition


def _make_totals_packer(length: int):
    def pack_totals(shard: int, totals: np.ndarray) -> pa.Table:
        counts = totals[length]
        block = pack_counts(totals)
        summary = [
            np.count_nonzero(counts),
            counts.sum(),
            *np.bincount(np.minimum(counts, 5), minlength=5)[1:5],
        ]
        column_names = [field.split()[0] for field in _TOTALS.split(",")]
        return pa.table(
            [[value] for value in (shard, block, *map(int, summary))], column_names
        )

    return pack_totals


def _make_shard_writer(folder: str, length: int):
    def write_shards(batches: Batches) -> Batches:
        for shard, totals in _iter_shard_totals(batches):
            _write_ngram_shard(
                folder, shard, hash_rows(totals[:length]), totals[length:]
            )
            yield pa.record_batch({"shard": [shard]})

    return write_shards


def _write_ngram_shard(
    folder: str, shard: int, keys: np.ndarray, fields: np.ndarray
) -> None:
    """Write a shard with dictionary-encoded values, since most n-grams share a few distinct value tuples."""
    codes, unique_hashes = pd.factorize(hash_rows(fields))
    representative_indices = np.empty(len(unique_hashes), np.intp)
    representative_indices[codes] = np.arange(len(codes))
    keys, sort_indices = sort_with_indices(keys)
    codes = codes.astype(np.min_scalar_type(len(unique_hashes)))
    values = (
        fields[:, representative_indices]
        .T.ravel()
        .astype(count_dtype(fields.max(initial=0)))
    )
    write_shard(
        folder,
        shard,
        keys,
        codes=codes[sort_indices],
        values=values,
        **build_bucket_index(keys),
    )


def _lookup_values(
    table: ShardedHashTable, keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of `width` values per distinct key (zeros if not found), and each input key's column index."""
    unique_keys, inverse = distinct_keys(keys)
    values = np.empty((len(unique_keys), width), count_dtype(0))
    found = np.zeros(len(unique_keys), bool)
    for key_range, shard in table.split(unique_keys):
        if len(shard["keys"]):
            rows = find_candidate_rows(shard, unique_keys[key_range])
            found[key_range] = shard["keys"].take(rows) == unique_keys[key_range]
            values = values.astype(
                np.promote_types(values.dtype, shard["values"].dtype), copy=False
            )
            values[key_range] = (
                shard["values"]
                .reshape(-1, width)
                .take(shard["codes"].take(rows), axis=0)
            )
    return np.multiply(values.T, found, order="C"), inverse


def _open(spark: SparkSession, folder: str, shards: int) -> ShardedHashTable:
    return ShardedHashTable(
        distribute_for_mmap(spark, folder) if shards else folder, shards
    )


def _iter_text_chunks(batches: Batches) -> Iterator[pa.Array]:
    return (
        chunk for batch in batches for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
    )


def _iter_shard_totals(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            yield shard.as_py(), unpack_counts(block.as_py())
