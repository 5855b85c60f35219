"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Each distinct word in the corpus is encoded once, by a fold over its bytes that applies merges in rank order, looking
up ranks in a map literal. The encoded words are written to shared scratch space as sorted hash arrays. Tasks assemble
each text's token ids from those, so texts are never shuffled. Decoding concatenates the bytes of each token.
"""

import base64
import json
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_min,
    array_position,
    array_repeat,
    ceil,
    col,
    concat,
    crc32,
    element_at,
    from_json,
    get,
    lit,
    log2,
    ltrim,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from lodgelake.functions.columns import column
from lodgelake.llm.arrays import RaggedArray
from lodgelake.llm.hash_arrays import (
    ShardedHashTable,
    distribute_for_mmap,
    shard_column,
    write_shard,
)
from lodgelake.llm.tasks import chunk_texts, steps, text_or_empty, with_computed
from lodgelake.llm.word_splitting import Splitter, split_standard
from lodgelake.sources.scratch import create_scratch_folder

_CHUNK_BYTES = 2 << 20
# Must match the seed of Spark's xxhash64.
_HASH_SEED = 42
_PART_BYTES = 32
# Number of adjacent chunk boundaries removed in each pass when one is invalid. The second-to-last covers any word.
_BACKTRACK_SIZES = [1, *(16**power for power in range(8)), 1]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary, in which a token's rank is its id, and a pre-tokenizer that splits texts into words.

    Ranks follow training order, so a token ranks after the two tokens it was merged from.
    """

    ranks: dict[bytes, int]
    split: Splitter = split_standard

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str | Path, split: Splitter = split_standard) -> Self:
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines}, split)

    def word_ids(self, word: Column) -> Column:
        """Return the token ids of a binary word. A word in the vocabulary maps to its own token, bypassing merges."""

        def encode_word(rank_table: Column) -> Column:
            def get_rank(token: Column) -> Column:
                return try_element_at(
                    rank_table[pmod(crc32(token), num_buckets).cast("int")], token
                )

            merged_ids = transform(_merge_in_chunks(F.hex(word), get_rank), get_rank)
            return _let(
                get_rank(F.hex(word)),
                lambda rank: when(rank.isNull(), merged_ids).otherwise(array(rank)),
            )

        # Spark map lookups are linear scans, so the literal is an array of small maps, one per hash bucket.
        num_buckets = len(self.ranks) // 4
        buckets = [{} for _ in range(num_buckets)]
        for token, token_rank in self.ranks.items():
            token_hex = token.hex().upper()
            buckets[zlib.crc32(token_hex.encode()) % num_buckets][
                token_hex
            ] = token_rank
        return _let(_large_literal(buckets, "array<map<string, int>>"), encode_word)

    def decoded(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        # array_join only accepts strings, but copies their bytes unchanged, even when a token is a partial character.
        vocab = _large_literal(tokens_by_id, "array<binary>").cast("array<string>")

        def concat_tokens(tokens: Column) -> Column:
            has_nulls = array_contains(tokens, "").isNull()
            return when(~has_nulls, array_join(tokens, "").cast("binary"))

        return _let(
            transform(token_ids, lambda token_id: get(vocab, token_id)), concat_tokens
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    shard_rows: int = 1 << 19,
) -> DataFrame:
    """Add or replace the `token_ids` column with the encoding of each full text. Special tokens are not recognized.

    Null or empty text yields an empty array. Among equal pairs in a word, the leftmost is merged first. All rows are
    preserved, including duplicates. Each task writes about `shard_rows` encoded words.
    """
    table = _encode_words(
        docs.select(text_or_empty(text_col).alias("text")), tokenizer, shard_rows
    )
    split = tokenizer.split

    def encode_batch(texts: pa.Array):
        words = split(texts)
        dict_array = words.flatten().dictionary_encode()
        token_ids = _lookup_token_ids(table, dict_array.dictionary.to_pylist()).take(
            dict_array.indices.to_numpy()
        )
        return [
            RaggedArray(
                token_ids.values, token_ids.offsets[words.offsets.to_numpy()]
            ).to_arrow()
        ]

    return with_computed(
        docs,
        text_or_empty(text_col),
        encode_batch,
        "token_ids array<int>",
        _CHUNK_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the binary column `decoded`. It is null if the id array is null or contains a null or unknown id."""
    return df.withColumn("decoded", tokenizer.decoded(column(ids_col)))


def _merge_in_chunks(word_hex: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Return the same tokens as `_merged`, in time roughly linear rather than quadratic in the word length.

    The word is split into short chunks that are merged independently. A chunk boundary is valid if merging only the
    bytes of its two adjacent tokens reproduces those tokens. If all boundaries are valid, no merge of the full word
    crosses one. Invalid boundaries are removed and the combined chunks are merged again until all boundaries are valid.
    Most words fit in a single chunk and have no boundaries.

    The fold state is a string with spaces between chunks, commas between tokens, and a `?` in each unmerged chunk.
    """

    def tokenize_chunk(chunk: Column) -> Column:
        chunk_hex = replace(replace(chunk, lit("?")), lit(","))
        return when(chunk.contains("?"), _merged(chunk_hex, get_rank)).otherwise(
            F.split(chunk, ",")
        )

    def is_stable_pair(pair: Column) -> Column:
        return pair[0].isNull() | (_merged(array_join(pair, ""), get_rank) == pair)

    def remove_invalid_boundaries(chunks: Column, group_size: Column) -> Column:
        def is_valid_boundary(chunk: Column, i: Column) -> Column:
            return _let(
                array(element_at(get(chunks, i - 1), -1), chunk[0]), is_stable_pair
            )

        def all_valid_per_group(boundary_valid: Column) -> Column:
            starts = sequence(lit(1), size(boundary_valid), group_size)
            return transform(
                starts,
                lambda start: array_min(F.slice(boundary_valid, start, group_size)),
            )

        def serialize_state(is_valid: Column) -> Column:
            def serialize_chunk(chunk: Column, i: Column) -> Column:
                return concat(
                    when(is_valid[(i / group_size).cast("int")], " ").otherwise("?"),
                    array_join(chunk, ","),
                )

            return ltrim(array_join(transform(chunks, serialize_chunk), ""))

        return _let(
            _let(transform(chunks, is_valid_boundary), all_valid_per_group),
            serialize_state,
        )

    def run_merge_pass(state: Column, group_size: Column) -> Column:
        chunks = transform(F.split(state, " "), tokenize_chunk)
        return when(
            state.contains("?"),
            _let(chunks, lambda x: remove_invalid_boundaries(x, group_size)),
        ).otherwise(state)

    initial_state = rtrim(regexp_replace(word_hex, f".{{1,{2 * _PART_BYTES}}}", "?$0 "))
    tokens = F.split(
        aggregate(lit(_BACKTRACK_SIZES), initial_state, run_merge_pass), "[ ,]"
    )
    return when(
        octet_length(word_hex) <= 2 * _PART_BYTES, _merged(word_hex, get_rank)
    ).otherwise(tokens)


def _merged(word_hex: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Apply BPE merges until none remain and return the tokens. The word and its tokens are hex-encoded.

    The fold state holds `spelled`, the tokens with a space on either side of each, and `pair`, the lowest-ranked
    adjacent pair or null. Each step merges every occurrence of that pair from left to right, so a run of a million
    identical bytes takes only a few steps. A fold cannot exit early, so steps run in batches of 1, 2, 4 and so on, and
    batches after the last merge are skipped.
    """
    space = lit(" ")

    def build_state(serialized: Column) -> Column:
        def find_min_rank_pair(tokens: Column) -> Column:
            pairs = transform(
                tokens, lambda token, i: concat(token, get(tokens, i + 1))
            )
            right_index = _let(
                transform(pairs, get_rank),
                lambda ranks: array_position(ranks, array_min(ranks)),
            )
            return _let(
                right_index.cast("int"),
                lambda i: concat(space, tokens[i - 1], space, space, tokens[i], space),
            )

        return struct(serialized, _let(_pieces(serialized), find_min_rank_pair)).cast(
            "struct<spelled: string, pair: string>"
        )

    def merge_pair(state: Column, _: Column) -> Column:
        merged = replace(
            state["spelled"], state["pair"], replace(state["pair"], lit("  "))
        )
        return when(state["pair"].isNull(), state).otherwise(_let(merged, build_state))

    def run_merge_batch(state: Column, exponent: Column) -> Column:
        iterations = array_repeat(lit(0), F.pow(2, exponent).cast("int"))
        return when(state["pair"].isNull(), state).otherwise(
            aggregate(iterations, state, merge_pair)
        )

    byte_tokens = regexp_replace(word_hex, "..", " $0 ")
    exponents = sequence(lit(0), ceil(log2(octet_length(word_hex) / 2)))
    return aggregate(
        exponents,
        _let(byte_tokens, build_state),
        run_merge_batch,
        lambda state: _pieces(state["spelled"]),
    )


def _pieces(serialized: Column) -> Column:
    return F.split(replace(trim(serialized), lit("  "), lit(" ")), " ")


def _encode_words(
    texts: DataFrame, tokenizer: Tokenizer, shard_rows: int
) -> ShardedHashTable:
    """Build a lookup table of token ids for each distinct word, keyed by hash. A checksum resolves hash collisions."""
    spark, split = texts.sparkSession, tokenizer.split
    folder = create_scratch_folder(spark, "encoded-words")

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_per_chunk = [
                split(chunk).flatten().unique()
                for chunk in chunk_texts(batch["text"], _CHUNK_BYTES // 4)
            ]
            yield pa.record_batch(
                {"word": pa.chunked_array(words_per_chunk, pa.binary()).unique()}
            )

    def sort_and_write_shard(
        group_key: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        ids = RaggedArray.from_arrow(table["ids"]).take(order)
        checksums = table["check"].to_numpy()[order].astype(np.uint32)
        write_shard(
            folder,
            group_key[0].as_py(),
            keys[order],
            checks=checksums,
            ids=ids.values,
            offsets=ids.offsets,
        )
        return pa.table({"shard": [group_key[0].as_py()]})

    with steps(spark, "words") as step:
        words = step(texts.mapInArrow(extract_distinct_words, "word binary").distinct())
        num_words = words.count()
        if not (num_shards := math.ceil(num_words / shard_rows)):
            return ShardedHashTable(folder, 0)
        # Merging costs far more than reading a word, so use many more partitions than the data size would suggest.
        encoded = words.repartition(math.ceil(8 * num_words / shard_rows)).select(
            xxhash64("word").alias("key"),
            crc32("word").alias("check"),
            tokenizer.word_ids(col("word")).alias("ids"),
        )
        sharded = encoded.withColumn(
            "shard", shard_column("key", num_shards)
        ).repartition(num_shards, "shard")
        sharded.groupBy("shard").applyInArrow(
            sort_and_write_shard, "shard long"
        ).count()
    return ShardedHashTable(distribute_for_mmap(spark, folder), num_shards)


def _lookup_token_ids(table: ShardedHashTable, words: list[bytes]) -> RaggedArray:
    """Return the stored token ids of each word, in input order."""
    keys = np.array(
        [xxhash.xxh64_intdigest(word, _HASH_SEED) for word in words], np.uint64
    )
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    indices = [np.empty(0, np.intp)]
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for matched_indices, rows, shard in table.find(keys):
        while (
            is_collision := shard["checks"][rows] != checksums[matched_indices]
        ).any():
            rows = rows + is_collision
        matched_ids = RaggedArray(shard["ids"], shard["offsets"]).take(rows)
        indices.append(matched_indices)
        ids.append(matched_ids.values)
        lengths.append(matched_ids.lengths)
    if sum(map(len, indices)) < len(words):
        raise LookupError("the texts changed after their words were encoded")
    return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths)).take(
        np.argsort(np.concatenate(indices))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal from a single JSON string, which Spark parses once during constant folding."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)
