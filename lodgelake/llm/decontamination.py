"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

As in Zhu et al., "LSH Ensemble" (2016), containment is converted to Jaccard similarity using set sizes. Items and
documents are both partitioned by size, in powers of two. A short item inside a long document has a very low Jaccard
similarity, so each pair of partitions gets its own signature length: the shortest at which a pair at the threshold
matches in some bucket with high probability. Signatures use one-permutation MinHash, with one bucket per band.
Each candidate pair is then verified by counting the item's shingles in the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from lodgelake.functions.columns import column
from lodgelake.llm.arrays import RaggedArray, concat_ranges, run_start_mask
from lodgelake.llm.tasks import chunk_texts, text_or_empty, with_computed
from lodgelake.llm.words import threshold_to_fraction, intersection_size, shingle_sets
from lodgelake.sources.scratch import materialize

_HASH_BITS, _SCREEN_BITS = 64, 22
_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, item_shingles: bigint, shared_shingles: bigint>>"


@dataclass(frozen=True)
class ContainmentRule:
    """Defines a leak: a document that contains at least a `threshold` fraction of an item's shingles.

    A shingle is `shingle_words` consecutive words. A shorter item forms a single shingle, which only matches a document
    of exactly those words. `miss` is the maximum false negative probability for a leak exactly at the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss: float = 1e-9

    def signature_bits(self, item_partition: int, doc_partition: int) -> int:
        """Return log2 of the signature length for a pair of partitions. Partition p holds sizes below 2 ** p."""
        min_overlap = math.ceil(
            threshold_to_fraction(self.threshold) * 2 ** (item_partition - 1)
        )
        jaccard = min_overlap / (2**item_partition + 2**doc_partition - min_overlap)
        # A shared shingle is missed if the union has a smaller hash in its bucket. A false negative must miss them all.
        shingle_miss_prob = self.miss ** (1 / min_overlap)
        num_buckets = min_overlap / jaccard / 2 / shingle_miss_prob
        return min(max(math.ceil(math.log2(num_buckets)), 1), _HASH_BITS)


class ItemIndex:
    """Index over a block of items: their shingle sets and, per size partition, MinHash signatures of every length."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        chunks = [
            shingle_sets(texts, rule.shingle_words)
            for texts in chunk_texts(items["text"].combine_chunks(), 1 << 20)
        ]
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.sets = RaggedArray.of_lengths(
            np.concatenate([chunk.values for chunk in chunks]), lengths
        )
        self.screen = np.zeros(1 << _SCREEN_BITS, bool)
        self.screen[_prefilter_slots(self.sets.values)] = True

        item_rows = self.sets.owners
        xors = _adjacent_hash_xor(self.sets)
        partition_ids = _size_partition(lengths)[item_rows]
        self.partitions = {}
        for partition in np.unique(partition_ids).tolist():
            indices = np.flatnonzero(partition_ids == partition)
            indices = indices[np.argsort(self.sets.values[indices])]
            self.partitions[partition] = (
                self.sets.values[indices],
                xors[indices],
                item_rows[indices],
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaked items in each text as (item id, item shingle count, shared shingle count) tuples."""
        docs = shingle_sets(texts, self.rule.shingle_words)
        threshold = threshold_to_fraction(self.rule.threshold)
        leaks_by_doc = [[] for _ in range(len(docs))]
        for doc_row, item_row in self.candidates(docs):
            item_size = len(self.sets[item_row])
            overlap = intersection_size(docs[doc_row], self.sets[item_row])
            if overlap >= threshold * item_size:
                leaks_by_doc[doc_row].append((self.ids[item_row], item_size, overlap))
        return leaks_by_doc

    def candidates(self, docs: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield (document row, item row) pairs whose signatures match in at least one bucket."""
        # Before searching, use the bitmap prefilter to discard hashes that cannot occur in any item.
        hits = np.flatnonzero(self.screen.take(_prefilter_slots(docs.values)))
        hashes = docs.values[hits]
        xors = _adjacent_hash_xor(docs)[hits]
        doc_rows = np.searchsorted(docs.offsets, hits, "right") - 1
        doc_partitions, inverse = np.unique(
            _size_partition(docs.lengths)[doc_rows], return_inverse=True
        )
        for item_partition, (
            item_hashes,
            item_xors,
            item_rows,
        ) in self.partitions.items():
            partition_shifts = [
                _HASH_BITS - self.rule.signature_bits(item_partition, p)
                for p in doc_partitions.tolist()
            ]
            shifts = np.array(partition_shifts, np.uint64)[inverse]
            minhash_indices = np.flatnonzero(xors >> shifts)
            starts = np.searchsorted(item_hashes, hashes[minhash_indices])
            counts = (
                np.searchsorted(item_hashes, hashes[minhash_indices], "right") - starts
            )
            doc_matches = np.repeat(minhash_indices, counts)
            item_matches = concat_ranges(starts, counts)
            is_item_minhash = item_xors[item_matches] >> shifts[doc_matches] != 0
            pairs = np.unique(
                doc_rows[doc_matches[is_item_minhash]] * len(self.ids)
                + item_rows[item_matches[is_item_minhash]]
            )
            yield from (divmod(pair, len(self.ids)) for pair in pairs.tolist())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document row and leaked benchmark item.

    The output columns are `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.

    `items` must have an integer `item_id` column and a `text` column. Items are broadcast in blocks of about
    `block_bytes` of text. Documents are scanned once per block and never shuffled. Texts that are null or have no
    words never match. Null ids are passed through, items are deduplicated, and duplicate documents are each reported.
    Other columns are ignored.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    empty_result = texts.limit(0).withColumn(
        "leaks", lit(None).cast(_LEAKS_SCHEMA.removeprefix("leaks "))
    )
    block_results = [
        _search_index(texts, index)
        for index in _build_indexes(items, rule, block_bytes)
    ]
    results = reduce(DataFrame.union, block_results, empty_result)
    # Pass the generator an expression so that Spark does not infer a filter that would run the search twice.
    leaks = results.select("doc_id", inline(coalesce("leaks", array())))
    return leaks.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with all columns unchanged."""
    clean_docs = docs.select(struct("*").alias("row"))
    for block_id, index in enumerate(_build_indexes(items, rule, block_bytes)):
        # Materialize between blocks so that a task does not hold several indexes in memory.
        clean_docs = (
            materialize(clean_docs, "decontaminated") if block_id else clean_docs
        )
        texts = clean_docs.withColumn("text", coalesce(col("row")[text_col], lit("")))
        clean_docs = _search_index(texts, index).where(size("leaks") == 0).select("row")
    return clean_docs.select("row.*")


def _search_index(texts: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    return with_computed(
        texts,
        col("text"),
        lambda chunk: [broadcast_index.value.leaks(chunk)],
        _LEAKS_SCHEMA,
    )


def _build_indexes(
    items: DataFrame, rule: ContainmentRule, block_bytes: int
) -> Iterator[ItemIndex]:
    distinct_items = items.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    ).distinct()
    return (
        ItemIndex(block.toArrow(), rule)
        for block in _split_into_blocks(distinct_items, block_bytes)
    )


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition items until each block's measured size fits in `block_bytes` or it has one item."""
    num_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    if num_items == 1 or (num_items and total_bytes <= block_bytes):
        yield items
    elif num_items:
        num_blocks = math.ceil(1.1 * total_bytes / block_bytes)
        block_id = pmod(
            xxhash64(lit(depth), "item_id", "text"), min(num_blocks, num_items)
        )
        for i in range(min(num_blocks, num_items)):
            yield from _split_into_blocks(
                items.where(block_id == i), block_bytes, depth + 1
            )


def _size_partition(sizes: np.ndarray) -> np.ndarray:
    """Return the partition of each size, defined as its bit length."""
    return np.frexp(sizes)[1]


def _adjacent_hash_xor(hash_sets: RaggedArray) -> np.ndarray:
    """XOR each sorted hash with its predecessor. The result for the first hash of each set has all bits set.

    A hash's bucket is its leading bits, so it is the bucket minimum if and only if its XOR has one of those bits set.
    This single array therefore encodes a set's signatures of every length.
    """
    xors = hash_sets.values ^ np.roll(hash_sets.values, 1)
    xors[run_start_mask(hash_sets.owners)] = np.iinfo(np.uint64).max
    return xors


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_HASH_BITS - _SCREEN_BITS)).view(np.int64)
