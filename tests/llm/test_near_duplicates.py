import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lodgelake.llm import hyperminhash
from lodgelake.llm.arrays import RaggedArray
from lodgelake.llm.linking import BlockSize
from lodgelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, generate_words, shingles_of


def brute_force_deduplicate(texts):
    shingle_sets, roots = [shingles_of(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def make_edge_case_texts():
    """Build near-threshold duplicates, a transitive chain, texts sharing only one passage, and very short texts."""
    rng = random.Random(5)
    base = generate_words(1, 90)
    chain = generate_words(2, 200)
    passage = generate_words(3, 60)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [replace_random_words(base, rng.randrange(6)) for _ in range(150)]
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [
        passage + generate_words(100 + n, rng.randrange(5, 40)) for n in range(120)
    ]
    texts += [
        generate_words(4, 7),
        generate_words(4, 8),
        generate_words(5, 10),
        generate_words(5, 13),
        ["a"],
        ["A"],
        ["a", "b"],
        [],
        [],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def make_sketch_pairs(num_shared, num_exclusive, count=300):
    hashes = np.random.default_rng(7).integers(
        0, 2**64, (count, num_shared + 2 * num_exclusive), np.uint64
    )
    sides = np.sort(hashes[:, : num_shared + num_exclusive]), np.sort(
        hashes[:, num_exclusive:]
    )
    sizes = np.full(count, num_shared + num_exclusive)
    return (
        *(
            hyperminhash.sketch(RaggedArray.of_lengths(side.ravel(), sizes), 160)
            for side in sides
        ),
        sizes,
        sizes,
    )


@pytest.mark.parametrize("private", [1, 20, 1000])
def test_pairs_at_threshold_have_unbiased_jaccard_estimates_and_share_lsh_bands(
    private,
):
    left, right, *sizes = make_sketch_pairs(6 * private, private)
    assert hyperminhash.estimate_jaccard(left, right, *sizes).mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert hyperminhash.may_reach_threshold(0.75, left, right, *sizes).all()
    band_matches = hyperminhash.band_keys(left, 40) == hyperminhash.band_keys(right, 40)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.75**4, abs=0.03
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, *sizes = make_sketch_pairs(0, 800, count=6000)
    collisions = np.count_nonzero((left == right) & (left != 0))
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(*sizes, 160).sum(), rel=0.2
    )
    assert not hyperminhash.may_reach_threshold(0.75, left, right, *sizes).any()


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_groups_match_brute_force_with_and_without_oversized_buckets(spark, block_rows):
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), block=BlockSize(rows=block_rows)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_deduplicate(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = " ".join(generate_words(8, 200_000))
    short_text = " ".join(generate_words(9, 30))
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (6, short_text),
        (None, short_text),
        (8, "one"),
    ]
    dropped_rows = [
        (5, long_text + " more"),
        (6, short_text),
        (7, short_text.upper()),
        (7, "other"),
        (9, "other"),
        (8, "two"),
    ]
    colliding_columns = ("id", "row", "place", "group", "root", "kept")
    docs_df = documents(spark, retained_rows + dropped_rows).withColumns(
        {name: lit(name) for name in colliding_columns}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *colliding_columns) for row in retained_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
