import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lodgelake.llm.decontamination import (
    ContainmentRule,
    ItemIndex,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import documents, generate_words, shingles_of


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [4000, 1 << 20])
def test_find_leaks_matches_brute_force_across_item_and_document_sizes(
    spark, block_bytes
):
    rng = random.Random(2)
    items = [generate_words(n, rng.choice([5, 6, 8, 14, 40, 150])) for n in range(40)]
    docs = []
    for n in range(150):
        words, item = generate_words(
            100 + n, rng.choice([0, 10, 300, 5000])
        ), rng.choice(items)
        offset = rng.randint(0, len(words))
        docs.append(
            " ".join(
                words[:offset]
                + item[: round(len(item) * rng.uniform(0.7, 1.1))]
                + words[offset:]
            )
        )
    items = [" ".join(item).upper() for item in items]
    item_shingles = [shingles_of(item) for item in items]
    expected = [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in enumerate(map(shingles_of, docs))
        for item_id, item in enumerate(item_shingles)
        if 4 * len(item & doc) >= 3 * len(item)
    ]
    leaks_df = find_leaks(
        documents(spark, docs), benchmark(spark, items), block_bytes=block_bytes
    )
    assert (
        50 < len(expected) < 150 and sorted(map(tuple, leaks_df.collect())) == expected
    )


def test_containment_threshold_is_inclusive():
    item = generate_words(1, 8)
    index = ItemIndex(
        pa.table({"item_id": [7], "text": [" ".join(item)]}), ContainmentRule()
    )
    assert index.leaks(pa.array([" ".join(item[:7]), " ".join(item[:6])])) == [
        [(7, 4, 3)],
        [],
    ]


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    signature_bits = ContainmentRule().signature_bits
    assert signature_bits(6, 14) > signature_bits(6, 8) and signature_bits(
        3, 14
    ) > signature_bits(6, 14)


def test_handles_edge_case_rows_and_column_collisions(spark):
    item = " ".join(generate_words(1, 12))
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, "short one")]
    )
    clean_rows = [(1, None), (2, ""), (3, "a short one inside other words")]
    contaminated_rows = [
        (4, " ".join([*generate_words(2, 300_000), item])),
        (None, "Short one"),
        (5, item),
        (5, item),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows).withColumns(
        {name: lit(0) for name in ("leaks", "item_id", "row")}
    )
    assert [row[:2] for row in find_leaks(docs_df, benchmark_df).collect()] == [
        (4, 1),
        (None, None),
        (5, 1),
        (5, 1),
    ]
    assert drop_contaminated(docs_df, benchmark_df, block_bytes=90).collect() == [
        (*row, 0, 0, 0) for row in clean_rows
    ]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, ["a b c"])
    benchmark_df = benchmark(spark, ["a b c"])
    assert (
        find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
        and find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    )
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
