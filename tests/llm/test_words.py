import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelake.llm.tasks import chunk_texts, rebatch_by_key
from lodgelake.llm.words import intersection_size, shingle_sets, word_hashes
from tests.llm.corpus import shingles_of, tokenize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0\xa0 \t\n\x0b\x0c\r\x1c", max_size=60), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(texts, pa.string()))
    assert hashes.lengths.tolist() == [len(tokenize(text)) for text in texts]
    words = [word for text in texts for word in tokenize(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=12).map(" ".join),
        min_size=2,
        max_size=2,
    ),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_intersection_match_python_sets(texts, width):
    actual, (expected_left, expected_right) = shingle_sets(pa.array(texts), width), (
        shingles_of(text, width) for text in texts
    )
    assert actual.lengths.tolist() == [len(expected_left), len(expected_right)]
    assert intersection_size(actual[0], actual[1]) == len(
        expected_left & expected_right
    )


def test_long_word_hashes_depend_on_full_content_and_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "x" * 5000 + "y",
        "x" * 5000 + "z",
        "y" + "x" * 5000,
    ]
    assert len(set(word_hashes(pa.array(words)).values)) == len(words)


def test_chunking_does_not_split_texts():
    texts = pa.array(["", "a" * 50, "b", "", "c" * 7, "d" * 7])
    assert [
        text for chunk in chunk_texts(texts, 10) for text in chunk.to_pylist()
    ] == texts.to_pylist()


def test_rebatch_preserves_groups_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": np.array(keys, int)})
        for keys in ([1, 1], [], [1, 2], [2, 2], [3, 4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, ["key"])] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4],
    ]
