import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelake.llm.arrays import distinct_keys, sort_with_indices
from lodgelake.llm.hash_arrays import build_bucket_index, find_candidate_rows

# Mix keys from the full uint64 range with clusters at both ends that differ only in their low bits.
KEY_STRATEGY = (
    st.integers(0, 2**64 - 1) | st.integers(0, 70) | st.integers(2**64 - 70, 2**64 - 1)
)


@settings(database=None, deadline=None)
@given(st.lists(KEY_STRATEGY, max_size=200))
def test_sort_with_indices_matches_stable_argsort(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.uint64))
    assert sorted_keys.tolist() == sorted(keys)
    assert indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@settings(database=None, deadline=None)
@given(st.lists(KEY_STRATEGY, max_size=200), st.sampled_from([0, 2**30, 2**63 - 3]))
def test_leading_sort_key_takes_precedence_at_any_bit_width(keys, offset):
    leading_keys = [offset + key % 3 for key in keys]
    sorted_keys, indices = sort_with_indices(
        np.array(keys, np.uint64), np.array(leading_keys, np.int64)
    )
    assert indices.tolist() == sorted(
        range(len(keys)), key=lambda i: (leading_keys[i], keys[i])
    )
    assert sorted_keys.tolist() == [keys[i] for i in indices]


@settings(database=None, deadline=None)
@given(st.lists(KEY_STRATEGY, max_size=200))
def test_distinct_keys_and_inverse_indices_reconstruct_input(keys):
    unique_keys, inverse = distinct_keys(np.array(keys, np.uint64))
    assert (unique_keys.tolist(), unique_keys[inverse].tolist()) == (
        sorted(set(keys)),
        keys,
    )


@settings(database=None, deadline=None)
@given(
    st.sets(KEY_STRATEGY, min_size=1, max_size=200),
    st.lists(KEY_STRATEGY),
    st.booleans(),
)
def test_lookup_matches_only_stored_keys_with_or_without_bucket_index(
    stored_keys, extra_keys, use_index
):
    keys = np.array(sorted(stored_keys), np.uint64)
    lookup_keys = np.array([*stored_keys, *extra_keys], np.uint64)
    row_indices = find_candidate_rows(
        {"keys": keys} | (build_bucket_index(keys) if use_index else {}), lookup_keys
    )
    assert (keys[row_indices] == lookup_keys).tolist() == [
        key in stored_keys for key in lookup_keys.tolist()
    ]


def test_index_finds_all_keys_and_stays_small_with_skewed_bucket():
    uniform_keys = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    keys = np.union1d(uniform_keys, np.arange(2**63, 2**63 + 5000, dtype=np.uint64))
    index = build_bucket_index(keys)
    assert np.array_equal(
        find_candidate_rows({"keys": keys} | index, keys), np.arange(105_000)
    )
    assert index["bucket_starts"].nbytes < keys.nbytes / 20
