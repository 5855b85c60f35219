import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lodgelake.llm import ngram_model, queries
from lodgelake.llm.count_blocks import CountShuffle, pack_counts, unpack_counts
from lodgelake.llm.hash_arrays import ShardedHashTable, distribute_for_mmap
from lodgelake.llm.ngram_model import NgramModel, score_texts, train_ngram_model
from tests.llm.corpus import collect_by_id, documents, tokenize

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, self.discounts[length] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_texts(seed, count):
    rng = random.Random(seed)
    lengths = (rng.randrange(30) for _ in range(count))
    return [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(length))
        for length in lengths
    ]


TRAINING_TEXTS = [*generate_texts(1, 200), None, "", "W1 w1\tw1", "W1 w1\tw1"]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return train_ngram_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path_factory.mktemp("model"))
    )


@pytest.mark.parametrize(
    ("order", "shard_rows"), [(1, 10**6), (3, 10**6), (4, 500), (2, 100)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, order, shard_rows
):
    training_texts = (
        TRAINING_TEXTS
        if shard_rows > 100
        else [" ".join(map(str, range(n, n + 60))) for n in (0, 30, 70)]
    )
    train_ngram_model(
        documents(spark, training_texts),
        str(tmp_path),
        order=order,
        shard_rows=shard_rows,
        fan_out=2,
    )
    texts = training_texts + generate_texts(2, 40)
    reference_model = ReferenceKneserNeyModel(training_texts, order)
    scored_rows = (
        score_texts(documents(spark, texts), NgramModel.load(spark, str(tmp_path)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_model.score(text) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w1"), ("w2", "unseen"), ("unseen", "w2")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference_model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.followers[()], "unseen"]
    ) == pytest.approx(1)


def test_computes_token_counts_and_unigram_baseline(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize(text), END]
    )
    row = score_texts(documents(spark, ["W1 unseen end"]), model).first()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.tokens, model.distinct_tokens, row.n_tokens, row.n_known) == (
        counts.total(),
        len(counts),
        4,
        2,
    )
    assert row.base_score == pytest.approx(
        sum(
            math.log10((n + 0.1) / smoothed_total)
            for n in (counts["w1"], 0, 0, counts[END])
        )
    )
    assert row.perplexity == pytest.approx(10 ** (-row.score / 4))


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = documents(spark, [None, "", (None, "w1 w2 " * 500_000)]).withColumns(
        {"score": lit("x"), "id": lit(1)}
    )
    rows_by_id = collect_by_id(score_texts(docs_df, model))
    assert (
        rows_by_id[0].score
        == rows_by_id[1].score
        == pytest.approx(ReferenceKneserNeyModel(TRAINING_TEXTS, 3).score(""))
    )
    assert (rows_by_id[0].n_tokens, rows_by_id[None].n_known, rows_by_id[None].id) == (
        1,
        1_000_001,
        1,
    )
    assert score_texts(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("training", [[], [None]])
def test_trains_on_corpus_without_words(spark, tmp_path, training):
    model = train_ngram_model(documents(spark, training), str(tmp_path))
    row = score_texts(documents(spark, ["a b"]), model).first()
    assert (row.n_known, row.score) == (
        len(training),
        pytest.approx(ReferenceKneserNeyModel(training, 3).score("a b")),
    )


def test_does_not_overwrite_saved_model(spark, model):
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, ["a"]), model.folder)


def test_scoring_deduplicates_lookups_for_repeated_ngrams(spark, model, monkeypatch):
    read_sizes = []
    original_map = ShardedHashTable._map

    class ReadCountingArray(np.ndarray):
        def take(self, indices):
            read_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    def map_with_read_counting(table, shard_index):
        shard = original_map(table, shard_index)
        return shard | {"codes": shard["codes"].view(ReadCountingArray)}

    def count_rows_read(text):
        read_sizes.clear()
        score_batch(pa.array([text]))
        return sum(read_sizes)

    monkeypatch.setattr(ShardedHashTable, "_map", map_with_read_counting)
    monkeypatch.setattr(
        ngram_model, "with_computed", lambda docs, texts, compute, *_: compute
    )
    score_batch = score_texts(documents(spark, []), model)
    assert count_rows_read("w1 w2 " * 1000) == count_rows_read("w1 w2 " * 3) > 0


def test_every_saved_shard_has_bucket_index(spark, model):
    shard_counts = {"words": model.word_shards} | {
        f"{n}-grams": order.shards for n, order in enumerate(model.orders, 1)
    }
    for name, num_shards in shard_counts.items():
        table = ShardedHashTable(
            distribute_for_mmap(spark, f"{model.folder}/{name}"), num_shards
        )
        assert num_shards and all(
            "bucket_starts" in table._map(shard_index)
            for shard_index in range(num_shards)
        )


def test_pack_counts_round_trip():
    counts = np.array([[5, 5, 2**40], [0, 2**62, 255], [0, 0, 0], [256, 1, 1]])
    assert np.array_equal(unpack_counts(pack_counts(counts)), counts)


@pytest.mark.parametrize("word", [9, 2**40])
def test_int32_partial_counts_sum_without_overflow(word):
    int32_counts = np.array([[5, 7], [2**31 - 1, 1], [0, 2]], np.int32)
    blocks = pa.table(
        {
            "block": [
                pack_counts(int32_counts),
                pack_counts(np.array([[word], [4]])),
                pack_counts(int32_counts),
                pack_counts(int32_counts[:2]),
            ]
        }
    )
    shuffle = CountShuffle(words=1, shards=1, amounts=2)
    assert shuffle._totals(blocks).tolist() == [
        [5, 7, word],
        [3 * (2**31 - 1), 3, 4],
        [0, 4, 0],
    ]
    assert shuffle._totals(blocks[2:]).tolist() == [
        [5, 7],
        [2 * (2**31 - 1), 2],
        [0, 2],
    ]


def test_lookup_handles_empty_shards_and_mixed_integer_widths(spark, tmp_path):
    for shard_index, (keys, counts) in enumerate(
        [([1], [7]), ([], []), ([2**64 - 1], [2**40])]
    ):
        ngram_model._write_ngram_shard(
            str(tmp_path),
            shard_index,
            np.array(keys, np.uint64),
            np.array([counts], np.int64),
        )
    lookup_keys = np.array([2**64 - 1, 2**63, 1, 0, 1], np.uint64)
    values, inverse_indices = ngram_model._lookup_values(
        ShardedHashTable(distribute_for_mmap(spark, str(tmp_path)), 3), lookup_keys, 1
    )
    assert values[0, inverse_indices].tolist() == [2**40, 0, 7, 0, 7]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, folders):
    held_out_df = queries.document_perplexities(spark, folders["medium"]).where(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
