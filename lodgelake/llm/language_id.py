"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Spark draws a bounded
sample of labelled texts, a single task fits the model with SGD, and inference runs on full texts across all tasks.
"""

import pickle
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    struct,
    xxhash64,
)

from lodgelake.functions.columns import column
from lodgelake.llm.arrays import RaggedArray
from lodgelake.llm.tasks import release_memory, text_or_empty, with_computed

UNDETERMINED = "und"

_SUBWORD_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of subwords sampled across the full length of each training text. This bounds the sample's size in bytes.
_SUBWORD_SAMPLE_SIZE = 512
# Each text also provides a contiguous excerpt, with one of these lengths in subwords, to calibrate short-text scores.
_EXCERPT_LENGTHS = (16, 32, 64, 128, 256)
_BATCH_ROWS, _LEAST_STEPS = 32, 400
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model. Its size is fixed by the number of languages and hash buckets.

    Averaging and the output layer are both linear, so `logits` holds each subword's embedding already multiplied
    by that layer. `seen` marks the subwords that occurred in each language.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's predicted language, its calibrated probability, and whether it is rejected."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        subwords = hash_subwords(texts)
        logits = self.mean_logits(subwords)
        best = logits.argmax(axis=1)
        has_letters = subwords.lengths > 0
        scores = self.probabilities(logits, subwords.lengths).max(axis=1) * has_letters
        accepted = (
            has_letters
            & (scores >= self.min_score)
            & (self.familiarity(subwords, best) >= self.min_familiarity)
        )
        return (
            [
                self.languages[i] if valid else UNDETERMINED
                for i, valid in zip(best, has_letters)
            ],
            scores,
            ~accepted,
        )

    def mean_logits(self, subwords: RaggedArray) -> np.ndarray:
        """Return the logits of each text's mean embedding."""
        sums = [
            subwords.sums(language_logits.take(subwords.values), np.float64)
            for language_logits in self.logits
        ]
        return np.column_stack(sums) / np.maximum(subwords.lengths, 1)[:, None]

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Apply a softmax whose temperature decreases with subword count, since short texts are less reliable."""
        scale = (
            self.sharpness
            * (subword_counts + 1)
            / (subword_counts + 1 + self.half_evidence)
        )
        return _softmax(logits * scale[:, None])

    def familiarity(
        self, subwords: RaggedArray, language_indices: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each text's subwords seen in the training data for the given language."""
        flat_indices = (
            np.repeat(language_indices << _BUCKET_BITS, subwords.lengths)
            + subwords.values
        )
        return subwords.sums(self.seen.take(flat_indices), np.int64) / np.maximum(
            subwords.lengths, 1
        )


def train_identifier(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 2000,
    dimensions: int = 16,
    epochs: int = 5,
    min_score: float = 0.5,
    seed: int = 0,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Train a model on at most `rows_per_language` distinct texts per language, sampled by hash.

    Rows with a null label or no letters are ignored, and texts are deduplicated. If no usable rows remain, the
    model is empty. A fifth of the sample is held out for calibration, which sets the softmax temperature, so that
    scores estimate the probability of being correct, and the minimum subword coverage (`min_familiarity`). Texts
    below that coverage are rejected as an unknown language, and predictions below `min_score` are rejected too.

    Raises ValueError for more than `max_languages` labels. This bounds the sample and the model (1.25 MiB per language).
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            model = _fit_model(
                pa.Table.from_batches([first, *batches]),
                dimensions,
                epochs,
                min_score,
                seed,
            )
            yield pa.record_batch({"model": [pickle.dumps(model)]})
        release_memory()

    sample = _sample_training_data(
        labelled, text, label, rows_per_language, max_languages, seed
    )
    model_rows = sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else LanguageIdentifier((), np.empty(0), np.empty(0))
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score` and `rejected`, using only each row's full text.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected, as are all texts if the model
    is empty. Other rejected texts keep their top prediction. Ties go to the language that sorts first. All rows are
    preserved, including duplicates; existing columns with the output names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_computed(
        docs,
        text_or_empty(text),
        lambda texts: broadcast.value.predict(texts),
        schema,
        chunk_bytes=1 << 16,
    )


def drop_rejected(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving all columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), text_or_empty(text).alias("text"))
    return identify_languages(wrapped, model).where(~col("rejected")).select("row.*")


def hash_subwords(texts: pa.Array) -> RaggedArray:
    """Hash each text's character n-grams into buckets, after lowercasing and separating words with single spaces."""
    lowercase, is_letter = _character_tables()
    strings = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    chars = RaggedArray.of_lengths(
        lowercase.take(code_points), [len(string) for string in strings]
    )
    keep_mask = chars.values != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[chars.offsets[:-1]] = True
    chars = chars.where(
        keep_mask & np.repeat(chars.sums(is_letter.take(code_points)), chars.lengths)
    )

    # One n-gram of each length ends at each character. N-grams at the start of a text are truncated.
    starts = chars.offsets[:-1][chars.lengths > 0]
    buckets = np.empty((len(chars.values), len(_SUBWORD_LENGTHS)), np.intp)
    hashes = np.zeros_like(chars.values)
    for i, length in enumerate(_SUBWORD_LENGTHS):
        hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
        hashes[starts] = 0
        hashes = (hashes + chars.values + np.uint32(length << 24)) * _MULTIPLIER
        buckets[:, i] = hashes >> np.uint32(32 - _BUCKET_BITS)
    return RaggedArray(buckets.ravel(), chars.offsets * len(_SUBWORD_LENGTHS))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase form (a space unless a letter or mark) and an is-letter flag."""
    lowercase = np.full(sys.maxunicode + 1, _SPACE)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _sample_training_data(
    labelled: DataFrame,
    text: str,
    label: str,
    rows_per_language: int,
    max_languages: int,
    seed: int,
) -> DataFrame:
    """Sample subwords from each language's lowest-hash texts into one partition, without shuffling the raw text."""
    df = labelled.select(
        column(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    df = df.where(col("label").isNotNull()).withColumn(
        "lot", xxhash64("text", lit(seed))
    )
    # Duplicates share a hash and are sampled together or not at all, so base the sampling rate on distinct texts.
    counts = (
        df.groupBy("label").agg(approx_count_distinct("lot")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"{label} has more than max_languages = {max_languages} values"
        )
    rates = [item for name, count in counts for item in (name, 1 / count)]
    fraction = (
        create_map(*map(lit, rates)).cast("map<string, double>")[col("label")]
        * 1.25
        * rows_per_language
    )
    sampled = df.where(col("lot") / 2.0**64 + 0.5 <= fraction)
    schema = "draws array<int>, excerpt array<int>, evidence long"
    sampled = with_computed(sampled, col("text"), _sample_subwords, schema).drop("text")
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    ranked = (
        sampled.distinct()
        .withColumn("place", row_number)
        .where(col("place") <= rows_per_language)
    )
    return (
        ranked.where("evidence > 0")
        .repartition(1)
        .sortWithinPartitions("place", "label")
    )


def _sample_subwords(
    texts: pa.Array,
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Return each text's subword sample (stratified by position), an excerpt from its middle, and its subword count."""
    subwords = hash_subwords(texts)
    positions = (
        np.arange(_SUBWORD_SAMPLE_SIZE)
        + np.random.default_rng(0).random(_SUBWORD_SAMPLE_SIZE)
    ) / _SUBWORD_SAMPLE_SIZE
    rows = [subwords[i] for i in range(len(subwords))]
    samples = [
        row[(positions * len(row)).astype(int)] if len(row) else row for row in rows
    ]
    excerpts = [
        row[len(row) // 2 :][: _EXCERPT_LENGTHS[len(row) % len(_EXCERPT_LENGTHS)]]
        for row in rows
    ]
    return samples, excerpts, subwords.lengths


def _fit_model(
    sample: pa.Table, dimensions: int, epochs: int, min_score: float, seed: int
) -> LanguageIdentifier:
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    features = RaggedArray.from_arrow(sample["draws"]).values.reshape(
        -1, _SUBWORD_SAMPLE_SIZE
    )
    holdout = sample["place"].to_numpy() % _CALIBRATION_STRIDE == 0

    logits = _run_sgd(
        features[~holdout], labels[~holdout], len(languages), dimensions, epochs, seed
    )
    seen = np.zeros(logits.shape, bool)
    seen[labels[~holdout, None], features[~holdout]] = True
    model = LanguageIdentifier(tuple(languages), logits, seen, min_score=min_score)
    return (
        _calibrate_model(model, sample.filter(pa.array(holdout)), labels[holdout])
        if holdout.any()
        else model
    )


def _run_sgd(
    features: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    dimensions: int,
    epochs: int,
    seed: int,
):
    """Minimise cross-entropy with minibatch SGD. Each step uses a random input length, to cover short texts too."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (dimensions, num_classes)
    ).astype(np.float32)
    num_steps = max(epochs * len(features) // _BATCH_ROWS, _LEAST_STEPS)
    for learning_rate in np.linspace(
        1.0, 0.0, num_steps, endpoint=False, dtype=np.float32
    ):
        rows = rng.integers(len(features), size=_BATCH_ROWS)
        length = int(2 ** rng.uniform(4, 7))
        subwords = features[
            rows[:, None],
            rng.integers(_SUBWORD_SAMPLE_SIZE, size=(_BATCH_ROWS, length)),
        ]
        mean_embeddings = embeddings[subwords].mean(axis=1)
        errors = _softmax(mean_embeddings @ output_weights)
        errors[np.arange(_BATCH_ROWS), labels[rows]] -= 1
        flat_indices = subwords[:, :, None] * dimensions + np.arange(dimensions)
        gradient = np.repeat(errors @ output_weights.T / length, length, axis=0)
        np.subtract.at(
            embeddings.reshape(-1),
            flat_indices.ravel(),
            learning_rate * gradient.ravel(),
        )
        output_weights -= learning_rate * mean_embeddings.T @ errors / _BATCH_ROWS
    return np.ascontiguousarray((embeddings @ output_weights).T)


def _calibrate_model(
    model: LanguageIdentifier, sample: pa.Table, labels: np.ndarray
) -> LanguageIdentifier:
    """Grid-search the maximum-likelihood temperature on held-out texts and excerpts, and set `min_familiarity`."""
    features = RaggedArray.from_arrow(sample["draws"])
    excerpts = RaggedArray.from_arrow(sample["excerpt"])
    logits = np.vstack([model.mean_logits(features), model.mean_logits(excerpts)])
    subword_counts = np.r_[sample["evidence"].to_numpy(), excerpts.lengths]
    # Label smoothing, as in Platt scaling, keeps the temperature above zero when no text is misclassified.
    smoothing = 1 / (len(logits) + 2)
    targets = np.eye(len(model.languages))[np.tile(labels, 2)] * (
        1 - smoothing
    ) + smoothing / len(model.languages)
    candidates = (
        replace(model, sharpness=sharpness, half_evidence=half_evidence)
        for sharpness in np.geomspace(0.125, 16, 22)
        for half_evidence in (0, 8, 16, 32, 64, 128, 256)
    )
    model = max(
        candidates,
        key=lambda m: (
            targets * np.log(m.probabilities(logits, subword_counts) + 1e-300)
        ).sum(),
    )
    return replace(
        model,
        min_familiarity=np.quantile(model.familiarity(features, labels), 0.05) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
