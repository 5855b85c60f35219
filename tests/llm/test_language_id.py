import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lodgelake.llm import queries
from lodgelake.llm.language_id import (
    LanguageIdentifier,
    drop_rejected,
    identify_languages,
    train_identifier,
)
from tests.llm.corpus import collect_by_id, documents, generate_words

ALPHABETS = {"xa": "abcdefghij", "xb": "efghijklmn", "xc": "абвгдежзик"}
SCHEMA = "text string, lang string"


def generate_text(language, seed, num_words=40):
    return " ".join(generate_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(60)
    ]
    edge_case_rows = [
        (None, "xa"),
        ("", "xb"),
        ("123", "xd"),
        ("unlabelled", None),
        *[rows[0]] * 90,
    ]
    return spark.createDataFrame(rows + edge_case_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_identifier(labelled)


def test_predicts_language_of_unseen_texts(model):
    expected = [language for language in ALPHABETS for _ in range(50)]
    languages, scores, rejected = model.predict(
        pa.array(
            [generate_text(language, 1000 + n) for n, language in enumerate(expected)]
        )
    )
    assert model.languages == tuple(ALPHABETS)
    assert languages == expected and scores.min() > 0.8 and not rejected.any()


def test_training_is_independent_of_row_order(labelled, model):
    assert np.array_equal(
        train_identifier(labelled.repartition(3)).logits, model.logits
    )


def test_learns_language_when_most_of_its_rows_are_duplicates(spark):
    rows = [
        (generate_text(language, n), language)
        for language in ("xa", "xc")
        for n in range(30)
    ]
    model_with_duplicates = train_identifier(
        spark.createDataFrame(rows + rows[-1:] * 5000, SCHEMA), rows_per_language=40
    )
    baseline_model = train_identifier(
        spark.createDataFrame(rows, SCHEMA), rows_per_language=40
    )
    assert model_with_duplicates.languages == ("xa", "xc") and np.array_equal(
        model_with_duplicates.logits, baseline_model.logits
    )


def test_raises_when_label_count_exceeds_max_languages(labelled):
    with pytest.raises(ValueError, match="max_languages"):
        train_identifier(labelled, max_languages=2)


def test_label_noise_lowers_scores_without_rejecting_clean_text(spark):
    rows = [
        (generate_text(language, n), "xc" if n % 8 == 0 else language)
        for language in ALPHABETS
        for n in range(200)
    ]
    noisy_model = train_identifier(spark.createDataFrame(rows, SCHEMA))
    languages, scores, rejected = noisy_model.predict(
        pa.array([generate_text("xa", 1000 + n) for n in range(100)])
    )
    assert (
        set(languages) == {"xa"} and 0.7 < scores.mean() < 0.97 and not rejected.any()
    )


def test_batch_scores_match_individual_scores(model):
    texts = ["efg", "", "abc def", "ж"]
    batch_scores = model.predict(pa.array(texts))[1]
    assert batch_scores.tolist() == [
        model.predict(pa.array([text]))[1][0] for text in texts
    ]


def test_unknown_script_is_rejected_but_assigned_a_known_language(model):
    languages, _, rejected = model.predict(
        pa.array([" ".join(generate_words(1, 200, "αβγδεζηθικ"))])
    )
    assert rejected[0] and languages[0] in ALPHABETS


def test_tie_resolves_to_first_language(model):
    uniform_model = LanguageIdentifier(
        model.languages, np.zeros_like(model.logits), model.seen
    )
    languages, scores, rejected = uniform_model.predict(pa.array(["abc"]))
    assert (languages[0], scores[0], rejected[0]) == ("xa", pytest.approx(1 / 3), True)


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    mixed_language_text = (
        generate_text("xa", 1, 2000) + " " + generate_text("xc", 2, 200_000)
    )
    docs_df = documents(
        spark,
        [None, "", "12 + 3 ²", mixed_language_text, (None, generate_text("xb", 3))],
    )
    docs_df = docs_df.withColumns({"rejected": lit("mine"), "row": lit(1)})
    rows_by_id = collect_by_id(identify_languages(docs_df, model))
    assert [
        (rows_by_id[n].lang_pred, rows_by_id[n].score, rows_by_id[n].rejected)
        for n in range(3)
    ] == [("und", 0, True)] * 3
    assert (rows_by_id[3].lang_pred, rows_by_id[None].lang_pred) == ("xc", "xb")
    accepted_df = drop_rejected(docs_df.union(docs_df), model)
    assert accepted_df.columns == docs_df.columns
    assert [(row.doc_id, row.rejected) for row in accepted_df.collect()] == [
        (3, "mine"),
        (None, "mine"),
    ] * 2


def test_empty_training_set_predicts_undetermined_language(spark, model):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        identify_languages(documents(spark, ["abc"]), train_identifier(empty_df))
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, model).isEmpty()


def test_scores_are_calibrated_on_held_out_documents(spark, folders):
    ground_truth_df = spark.read.parquet(f"{folders['large']}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, folders["large"])
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    metrics_df = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    )
    accuracy, mean_score, rejection_rate = metrics_df.first()
    assert (
        accuracy > 0.99 and abs(accuracy - mean_score) < 0.02 and rejection_rate < 0.005
    )
