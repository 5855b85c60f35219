import pytest

import corpus_pipeline
from lodgelake.llm import bpe, queries
from tests.llm.corpus import collect_by_id, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, id string"


def text(seed, num_words=60):
    return " ".join(generate_words(seed, num_words, "abcdefgh"))


def write_data_folder(spark, folder, rows):
    docs = [
        (doc_id, body, lang, None, None, "score", "row", "id")
        for doc_id, body, lang in rows
    ]
    spark.createDataFrame(docs, SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, text(99, 20))], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_texts = {doc_id: text(doc_id) for doc_id in range(12)} | {
        12: text(12, 100_000),
        None: text(13),
    }
    rows = [
        (doc_id, f"Abc def\n{body}", None if doc_id == 3 else "xa")
        for doc_id, body in clean_texts.items()
    ]
    unknown_language_rows = [
        (20, None, "xa"),
        (21, "", "xa"),
        (22, "1234", "xa"),
        (23, "ωψχ φυτ σρπ", None),
    ]
    duplicate_rows = [
        rows[0],
        (30, f"{text(1)} abc", "xa"),
        (31, text(2).upper(), "xa"),
    ]
    contaminated_rows = [(40, f"{text(40)} {text(99, 20)} {text(41)}", "xa")]
    result_df = corpus_pipeline.run(
        spark,
        write_data_folder(
            spark,
            tmp_path,
            rows + unknown_language_rows + duplicate_rows + contaminated_rows,
        ),
    )

    rows_by_id = collect_by_id(
        bpe.decode(result_df, queries.load_multilingual_tokenizer())
    )
    assert result_df.count() == len(clean_texts)
    assert {
        doc_id: row.decoded.decode() for doc_id, row in rows_by_id.items()
    } == clean_texts
    for doc_id, row in rows_by_id.items():
        assert (row.lossless, row.n_chars, row.n_tokens) == (
            True,
            len(clean_texts[doc_id]),
            len(row.token_ids),
        )
        assert (row.score, row.row, row.id) == ("score", "row", "id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, tmp_path, name, stage):
    folder = write_data_folder(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert result_df.isEmpty() and (
        result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    )
