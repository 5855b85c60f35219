import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit

from lodgelake.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    drop_frequent_lines_keep_schema,
)
from tests.llm.corpus import collect_by_id, documents


def test_line_keys_ignore_ascii_case_and_surrounding_whitespace_and_count_once_per_document(
    spark,
):
    texts = [
        "Menu\nÉté\n\ntwice\ntwice\ntwice",
        " MENU\t\r\nété\n \ntwice",
        "own\nmenu\nÉté\n\nmenu\n",
    ]
    texts += ["\xa0menu", "menu"]
    rows_by_id = collect_by_id(
        drop_frequent_lines(documents(spark, texts), min_documents=3)
    )
    assert [
        (rows_by_id[n].text, rows_by_id[n].n_lines, rows_by_id[n].n_dropped)
        for n in range(5)
    ] == [
        ("Été\n\ntwice\ntwice\ntwice", 6, 1),
        ("été\n \ntwice", 4, 1),
        ("own\nÉté\n\n", 6, 2),
        ("\xa0menu", 1, 0),
        ("", 1, 1),
    ]


def test_index_accumulates_counts_across_batches_compactions_and_restarts(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [
        "\n".join(f"line {int(rng.expovariate(0.05))}" for _ in range(6))
        for _ in range(50)
    ]
    docs_df = documents(spark, texts)
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        index = LineIndex(spark, str(tmp_path), min_documents=4, fan_in=2, buckets=3)
        index.add(docs_df.where(floor(col("doc_id") / 10) == batch_id), batch_id)

    assert [(run.first, run.last, run.level) for run in index.runs()] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        run.name for run in index.runs()
    ]
    doc_frequency = Counter(line for text in texts for line in set(text.split("\n")))
    expected_texts = [
        "\n".join(line for line in text.split("\n") if doc_frequency[line] < 4)
        for text in texts
    ]
    assert [
        row.text for row in index.strip(docs_df).orderBy("doc_id").collect()
    ] == expected_texts

    prior_doc_frequency = Counter(
        line for text in texts[:40] for line in set(text.split("\n"))
    )
    below_threshold_lines = {
        line
        for text in texts[40:]
        for line in text.split("\n")
        if prior_doc_frequency[line] < 4
    }
    assert spark.read.parquet(str(tmp_path / index.runs()[-1].name)).count() == len(
        below_threshold_lines
    )
    assert (
        "Exchange"
        not in index.frequent()._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="min_documents"):
        LineIndex(spark, str(tmp_path), min_documents=5)


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "\n".join(f"own {n}\nshared" for n in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "copy"),
        (3, "copy"),
        (3, "shared\nx"),
        (None, "y\nshared"),
        (4, long_text),
    ]
    colliding_columns = (
        "n_lines",
        "line",
        "lines",
        "row",
        "document",
        "places",
        "batch",
    )
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in colliding_columns}
    )
    deduplicated_df = drop_frequent_lines_keep_schema(docs_df, min_documents=2)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        *rows[:4],
        (3, "x"),
        (None, "y"),
        (4, long_text.replace("\nshared", "")),
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *colliding_columns) for row in expected
    )


def test_returns_empty_output_for_empty_input(spark):
    assert drop_frequent_lines(documents(spark, [])).isEmpty()
