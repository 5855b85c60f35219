import pytest
from pyspark.sql.types import StructType

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.nested import unnest, unnest_json, unnested_count
from tests.builders import collect_sorted_rows


@pytest.fixture
def orders(spark):
    rows = [
        (1, {"city": "Oslo", "items": [{"sku": "a"}]}, "first"),
        (2, {"city": "Rome", "items": []}, "second"),
        (3, {"city": "Bern", "items": None}, "third"),
        (4, None, "fourth"),
        (5, {"city": "Riga", "items": [{"sku": "b"}, {"sku": "b"}, None]}, "fifth"),
    ]
    schema = "id int, `a.b` struct<city: string, items: array<struct<sku: string>>>, note string"
    return create_local_dataframe(spark, rows, schema)


def test_unnest_replaces_struct_with_its_fields(orders):
    assert unnest(orders, "a.b", "items").columns == ["id", "city", "sku", "note"]


def test_unnest_explodes_elements_and_drops_empty_or_null_arrays(orders):
    assert collect_sorted_rows(unnest(orders, "a.b", "items"), "id", "sku") == [
        (1, "a"),
        (5, None),
        (5, "b"),
        (5, "b"),
    ]


def test_keep_empty_preserves_rows_with_empty_or_null_arrays(orders):
    assert collect_sorted_rows(
        unnest(orders, "a.b", "items", keep_empty=True), "id"
    ) == [(1,), (2,), (3,), (4,), (5,), (5,), (5,)]


def test_unnest_fully_explodes_nested_arrays(spark):
    df = create_local_dataframe(spark, [([[1, 2], [], [3]],)], "cell array<array<int>>")
    assert collect_sorted_rows(unnest(df, "cell")) == [(1,), (2,), (3,)]


def test_counts_rows_and_values_without_unnesting(orders):
    count_exprs = [
        unnested_count(orders.schema, ["a.b", "items"], name)
        for name in (None, "note", "sku")
    ]
    actual = collect_sorted_rows(orders.select("id", *count_exprs))
    assert actual == [
        (1, 1, 1, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 3, 3, 2),
    ]


def test_unnested_count_handles_nested_and_sibling_arrays(spark):
    df = create_local_dataframe(
        spark,
        [([[1, None], None, [3]], [7, 8])],
        "cell array<array<int>>, layer array<int>",
    )
    count_exprs = [
        unnested_count(df.schema, ["cell", "layer"], name) for name in (None, "cell")
    ]
    assert collect_sorted_rows(df.select(count_exprs)) == [(6, 4)]


def test_unnest_rejects_scalar_column(orders):
    with pytest.raises(TypeError, match="note is neither"):
        unnest(orders, "note")


def test_unnest_json_extracts_fields_as_string_columns(spark):
    # The truncated payload is synthetic test data.
    payloads = [
        (1, '{"k": 5, "unit": "kg"}'),
        (2, '{"k": "6"}'),
        (3, '{"k": 7'),
        (4, None),
    ]
    events_df = create_local_dataframe(spark, payloads, "id int, props string")
    flattened_df = unnest_json(
        events_df, "props", StructType.fromDDL("k bigint, unit string")
    )
    assert collect_sorted_rows(flattened_df) == [
        (1, "5", "kg"),
        (2, "6", None),
        (3, None, None),
        (4, None, None),
    ]
