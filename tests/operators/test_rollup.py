from pyspark.sql import functions as F

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.rollup import roll_up
from tests.builders import collect_sorted_rows

GROUPING_SETS = {"both": ("shop", "year"), "year": ("year",), "total": ()}


def test_distinguishes_null_grouping_key_from_subtotal(spark):
    sales_df = create_local_dataframe(
        spark, [("a", 2019, 1), (None, 2019, 2)], "shop string, year int, sold int"
    )
    assert collect_sorted_rows(
        roll_up(sales_df, GROUPING_SETS, F.sum("sold").alias("sold"))
    ) == [
        ("both", None, 2019, 2),
        ("both", "a", 2019, 1),
        ("total", None, None, 3),
        ("year", None, 2019, 3),
    ]
