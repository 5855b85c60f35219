"""Test data builders with overridable defaults, and helpers for collecting results."""

import os
from datetime import date, datetime, timezone

from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.schemas import DELIVERY_FIELD, OFFERS, PAGES

FEBRUARY = date(2019, 2, 1)
MARCH = date(2019, 3, 1)
APRIL = date(2019, 4, 1)

OFFER_ROWS = StructType([*OFFERS, DELIVERY_FIELD])


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def make_offer(**overrides):
    """Build a complete, typed offer record."""
    return {
        "pageurl": "site/alba",
        "uniq_id": "visit",
        "hotel_id": 1,
        "hotel_name": "Alba",
        "review_count": 12.0,
        "rating_count": 8.5,
        "default_rank": 3,
        "price_rank": 4,
        "ota": "north",
        "checkin_date": date(2019, 1, 20),
        "crawled_date": utc(2019, 1, 10, 12),
        "room_type_breakfast": "Room only",
        "room_type_cancellation": "Non-refundable",
        "room_type_name": "Twin",
        "room_type_occupancy": 2,
        "room_type_price": 100.0,
        "delivered_on": FEBRUARY,
    } | overrides


def room(price="100", **overrides):
    """Build a room record in the raw crawler format."""
    defaults = {
        name: value
        for name, value in make_offer().items()
        if name.startswith("room_type_")
    }
    return defaults | {"room_type_price": price} | overrides


def page(delivered_on=None, **overrides):
    """Build a page record in the raw crawler format, with one room unless `room_type` is given."""
    record = {
        "uniq_id": "visit",
        "hotel_id": "1",
        "hotel_name": "Alba",
        "review_count": "12",
        "rating_count": "8.5",
        "default_rank": "3",
        "price_rank": "4",
        "ota": "north",
        "checkin_date": "2019-01-20",
        "crawled_date": "2019-01-10 14:00:00 +0200",
        "room_type": [room()],
    }
    delivery = {"delivered_on": delivered_on} if delivered_on else {}
    return {"pageurl": "site/alba", "record": record | overrides} | delivery


def create_df(spark, schema, records):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_dataframe(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema.toNullable(),
    )


def offers(spark, *records):
    return create_df(spark, OFFER_ROWS, records)


def pages(spark, *records):
    return create_df(
        spark, PAGES, [{"delivered_on": FEBRUARY} | record for record in records]
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def with_task_failure(df):
    """Inject a failure into every task that produces a row of the DataFrame."""
    return df.where(raise_error("failure made up for the test").isNull())


def write_landing_file(landing_dir, name, text, minute=0):
    """Write a landing file and set its modification time to `minute` minutes after a fixed base time."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    mtime = utc(2019, 6, 1).timestamp() + 60 * minute
    os.utime(path, (mtime, mtime))
