"""Schemas and keys for the hotel data. Non-nullable fields are required."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DELIVERY = "delivered_on"
DELIVERY_FIELD = StructField(DELIVERY, DateType())

HOTEL_KEY = ("hotel_id", "hotel_name")

# An offer is one room type with one set of terms, for one night, on one booking site.
OFFER_KEY = (
    "hotel_id",
    "ota",
    "checkin_date",
    "room_type_name",
    "room_type_breakfast",
    "room_type_cancellation",
)

# Page-level fields: hotel attributes and crawl metadata.
RECORD_FIELDS = (
    StructField("uniq_id", StringType()),
    StructField("hotel_id", LongType()),
    StructField("hotel_name", StringType()),
    StructField("review_count", FloatType()),
    StructField("rating_count", FloatType()),
    StructField("default_rank", IntegerType()),
    StructField("price_rank", IntegerType()),
    StructField("ota", StringType()),
    StructField("checkin_date", DateType()),
    StructField("crawled_date", TimestampType()),
)

# Room-level fields, repeated for each offer on a page.
ROOM_FIELDS = (
    StructField("room_type_breakfast", StringType()),
    StructField("room_type_cancellation", StringType()),
    StructField("room_type_name", StringType()),
    StructField("room_type_occupancy", LongType()),
    StructField("room_type_price", FloatType()),
)

OFFERS = StructType(
    [StructField("pageurl", StringType()), *RECORD_FIELDS, *ROOM_FIELDS]
)

# Raw page schema as delivered in Parquet: nested, with every leaf a string except occupancy.
_RAW_FIELDS = {field.name: StructField(field.name, StringType()) for field in OFFERS}
_RAW_FIELDS["room_type_occupancy"] = OFFERS["room_type_occupancy"]
_RAW_ROOMS = StructField(
    "room_type",
    ArrayType(StructType([_RAW_FIELDS[field.name] for field in ROOM_FIELDS])),
)
_RAW_RECORD = StructField(
    "record",
    StructType([*(_RAW_FIELDS[field.name] for field in RECORD_FIELDS), _RAW_ROOMS]),
)
PAGES = StructType([_RAW_FIELDS["pageurl"], _RAW_RECORD, DELIVERY_FIELD])

# These columns are too sparsely populated to include in the silver schema.
SPARSE_COLUMNS = ("review_count", "rating_count", "default_rank", "price_rank")

SILVER = StructType(
    [
        StructField(field.name, field.dataType, nullable=field.name not in HOTEL_KEY)
        for field in OFFERS
        if field.name not in SPARSE_COLUMNS
    ]
)

HOTEL_FIELDS = tuple(SILVER[name] for name in HOTEL_KEY)
OFFER_KEY_FIELDS = tuple(OFFERS[name] for name in OFFER_KEY)

REVENUE = StructType([*HOTEL_FIELDS, StructField("revenue", LongType())])

DEMAND = StructType(
    [
        *HOTEL_FIELDS,
        StructField("bookings", IntegerType()),
        StructField("month", IntegerType()),
        StructField("quarter", StringType()),
        StructField("month_quarter", StringType()),
        StructField("demand", IntegerType()),
    ]
)

ROOMS = StructType(
    [
        *HOTEL_FIELDS,
        StructField("breakfast", StringType()),
        StructField("cancelation", StringType()),
        StructField("room_name", StringType()),
        StructField("avg_price", IntegerType()),
        StructField("avg_num_persons", IntegerType()),
        StructField("bookings", IntegerType()),
        StructField("avg_days_dif", IntegerType()),
    ]
)
