"""Generate small edge-case datasets. All data, including the malformed text, is synthetic.

Values are sampled from short lists to produce duplicate keys and combinations of ties, nulls and extreme values.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lodgelake import schemas

NAN, INFINITY = float("nan"), float("inf")
MAX_LONG = 2**63 - 1

HOTEL_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, -5, MAX_LONG]
HOTEL_NAMES = [
    "Alba",
    "Alba",
    "Alba",
    "alba",
    " Alba",
    "Álba",
    "Álba",
    "",
    "ｚ",
    "\U0001f3e8",
]
ROOM_NAMES = ["Twin", "Twin", "Twin", "twin ", "Suite\n - sea view", "", "Loft"]
BREAKFASTS = [
    "Room only",
    "Breakfast included",
    "BREAKFAST INCLUDED",
    "Room only ",
    "BreaKfast included",
    "",
]
PRICES = [100.0] * 8 + [
    99.5,
    0.5,
    1.5,
    2.5,
    20.0,
    19.75,
    500.0,
    501.0,
    0.0,
    -0.0,
    -1.0,
    -2.5,
    NAN,
    INFINITY,
    -INFINITY,
]
RARE_PRICES = [3e38, 1e10, 1e-45]
CHECKINS = [date(2019, 3, 31)] * 4 + [
    date(2019, 4, 1),
    date(2019, 12, 31),
    date(2020, 3, 1),
    date(1969, 12, 31),
]
DELIVERIES = [
    date(2019, 2, 1),
    date(2019, 3, 1),
    date(2019, 3, 2),
    date(2019, 7, 1),
    date(2020, 1, 1),
]

_BASE_CRAWL_TIME = datetime(2019, 4, 6, 23, 30, tzinfo=timezone.utc)
CRAWL_TIMES = [
    *(
        _BASE_CRAWL_TIME + timedelta(minutes=minutes)
        for minutes in (-600, -570, 0, 0, 0, 30, 60, 91)
    ),
    _BASE_CRAWL_TIME + timedelta(minutes=121, microseconds=1),
    *(_BASE_CRAWL_TIME + timedelta(days=days) for days in (30, 31, 62, 200, 250)),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
]

INTEGER_STRINGS = [
    "12.5",
    "-3.9",
    "+4",
    " 7\t",
    "007",
    "1e3",
    "",
    "n/a",
    "2147483648",
    "9" * 20,
    "1 2",
    "٣",
    "3 ",
]
FLOAT_STRINGS = [
    "1,200",
    "1.5e2",
    " 8.5 ",
    "NaN",
    "Infinity",
    "-Infinity",
    "",
    "€90",
    "-0.0",
    "0x10",
    "1e",
    "1_0",
]
DATE_STRINGS = [
    "2019-1-5",
    "05/01/2019",
    "2019-02-30",
    "2020-02-29",
    "",
    "2019-03-31 ",
    "2019-03-31\n",
    "0000-01-01",
]
TIMESTAMP_STRINGS = [
    "2019-01-05 14:37:56",
    "2019-01-05T14:37:56Z",
    "2019-01-05 24:00:00 +0000",
    "2019-01-05 14:37:56 +02:00",
    "2019-01-05 14:37:56 +2500",
    "2019-01-01 00:30:00 +0530",
    "",
]

_ROOM = pa.struct(
    [
        (field.name, pa.int64() if field.name == "room_type_occupancy" else pa.string())
        for field in schemas.ROOM_FIELDS
    ]
)
_RECORD = pa.struct(
    [
        *((field.name, pa.string()) for field in schemas.RECORD_FIELDS),
        ("room_type", pa.list_(_ROOM)),
    ]
)
_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_CLOCK = pa.timestamp("us")

TABLE_SCHEMAS = {
    "landing_files": pa.schema(
        {
            "file_path": _TEXT,
            "modified_at": pa.timestamp("us", "UTC"),
            "file_text": _TEXT,
        }
    ),
    "crawl_pages": pa.schema(
        {"pageurl": _TEXT, "record": _RECORD, "delivered_on": pa.date32()}
    ),
    "offer_rows": to_arrow_schema(schemas.OFFERS).append(
        pa.field("delivered_on", pa.date32())
    ),
    "silver_offers": to_arrow_schema(schemas.SILVER),
    "stored_revenue": to_arrow_schema(schemas.REVENUE),
    "stored_demand": to_arrow_schema(schemas.DEMAND),
    "stored_rooms": to_arrow_schema(schemas.ROOMS),
    "customer": pa.schema({"c_custkey": _ID, "c_acctbal": _NUMBER}),
    "supplier": pa.schema({"s_suppkey": _ID, "s_name": _TEXT}),
    "orders": pa.schema(
        {"o_orderkey": _ID, "o_orderdate": _CLOCK, "o_orderpriority": _TEXT}
    ),
    "lineitem": pa.schema(
        {
            "l_orderkey": _ID,
            "l_suppkey": _ID,
            "l_quantity": _NUMBER,
            "l_extendedprice": _NUMBER,
        }
        | {"l_returnflag": _TEXT, "l_linestatus": _TEXT, "l_shipdate": _CLOCK}
    ),
    "events": pa.schema(
        {
            "event_id": _ID,
            "ts": _CLOCK,
            "user_id": _ID,
            "event_type": _TEXT,
            "value": _NUMBER,
            "props": _TEXT,
        }
    ),
    "documents": pa.schema({"doc_id": _ID, "text": _TEXT}),
    "embeddings": pa.schema({"vec_id": _ID, "embedding": pa.list_(pa.float32())}),
}


def write_data_folder(folder, **rows):
    """Write each table as Parquet, empty if no rows are given, and return the folder path."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def document(*pages):
    """Serialize the given pages as a landing file's JSON content."""
    return json.dumps({"root": {"page": list(pages)}}, indent=1)


class EdgeCaseRowGenerator:
    """Generate edge-case rows for every table. Output is deterministic for a given seed."""

    def __init__(self, seed):
        self._random = random.Random(seed)

    def tables(self):
        return {
            "landing_files": self._landing_files(),
            "crawl_pages": [
                self._delivered(page) for page in self._many(self._page, 200)
            ],
            "offer_rows": [
                self._delivered(offer) for offer in self._many(self._offer, 1500)
            ],
            "silver_offers": self._many(lambda: self._offer() | self._hotel(), 1500),
            "stored_revenue": self._many(
                lambda: self._hotel() | {"revenue": self._pick([0, 100, -1], 0.3)}, 12
            ),
            "stored_demand": self._many(self._stored_row, 20),
            "stored_rooms": self._many(self._stored_row, 6),
            "customer": [
                {"c_custkey": key, "c_acctbal": self._pick(PRICES, 0.2)}
                for key in range(9)
            ],
            "supplier": [
                {"s_suppkey": key, "s_name": name}
                for key, name in enumerate(["Ash", "Ash", "", None])
            ],
            "orders": [self._order(key) for key in range(12)],
            "lineitem": self._many(self._order_line, 300),
            "events": self._many(self._event, 300),
            "documents": self._many(self._long_text, 9),
            "embeddings": self._many(self._embedding, 20),
        }

    def _pick(self, values, null_rate=0.0, rare_values=(), rare_rate=0.03):
        if self._random.random() < null_rate:
            return None
        return self._random.choice(
            rare_values if rare_values and self._random.random() < rare_rate else values
        )

    def _many(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self._random.choices(rows, k=count // 4)

    def _delivered(self, row):
        return row | {"delivered_on": self._pick(DELIVERIES)}

    def _hotel(self, null_rate=0.0):
        return {
            "hotel_id": self._pick(HOTEL_IDS, null_rate),
            "hotel_name": self._pick(HOTEL_NAMES, null_rate),
        }

    def _terms(self):
        return {
            "room_type_breakfast": self._pick(BREAKFASTS[:2], 0.09, BREAKFASTS, 0.2),
            "room_type_cancellation": self._pick(["Free"], 0.02, ["FREE"]),
            "room_type_name": self._pick(ROOM_NAMES, 0.02),
            "room_type_occupancy": self._pick(
                [1, 2, 2, 3], 0.02, [0, -1, MAX_LONG], 0.01
            ),
        }

    def _offer(self):
        hotel = self._hotel(0.02)
        url = f"site/{hotel['hotel_id']}"
        crawl_fields = {
            "pageurl": self._pick(
                [url, f"{url}?a?b", "", "?a"], 0.02, ["site/2", "site/4?x"], 0.003
            ),
            "uniq_id": self._pick("abcdef", 0.02),
            "review_count": self._pick([5.0, 7.0, NAN], 0.8),
            "rating_count": self._pick([8.5, 0.0, -0.0, INFINITY], 0.1),
            "default_rank": self._pick([1, 2], 0.5),
            "price_rank": None,
            "ota": self._pick(["north", "north", "North", "éast", ""], 0.02),
            "checkin_date": self._pick(CHECKINS, 0.02),
            "crawled_date": self._pick(CRAWL_TIMES, 0.02),
            "room_type_price": self._pick(PRICES, 0.03, RARE_PRICES, 0.005),
        }
        return hotel | crawl_fields | self._terms()

    def _room(self):
        price = self._pick(["100", "99.5", "80.25"], 0.01, FLOAT_STRINGS, 0.06)
        return self._pick([self._terms() | {"room_type_price": price}], 0.01)

    def _page(self):
        crawl_times = [
            "2019-01-28 23:30:00 -0100",
            "2019-01-28 23:30:00 +0000",
            "2019-06-20 14:37:56 +0200",
        ]
        record = {
            "uniq_id": self._pick([f"v{i}" for i in range(60)], 0.02),
            "hotel_id": self._pick(
                [str(i) for i in range(25)], 0.05, INTEGER_STRINGS, 0.15
            ),
            "hotel_name": self._pick(HOTEL_NAMES, 0.02),
            "review_count": self._pick(FLOAT_STRINGS, 0.2),
            "rating_count": self._pick(["8.5"], 0.08, FLOAT_STRINGS),
            "default_rank": self._pick(INTEGER_STRINGS, 0.6),
            "price_rank": self._pick(["3"], 0.0, INTEGER_STRINGS),
            "ota": self._pick(["north", "North", ""], 0.02),
            "checkin_date": self._pick(
                ["2019-03-31", "2019-04-01", "2020-03-01"], 0.01, DATE_STRINGS, 0.06
            ),
            "crawled_date": self._pick(crawl_times, 0.01, TIMESTAMP_STRINGS, 0.06),
            "room_type": self._pick(
                [[self._room() for _ in range(self._pick([0, 1, 2, 3, 4]))]], 0.05
            ),
        }
        return {
            "pageurl": self._pick(["site/a", "site/b"], 0.01),
            "record": self._pick([record], 0.03),
        }

    def _landing_files(self):
        texts = [document(*self._many(self._page, 12)) for _ in range(8)]
        valid_page = {
            "pageurl": "site/c",
            "record": {"uniq_id": "w", "hotel_id": 12345678.0, "hotel_name": "Bare"},
        }
        valid_page["record"] |= {
            "ota": "north",
            "checkin_date": "2019-04-01",
            "crawled_date": "2019-03-01 10:00:00 +0000",
        }
        room = self._terms() | {
            "room_type_occupancy": "2",
            "room_type_price": 75.5,
            "smoking": [{"deck": [True]}],
        }
        valid_page["record"] |= {
            "rating_count": 9,
            "price_rank": 1,
            "room_type": [room, 5, "twin", None, [room]],
        }
        texts += [
            texts[0],
            texts[1][:-40],
            texts[2] + " and more",
            texts[3] + texts[3],
            f"[{texts[4]}]",
            document(
                7,
                valid_page,
                None,
                {"record": "gone"},
                {"record": {"room_type": room}},
                [valid_page],
                valid_page,
            ),
            document(),
            json.dumps({"root": {"page": valid_page}}),
            *[
                "",
                "",
                " ",
                "null",
                "12",
                '{"root": null}',
                '{"Root": {"page": []}}',
                "export failed\n",
            ],
        ]
        paths = [f"export_{i}.json" for i in range(len(texts))]
        files = [
            (path, self._pick([0, 1, 2]), text) for path, text in zip(paths, texts)
        ]
        files += [("full.json", 2, document(valid_page, *self._many(self._page, 60)))]
        files += [
            (path, 3, texts[5])
            for path in ("late.JSON", "late.json.tmp", "archive/late.json")
        ]
        return [
            {
                "file_path": path,
                "modified_at": _BASE_CRAWL_TIME + timedelta(days=20 * batch_index),
                "file_text": text,
            }
            for path, batch_index, text in files
        ]

    def _stored_row(self):
        terms = dict(
            zip(("breakfast", "cancelation", "room_name"), self._terms().values())
        )
        numeric_fields = {
            "bookings": self._pick([1, 2, 2**31 - 1], 0.2),
            "month": self._pick([3, 4, 12], 0.3),
        }
        return self._hotel() | terms | numeric_fields

    def _clock(self):
        # The last timestamp falls in a daylight saving gap in the test time zone.
        timestamps = [
            datetime(2019, 3, 1),
            datetime(2019, 3, 9, 23, 59, 59),
            datetime(2019, 9, 29, 2, 30),
        ]
        return self._pick(timestamps, 0.05)

    def _order(self, key):
        return {
            "o_orderkey": key,
            "o_orderdate": self._clock(),
            "o_orderpriority": self._pick(["high", "low"], 0.1),
        }

    def _order_line(self):
        return {
            "l_orderkey": self._pick(range(14)),
            "l_suppkey": self._pick(range(5), 0.05),
            "l_quantity": self._pick([1.0, 2.0, 2.504, NAN], 0.05),
            "l_extendedprice": self._pick(
                [0.1, 0.2, 0.7, 10.499, -3.5, 1e12, INFINITY], 0.05
            ),
            "l_returnflag": self._pick("AN", 0.05),
            "l_linestatus": self._pick("OF", 0.05),
            "l_shipdate": self._clock(),
        }

    def _event(self):
        valid_payloads = [
            '{"k": 1}',
            '{"k": "-2.9"}',
            '{"k": 12345678.5}',
            f'{{"k": {MAX_LONG}}}',
        ]
        valid_payloads += ['{"a": {"k": 2}, "k": "+3"}']
        invalid_payloads = [
            '{"k": 1',
            '{"k": 1} x',
            '[{"k": 1}]',
            '{"K": 1}',
            '{"k": true}',
            "{'k': 1}",
            "",
            '{"k": [1]}',
        ]
        return {
            "event_id": self._pick(range(5)),
            "ts": self._clock(),
            "user_id": self._pick([1, 2], 0.3),
            "event_type": self._pick(["view", ""], 0.02),
            "value": self._pick([NAN, 0.0, -0.0, 1.5], 0.02),
            "props": self._pick(
                valid_payloads,
                0.01,
                [*invalid_payloads, f'{{"k": {MAX_LONG + 1}}}'],
                0.05,
            ),
        }

    def _long_text(self):
        return {"doc_id": 1, "text": self._pick(["", "x" * 999, "x" * 998 + "y"], 0.2)}

    def _embedding(self):
        vectors = [[], [None], [0.0, NAN], [-0.0, NAN], [1.0, 2.0], [2.0, 1.0]]
        return {"vec_id": 1, "embedding": self._pick(vectors, 0.1)}
