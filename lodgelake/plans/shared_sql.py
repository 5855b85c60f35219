"""Shared DuckDB SQL fragments for the plans' reference queries.

The rules are deliberately reimplemented without sharing any Spark code, so comparing the two is an independent check.
"""

from collections.abc import Sequence

OFFER_COLUMNS = (
    "pageurl",
    "uniq_id",
    "hotel_id",
    "hotel_name",
    "review_count",
    "rating_count",
    "default_rank",
    "price_rank",
    "ota",
    "checkin_date",
    "crawled_date",
    "room_type_breakfast",
    "room_type_cancellation",
    "room_type_name",
    "room_type_occupancy",
    "room_type_price",
)
RECORD_COLUMNS = OFFER_COLUMNS[1:11]
ROOM_COLUMNS = OFFER_COLUMNS[11:]
SPARSE_COLUMNS = OFFER_COLUMNS[4:8]
SILVER_COLUMNS = tuple(name for name in OFFER_COLUMNS if name not in SPARSE_COLUMNS)
PROTECTED_COLUMNS = ("hotel_id", "hotel_name")

OFFER_KEY = (
    "hotel_id",
    "ota",
    "checkin_date",
    "room_type_name",
    "room_type_breakfast",
    "room_type_cancellation",
)
OFFER_KEY_SQL = ", ".join(OFFER_KEY)

CRAWL_DAY = "make_timestamp(epoch_us(crawled_date))::DATE"
LEAD_DAYS = f"date_diff('day', {CRAWL_DAY}, checkin_date)"
PRICE = "CASE WHEN isfinite(room_type_price) THEN room_type_price::DOUBLE END"
VALID_PRICE = "(isfinite(room_type_price) AND room_type_price > 0)"
LOADABLE = "(NOT contains(file_path, '/') AND suffix(file_path, '.json'))"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def render_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def filled(names: Sequence[str]) -> str:
    """Return a predicate that is true when all the given columns are non-null."""
    return "(" + render_each("@ IS NOT NULL", names, " AND ") + ")"


def whole(expr: str, to: str = "BIGINT") -> str:
    """Return SQL that rounds half away from zero and casts to type `to`, yielding null on overflow."""
    return f"TRY_CAST(round({expr}) AS {to})"


def parse_integer(expr: str, to: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, truncating any fraction and yielding null if invalid."""
    return f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+)([.][0-9]*)?{_WHITESPACE_PATTERN}$', 1) AS {to})"


def parse_float(expr: str) -> str:
    """Return SQL that parses a string as a float, yielding null if invalid."""
    pattern = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
    return f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1) AS FLOAT)"


def parse_date(expr: str) -> str:
    """Return SQL that parses a date string like '2019-01-05', yielding null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def parse_timestamp(expr: str) -> str:
    """An instant read from text like '2019-01-05 14:37:56 +0200'; null if unreadable."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2} [+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)"
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S %z')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN {parsed} END"


CONVERSIONS = {
    "hotel_id": parse_integer("hotel_id"),
    "review_count": parse_float("review_count"),
    "rating_count": parse_float("rating_count"),
    "default_rank": parse_integer("default_rank", "INTEGER"),
    "price_rank": parse_integer("price_rank", "INTEGER"),
    "checkin_date": parse_date("checkin_date"),
    "crawled_date": parse_timestamp("crawled_date"),
    "room_type_price": parse_float("room_type_price"),
}

PAGE_ROOMS = f"""
SELECT pageurl, {render_each("record.@ AS @", RECORD_COLUMNS)}, {render_each("room.@ AS @", ROOM_COLUMNS)}, delivered_on
FROM (SELECT *, unnest(record.room_type) AS room FROM crawl_pages)
"""

DOCUMENTS = f"""
SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document FROM landing_files WHERE {LOADABLE}
"""
NEWEST_DOCUMENT = f"{DOCUMENTS} ORDER BY modified_at DESC, file_path DESC LIMIT 1"


def document_rooms(documents_sql: str, extra: str = "") -> str:
    """Flatten JSON documents to one row of string columns per room. `extra` may reference `file_path` and `room`."""
    record_fields = render_each("page ->> '$.record.@' AS @", RECORD_COLUMNS)
    room_fields = render_each("room ->> '$.@' AS @", ROOM_COLUMNS)
    return f"""
    SELECT page ->> '$.pageurl' AS pageurl, {record_fields}, {room_fields}, {extra}
    FROM (
        SELECT file_path, page, unnest(json_extract(page, '$.record.room_type[*]')) AS room
        FROM (SELECT file_path, unnest(json_extract(document, '$.root.page[*]')) AS page FROM ({documents_sql}))
    )"""


def typed(source_sql: str) -> str:
    """Return a query that casts the numeric, date and timestamp columns of flattened room rows."""
    conversions = CONVERSIONS | {
        "room_type_occupancy": parse_integer("room_type_occupancy::VARCHAR")
    }
    return f"SELECT * REPLACE ({', '.join(f'{expr} AS {name}' for name, expr in conversions.items())}) FROM ({source_sql})"


def with_cleaning_flags(
    source_sql: str,
    names: Sequence[str] = OFFER_COLUMNS,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    by: str = "",
    limit: int = 10,
) -> str:
    """Add a `keep_<name>` flag per column and a `complete` flag that is true when no retained column is null."""
    window = f"OVER (PARTITION BY {by})" if by else "OVER ()"
    keep_flags = ", ".join(
        f"{name in protected} OR 100 * (count(*) {window} - count({name}) {window}) <= {limit} * count(*) {window} "
        f"AS keep_{name}"
        for name in names
    )
    is_complete = render_each("(@ IS NOT NULL OR NOT keep_@)", names, " AND ")
    return f"SELECT *, {is_complete} AS complete FROM (SELECT *, {keep_flags} FROM ({source_sql}))"


def mask_dropped_columns(names: Sequence[str] = OFFER_COLUMNS) -> str:
    """Return a select list over `with_cleaning_flags` output that sets dropped columns to null."""
    return render_each("CASE WHEN keep_@ THEN @ END AS @", names)


def cleaning_sql(
    source_sql: str,
    names: Sequence[str] = OFFER_COLUMNS,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    by: str = "",
) -> str:
    """Return a query for the distinct complete rows, cleaning each `by` partition independently if given."""
    return f"SELECT DISTINCT {mask_dropped_columns(names)}, {by} FROM ({with_cleaning_flags(source_sql, names, protected, by)}) WHERE complete"


def revenue(silver_sql: str, price_expr: str = PRICE, by: str = "") -> str:
    """Return the revenue report query over `silver_sql`."""
    return f"SELECT hotel_id, hotel_name, {whole(f'sum({price_expr})')} AS revenue, {by} FROM ({silver_sql}) GROUP BY ALL"


def demand(silver_sql: str, by: str = "") -> str:
    """Return the monthly demand report query over `silver_sql`."""
    return f"""
    SELECT hotel_id, hotel_name, bookings, month, quarter, printf('%02d', month) || '_' || quarter AS month_quarter,
        bookings - lag(bookings, 1, 0)
            OVER (PARTITION BY hotel_id {by and ","} {by} ORDER BY month NULLS FIRST, hotel_name) AS demand, {by}
    FROM (
        SELECT hotel_id, hotel_name, count(*)::INTEGER AS bookings, month(checkin_date)::INTEGER AS month,
            'Q' || coalesce(quarter(checkin_date), 4) AS quarter, {by}
        FROM ({silver_sql}) GROUP BY ALL
    )"""


def rooms(silver_sql: str, price_expr: str = PRICE, extra: str = "") -> str:
    """Return the room overview query over `silver_sql`, with `extra` as an additional column."""
    return f"""
    SELECT hotel_id, hotel_name, room_type_breakfast AS breakfast, room_type_cancellation AS cancelation,
        room_type_name AS room_name, {whole(f"avg({price_expr})", "INTEGER")} AS avg_price,
        {whole("avg(room_type_occupancy)", "INTEGER")} AS avg_num_persons, count(crawled_date)::INTEGER AS bookings,
        {whole(f"avg({LEAD_DAYS})", "INTEGER")} AS avg_days_dif, {extra}
    FROM ({silver_sql})
    WHERE {filled([*PROTECTED_COLUMNS, *ROOM_COLUMNS[:3]])}
    GROUP BY ALL"""


def union_reports_sql(
    revenue_sql: str, demand_sql: str, rooms_sql: str, extra: str = ""
) -> str:
    """Return a query that unions the three reports, identifying each row's source in the `report` column."""
    return f"""
    SELECT report, hotel_id, hotel_name, revenue, bookings, month, quarter, month_quarter, demand,
        breakfast, cancelation, room_name, avg_price, avg_num_persons, avg_days_dif, {extra}
    FROM (
        SELECT 'revenue' AS report, * FROM ({revenue_sql})
        UNION ALL BY NAME SELECT 'demand' AS report, * FROM ({demand_sql})
        UNION ALL BY NAME SELECT 'rooms' AS report, * FROM ({rooms_sql})
    )"""
