"""DuckDB reference queries for the plans in `ingest`."""

from functools import reduce

from lodgelake.plans.shared_sql import (
    CONVERSIONS,
    CRAWL_DAY,
    DOCUMENTS,
    LOADABLE,
    NEWEST_DOCUMENT,
    OFFER_COLUMNS,
    PAGE_ROOMS,
    RECORD_COLUMNS,
    ROOM_COLUMNS,
    SILVER_COLUMNS,
    cleaning_sql,
    document_rooms,
    render_each,
    with_cleaning_flags,
    mask_dropped_columns,
    parse_timestamp,
    parse_integer,
    typed,
)

LATEST_FILE_TO_SILVER = cleaning_sql(typed(document_rooms(NEWEST_DOCUMENT)))

BACKFILL_FOLDER_TO_SILVER = cleaning_sql(typed(document_rooms(DOCUMENTS)))

LANDING_FOLDER_AUDIT = f"""
WITH sized AS (
    SELECT *,
        CASE WHEN json_type(document, '$.root.page') = 'ARRAY'
            THEN json_array_length(document, '$.root.page')::BIGINT END AS pages,
        CASE WHEN pages IS NOT NULL THEN len(json_extract(document, '$.root.page[*].record.room_type[*]')) END AS rooms
    FROM ({DOCUMENTS})
)
SELECT file_path,
    CASE WHEN NOT json_valid(file_text) THEN 'unreadable' WHEN pages IS NULL THEN 'wrong_shape'
        WHEN rooms = 0 THEN 'no_rooms' ELSE 'ok' END AS status,
    pages, rooms,
    row_number() OVER (ORDER BY modified_at DESC, file_path DESC) = 1 AS is_newest,
    nullif(min(file_path) OVER (PARTITION BY file_text), file_path) AS copy_of
FROM sized
UNION ALL
SELECT file_path, 'ignored', NULL, NULL, false, NULL FROM landing_files WHERE NOT {LOADABLE}
"""

INFER_DOCUMENT_SCHEMA = f"""
WITH RECURSIVE nodes (file_path, modified_at, path, node) AS (
    SELECT file_path, modified_at, '', document FROM ({DOCUMENTS}) WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT file_path, modified_at, path || coalesce('.' || member, '[]'), child
    FROM (
        SELECT file_path, modified_at, path, unnest(json_keys(node)) AS member,
            unnest(CASE json_type(node) WHEN 'OBJECT' THEN node -> '$.*' ELSE node -> '$[*]' END) AS child
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT substr(path, 2) AS field_path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT file_path) AS files,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM nodes WHERE path <> '' GROUP BY ALL
"""

FLATTEN_PAGES = PAGE_ROOMS

FLATTEN_PAGES_KEEPING_SOLD_OUT = f"""
{PAGE_ROOMS}
UNION ALL BY NAME
SELECT pageurl, {render_each("record.@ AS @", RECORD_COLUMNS)}, delivered_on
FROM crawl_pages WHERE coalesce(len(record.room_type), 0) = 0
"""

ROOMLESS_PAGES_REPORT = """
SELECT delivered_on, record.ota AS ota, count(*) AS pages,
    count(*) FILTER (record IS NULL) AS no_record,
    count(*) FILTER (record IS NOT NULL AND record.room_type IS NULL) AS null_list,
    count(*) FILTER (len(record.room_type) = 0) AS empty_list,
    100 * (no_record + null_list + empty_list) / pages AS lost_percent,
    coalesce(sum(len(record.room_type)), 0)::BIGINT AS room_rows
FROM crawl_pages GROUP BY 1, 2
"""

CONFORM_TYPES = f"SELECT * EXCLUDE (delivered_on) FROM ({typed(PAGE_ROOMS)})"

_UNREADABLE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS raw_text, delivered_on FROM rooms "
    f"WHERE {name} IS NOT NULL AND ({cast_expr}) IS NULL"
    for name, cast_expr in CONVERSIONS.items()
)
QUARANTINE_UNREADABLE_VALUES = f"""
WITH rooms AS ({PAGE_ROOMS})
SELECT column_name, raw_text, count(*) AS room_rows,
    min(delivered_on) AS first_delivered_on, max(delivered_on) AS last_delivered_on
FROM ({_UNREADABLE_VALUES}) GROUP BY ALL
"""


def _rewrite_sql(col_name: str, *rewrites: str) -> str:
    return (
        reduce(
            lambda expr, rewrite: f"regexp_replace({expr}, {rewrite})",
            rewrites,
            col_name,
        )
        + f" AS {col_name}"
    )


_THOUSANDS_SEPARATOR_REWRITE = r"'^([1-9][0-9]{0,2}),([0-9]{3}([.][0-9]+)?)$', '\1\2'"
_DECIMAL_COMMA_REWRITE = r"'^([0-9]+),([0-9][0-9]?)$', '\1.\2'"
_REWRITTEN_COLUMNS = [
    *(
        _rewrite_sql(name, "'^#', ''")
        for name in ("hotel_id", "default_rank", "price_rank")
    ),
    _rewrite_sql("review_count", "' reviews?$', ''", _THOUSANDS_SEPARATOR_REWRITE),
    _rewrite_sql("rating_count", "'/10$', ''", _DECIMAL_COMMA_REWRITE),
    _rewrite_sql("checkin_date", r"'^(..)/(..)/(....)$', '\3-\2-\1'"),
    _rewrite_sql("crawled_date", r"'^(.{10})T(.{8})Z$', '\1 \2 +0000'"),
    _rewrite_sql(
        "room_type_price",
        "'^€', ''",
        "' per night$', ''",
        _THOUSANDS_SEPARATOR_REWRITE,
        _DECIMAL_COMMA_REWRITE,
    ),
]
_FAILING_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS NOT NULL AND ({cast_expr}) IS NULL THEN '{name}' END"
    for name, cast_expr in CONVERSIONS.items()
)
REPAIR_QUARANTINED_ROWS = f"""
WITH marked AS (SELECT *, concat_ws(',', {_FAILING_COLUMNS}) AS repaired_columns FROM ({PAGE_ROOMS})),
    rewritten AS (SELECT * REPLACE ({", ".join(_REWRITTEN_COLUMNS)}) FROM marked WHERE repaired_columns <> '')
{typed(f"FROM rewritten WHERE concat_ws(',', {_FAILING_COLUMNS}) = ''")}
"""

_SNAPSHOT_COLUMN = f"""
SELECT '@' AS column_name, '@' IN {SILVER_COLUMNS} AS declared,
    (SELECT coalesce(bool_and(keep_@), true) FROM flags) AS kept,
    count(*) AS row_count, count(*) - count(@) AS null_count, count(DISTINCT @) AS distinct_values
FROM snapshot
"""
OVERWRITE_SILVER_MERGING_SCHEMA = f"""
WITH newest AS (SELECT * FROM offer_rows WHERE delivered_on = (SELECT max(delivered_on) FROM offer_rows)),
    flags AS ({with_cleaning_flags("FROM newest")}),
    snapshot AS ({cleaning_sql("FROM newest")})
SELECT column_name,
    CASE WHEN declared AND kept THEN 'both' WHEN declared THEN 'table_only' ELSE 'snapshot_only' END AS origin,
    row_count, null_count, distinct_values
FROM ({render_each(_SNAPSHOT_COLUMN, OFFER_COLUMNS, "UNION ALL")})
WHERE declared OR kept
"""

SILVER_HISTORY_BY_DELIVERY = cleaning_sql("FROM offer_rows", by="delivered_on")

COMPACT_SILVER = "SELECT * FROM silver_offers"

LATE_AND_REDELIVERED_PAGES = f"""
WITH visits AS (
    SELECT delivered_on, record.uniq_id AS id, {parse_timestamp("record.crawled_date")} AS crawled_date,
        date_diff('day', {CRAWL_DAY}, delivered_on) AS delay,
        delivered_on = min(delivered_on) OVER (PARTITION BY record.uniq_id) AS is_first
    FROM crawl_pages
)
SELECT delivered_on, count(*) AS pages, count(*) - count(id) AS without_id,
    count(DISTINCT id) FILTER (is_first) AS first_seen, count(DISTINCT id) FILTER (NOT is_first) AS redelivered,
    count(id) - count(DISTINCT id) AS repeated, count(*) FILTER (delay > 31) AS late_pages,
    max(delay)::INTEGER AS max_delay_days
FROM visits GROUP BY 1
"""

_K_TEXT = "CASE WHEN json_valid(props) THEN props ->> '$.k' END"
EVENTS_TO_SILVER = cleaning_sql(
    f"SELECT *, {parse_integer(_K_TEXT)} AS k FROM events",
    names=("event_id", "ts", "user_id", "event_type", "value", "k"),
    protected=("event_id",),
)

NEW_ROOM_FIELDS_TO_SILVER = f"""
WITH rooms AS MATERIALIZED ({typed(document_rooms(DOCUMENTS, "file_path, room"))}),
names AS (SELECT DISTINCT file_path, unnest(json_keys(room)) AS name FROM rooms),
kept AS (
    SELECT file_path, list(name ORDER BY name) AS new_names
    FROM (
        SELECT file_path, name FROM names JOIN rooms USING (file_path) WHERE name NOT IN {ROOM_COLUMNS}
        GROUP BY file_path, name HAVING 10 * (count(*) - count(room ->> name)) <= count(*)
    )
    GROUP BY file_path
), spelled AS (
    SELECT *, [name || '=' || (room ->> name) FOR name IN coalesce(new_names, [])] AS pairs
    FROM ({with_cleaning_flags("FROM rooms", by="file_path")}) LEFT JOIN kept USING (file_path)
)
SELECT DISTINCT file_path, {mask_dropped_columns()}, coalesce(array_to_string(pairs, ','), '') AS new_fields
FROM spelled WHERE complete AND list_count(pairs) = len(pairs)
"""

PUBLISH_CHECKED_DELIVERIES = f"""
WITH delivered AS (
    SELECT delivered_on, count(*) AS rows_in,
        concat_ws(',', {render_each("CASE WHEN NOT bool_and(keep_@) THEN '@' END", SILVER_COLUMNS)}) AS lost_columns
    FROM ({with_cleaning_flags("FROM offer_rows", by="delivered_on")}) GROUP BY delivered_on
), judged AS (
    SELECT *, CASE WHEN clean IS NULL THEN 'no_rows' WHEN lost_columns <> '' THEN 'columns_lost' ELSE 'published' END
        AS status
    FROM delivered LEFT JOIN (
        SELECT delivered_on, count(*) AS clean, count(DISTINCT hotel_id) AS hotels
        FROM ({SILVER_HISTORY_BY_DELIVERY}) GROUP BY ALL
    ) USING (delivered_on)
), followed AS (
    SELECT *, max(CASE WHEN status = 'published' THEN delivered_on END) OVER (ORDER BY delivered_on) AS silver_delivery
    FROM judged
)
SELECT own.delivered_on, own.status, own.rows_in, coalesce(own.clean, 0) AS rows_clean, own.lost_columns,
    silver_delivery, coalesce(shown.clean, 0) AS silver_rows, coalesce(shown.hotels, 0) AS silver_hotels
FROM followed own LEFT JOIN judged shown ON shown.delivered_on = silver_delivery
"""
