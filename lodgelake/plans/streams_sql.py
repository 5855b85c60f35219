"""DuckDB SQL for the expected results of the plans in `streams` once all input has arrived."""

from lodgelake.plans.shared_sql import (
    CRAWL_DAY,
    DOCUMENTS,
    OFFER_KEY_SQL,
    OFFER_KEY,
    PRICE,
    PROTECTED_COLUMNS,
    SILVER_COLUMNS,
    document_rooms,
    render_each,
    filled,
    parse_float,
    parse_integer,
    typed,
    whole,
)

STREAM_FOLDER_TO_SILVER = f"""
SELECT DISTINCT {render_each("@", SILVER_COLUMNS)} FROM ({typed(document_rooms(DOCUMENTS))}) WHERE {filled(SILVER_COLUMNS)}
"""

STREAM_PAGES_TO_REVENUE = f"""
SELECT hotel_id, hotel_name, count(*) AS bookings, {whole(f"sum({PRICE})")} AS revenue
FROM (
    SELECT {parse_integer("record.hotel_id")} AS hotel_id, record.hotel_name AS hotel_name,
        {parse_float("room.room_type_price")} AS room_type_price
    FROM (SELECT record, unnest(record.room_type) AS room FROM (SELECT DISTINCT pageurl, record FROM crawl_pages))
)
WHERE {filled(PROTECTED_COLUMNS)} GROUP BY ALL
"""

STREAM_NEW_HOTELS = f"""
SELECT DISTINCT hotel_id, hotel_name,
    CASE WHEN hotel_id IN (SELECT hotel_id FROM stored_revenue) THEN 'new_name' ELSE 'new_hotel' END AS kind
FROM offer_rows ANTI JOIN stored_revenue USING (hotel_id, hotel_name)
WHERE {filled(PROTECTED_COLUMNS)}
"""

STREAM_NULL_MONITOR = f"""
SELECT {CRAWL_DAY} - days_back::INTEGER AS window_start, ota, count(*) AS row_count,
    count(*) FILTER (NOT {filled(SILVER_COLUMNS)}) AS incomplete_rows,
    count(*) FILTER (room_type_price IS NULL) AS null_prices, 10 * incomplete_rows > row_count AS alert
FROM (SELECT *, unnest(range(7)) AS days_back FROM offer_rows WHERE crawled_date IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_PRICE_MOVES = f"""
SELECT *, lag(crawled_date) OVER in_order AS previous_crawled, lag(price) OVER in_order AS previous_price,
    CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT {OFFER_KEY_SQL}, crawled_date, min(room_type_price) AS price
    FROM offer_rows WHERE {filled([*OFFER_KEY, "crawled_date"])} AND isfinite(room_type_price) GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY {OFFER_KEY_SQL} ORDER BY crawled_date)
QUALIFY lead(crawled_date) OVER in_order IS NULL AND price <> previous_price
"""

STREAM_CRAWL_RUNS = """
WITH paused AS (
    SELECT ota, crawled_date, room_type_price,
        epoch_us(crawled_date) - lag(epoch_us(crawled_date)) OVER (PARTITION BY ota ORDER BY crawled_date) AS pause
    FROM offer_rows WHERE ota IS NOT NULL AND crawled_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY ota ORDER BY crawled_date) AS run
    FROM paused
)
SELECT ota, min(crawled_date) AS run_start, max(crawled_date) AS run_end, count(*) AS row_count,
    count(*) FILTER (isfinite(room_type_price)) AS priced_rows
FROM numbered GROUP BY ota, run
"""
