"""DuckDB reference queries for the plans in `analytics`."""

from lodgelake.plans.shared_sql import (
    CRAWL_DAY,
    LEAD_DAYS,
    OFFER_KEY_SQL,
    OFFER_KEY,
    PRICE,
    VALID_PRICE,
    demand,
    filled,
    parse_date,
    parse_float,
    parse_timestamp,
    parse_integer,
    revenue,
    rooms,
    whole,
)

_REVENUE = whole(f"sum({PRICE})")

REVENUE_RANKED = f"""
SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM ({revenue("FROM silver_offers")})
"""

MONTHLY_DEMAND = demand("FROM silver_offers")

ROOMS_OVERVIEW = rooms("FROM silver_offers")

REVENUE_BY_PERIOD = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{level}' AS level, {group_cols} count(*) AS bookings, {_REVENUE} AS revenue
    FROM (
        SELECT *, year(checkin_date)::INTEGER AS checkin_year, quarter(checkin_date)::INTEGER AS checkin_quarter
        FROM silver_offers WHERE checkin_date IS NOT NULL
    )
    GROUP BY ALL HAVING count(*) > 0
    """
    for level, group_cols in (
        ("hotel_quarter", "hotel_id, checkin_year, checkin_quarter,"),
        ("hotel_year", "hotel_id, checkin_year,"),
        ("year", "checkin_year,"),
        ("total", ""),
    )
)

TOP_ROOMS_PER_HOTEL = f"""
SELECT hotel_id,
    (row_number() OVER (PARTITION BY hotel_id ORDER BY revenue DESC NULLS LAST, room_name))::INTEGER AS place,
    room_name, bookings, revenue, {whole("sum(total) OVER (PARTITION BY hotel_id)")} AS hotel_revenue
FROM (
    SELECT hotel_id, room_type_name AS room_name, count(*) AS bookings, {_REVENUE} AS revenue, sum({PRICE}) AS total
    FROM silver_offers WHERE room_type_name IS NOT NULL AND isfinite(room_type_price) GROUP BY ALL
)
QUALIFY place <= 3
"""

SITE_MARKET_SHARE = f"""
SELECT *, 100 * bookings / sum(bookings) OVER (PARTITION BY month_start) AS booking_percent,
    100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_percent
FROM (
    SELECT date_trunc('month', checkin_date)::DATE AS month_start, ota, count(DISTINCT hotel_id) AS hotels,
        count(*) AS bookings, {_REVENUE} AS revenue
    FROM silver_offers WHERE checkin_date IS NOT NULL GROUP BY ALL
)
"""

SOLD_OUT_RATE = f"""
WITH typed_pages AS (
    SELECT {parse_integer("record.hotel_id")} AS hotel_id, {parse_date("record.checkin_date")} AS night, record.ota AS ota,
        {parse_timestamp("record.crawled_date")} AS crawled, coalesce(len(record.room_type), 0) AS rooms
    FROM crawl_pages
), visits AS (
    SELECT hotel_id, night, crawled, max(rooms) = 0 AS sold_out,
        row_number() OVER (PARTITION BY hotel_id, night ORDER BY crawled DESC, max(rooms) DESC) = 1 AS is_last
    FROM typed_pages WHERE {filled(["hotel_id", "night", "ota", "crawled"])} GROUP BY hotel_id, night, ota, crawled
)
SELECT hotel_id, date_trunc('month', night)::DATE AS month_start, count(DISTINCT night) AS nights,
    count(*) FILTER (sold_out AND is_last) AS sold_out_nights, count(*) AS visits,
    count(*) FILTER (sold_out) AS sold_out_visits, 100 * sold_out_visits / count(*) AS sold_out_percent
FROM visits GROUP BY 1, 2
"""

CALENDAR_DEMAND = """
WITH booked AS (
    SELECT hotel_id, date_trunc('month', checkin_date)::DATE AS month_start, count(*) AS found
    FROM silver_offers WHERE checkin_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT hotel_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM booked GROUP BY hotel_id
), months AS (
    SELECT hotel_id, month_start, coalesce(found, 0) AS bookings
    FROM calendar LEFT JOIN booked USING (hotel_id, month_start)
)
SELECT *, bookings - lag(bookings, 1, 0) OVER in_order AS demand,
    bookings + lag(bookings, 1, 0) OVER in_order + lag(bookings, 2, 0) OVER in_order AS trailing_bookings,
    lag(bookings, 12) OVER in_order AS year_ago_bookings
FROM months WINDOW in_order AS (PARTITION BY hotel_id ORDER BY month_start)
"""

LEAD_TIME_CURVE = f"""
SELECT *, sum(bookings) OVER (PARTITION BY hotel_id ORDER BY lead_week DESC)
    / sum(bookings) OVER (PARTITION BY hotel_id) AS cumulative_share
FROM (
    SELECT hotel_id, floor({LEAD_DAYS} / 7)::INTEGER AS lead_week, count(*) AS bookings, avg({PRICE}) AS avg_price
    FROM silver_offers WHERE {LEAD_DAYS} IS NOT NULL GROUP BY ALL
)
"""

PRICE_OUTLIERS = f"""
WITH medians AS (
    SELECT hotel_id AS hotel, room_type_name AS room,
        list_sort(list(room_type_price))[(count(*) + 1) // 2] AS median_price
    FROM silver_offers WHERE {VALID_PRICE} GROUP BY ALL
)
SELECT uniq_id, hotel_id, room_type_name, checkin_date, crawled_date, room_type_price, median_price,
    CASE WHEN NOT {VALID_PRICE} THEN 'invalid' WHEN room_type_price > 5 * median_price::DOUBLE THEN 'high'
        WHEN 5 * room_type_price::DOUBLE < median_price THEN 'low' END AS reason
FROM silver_offers LEFT JOIN medians ON hotel = hotel_id AND room IS NOT DISTINCT FROM room_type_name
WHERE reason IS NOT NULL
"""

REVENUE_WITHOUT_OUTLIERS = f"""
WITH priced AS (SELECT hotel_id, room_type_price FROM silver_offers WHERE room_type_price IS NOT NULL),
    plausible AS (FROM priced EXCEPT ALL SELECT hotel_id, room_type_price FROM ({PRICE_OUTLIERS}))
SELECT hotel_id, priced_rows, priced_rows - coalesce(plausible_rows, 0) AS outlier_rows, revenue, plausible_revenue
FROM (SELECT hotel_id, count(room_type_price) AS priced_rows, {_REVENUE} AS revenue FROM silver_offers GROUP BY ALL)
LEFT JOIN (SELECT hotel_id, count(*) AS plausible_rows, {_REVENUE} AS plausible_revenue FROM plausible GROUP BY ALL)
    USING (hotel_id)
"""

OFFER_PRICE_HISTORY = f"""
WITH instants AS (
    SELECT {OFFER_KEY_SQL}, crawled_date, min(room_type_price) AS price
    FROM silver_offers WHERE {filled([*OFFER_KEY, "crawled_date"])} AND isfinite(room_type_price) GROUP BY ALL
), periods AS (
    SELECT {OFFER_KEY_SQL}, price, island, min(crawled_date) AS valid_from, count(*) AS crawls
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY crawled_date)
            - row_number() OVER (PARTITION BY {OFFER_KEY_SQL}, price ORDER BY crawled_date) AS island
        FROM instants
    )
    GROUP BY ALL
)
SELECT {OFFER_KEY_SQL}, valid_from, lead(valid_from) OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY valid_from) AS valid_to, price, crawls
FROM periods
"""

SITE_PRICE_PARITY = f"""
WITH quotes AS (
    SELECT {OFFER_KEY_SQL}, {CRAWL_DAY} AS crawl_day, min(room_type_price)::DOUBLE AS price
    FROM silver_offers WHERE {filled([*OFFER_KEY, "crawled_date"])} AND {VALID_PRICE} GROUP BY ALL
)
SELECT a.ota AS ota_a, b.ota AS ota_b, count(*) AS points, count(DISTINCT hotel_id) AS hotels,
    count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (b.price < a.price) AS b_cheaper,
    count(*) FILTER (a.price = b.price) AS same_price, avg(b.price / a.price) AS mean_ratio
FROM quotes AS a
JOIN quotes AS b USING (hotel_id, checkin_date, room_type_name, room_type_breakfast, room_type_cancellation, crawl_day)
WHERE a.ota < b.ota
GROUP BY ALL
"""


def _premium_sql(term_col: str, premium_value: str, basic_value: str) -> str:
    return f"""
    WITH crawls AS (
        SELECT {", ".join(name for name in OFFER_KEY if name != term_col)}, crawled_date,
            min({PRICE}) FILTER (lower({term_col}) = '{premium_value}') AS better,
            min({PRICE}) FILTER (lower({term_col}) = '{basic_value}') AS basic
        FROM silver_offers
        WHERE {filled([*OFFER_KEY, "crawled_date"])} AND {VALID_PRICE} AND length({term_col}) = strlen({term_col})
        GROUP BY ALL
    )
    SELECT hotel_id, count(*) AS pairs, avg(better) AS avg_with, avg(basic) AS avg_without,
        avg_with / avg_without AS premium_ratio
    FROM crawls WHERE better IS NOT NULL AND basic IS NOT NULL GROUP BY hotel_id
    """


BREAKFAST_PREMIUM = _premium_sql(
    "room_type_breakfast", "breakfast included", "room only"
)

REFUND_PREMIUM = _premium_sql(
    "room_type_cancellation", "free cancellation", "non-refundable"
)

DELIVERY_DIFF = f"""
WITH steps AS (
    SELECT delivered_on AS later, lag(delivered_on) OVER (ORDER BY delivered_on) AS earlier
    FROM (SELECT DISTINCT delivered_on FROM offer_rows) QUALIFY earlier IS NOT NULL
), prices AS (
    SELECT delivered_on, {OFFER_KEY_SQL}, min(room_type_price) AS price
    FROM offer_rows WHERE {filled(OFFER_KEY)} AND isfinite(room_type_price) GROUP BY ALL
)
SELECT later AS delivered_on, hotel_id,
    count(*) FILTER (old_price IS NULL) AS added, count(*) FILTER (new_price IS NULL) AS removed,
    count(*) FILTER (new_price > old_price) AS dearer, count(*) FILTER (new_price < old_price) AS cheaper,
    count(*) FILTER (new_price = old_price) AS unchanged
FROM (SELECT later, {OFFER_KEY_SQL}, price AS old_price FROM prices JOIN steps ON delivered_on = earlier)
FULL JOIN (SELECT later, {OFFER_KEY_SQL}, price AS new_price FROM prices JOIN steps ON delivered_on = later)
    USING (later, {OFFER_KEY_SQL})
GROUP BY ALL
"""

HOTEL_RETENTION_BY_DELIVERY = """
WITH firsts AS (
    SELECT hotel_id, min(delivered_on) AS first_delivered_on FROM offer_rows WHERE hotel_id IS NOT NULL GROUP BY ALL
)
SELECT first_delivered_on, delivered_on, count(seen) AS hotels, count(*) AS cohort_size,
    100 * hotels / cohort_size AS retained_percent
FROM firsts JOIN (SELECT DISTINCT delivered_on FROM offer_rows) ON delivered_on >= first_delivered_on
LEFT JOIN (SELECT DISTINCT hotel_id, delivered_on, true AS seen FROM offer_rows) USING (hotel_id, delivered_on)
GROUP BY first_delivered_on, delivered_on
"""

HOTEL_NAME_HISTORY = """
SELECT *, count(*) OVER (PARTITION BY hotel_id) AS name_count,
    first_value(hotel_name) OVER (
        PARTITION BY hotel_id ORDER BY bookings DESC, last_crawled DESC NULLS LAST, hotel_name
    ) AS preferred_name
FROM (
    SELECT hotel_id, hotel_name, count(*) AS bookings,
        min(crawled_date) AS first_crawled, max(crawled_date) AS last_crawled
    FROM silver_offers GROUP BY ALL
)
"""

HOTEL_IDENTITY_GROUPS = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT hotel_id, split_part(pageurl, '?', 1) AS address FROM silver_offers WHERE address <> ''
), reachable (hotel_id, other) AS (
    SELECT DISTINCT hotel_id, hotel_id FROM silver_offers
    UNION
    SELECT reachable.hotel_id, far.hotel_id
    FROM reachable JOIN listings AS near ON near.hotel_id = other JOIN listings AS far USING (address)
)
SELECT hotel_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(bookings) OVER (PARTITION BY group_id))::BIGINT AS group_bookings
FROM (SELECT hotel_id, min(other) AS group_id FROM reachable GROUP BY ALL)
JOIN (SELECT hotel_id, count(*) AS bookings FROM silver_offers GROUP BY ALL) USING (hotel_id)
"""

REVENUE_BY_HOTEL_GROUP = f"""
WITH grouped AS (
    SELECT *, count(*) OVER (PARTITION BY group_id, hotel_name) AS name_bookings
    FROM silver_offers JOIN ({HOTEL_IDENTITY_GROUPS}) USING (hotel_id)
)
SELECT group_id, group_size, first(hotel_name ORDER BY name_bookings DESC, hotel_name) AS group_name,
    count(*) AS bookings, {_REVENUE} AS revenue
FROM grouped GROUP BY ALL
"""

CRAWL_GAPS = f"""
SELECT *, lead(last_seen) OVER (PARTITION BY hotel_id ORDER BY last_seen) AS next_seen,
    date_diff('day', last_seen, coalesce(next_seen, max(last_seen) OVER ()))::INTEGER AS gap_days
FROM (SELECT DISTINCT hotel_id, {CRAWL_DAY} AS last_seen FROM silver_offers WHERE crawled_date IS NOT NULL)
QUALIFY gap_days > 30
"""

BEST_AVAILABLE_RATE = f"""
WITH priced AS (
    SELECT {parse_integer("record.hotel_id")} AS hotel_id, {parse_date("record.checkin_date")} AS checkin_date,
        record.ota AS ota, {parse_timestamp("record.crawled_date")} AS crawled_date,
        {parse_float("room.room_type_price")} AS room_type_price
    FROM (SELECT record, unnest(list_append(record.room_type, NULL)) AS room FROM crawl_pages)
), visits AS (
    SELECT hotel_id, checkin_date, ota, crawled_date, {CRAWL_DAY} AS day,
        min(room_type_price) FILTER ({VALID_PRICE}) AS rate
    FROM priced WHERE {filled(["hotel_id", "checkin_date", "ota", "crawled_date"])} GROUP BY ALL
), standing AS (
    SELECT hotel_id, checkin_date, as_of, ota, rate
    FROM (SELECT DISTINCT hotel_id, checkin_date, day AS as_of FROM visits) JOIN visits USING (hotel_id, checkin_date)
    WHERE day <= as_of
    QUALIFY row_number() OVER (PARTITION BY hotel_id, checkin_date, as_of, ota ORDER BY crawled_date DESC) = 1
)
SELECT hotel_id, checkin_date, as_of, count(*) AS sites_seen, count(rate) AS sites_open, min(rate) AS best_rate,
    first(ota ORDER BY rate, ota) FILTER (rate IS NOT NULL) AS best_ota
FROM standing GROUP BY ALL
"""
