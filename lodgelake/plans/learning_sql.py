"""DuckDB reference queries for the training data and exactly comparable outputs of the plans in `learning`."""

from lodgelake.plans.shared_sql import CRAWL_DAY, LEAD_DAYS, VALID_PRICE

_LOG_PRICE = "ln(room_type_price::DOUBLE)"
_BEFORE_CUTOFF = f"({CRAWL_DAY} < '2019-10-01')"

LOG_PRICES_BY_ROOM_AND_MONTH = f"""
SELECT hotel_id || '/' || room_type_name AS room, date_trunc('month', checkin_date)::DATE AS month_start,
    {_LOG_PRICE} AS log_price
FROM silver_offers WHERE checkin_date IS NOT NULL AND room_type_name IS NOT NULL AND {VALID_PRICE}
"""

TRAINING_LOG_PRICES = f"""
SELECT hotel_id, {_LOG_PRICE} AS log_price FROM silver_offers WHERE {VALID_PRICE} AND {_BEFORE_CUTOFF}
"""

PRICE_PREDICTION_ROWS = f"""
SELECT *, if(room_type_price IS NULL, 'fill', 'test') AS role
FROM silver_offers WHERE room_type_price IS NULL OR ({VALID_PRICE} AND NOT {_BEFORE_CUTOFF})
"""

TRAINING_OCCUPANCY_COUNTS = f"""
SELECT room_type_occupancy, count(*) AS row_count
FROM offer_rows WHERE room_type_occupancy > 0 AND {_BEFORE_CUTOFF} GROUP BY ALL
"""

OCCUPANCY_PREDICTION_ROWS = f"""
SELECT uniq_id, hotel_id, crawled_date, room_type_name, room_type_occupancy,
    if(room_type_occupancy IS NULL, 'fill', 'test') AS role
FROM offer_rows WHERE room_type_occupancy IS NULL OR (room_type_occupancy > 0 AND NOT {_BEFORE_CUTOFF})
"""

FORECAST_REFERENCE_BOOKINGS = f"""
SELECT hotel_id, count(*) FILTER (is_history AND month = '2019-12') AS known_bookings,
    count(*) FILTER (is_history AND month = '2019-11') AS november_bookings,
    count(*) FILTER (month = '2019-12') AS actual_bookings
FROM (
    SELECT hotel_id, {CRAWL_DAY} < '2019-12-01' AS is_history, strftime(checkin_date, '%Y-%m') AS month
    FROM silver_offers WHERE crawled_date IS NOT NULL AND checkin_date IS NOT NULL
)
GROUP BY ALL HAVING bool_or(is_history)
"""

HOTEL_PROFILES = f"""
SELECT hotel_id, avg({_LOG_PRICE}) AS log_price, avg({LEAD_DAYS}) AS lead_days, avg(room_type_occupancy) AS persons
FROM silver_offers WHERE {LEAD_DAYS} IS NOT NULL AND room_type_occupancy IS NOT NULL AND {VALID_PRICE} GROUP BY ALL
"""

ROOM_NAMES_PER_SITE = """
SELECT ota, room_type_name, count(*) AS bookings FROM silver_offers WHERE room_type_name IS NOT NULL GROUP BY ALL
"""
