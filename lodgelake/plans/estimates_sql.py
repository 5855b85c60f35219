"""DuckDB reference queries for the exact values that the plans in `estimates` approximate."""

from lodgelake.plans.shared_sql import SILVER_COLUMNS, render_each

EXACT_COLUMN_PROFILE = render_each(
    "SELECT '@' AS column_name, count(@) AS filled_values, count(DISTINCT @) AS distinct_values FROM silver_offers",
    SILVER_COLUMNS,
    " UNION ALL ",
)

SORTED_PRICES_PER_SITE_AND_MONTH = """
SELECT ota, date_trunc('month', checkin_date)::DATE AS month_start,
    list(room_type_price ORDER BY room_type_price) AS prices
FROM silver_offers WHERE checkin_date IS NOT NULL AND isfinite(room_type_price) GROUP BY ALL
"""

EXACT_CRAWL_COVERAGE = """
SELECT ['site_delivery', 'site', 'delivery', 'total'][grouping(ota, delivered_on) + 1] AS level, ota, delivered_on,
    count(*) AS row_count, count(DISTINCT hotel_id) AS hotels, count(DISTINCT (hotel_id, checkin_date)) AS hotel_nights
FROM offer_rows WHERE hotel_id IS NOT NULL AND ota IS NOT NULL AND checkin_date IS NOT NULL
GROUP BY CUBE (ota, delivered_on) HAVING count(*) > 0 ORDER BY ALL
"""

BOOKINGS_PER_HOTEL = (
    "SELECT hotel_id, count(*) AS bookings FROM silver_offers GROUP BY ALL"
)
