"""DuckDB reference queries for the expected results of the plans in `quality`."""

from lodgelake.plans.shared_sql import (
    CRAWL_DAY,
    OFFER_COLUMNS,
    PRICE,
    SPARSE_COLUMNS,
    VALID_PRICE,
    cleaning_sql,
    render_each,
    filled,
    with_cleaning_flags,
    mask_dropped_columns,
    whole,
)

_KEPT_ROW = f"row({render_each('CASE WHEN keep_@ THEN @ END', OFFER_COLUMNS)})"

CLEAN_OFFERS = cleaning_sql("FROM offer_rows")

CLEANING_RUN_REPORT = f"""
WITH totals AS (
    SELECT count(*) AS all_rows, count(*) FILTER (complete) AS complete_rows,
        count(DISTINCT {_KEPT_ROW}) FILTER (complete) AS clean_rows,
        {render_each("coalesce(bool_and(keep_@), true)::INTEGER", OFFER_COLUMNS, " + ")} AS kept,
        {render_each("(count(@) < count(*))::INTEGER", OFFER_COLUMNS, " + ")} AS with_nulls,
        {render_each("(count(@) < count(*) AND bool_and(keep_@))::INTEGER", OFFER_COLUMNS, " + ")} AS kept_with_nulls
    FROM ({with_cleaning_flags("FROM offer_rows")})
), stages (stage, rows_before, row_count, column_count, null_columns, expected) AS (
    SELECT 'input', all_rows, all_rows, 16, with_nulls, 16 FROM totals
    UNION ALL SELECT 'columns_dropped', all_rows, all_rows, kept, kept_with_nulls, kept FROM totals
    UNION ALL SELECT 'nulls_dropped', all_rows, complete_rows, kept, 0, kept FROM totals
    UNION ALL SELECT 'deduplicated', complete_rows, clean_rows, kept, 0, 12 FROM totals
)
SELECT stage, row_count, column_count, null_columns, rows_before - row_count AS rows_removed,
    CASE WHEN stage = 'input' THEN 0 ELSE 100 * rows_removed / nullif(rows_before, 0) END AS removed_percent,
    CASE WHEN row_count > 0 THEN 'Valid Input' ELSE 'Corrupted input' END AS row_status,
    CASE WHEN column_count = expected THEN 'Valid number of columns'
        WHEN column_count > expected THEN 'Exceeded number of valid columns'
        ELSE 'Less than number of valid columns' END AS column_status
FROM stages
"""

_COLUMN_NULL_STATS = """
'@' AS column_name, count(*) AS row_count, count(*) - count(@) AS null_count,
100 * null_count / nullif(row_count, 0) AS null_percent
"""

NULL_PROFILE = f"""
SELECT *, CASE WHEN null_count = 0 THEN 'none' WHEN null_percent > threshold THEN 'above' ELSE 'below' END AS bucket
FROM (
    SELECT unnest([0, 10]) AS threshold, *
    FROM ({render_each(f"SELECT {_COLUMN_NULL_STATS} FROM offer_rows", OFFER_COLUMNS, " UNION ALL ")})
)
"""

NULL_STATUS = f"""
SELECT bucket, count(column_name)::INTEGER AS column_count,
    coalesce(string_agg(column_name, ',' ORDER BY list_position({list(OFFER_COLUMNS)}, column_name)), '')
        AS column_names,
    max(coalesce(null_percent, 0)) FILTER (column_name IS NOT NULL) AS max_null_percent,
    CASE WHEN column_count = 0 OR bucket = 'none' THEN 'ok' WHEN bucket = 'above' THEN 'warning' ELSE 'info' END
        AS status
FROM (SELECT unnest(['above', 'below', 'none']) AS bucket)
LEFT JOIN (FROM ({NULL_PROFILE}) WHERE threshold = 10) USING (bucket)
GROUP BY bucket
"""

DROP_NULL_COLUMNS = f"SELECT {mask_dropped_columns()}, delivered_on FROM ({with_cleaning_flags('FROM offer_rows')})"

DROP_NULL_ROWS = f"""
SELECT {render_each("@", OFFER_COLUMNS)}, delivered_on FROM ({with_cleaning_flags("FROM offer_rows", protected=())}) WHERE complete
"""

DEDUPE_ROWS = """
SELECT * EXCLUDE (delivered_on), count(*) AS copies, min(delivered_on) AS first_delivered_on
FROM offer_rows GROUP BY ALL
"""

NULL_THRESHOLD_TRADEOFF = " UNION ALL ".join(f"""
    SELECT {threshold} AS threshold,
        concat_ws(',', {render_each("CASE WHEN NOT bool_and(keep_@) THEN '@' END", OFFER_COLUMNS)}) AS dropped_columns,
        count(*) FILTER (complete) AS complete_rows, count(DISTINCT {_KEPT_ROW}) FILTER (complete) AS clean_rows,
        100 * clean_rows / nullif(count(*), 0) AS kept_percent
    FROM ({with_cleaning_flags("FROM offer_rows", limit=threshold)})
    """ for threshold in (0, 1, 5, 10, 15, 25, 100))

NULL_DRIFT_BY_DELIVERY = f"""
SELECT *, lag(null_percent) OVER earlier AS previous_percent, null_percent > 10 AS over_limit,
    coalesce((null_percent > 10) <> (lag(null_percent) OVER earlier > 10), false) AS crossed
FROM ({render_each(f"SELECT delivered_on, {_COLUMN_NULL_STATS} FROM offer_rows GROUP BY 1", OFFER_COLUMNS, " UNION ALL ")})
WINDOW earlier AS (PARTITION BY column_name ORDER BY delivered_on)
"""

VOLUME_DRIFT_BY_DELIVERY = """
WITH counts AS (
    SELECT site AS ota, day AS delivered_on,
        (SELECT count(*) FROM offer_rows WHERE ota IS NOT DISTINCT FROM site AND delivered_on = day) AS row_count
    FROM (SELECT ota AS site, min(delivered_on) AS first_day FROM offer_rows GROUP BY ALL)
    JOIN (SELECT DISTINCT delivered_on AS day FROM offer_rows) ON day >= first_day
)
SELECT *, avg(row_count) OVER recent AS usual_rows,
    coalesce(row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2, false) AS alert
FROM counts WINDOW recent AS (PARTITION BY ota ORDER BY delivered_on ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

PRICE_DRIFT_BY_DELIVERY = f"""
WITH steps AS (
    SELECT delivered_on AS later, lag(delivered_on) OVER (ORDER BY delivered_on) AS earlier
    FROM (SELECT DISTINCT delivered_on FROM offer_rows)
), levels AS (
    SELECT ota, hotel_id, room_type_name, delivered_on, geomean(room_type_price::DOUBLE) AS price
    FROM offer_rows WHERE {VALID_PRICE} GROUP BY ota, hotel_id, room_type_name, delivered_on
), medians AS (
    SELECT ota, later AS delivered_on, count(*) AS rooms,
        list_sort(list(newer.price / older.price))[(count(*) + 1) // 2] AS median_ratio
    FROM levels newer JOIN levels older USING (ota, hotel_id, room_type_name)
    JOIN steps ON newer.delivered_on = later AND older.delivered_on = earlier
    GROUP BY ota, later
)
SELECT *, rooms >= 10 AND median_ratio NOT BETWEEN 1 / 1.5 AND 1.5 AS alert FROM medians
"""

CLEANING_LOSS_BY_HOTEL = f"""
SELECT hotel_id, count(*) AS rows_in, count(*) FILTER (NOT complete) AS lost_to_nulls,
    count(*) FILTER (complete) - count(DISTINCT {_KEPT_ROW}) FILTER (complete) AS lost_as_repeats,
    count(DISTINCT {_KEPT_ROW}) FILTER (complete) AS rows_kept,
    {whole(f"coalesce(sum({PRICE}) FILTER (NOT complete), 0)")} AS revenue_lost
FROM ({with_cleaning_flags("FROM offer_rows")}) GROUP BY 1
"""

_VIOLATIONS = {
    "price_above_zero": "NOT isfinite(room_type_price) OR room_type_price <= 0",
    "occupancy_above_zero": "room_type_occupancy <= 0",
    "rating_from_0_to_10": "isnan(rating_count) OR rating_count < 0 OR rating_count > 10",
    "ranks_from_one": "least(default_rank, price_rank) < 1",
    "checkin_not_before_crawl": f"checkin_date < {CRAWL_DAY}",
    "crawl_not_after_delivery": f"{CRAWL_DAY} > delivered_on",
    "hotel_name_not_blank": "regexp_full_match(hotel_name, ' *')",
    "breakfast_not_blank": "regexp_full_match(room_type_breakfast, ' *')",
}
OFFER_RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT delivered_on, '{rule}' AS rule, count({predicate}) AS checked_rows, count(*) FILTER ({predicate}) AS violations,
        100 * violations / nullif(checked_rows, 0) AS violation_percent
    FROM offer_rows GROUP BY delivered_on
    """ for rule, predicate in _VIOLATIONS.items())

FILL_FROM_EARLIER_CRAWLS = f"""
WITH crawls AS (
    SELECT hotel_id, ota, crawled_date, {render_each("max(@) FILTER (NOT isnan(@::DOUBLE)) AS own_@", SPARSE_COLUMNS)}
    FROM offer_rows WHERE {filled(["hotel_id", "ota", "crawled_date"])} GROUP BY ALL
), carried_on AS (
    SELECT *, {render_each("last_value(own_@ IGNORE NULLS) OVER so_far AS @", SPARSE_COLUMNS)}
    FROM crawls WINDOW so_far AS (PARTITION BY hotel_id, ota ORDER BY crawled_date)
)
SELECT hotel_id, ota, crawled_date, {render_each("@", SPARSE_COLUMNS)},
    {render_each("(own_@ IS NULL AND @ IS NOT NULL)::INTEGER", SPARSE_COLUMNS, " + ")} AS carried
FROM carried_on
"""

_KEYS = (
    ("silver_offers", "declared", ["uniq_id"]),
    (
        "silver_offers",
        "grain",
        ["uniq_id", "room_type_name", "room_type_breakfast", "room_type_cancellation"],
    ),
    ("stored_revenue", "declared", ["hotel_id"]),
    ("stored_revenue", "grain", ["hotel_id", "hotel_name"]),
    ("stored_demand", "declared", ["hotel_id"]),
    ("stored_demand", "grain", ["hotel_id", "hotel_name", "month"]),
    ("stored_rooms", "declared", ["hotel_id"]),
    (
        "stored_rooms",
        "grain",
        ["hotel_id", "hotel_name", "breakfast", "cancelation", "room_name"],
    ),
)
DECLARED_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{kind}' AS key_kind, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table} WHERE NOT {filled(key)}) AS null_key_rows,
        count(*) AS distinct_keys, count(*) FILTER (size > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(size), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS size, count(DISTINCT whole_row) AS variants
        FROM {table} AS whole_row WHERE {filled(key)} GROUP BY {render_each("@", key)}
    )
    """ for table, kind, key in _KEYS)

_TABLE_PROFILE = """
SELECT '@' AS table_name, column_name, row_count, row_count - filled AS null_count,
    100 * null_count / nullif(row_count, 0) AS null_percent,
    row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM @)) AS duplicate_rows
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM @)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
"""

DATABASE_QUALITY_SWEEP = f"""
SELECT CASE WHEN table_name = 'silver_offers' THEN 'silver' ELSE 'gold' END AS layer, * EXCLUDE (duplicate_rows),
    null_count > 0 AS has_nulls, duplicate_rows, 100 * duplicate_rows / nullif(row_count, 0) AS duplicate_percent
FROM ({render_each(_TABLE_PROFILE, ["silver_offers", "stored_revenue", "stored_demand", "stored_rooms"], "UNION ALL")})
"""

SHARED_TABLES_QUALITY_SWEEP = render_each(
    _TABLE_PROFILE,
    ["customer", "orders", "lineitem", "events", "documents", "embeddings"],
    "UNION ALL",
)
