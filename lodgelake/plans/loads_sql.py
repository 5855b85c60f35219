"""DuckDB reference queries for the expected results of the plans in `loads`."""

from lodgelake.plans.shared_sql import (
    NEWEST_DOCUMENT,
    OFFER_KEY_SQL,
    OFFER_KEY,
    PAGE_ROOMS,
    PROTECTED_COLUMNS,
    SILVER_COLUMNS,
    cleaning_sql,
    demand,
    document_rooms,
    render_each,
    filled,
    revenue,
    rooms,
    union_reports_sql,
    typed,
)

_NEW_REVENUE = revenue(
    "FROM silver ANTI JOIN stored_revenue USING (hotel_id, hotel_name)"
)
_NEW_DEMAND = demand("FROM silver ANTI JOIN stored_demand USING (hotel_id, hotel_name)")
_NEW_ROOMS = rooms("FROM silver ANTI JOIN stored_rooms USING (hotel_id)")
_SILVER_CTE = "WITH silver AS (FROM silver_offers)"

LATEST_FILE_TO_GOLD = f"""
WITH silver AS ({cleaning_sql(typed(document_rooms(NEWEST_DOCUMENT)))})
{union_reports_sql(_NEW_REVENUE, _NEW_DEMAND, _NEW_ROOMS)}
"""

LOAD_REVENUE = f"{_SILVER_CTE} FROM stored_revenue UNION ALL {_NEW_REVENUE}"

LOAD_MONTHLY_DEMAND = f"{_SILVER_CTE} FROM stored_demand UNION ALL {_NEW_DEMAND}"

LOAD_ROOMS_OVERVIEW = f"{_SILVER_CTE} FROM stored_rooms UNION ALL {_NEW_ROOMS}"

GOLD_LOADS_WITH_RESTART = union_reports_sql(
    LOAD_REVENUE, LOAD_MONTHLY_DEMAND, LOAD_ROOMS_OVERVIEW
)

_SOURCES = {
    "silver": f"SELECT {render_each('@', SILVER_COLUMNS)} FROM offer_rows",
    "revenue": "FROM stored_revenue",
    "demand": "FROM stored_demand",
    "rooms": "FROM stored_rooms",
}
CREATE_TABLES_WITH_REQUIRED_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
        column_name IN {PROTECTED_COLUMNS} AS required, filled_values,
        (SELECT count(*) FROM ({source}) WHERE {filled(PROTECTED_COLUMNS)}) AS stored_rows,
        (SELECT count(*) FROM ({source}) WHERE NOT {filled(PROTECTED_COLUMNS)}) AS refused_rows
    FROM (DESCRIBE {source})
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM ({source}) WHERE {filled(PROTECTED_COLUMNS)})
        ON COLUMNS(*) INTO NAME column_name VALUE filled_values
    ) USING (column_name)
    """ for table, source in _SOURCES.items())

_FIRST_ROOMS = f"""
FROM ({rooms("FROM snapshots", extra="delivered_on")})
QUALIFY delivered_on = min(delivered_on) OVER (PARTITION BY hotel_id)
"""
_FIRST_REVENUE = revenue("FROM firsts", by="delivered_on")
_FIRST_DEMAND = demand("FROM firsts", by="delivered_on")
REPLAY_DELIVERIES_TO_GOLD = f"""
WITH snapshots AS ({cleaning_sql(typed(PAGE_ROOMS), by="delivered_on")}),
    firsts AS (FROM snapshots QUALIFY delivered_on = min(delivered_on) OVER (PARTITION BY hotel_id, hotel_name))
{union_reports_sql(_FIRST_REVENUE, _FIRST_DEMAND, _FIRST_ROOMS, "delivered_on")}
"""

REBUILD_GOLD_FROM_PAGES = f"""
WITH silver AS ({cleaning_sql(typed(PAGE_ROOMS))})
{union_reports_sql(revenue("FROM silver"), demand("FROM silver"), rooms("FROM silver"))}
"""

APPEND_NEW_MONTHS = f"""
SELECT * FROM ({demand("FROM silver_offers")}) AS fresh
WHERE NOT EXISTS (
    FROM stored_demand AS known
    WHERE known.hotel_id = fresh.hotel_id AND known.hotel_name = fresh.hotel_name
        AND known.month IS NOT DISTINCT FROM fresh.month
)
"""

UPSERT_REVENUE = f"""
SELECT hotel_id, hotel_name, old_revenue,
    CASE WHEN fresh.hotel_id IS NULL THEN old_revenue ELSE fresh.revenue END AS revenue,
    CASE WHEN known.hotel_id IS NULL THEN 'inserted' WHEN fresh.hotel_id IS NULL THEN 'kept'
        WHEN old_revenue IS NOT DISTINCT FROM fresh.revenue THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT hotel_id, hotel_name, max(revenue) AS old_revenue FROM stored_revenue GROUP BY ALL) AS known
FULL JOIN ({revenue("FROM silver_offers")}) AS fresh USING (hotel_id, hotel_name)
"""

REFRESH_ROOMS_OVERVIEW = f"""
FROM stored_rooms ANTI JOIN silver_offers USING (hotel_id) UNION ALL {rooms("FROM silver_offers")}
"""

ACCUMULATE_ROOMS_OVERVIEW = rooms(
    "FROM offer_rows", extra="count(DISTINCT delivered_on)::INTEGER AS deliveries"
)

UPSERT_CURRENT_OFFERS = f"""
SELECT {OFFER_KEY_SQL}, crawled_date, room_type_price, delivered_on,
    min(crawled_date) OVER (PARTITION BY {OFFER_KEY_SQL}) AS first_crawled
FROM offer_rows
WHERE {filled([*OFFER_KEY, "crawled_date"])} AND isfinite(room_type_price)
QUALIFY row_number() OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY crawled_date DESC, room_type_price, delivered_on) = 1
"""

_DECIMAL_CAST = "CASE WHEN isfinite(@) THEN @::VARCHAR::DECIMAL(28, 2) END"
_LINE_REVENUE = revenue("FROM lines", "room_type_price")
_LINE_ROOMS = rooms("FROM lines", "room_type_price")
GOLD_REPORTS_FOR_SUPPLIERS = f"""
WITH lines AS (
    SELECT l_suppkey AS hotel_id, s_name AS hotel_name, l_shipdate::DATE AS checkin_date, o_orderdate AS crawled_date,
        l_linestatus AS room_type_breakfast, o_orderpriority AS room_type_cancellation, l_returnflag AS room_type_name,
        {render_each(_DECIMAL_CAST, ["l_quantity"])} AS room_type_occupancy, {render_each(_DECIMAL_CAST, ["l_extendedprice"])} AS room_type_price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
    WHERE s_name IS NOT NULL
)
{union_reports_sql(_LINE_REVENUE, demand("FROM lines"), _LINE_ROOMS)}
"""

_GRAINS = {
    "revenue": (revenue("FROM silver_offers"), [*PROTECTED_COLUMNS]),
    "demand": (demand("FROM silver_offers"), [*PROTECTED_COLUMNS, "month"]),
    "rooms": (
        rooms("FROM silver_offers"),
        [*PROTECTED_COLUMNS, "breakfast", "cancelation", "room_name"],
    ),
}
_NULL_SAFE_MATCH = "known.@ IS NOT DISTINCT FROM fresh.@"
LOAD_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, '{rule}' AS guard, count(*) AS candidates, count(*) FILTER (NOT blocked) AS inserted,
        count(*) FILTER (blocked AND NOT present) AS missed, count(*) FILTER (present AND NOT blocked) AS doubled
    FROM (
        SELECT EXISTS (FROM stored_{target} AS known WHERE {render_each(_NULL_SAFE_MATCH, key, " AND ")}) AS blocked,
            EXISTS (FROM stored_{report} AS known WHERE {render_each(_NULL_SAFE_MATCH, grain, " AND ")}) AS present
        FROM ({candidates}) AS fresh
    )
    """
    for report, (candidates, grain) in _GRAINS.items()
    for rule, target, key in (
        ("hotel_id", report, ["hotel_id"]),
        ("hotel_pair", report, PROTECTED_COLUMNS),
        ("revenue_pair", "revenue", PROTECTED_COLUMNS),
        ("grain", report, grain),
    )
)

_RECONCILIATION_METRICS = {
    "silver_rows": "count(*) FROM silver_offers",
    "revenue_rows": "count(*) FROM stored_revenue",
    "demand_rows": "count(*) FROM stored_demand",
    "rooms_rows": "count(*) FROM stored_rooms",
    "demand_bookings": "coalesce(sum(bookings), 0)::BIGINT FROM stored_demand",
    "rooms_bookings": "coalesce(sum(bookings), 0)::BIGINT FROM stored_rooms",
}
_METRICS_PER_HOTEL = ", ".join(
    f"(SELECT {metric_sql} WHERE hotel_id = pair.hotel_id AND hotel_name = pair.hotel_name) AS {name}"
    for name, metric_sql in _RECONCILIATION_METRICS.items()
)
_ALL_TABLES = ["silver_offers", "stored_revenue", "stored_demand", "stored_rooms"]
GOLD_CROSS_CHECK = f"""
SELECT *,
    CASE WHEN revenue_rows + demand_rows + rooms_rows = 0 THEN 'not_loaded'
        WHEN 0 IN (revenue_rows, demand_rows, rooms_rows) THEN 'half_loaded'
        WHEN revenue_rows > 1 OR demand_bookings <> rooms_bookings THEN 'inconsistent'
        WHEN silver_rows = 0 THEN 'gone' WHEN demand_bookings <> silver_rows THEN 'stale' ELSE 'ok' END AS status
FROM (SELECT *, {_METRICS_PER_HOTEL} FROM ({render_each("SELECT hotel_id, hotel_name FROM @", _ALL_TABLES, " UNION ")}) AS pair)
"""

# Star schema facts without their surrogate keys, whose values are arbitrary.
FIRST_DELIVERY_OF_EACH_OFFER_ROW = f"""
SELECT {", ".join(SILVER_COLUMNS)}, min(delivered_on) AS delivered_on
FROM offer_rows WHERE {filled(SILVER_COLUMNS)} GROUP BY ALL
"""
