"""DuckDB reference queries for the event log jobs, over views named after the input tables."""

LOGS_WITH_QUARTER = """
SELECT DISTINCT *, year(event_dt)::INTEGER AS log_year, quarter(event_dt)::INTEGER AS log_quarter
FROM user_logs
"""

QUARTER_SUMMARY = f"""
SELECT log_year, log_quarter, count(*) AS log_rows, count(DISTINCT visitor_uuid) AS visitors,
    min(event_dt) AS first_dt, max(event_dt) AS last_dt
FROM ({LOGS_WITH_QUARTER}) GROUP BY ALL
"""

EXACT_QUARTER_VISITORS = f"""
SELECT log_year, log_quarter, event_name, count(DISTINCT event_dt::DATE)::INTEGER AS active_days,
    count(DISTINCT visitor_uuid) AS visitors
FROM ({LOGS_WITH_QUARTER}) WHERE event_dt IS NOT NULL GROUP BY ALL
"""

EXAMPLE_VISITOR_EVENTS = """
SELECT DISTINCT log_id, event_name, event_dt FROM user_logs
WHERE visitor_uuid = '7a3c9e51-d2b8-1046-b9f7-58e0c6a4d213' ORDER BY event_dt NULLS LAST, log_id
"""

VISITOR_TIMELINES = """
SELECT visitor_uuid,
    row_number() OVER (PARTITION BY visitor_uuid ORDER BY event_dt NULLS LAST, log_id) AS step_no,
    log_id, event_name, event_dt
FROM (SELECT DISTINCT * FROM user_logs) WHERE visitor_uuid IS NOT NULL
"""

EVENTS_SINCE_TODAY = """
SELECT DISTINCT *, event_dt >= DATE '2022-01-01' AS after_today FROM user_logs
WHERE event_dt >= DATE '2021-12-31'
"""

EVENTS_AFTER_TODAY = (
    "SELECT DISTINCT * FROM user_logs WHERE event_dt::DATE > DATE '2021-12-31'"
)

QUARTER_ACTIVITY = """
SELECT event_dt::DATE AS log_day, event_name, count(DISTINCT log_id) AS actions,
    count(DISTINCT visitor_uuid) AS visitors
FROM user_logs WHERE date_trunc('quarter', event_dt) = DATE '2021-10-01' GROUP BY ALL
"""

SESSIONS = """
WITH marked AS (
    SELECT *, (event_dt - lag(event_dt) OVER (PARTITION BY visitor_uuid ORDER BY event_dt)
        > INTERVAL 30 MINUTE) IS NOT FALSE AS starts
    FROM (SELECT DISTINCT * FROM user_logs) WHERE visitor_uuid IS NOT NULL AND event_dt IS NOT NULL
)
SELECT visitor_uuid, session_start, max(event_dt) AS session_end, count(*) AS actions
FROM (
    SELECT *, max(event_dt) FILTER (starts) OVER (PARTITION BY visitor_uuid ORDER BY event_dt)
        AS session_start
    FROM marked)
GROUP BY ALL
"""

LOOKUPS_AFTER_EACH_LOAD = """
WITH stored AS (
    SELECT DISTINCT 1 AS load_no, * FROM user_logs WHERE event_dt < DATE '2021-11-15'
    UNION ALL SELECT DISTINCT 2, * FROM user_logs
)
SELECT load_no, 'visitor' AS lookup, * EXCLUDE (load_no),
    row_number() OVER (PARTITION BY load_no ORDER BY event_dt NULLS LAST, log_id) AS step_no
FROM stored WHERE visitor_uuid = '7a3c9e51-d2b8-1046-b9f7-58e0c6a4d213'
UNION ALL SELECT load_no, 'quarter', * EXCLUDE (load_no), NULL
FROM stored WHERE date_trunc('quarter', event_dt) = DATE '2021-10-01'
"""

ORDER_FUNNEL = f"""
WITH stages AS (
    SELECT unnest(['main_page', 'restaurant_page', 'add_to_cart', 'checkout', 'pay']) AS event_name,
        unnest([1, 2, 3, 4, 5]) AS stage_no
), paths AS (
    SELECT log_year, log_quarter, string_agg(stage_no::TEXT, '' ORDER BY event_dt, log_id) AS path
    FROM ({LOGS_WITH_QUARTER}) LEFT JOIN stages USING (event_name)
    WHERE visitor_uuid IS NOT NULL AND event_dt IS NOT NULL GROUP BY 1, 2, visitor_uuid
)
SELECT *, visitors / nullif(lag(visitors) OVER (PARTITION BY log_year, log_quarter
    ORDER BY stage_no), 0) AS conversion
FROM (
    SELECT log_year, log_quarter, stage_no, event_name,
        count(*) FILTER (path LIKE left('%1%2%3%4%5%', 2 * stage_no + 1)) AS visitors
    FROM paths, stages GROUP BY ALL)
"""
