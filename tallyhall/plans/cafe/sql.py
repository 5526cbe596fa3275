"""DuckDB SQL equivalents of the cafe chain's jobs, run on views named after the input tables."""

from tallyhall.plans.sql import decimal_mean, decimal_divide

_ENTITY_CTES = """
WITH menus AS (
    SELECT cafe_name, menu FROM cafe_raw WHERE cafe_name IS NOT NULL AND menu IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cafe_name ORDER BY report_date DESC NULLS LAST, menu DESC) = 1
), restaurants AS (
    SELECT DISTINCT cafe_name, cafe_type, longitude, latitude FROM cafe_raw
    WHERE cafe_type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
        AND abs(longitude) <= 180 AND abs(latitude) <= 90
        AND cafe_name IN (SELECT cafe_name FROM menus)
), managers AS (
    SELECT DISTINCT manager, manager_phone FROM cafe_raw WHERE manager IS NOT NULL
), checks AS (
    SELECT * FROM (
        SELECT DISTINCT cafe_name, report_date, avg_check FROM cafe_raw
        WHERE report_date IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY cafe_name, report_date) = 1
), periods AS (
    SELECT r.*, m.*, min(report_date) AS period_start, max(report_date) + 1 AS period_end
    FROM cafe_raw JOIN restaurants r USING (cafe_name) JOIN managers m USING (manager)
    WHERE report_date IS NOT NULL GROUP BY ALL
)"""

_DISH_CTES = f"""{_ENTITY_CTES}, sections AS (
    SELECT cafe_name, s.key AS section, s.value AS dishes, s.type AS kind
    FROM (SELECT * FROM menus WHERE CASE WHEN json_valid(menu) THEN json_type(menu) = 'OBJECT' END),
        json_each(menu) s
    QUALIFY row_number() OVER (PARTITION BY cafe_name, s.key ORDER BY s.id DESC) = 1
), dishes AS (
    SELECT cafe_name, section, d.key AS dish,
        CASE WHEN d.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN d.value ->> '$' END AS number,
        CASE WHEN d.type = 'VARCHAR' THEN d.value ->> '$' END AS note
    FROM (SELECT * FROM sections WHERE kind = 'OBJECT'), json_each(dishes) d
    QUALIFY row_number() OVER (PARTITION BY cafe_name, section, d.key ORDER BY d.id DESC) = 1
)"""

_CONTAINMENT_CTES = f"""{_ENTITY_CTES}, rings AS (
    SELECT district_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS vertices
    FROM (
        SELECT district_id, generate_subscripts(district_geom, 1) AS polygon,
            coalesce(unnest(district_geom), [NULL]) AS rings
        FROM districts)
), edges AS (
    SELECT district_id, polygon, ring, unnest(coalesce(vertices, [NULL])) AS a,
        unnest(vertices[2:] || vertices[:1]) AS b
    FROM rings
), ring_tests AS (
    SELECT r.*, district_id, polygon, ring,
        count(*) FILTER ((a.lat > latitude) != (b.lat > latitude) AND longitude
            < a.lon + (latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)) % 2 = 1 AS inside,
        bool_or((b.lon - a.lon) * (latitude - a.lat) = (b.lat - a.lat) * (longitude - a.lon)
            AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) AS on_ring
    FROM restaurants r
    JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    WHERE district_id NOT IN (SELECT district_id FROM edges WHERE a.lon + a.lat IS NULL)
    GROUP BY ALL
), contained AS (
    SELECT DISTINCT cafe_name, cafe_type, longitude, latitude, district_id, district_name
    FROM ring_tests JOIN districts USING (district_id)
    GROUP BY cafe_name, cafe_type, longitude, latitude, district_id, district_name, polygon
    HAVING bool_or(ring = 1) AND bool_and(inside = (ring = 1) AND NOT on_ring)
)"""

RESTAURANT_OVERVIEW = f"""{_ENTITY_CTES}
SELECT r.*, menu,
    (SELECT count(*) FROM checks c WHERE c.cafe_name = r.cafe_name) AS check_days,
    (SELECT count(DISTINCT (manager, manager_phone)) FROM periods p
        WHERE p.cafe_name = r.cafe_name) AS manager_count
FROM restaurants r JOIN menus USING (cafe_name)
"""

RESTAURANTS = f"{_ENTITY_CTES} SELECT * FROM restaurants JOIN menus USING (cafe_name)"

MANAGERS = f"{_ENTITY_CTES} SELECT * FROM managers"

WORK_PERIODS = f"{_ENTITY_CTES} SELECT * FROM periods"

DAILY_CHECKS = f"{_ENTITY_CTES} SELECT * FROM restaurants JOIN checks USING (cafe_name)"

VIOLATION_COUNTS = """
WITH tested AS (
    SELECT cafe_name, cafe_name IS NULL AS null_name, report_date IS NULL AS null_date,
        manager IS NULL AS null_manager,
        (cafe_type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')) IS NOT TRUE AS bad_type,
        (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE AS bad_position,
        cafe_name IS NOT NULL AND count(menu) OVER (PARTITION BY cafe_name) = 0 AS no_menu,
        cafe_name IS NOT NULL AND count(report_date) OVER (PARTITION BY cafe_name, report_date) > 1
            AS repeated_key
    FROM cafe_raw
)
SELECT cafe_name, violation, count(*) AS row_count
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE cafe_name) INTO NAME violation VALUE shown)
WHERE shown GROUP BY ALL
"""

TOP_AVG_CHECK_BY_TYPE = f"""{_ENTITY_CTES}
SELECT cafe_type,
    CAST(row_number() OVER (
        PARTITION BY cafe_type ORDER BY avg(c.avg_check) DESC NULLS FIRST, cafe_name
    ) AS INTEGER) AS place,
    cafe_name, {decimal_mean("c.avg_check")} AS avg_check
FROM (SELECT DISTINCT cafe_name, cafe_type FROM restaurants) JOIN checks c USING (cafe_name)
GROUP BY cafe_type, cafe_name QUALIFY place <= 3
"""

YEAR_OVER_YEAR = f"""{_ENTITY_CTES}, years AS (
    SELECT r.*, CAST(year(report_date) AS INTEGER) AS report_year,
        {decimal_mean("c.avg_check")} AS avg_check
    FROM restaurants r JOIN checks c USING (cafe_name) WHERE year(report_date) != 2023 GROUP BY ALL
), compared AS (
    SELECT *, lag(avg_check) OVER (
        PARTITION BY cafe_name, cafe_type, longitude, latitude ORDER BY report_year
    ) AS prev_avg_check
    FROM years
)
SELECT *, {decimal_divide("(avg_check - prev_avg_check) * 100", "prev_avg_check")} AS change_pct
FROM compared
"""

MANAGER_TURNOVER = f"""{_ENTITY_CTES}
SELECT CAST(row_number() OVER (ORDER BY manager_count DESC, cafe_name) AS INTEGER) AS place, *
FROM (
    SELECT cafe_name, count(DISTINCT (manager, manager_phone)) AS manager_count
    FROM periods GROUP BY 1)
QUALIFY place <= 3
"""

MANAGER_PERFORMANCE = f"""{_ENTITY_CTES}
SELECT manager, count(DISTINCT p.cafe_name) AS cafe_count, count(c.avg_check) AS check_count,
    {decimal_mean("c.avg_check")} AS avg_check
FROM (SELECT DISTINCT cafe_name, manager, period_start, period_end FROM periods) p
LEFT JOIN checks c
    ON c.cafe_name = p.cafe_name AND report_date >= period_start AND report_date < period_end
GROUP BY 1
"""

MANAGER_STINTS = """
WITH days AS (
    SELECT cafe_name, report_date, list(DISTINCT manager) AS team,
        lag(team) OVER (PARTITION BY cafe_name ORDER BY report_date) AS team_before
    FROM cafe_raw WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND manager IS NOT NULL
    GROUP BY 1, 2
), dated AS (
    SELECT *, max(report_date) FILTER (list_contains(team_before, manager) IS NOT TRUE)
        OVER (PARTITION BY cafe_name, manager ORDER BY report_date) AS first_day
    FROM (SELECT *, unnest(team) AS manager FROM days)
)
SELECT cafe_name, manager, first_day, max(report_date) AS last_day, count(*) AS report_days
FROM dated GROUP BY ALL
"""

MENU_ENTRIES = f"""{_DISH_CTES}
SELECT cafe_name, section, dish, try_cast(number AS DECIMAL(18, 2)) AS price, note AS price_note
FROM dishes
"""

MOST_PIZZAS = f"""{_DISH_CTES}
SELECT cafe_name, count(*) AS pizza_count FROM dishes JOIN restaurants USING (cafe_name)
WHERE section = 'Пицца' GROUP BY 1 QUALIFY pizza_count = max(pizza_count) OVER ()
"""

MOST_EXPENSIVE_PIZZA = f"""{_DISH_CTES}
SELECT cafe_name, dish AS pizza_name, try_cast(number AS INTEGER) AS pizza_price FROM dishes
WHERE section = 'Пицца' AND pizza_price IS NOT NULL
    AND cafe_name IN (SELECT cafe_name FROM restaurants)
QUALIFY row_number() OVER (PARTITION BY cafe_name ORDER BY pizza_price DESC, dish) = 1
"""

DISTRICT_ASSIGNMENT = f"""{_CONTAINMENT_CTES}
SELECT * FROM restaurants LEFT JOIN contained USING (cafe_name, cafe_type, longitude, latitude)
"""

DISTRICT_EXTREMES = f"""{_CONTAINMENT_CTES}
SELECT district_name, count(*) AS rest_count FROM contained GROUP BY 1
QUALIFY rest_count IN (max(rest_count) OVER (), min(rest_count) OVER ())
ORDER BY rest_count DESC, district_name NULLS LAST
"""

DISTRICT_YEARLY_CHECKS = f"""{_CONTAINMENT_CTES}
SELECT district_id, CAST(year(report_date) AS INTEGER) AS report_year,
    count(DISTINCT (cafe_name, cafe_type, longitude, latitude)) AS restaurant_count,
    count(*) AS check_count, {decimal_mean("c.avg_check")} AS avg_check
FROM contained JOIN checks c USING (cafe_name) WHERE c.avg_check IS NOT NULL GROUP BY 1, 2
"""
