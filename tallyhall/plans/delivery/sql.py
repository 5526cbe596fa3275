"""DuckDB reference queries for the delivery jobs, run on views named after the input tables."""

from tallyhall.plans.sql import calls_subquery, parse_strict_date

_USERS = f"""(
    SELECT *, lower(trim(user_id, ' ')) AS normal_id, {parse_strict_date("birth_date")} AS born,
        CASE WHEN regexp_full_match(normal_id, '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
            THEN normal_id END AS uuid
    FROM delivery_users)"""

_ORDER_LINES = """(
    SELECT order_id, order_dt, user_id, line_no, line.item AS item, line.quantity AS quantity
    FROM (SELECT *, unnest(order_items) AS line,
        generate_subscripts(order_items, 1)::INTEGER AS line_no FROM delivery_orders))"""

_PRICE_VERSIONS = """(
    SELECT * EXCLUDE (prices, v), v.price AS price, v.date_begin AS date_begin,
        v.date_begin::DATE AS first_day, v.date_end::DATE AS last_day
    FROM (SELECT *, unnest(prices) AS v, generate_subscripts(prices, 1)::INTEGER AS version
        FROM dishes))"""

_CITIES = "(SELECT DISTINCT city_id, city_name FROM districts)"

_PAYMENTS = """(
    SELECT DISTINCT order_id, payment_id, payment_sum FROM order_statuses
    WHERE order_id IS NOT NULL AND payment_id IS NOT NULL)"""

_NEVER_PAID = "NOT EXISTS (FROM order_statuses p WHERE p.order_id = o.order_id AND p.status_id = 2)"

_CALL_ORDER_WINDOW = "OVER (ORDER BY called_at, call_id)"


def _build_preferences_sql(as_of: str, extra_columns: str = "") -> str:
    age = f"(strftime({as_of}, '%Y%m%d')::INTEGER - strftime(born, '%Y%m%d')::INTEGER) // 10000"
    share_exprs = ", ".join(
        f"100 * sum(quantity::BIGINT * d.{flag}) / nullif(sum(quantity), 0) AS {flag}"
        for flag in ("spicy", "fish", "meat")
    )
    return f"""
    SELECT order_dt::DATE AS order_day,
        CASE WHEN {age} <= 20 THEN '0-20' WHEN {age} <= 30 THEN '20-30'
            WHEN {age} <= 40 THEN '30-40' ELSE '40-100' END AS age_group, {extra_columns} {share_exprs}
    FROM {_ORDER_LINES} l JOIN dishes d ON item = object_id JOIN {_USERS} u ON normal_id = l.user_id
    WHERE {as_of} IS NOT NULL GROUP BY ALL"""


_REFRESH_DAY = """CASE WHEN order_dt < DATE '2021-02-28' THEN DATE '2021-02-28'
    WHEN order_dt < DATE '2021-12-30' THEN DATE '2021-12-30'
    WHEN order_dt < DATE '2021-12-31' THEN DATE '2021-12-31' END"""

AGE_PREFERENCES = _build_preferences_sql("DATE '2021-12-31'")

REFRESHED_AGE_PREFERENCES = _build_preferences_sql(
    _REFRESH_DAY, f"{_REFRESH_DAY} AS refreshed_on,"
)

PLACED_ORDERS = f"""
SELECT (SELECT coalesce(max(order_id), 0) FROM delivery_orders) + row_number() {_CALL_ORDER_WINDOW}
        AS order_id,
    called_at AS order_dt, user_id, device_type, city_id, total_cost, discount, final_cost
FROM {calls_subquery("place_order")}
"""

RECORDED_PAYMENTS = f"""
SELECT call_id, order_id, 2 AS status_id, called_at AS status_dt,
    (SELECT coalesce(max(payment_id), 0) FROM order_statuses) + row_number() {_CALL_ORDER_WINDOW}
        AS payment_id,
    payment_sum,
    CASE WHEN o.order_id IS NOT NULL THEN count(o.order_id) {_CALL_ORDER_WINDOW} END AS sale_id,
    o.user_id
FROM {calls_subquery("add_payment")} c LEFT JOIN delivery_orders o USING (order_id)
"""

MERGED_SALES = f"""
SELECT row_number() {_CALL_ORDER_WINDOW} AS sale_id, order_id, called_at AS sale_dt, o.user_id,
    payment_sum::DECIMAL(14, 2) AS amount
FROM {calls_subquery("add_payment")} c JOIN delivery_orders o USING (order_id)
WHERE (abs(payment_sum) < 1000000000000) IS NOT FALSE
"""

BACKFILLED_SALES = """
SELECT row_number() OVER (ORDER BY status_dt NULLS LAST, payment_id) AS sale_id, payment_id,
    order_id, status_dt AS sale_dt, user_id, payment_sum::DECIMAL(14, 2) AS amount
FROM (
    FROM order_statuses JOIN delivery_orders USING (order_id)
    WHERE payment_id IS NOT NULL AND (abs(payment_sum) < 1000000000000) IS NOT FALSE
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY status_dt NULLS LAST, order_id, payment_sum NULLS LAST
    ) = 1)
"""

CITY_REVENUE = f"""
WITH all_orders AS (
    SELECT order_id, city_id, false AS is_new FROM delivery_orders
    UNION ALL SELECT order_id, city_id, true FROM ({PLACED_ORDERS})
), totals AS (
    SELECT order_id, sum(payment_sum) AS total, bool_or(is_call) AS has_call FROM (
        SELECT order_id, payment_sum, false AS is_call FROM {_PAYMENTS}
        UNION ALL SELECT order_id, payment_sum, true FROM {calls_subquery("add_payment")})
    GROUP BY 1
)
SELECT city_id, count(*) AS order_count, count(*) FILTER (is_new) AS new_orders,
    count(*) FILTER (has_call IS NOT TRUE AND {_NEVER_PAID}) AS unpaid_orders,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS paid_total
FROM all_orders o LEFT JOIN totals USING (order_id) GROUP BY 1
"""

TYPED_USERS = f"""
SELECT u.user_id AS raw_user_id, uuid AS user_id, born AS birth_date,
    CASE WHEN uuid IS NULL THEN 'bad_id' WHEN count(*) OVER (PARTITION BY uuid) > 1
        THEN 'repeated_id' WHEN u.birth_date IS NOT NULL AND born IS NULL THEN 'bad_birth_date'
    END AS problem
FROM {_USERS} u
"""

ORDER_TIME = "SELECT order_id, order_dt FROM delivery_orders WHERE order_id = 153"

ORDERS_TODAY = (
    "SELECT order_id FROM delivery_orders WHERE order_dt > TIMESTAMP '2021-12-31'"
)

CURRENT_STATUSES = """
SELECT order_id, user_id, order_dt, final_cost, status_name
FROM delivery_orders JOIN order_statuses USING (order_id)
QUALIFY status_dt = max(status_dt) OVER (PARTITION BY order_id) AND status_name IS NOT NULL
"""

UNPAID_ORDERS = f"""
SELECT city_id, count(*) FILTER ({_NEVER_PAID}) AS unpaid_orders FROM delivery_orders o GROUP BY 1
"""

UNPAID_STATUS_ROWS = f"""
SELECT city_id, count(s.order_id) FILTER ({_NEVER_PAID}) AS status_rows
FROM delivery_orders o LEFT JOIN order_statuses s USING (order_id) GROUP BY 1
"""

UNPAID_FLAGS_THIS_QUARTER = f"""
SELECT order_id, {_NEVER_PAID} AS is_unpaid FROM delivery_orders o
WHERE order_dt >= DATE '2021-10-01'
"""

CITY_PAYMENT_RANGE = f"""
SELECT city_id, max(payment_sum) AS max_payment, min(payment_sum) AS min_payment
FROM {_PAYMENTS} JOIN delivery_orders USING (order_id) GROUP BY 1
"""

CITY_PAYMENT_SIZES = f"""
SELECT city_id, list(payment_sum ORDER BY payment_sum) AS sizes
FROM {_PAYMENTS} JOIN delivery_orders USING (order_id) WHERE payment_sum IS NOT NULL GROUP BY 1
"""

CITY_SALES_RANK = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, city_name NULLS LAST)
    AS INTEGER) AS place, *
FROM (
    SELECT city_name, sum(final_cost)::DECIMAL(28, 2) AS total_sales
    FROM delivery_orders JOIN {_CITIES} USING (city_id)
    WHERE order_dt::DATE = DATE '2021-01-01' GROUP BY 1)
"""

RECONCILIATION = f"""
FROM (
    SELECT order_id,
        CASE WHEN count(o.order_id) = 0 THEN 'no_order' WHEN count(payment_id) = 0 THEN 'unpaid'
            WHEN final_cost IS NULL THEN 'no_cost'
            WHEN coalesce(sum(payment_sum), 0) < final_cost THEN 'underpaid'
            WHEN coalesce(sum(payment_sum), 0) > final_cost THEN 'overpaid' END AS finding,
        final_cost, coalesce(sum(payment_sum), 0)::DECIMAL(28, 2) AS paid_total,
        count(payment_id) AS payment_count
    FROM delivery_orders o FULL JOIN {_PAYMENTS} USING (order_id) GROUP BY order_id, final_cost)
WHERE finding IS NOT NULL
"""

USER_ORDER_COUNTS = f"""
SELECT user_id, count(order_id) AS order_count
FROM (SELECT normal_id AS user_id FROM {_USERS}
    UNION SELECT user_id FROM delivery_orders WHERE user_id IS NOT NULL)
LEFT JOIN delivery_orders USING (user_id) GROUP BY 1
"""

USERS_BY_SURNAME = """
SELECT row_number() OVER (ORDER BY user_id DESC) AS row_no, user_id, first_name FROM delivery_users
WHERE last_name IN ('ВЕЛЖУЗАНОВА', 'ТОРФЕНУЛИНА', 'ЩЕКЦАЛОВА', 'КЁЛБРЕЗОВА', 'ХОБЮНЭЛИНА')
"""

BIRTHDAY_USERS = f"""
SELECT uuid AS user_id, first_name, last_name, city_id, gender FROM {_USERS}
WHERE uuid IS NOT NULL AND month(born) = 12 AND day(born) = 31
"""

BORN_AROUND_TODAY = f"""
SELECT user_id, city_id, (DATE '2021-12-31' - born)::INTEGER AS days_since_birth FROM {_USERS}
WHERE abs(days_since_birth) <= 3
"""

BIRTHDAYS_AROUND_TODAY = f"""
SELECT u.user_id, birthday, (year(birthday) - year(born))::INTEGER AS new_age,
    count(order_id) AS order_count, max(order_dt) AS last_order_dt
FROM {_USERS} u
JOIN (SELECT DATE '2021-12-31' + unnest(range(-3, 4))::INTEGER AS birthday)
    ON strftime(born, '%m-%d') = strftime(birthday, '%m-%d') AND born < birthday
LEFT JOIN delivery_orders o ON o.user_id = normal_id GROUP BY ALL
"""

BAKERY_PARTNERS = """
SELECT DISTINCT trim(rest_id, ' ') AS partner_id, chain_name AS partner_name, city_name
FROM dishes JOIN districts USING (city_id) WHERE rest_id IS NOT NULL AND partner_type = 'Пекарня'
"""

SALADS = "SELECT object_id, dish_name FROM dishes WHERE starts_with(dish_name, 'salat')"

RESTAURANT_AVG_PRICE = f"""
SELECT trim(rest_id, ' ') AS rest_id, avg(price) AS avg_price FROM {_PRICE_VERSIONS}
WHERE rest_id IS NOT NULL
    AND DATE '2021-12-31' BETWEEN first_day AND coalesce(last_day, DATE 'infinity')
GROUP BY 1
"""

EXPENSIVE_SHARE = f"""
SELECT avg(((price > 1000) IS TRUE)::INTEGER) AS expensive_share FROM {_PRICE_VERSIONS}
WHERE last_day IS NULL
"""

CATEGORY_AVG_PRICE = f"""
SELECT unnest(['average price with fish', 'average price with meat', 'average price of spicy food'])
        AS category,
    unnest([avg(price) FILTER (fish = 1), avg(price) FILTER (meat = 1),
        avg(price) FILTER (spicy = 1)]) AS avg_price
FROM {_PRICE_VERSIONS} WHERE last_day IS NULL ORDER BY avg_price NULLS LAST, category
"""

PRICE_OVERLAPS = f"""
SELECT object_id, a.version AS version_1, b.version AS version_2,
    greatest(a.first_day, b.first_day) AS first_day, least(a.last_day, b.last_day) AS last_day
FROM {_PRICE_VERSIONS} a JOIN {_PRICE_VERSIONS} b USING (object_id)
WHERE a.version < b.version AND a.first_day IS NOT NULL AND b.first_day IS NOT NULL
    AND greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day, DATE 'infinity')
"""

PRICE_TIMELINE = f"""
WITH spans AS (
    FROM {_PRICE_VERSIONS} WHERE first_day <= coalesce(last_day, DATE 'infinity')
), cuts AS (
    SELECT *, lead(cut) OVER (PARTITION BY object_id ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT object_id, unnest([first_day, last_day + 1]) AS cut FROM spans)
    WHERE cut IS NOT NULL
)
SELECT object_id, cut AS first_day, next_cut - 1 AS last_day, price
FROM cuts JOIN spans s USING (object_id)
WHERE cut BETWEEN s.first_day AND coalesce(s.last_day, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY object_id, cut ORDER BY date_begin DESC, version DESC) = 1
"""

PRICED_LINES = f"""
SELECT order_id, line_no, item, quantity, price,
    (price::DECIMAL(28, 2) * quantity)::DECIMAL(28, 2) AS line_total
FROM {_ORDER_LINES} LEFT JOIN {_PRICE_VERSIONS} ON item = object_id
    AND order_dt::DATE BETWEEN first_day AND coalesce(last_day, DATE 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY order_id, line_no ORDER BY date_begin DESC, version DESC) = 1
"""

ABOVE_AVERAGE_DISHES = f"""
SELECT dish_name, sum(total)::BIGINT AS orders_quantity
FROM dishes JOIN (
    SELECT item AS object_id, sum(quantity) AS total FROM {_ORDER_LINES} GROUP BY 1
    QUALIFY total * count(*) OVER () > sum(total) OVER ()) USING (object_id)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

RESTAURANT_SEARCH = f"""
SELECT fragment,
    (SELECT count(DISTINCT trim(rest_id, ' ')) FROM dishes WHERE contains(rest_id, fragment))
        AS restaurants,
    count(price) AS valid_prices, avg(price) AS avg_price
FROM (SELECT unnest(['14', '4c', '4C', 'e5c', '4_', '08d2']) AS fragment)
    LEFT JOIN {_PRICE_VERSIONS} ON contains(rest_id, fragment)
        AND DATE '2021-12-31' BETWEEN first_day AND coalesce(last_day, DATE 'infinity')
GROUP BY fragment
"""

ORDER_LEDGER = f"""
WITH all_orders AS (
    SELECT order_id, user_id, order_dt, final_cost FROM delivery_orders
    UNION ALL SELECT order_id, user_id, order_dt, final_cost FROM ({PLACED_ORDERS})
), statuses AS (
    SELECT order_id, count(*) AS status_rows,
        first(status_id ORDER BY status_dt DESC, status_id DESC)
            FILTER (status_dt IS NOT NULL AND status_id IS NOT NULL) AS status_id
    FROM (SELECT order_id, status_id, status_dt FROM order_statuses
        UNION ALL SELECT order_id, 2, called_at FROM {calls_subquery("add_payment")})
    GROUP BY 1
), paid AS (
    SELECT order_id, count(*) AS payments, count(call_id) AS sales, sum(payment_sum) AS total
    FROM (SELECT order_id, payment_sum, NULL AS call_id FROM {_PAYMENTS}
        UNION ALL SELECT order_id, payment_sum, call_id FROM {calls_subquery("add_payment")})
    GROUP BY 1
)
SELECT all_orders.*, status_id, coalesce(status_rows, 0) AS status_rows,
    coalesce(payments, 0) AS payment_count, coalesce(sales, 0) AS sale_count,
    coalesce(total, 0)::DECIMAL(28, 2) AS paid_total
FROM all_orders LEFT JOIN statuses USING (order_id) LEFT JOIN paid USING (order_id)
"""
