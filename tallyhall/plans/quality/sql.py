"""DuckDB SQL equivalents of the data quality checks, over views named after the input tables."""

DUPLICATE_KEYS = """
SELECT check_name, key_text, count(*) AS row_count FROM (
    SELECT 'order_status' AS check_name, order_id || '|' || status_id AS key_text
    FROM order_statuses
    UNION ALL SELECT 'payment', payment_id::VARCHAR FROM order_statuses
    UNION ALL SELECT 'work_day', employee_id || '|' || project_id || '|' || work_date FROM work_logs
    UNION ALL SELECT 'log', log_id::VARCHAR FROM user_logs)
WHERE key_text IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

ORPHAN_KEYS = """
WITH children(check_name, missing_key) AS (
    SELECT 'log_employee', employee_id FROM work_logs
    UNION ALL SELECT 'log_project', project_id FROM work_logs
    UNION ALL SELECT 'status_order', order_id::VARCHAR FROM order_statuses
    UNION ALL SELECT 'order_user', user_id FROM delivery_orders
    UNION ALL SELECT 'order_city', city_id::VARCHAR FROM delivery_orders
    UNION ALL SELECT 'line_dish', unnest(order_items).item FROM delivery_orders
), parents(check_name, missing_key) AS (
    SELECT 'log_employee', employee_id FROM employees
    UNION ALL SELECT 'log_project', project_id FROM projects
    UNION ALL SELECT 'status_order', order_id::VARCHAR FROM delivery_orders
    UNION ALL SELECT 'order_user', lower(trim(user_id, ' ')) FROM delivery_users
    UNION ALL SELECT 'order_city', city_id::VARCHAR FROM districts
    UNION ALL SELECT 'line_dish', object_id FROM dishes
)
SELECT check_name, missing_key, count(*) AS child_rows
FROM children ANTI JOIN parents USING (check_name, missing_key)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""
