"""DuckDB reference queries that compute the streams' final results from the input tables."""

from tallyhall.plans.payroll.sql import ENTRY_OUTCOMES
from tallyhall.plans.sql import calls_subquery

ORDER_STATES = """
SELECT order_id, latest.status_id, latest.status_dt,
    count(*) FILTER (s.status_id = 2) > 0 AS is_paid
FROM order_statuses s LEFT JOIN (
    FROM order_statuses WHERE status_id IS NOT NULL AND status_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_dt DESC, status_id DESC) = 1
) latest USING (order_id)
WHERE order_id IS NOT NULL GROUP BY ALL
"""

SALES_PER_USER = f"""
SELECT o.user_id, count(*) AS sale_count,
    coalesce(sum(payment_sum), 0)::DECIMAL(28, 2) AS amount_total, max(called_at) AS last_sale_dt
FROM {calls_subquery("add_payment")} JOIN delivery_orders o USING (order_id) GROUP BY 1
"""

PROJECT_ENTRY_COUNTS = f"""
SELECT project_id, count(*) FILTER (outcome = 'logged') AS logged,
    count(*) FILTER (required_review) AS flagged, count(*) - logged AS rejected,
    coalesce(sum(work_hours) FILTER (outcome = 'logged'), 0)::BIGINT AS logged_hours
FROM ({ENTRY_OUTCOMES}) GROUP BY 1
"""
