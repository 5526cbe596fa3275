"""DuckDB SQL equivalents of the payroll queries, over views named after the input tables."""

from tallyhall.plans.sql import calls_subquery

_PAYABLE_PREDICATE = """work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
    AND NOT is_paid AND NOT required_review"""

_PAY_COLUMNS = """CAST(sum(work_hours) AS BIGINT) AS worked_hours,
    CAST(rate * CASE WHEN worked_hours > 160 THEN 160 + (worked_hours - 160) * 1.25
        ELSE worked_hours END AS DECIMAL(18, 2)) AS salary"""

_REQUIRES_REVIEW = """(work_hours > 16 OR work_date > called_at::DATE
    OR work_date < called_at::DATE - 7) IS TRUE"""

_CLOSURE_CTES = f"""
closures AS (
    SELECT call_id, called_at, c.project_id, estimated_time,
        CASE WHEN p.project_id IS NULL THEN 'unknown_project'
            WHEN NOT is_active
                OR row_number() OVER (PARTITION BY c.project_id ORDER BY called_at, call_id) > 1
            THEN 'already_closed' ELSE 'closed' END AS outcome
    FROM {calls_subquery("close_project")} c LEFT JOIN projects p USING (project_id)
)"""

_BONUSES = """
bonuses AS (
    SELECT DISTINCT call_id, project_id, employee_id, called_at::DATE AS work_date,
        CAST(least(16, (3 * (estimated_time - spent) + 2) // 4 // workers) AS INTEGER)
            AS bonus_hours
    FROM closures JOIN logs USING (project_id) JOIN (
        SELECT project_id, sum(work_hours) AS spent, count(DISTINCT employee_id) AS workers
        FROM logs GROUP BY 1) USING (project_id)
    WHERE outcome = 'closed' AND spent != 0 AND spent <= estimated_time AND employee_id IS NOT NULL
)"""

_HISTORY = f"""
WITH history AS (
    SELECT employee_id, NULL AS called_at, NULL AS call_id, rate, DATE '2020-12-26' AS from_date
    FROM employees
    UNION ALL
    SELECT employee_id, called_at, call_id, s.rate, called_at::DATE
    FROM {calls_subquery("save_employee")} s LEFT JOIN employees e USING (employee_id)
    WHERE employee_id IS NOT NULL
    QUALIFY s.rate IS DISTINCT FROM
        lag(s.rate, 1, e.rate) OVER (PARTITION BY employee_id ORDER BY called_at, call_id)
)"""

ENTRY_OUTCOMES = f"""
SELECT call_id, employee_id, project_id, work_date, work_hours,
    CASE WHEN NOT is_active THEN 'project_closed'
        WHEN work_hours < 1 OR work_hours > 24 THEN 'bad_hours' ELSE 'logged' END AS outcome,
    CASE WHEN outcome = 'logged' THEN {_REQUIRES_REVIEW} END AS required_review
FROM {calls_subquery("log_work")} LEFT JOIN projects USING (project_id)
"""

CLOSURE_OUTCOMES = f"""
WITH {_CLOSURE_CTES}, logs AS (FROM work_logs), {_BONUSES}
SELECT call_id, c.project_id, outcome, employee_id, work_date, bonus_hours
FROM closures c LEFT JOIN bonuses USING (call_id)
"""

MONTH_END_SALARIES = f"""
WITH {_CLOSURE_CTES}, logs AS (
    FROM work_logs
    UNION ALL
    SELECT employee_id, project_id, work_date, work_hours, {_REQUIRES_REVIEW}, false
    FROM {calls_subquery("log_work")} l LEFT JOIN projects USING (project_id)
    WHERE is_active IS NOT FALSE AND (work_hours BETWEEN 1 AND 24) IS NOT FALSE AND NOT EXISTS (
        FROM closures c WHERE c.project_id = l.project_id AND outcome = 'closed'
            AND (c.called_at, c.call_id) < (l.called_at, l.call_id))
), {_BONUSES}, all_logs AS (
    FROM logs UNION ALL SELECT employee_id, project_id, work_date, bonus_hours, false, false
    FROM bonuses
)
SELECT employee_id, {_PAY_COLUMNS}
FROM all_logs JOIN employees USING (employee_id) WHERE {_PAYABLE_PREDICATE} GROUP BY employee_id, rate
"""

MONTH_SALARIES = f"""
SELECT employee_id, employee_name, {_PAY_COLUMNS}
FROM work_logs JOIN employees USING (employee_id) WHERE {_PAYABLE_PREDICATE}
GROUP BY employee_id, employee_name, rate
"""

INDEXED_RATES = """
SELECT employee_id, rate AS old_rate,
    CAST(rate // 100 AS BIGINT) * CASE WHEN rate < avg(rate) OVER () THEN 124 ELSE 122 END
        AS new_rate
FROM employees
"""

INDEXATION_SHORTFALL = f"""
SELECT employee_id, new_rate,
    round(old_rate * CASE WHEN old_rate < avg(old_rate) OVER () THEN 1.24 ELSE 1.22 END)::BIGINT
        AS exact_rate,
    exact_rate - new_rate AS shortfall
FROM ({INDEXED_RATES})
"""

HISTORY_AFTER_INDEXATION = f"""
SELECT row_number() OVER (ORDER BY from_date, employee_id) AS history_id, * FROM (
    SELECT employee_id, rate, DATE '2020-12-26' AS from_date FROM employees
    UNION ALL
    SELECT employee_id, new_rate, DATE '2023-11-05' FROM ({INDEXED_RATES})
    WHERE new_rate != old_rate)
"""

EXCESSIVE_HOURS_DAYS = """
SELECT employee_id, work_date, sum(l.work_hours)::BIGINT AS work_hours, count(*) AS entries,
    count(*) FILTER (required_review) AS flagged_entries
FROM work_logs l WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
GROUP BY ALL HAVING sum(l.work_hours) > 16
"""

MERGED_EMPLOYEES = f"""
WITH last_saves AS (
    FROM {calls_subquery("save_employee")} WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT s.employee_id, s.employee_name, s.rate,
    CASE WHEN e.employee_id IS NULL THEN 'inserted'
        WHEN s.employee_name IS DISTINCT FROM e.employee_name OR s.rate IS DISTINCT FROM e.rate
        THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM last_saves s LEFT JOIN employees e USING (employee_id)
UNION ALL
SELECT *, 'unchanged' FROM employees ANTI JOIN last_saves USING (employee_id)
"""

RATE_HISTORY = f"{_HISTORY} SELECT employee_id, call_id, rate, from_date FROM history"

NUMBERED_RATE_HISTORY = f"""{_HISTORY}
SELECT employee_id,
    CAST(row_number() OVER (PARTITION BY employee_id ORDER BY called_at NULLS FIRST, call_id)
        AS INTEGER) AS entry_no,
    rate, from_date
FROM history
"""

PAY_AT_HISTORICAL_RATES = f"""
WITH priced AS (
    SELECT l.employee_id, l.work_hours,
        CASE WHEN s.call_id IS NULL THEN e.rate ELSE s.rate END AS rate
    FROM (SELECT *, row_number() OVER () AS log_no FROM work_logs WHERE {_PAYABLE_PREDICATE}) l
    JOIN employees e USING (employee_id)
    LEFT JOIN {calls_subquery("save_employee")} s
        ON s.employee_id = l.employee_id AND s.called_at::DATE <= l.work_date
    WHERE l.work_hours IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_no ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT employee_id, sum(work_hours)::BIGINT AS worked_hours,
    coalesce(sum(work_hours) FILTER (rate IS NULL), 0)::BIGINT AS unrated_hours,
    coalesce(sum(work_hours::BIGINT * rate), 0)::BIGINT AS base_pay
FROM priced GROUP BY 1
"""

BEST_PROJECT_WORKERS = """
SELECT project_id,
    CAST(row_number() OVER (
        PARTITION BY project_id
        ORDER BY sum(l.work_hours) DESC NULLS FIRST, employee_name NULLS LAST
    ) AS INTEGER) AS place,
    employee_name, sum(l.work_hours)::BIGINT AS work_hours
FROM work_logs l JOIN employees USING (employee_id) WHERE project_id IS NOT NULL
GROUP BY project_id, employee_name QUALIFY place <= 3
"""

BUDGET_BURN = """
SELECT project_id, coalesce(sum(work_hours), 0)::BIGINT AS spent_hours,
    count(DISTINCT employee_id) AS workers, estimated_time - spent_hours AS hours_left,
    min(work_date) FILTER (work_hours IS NOT NULL AND so_far > estimated_time) AS overrun_date
FROM projects LEFT JOIN (
    SELECT *, sum(work_hours) OVER (PARTITION BY project_id ORDER BY work_date NULLS LAST) AS so_far
    FROM work_logs) USING (project_id)
GROUP BY project_id, estimated_time
"""
