"""Brute-force reference implementations (all-pairs or sequential) of jobs SQL can't express."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tallyhall.functions.geodesy import geodesic_distance
from tallyhall.sources.schemas import table_path
from tests.support import evaluate_column_function

# (name, type, longitude, latitude)
Place = tuple[str, str, float, float]


def pairwise_distances(
    spark: SparkSession, places: Sequence[Place]
) -> list[tuple[Place, Place, float]]:
    """Return every unordered pair of places with its geodesic distance."""
    pairs = list(itertools.combinations(places, 2))
    endpoints = [(*a[2:], *b[2:]) for a, b in pairs]
    distances = evaluate_column_function(
        spark, geodesic_distance, "double; double; double; double", endpoints
    )
    return [(*pair, distance) for pair, distance in zip(pairs, distances)]


def find_nearest_competitors(
    spark: SparkSession, places: Sequence[Place]
) -> list[tuple]:
    """Return each place with the name of and distance to the nearest place of the same type."""
    competitors = {place: [] for place in places}
    for a, b, distance in pairwise_distances(spark, places):
        if a[1] == b[1]:
            competitors[a].append((distance, b[0]))
            competitors[b].append((distance, a[0]))
    return sorted(
        (*p, *reversed(min(candidates, default=(None, None))))
        for p, candidates in competitors.items()
    )


def find_closest_pair(spark: SparkSession, places: Sequence[Place]) -> tuple:
    """Return the distance, type and names of the closest pair of places that share a type."""
    pairs = pairwise_distances(spark, places)
    return min(
        (distance, a[1], *sorted([a[0], b[0]]))
        for a, b, distance in pairs
        if a[1] == b[1]
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_clusters(
    spark: SparkSession, places: Sequence[Place], radius: float
) -> list[tuple]:
    """Return each place with the smallest name in its cluster and the cluster size."""
    edges = [
        (a, b)
        for a, b, distance in pairwise_distances(spark, places)
        if distance <= radius
    ]
    clusters = components(places, edges)
    return sorted(
        (*place, min(cluster)[0], len(cluster)) for place, cluster in clusters.items()
    )


class PayrollSimulator:
    """In-memory payroll tables, built by replaying calls to the given procedures in order."""

    def __init__(self, input_dir: str, procedures: Sequence[str]):
        def read_table(name: str) -> list[dict]:
            return pq.read_table(table_path(input_dir, name)).to_pylist()

        self.names = {
            row["employee_id"]: row["employee_name"] for row in read_table("employees")
        }
        self.rates = {
            row["employee_id"]: row["rate"] for row in read_table("employees")
        }
        self.first_rates = dict(self.rates)
        self.projects = {row["project_id"]: row for row in read_table("projects")}
        self.logs = [tuple(row.values()) for row in read_table("work_logs")]
        self.history = [
            (employee_id, None, rate, date(2020, 12, 26))
            for employee_id, rate in self.rates.items()
        ]
        self.history.sort()
        self.steps, self.outcomes = Counter(), {}
        calls = {
            (row["called_at"], row["call_id"]): row
            for row in read_table("procedure_calls")
        }
        for _, call in sorted(calls.items()):
            if call["proc_name"] in procedures:
                self.outcomes[call["call_id"]] = getattr(self, f"_{call['proc_name']}")(
                    call
                )

    def pay_out(self, cutoff_date: date) -> list[tuple]:
        """Mark payable logs before the cutoff as paid and return payouts by employee and month."""
        indexes_by_month = defaultdict(list)
        for index, (employee_id, _, work_date, _, needs_review, is_paid) in enumerate(
            self.logs
        ):
            if (
                employee_id in self.rates
                and work_date
                and work_date < cutoff_date
                and needs_review is is_paid is False
            ):
                indexes_by_month[employee_id, work_date.replace(day=1)].append(index)
        payouts = []
        for (employee_id, month), indexes in sorted(indexes_by_month.items()):
            non_null_hours = [
                self.logs[index][3]
                for index in indexes
                if self.logs[index][3] is not None
            ]
            hours = sum(non_null_hours) if non_null_hours else None
            rate = self.rates[employee_id]
            salary = None
            if None not in (hours, rate):
                salary = rate * (hours + Decimal(max(hours - 160, 0)) / 4)
                for index in indexes:
                    self.logs[index] = (*self.logs[index][:-1], True)
            paid_log_count = 0 if salary is None else len(indexes)
            payouts.append(
                (
                    employee_id,
                    month,
                    self.names[employee_id],
                    hours,
                    salary,
                    paid_log_count,
                )
            )
        return payouts

    def _set_rate(self, call: dict, employee_id: str, rate: int | None) -> None:
        self.steps[employee_id] += 1
        if rate != self.rates.get(employee_id):
            self.history.append(
                (employee_id, call["call_id"], rate, call["called_at"].date())
            )
        self.rates[employee_id] = rate

    def _save_employee(self, call: dict) -> str:
        if call["employee_id"] is None:
            return "no_employee_id"
        self.names[call["employee_id"]] = call["employee_name"]
        self._set_rate(call, call["employee_id"], call["rate"])
        return "applied"

    def _update_employees_rate(self, call: dict) -> str:
        try:
            elements = json.loads(call["rate_changes"] or "")
        except ValueError:
            elements = None
        if not isinstance(elements, list):
            return "not_a_json_array"
        if not all(
            isinstance(e, dict)
            and isinstance(e.get("employee_id"), str)
            and type(e.get("rate_change")) in (int, type(None))
            for e in elements
        ):
            return "bad_element"
        pending_rates, updates = {}, []
        for element in elements:
            if (employee_id := element["employee_id"].lower()) in self.rates:
                rate = _apply_rate_change(
                    pending_rates.get(employee_id, self.rates[employee_id]),
                    element.get("rate_change"),
                )
                pending_rates[employee_id] = None if rate is None else max(rate, 500)
                updates.append((employee_id, pending_rates[employee_id]))
        return self._set_rates(call, updates)

    def _set_rates(self, call: dict, updates: list[tuple[str, int | None]]) -> str:
        if not all(-(2**63) <= (rate or 0) < 2**63 for _, rate in updates):
            return "rate_overflow"
        for employee_id, rate in updates:
            self._set_rate(call, employee_id, rate)
        return "applied"

    def _indexing_salary(self, call: dict) -> str:
        non_null_rates = {
            employee_id: rate
            for employee_id, rate in self.rates.items()
            if rate is not None
        }
        mean = Fraction(sum(non_null_rates.values()), len(non_null_rates) or 1)
        pct = call["index_pct"]
        updates = []
        for employee_id, rate in sorted(non_null_rates.items()):
            updates.append(
                (
                    employee_id,
                    _apply_rate_change(
                        rate, None if pct is None else pct + 2 * (rate < mean)
                    ),
                )
            )
        return self._set_rates(call, updates)

    def _log_work(self, call: dict) -> str:
        hours = call["work_hours"]
        work_date = call["work_date"]
        if self.projects.get(call["project_id"], {}).get("is_active") is False:
            return "project_closed"
        if hours is not None and not 1 <= hours <= 24:
            return "bad_hours"
        days_ago = (call["called_at"].date() - work_date).days if work_date else 0
        needs_review = (hours or 0) > 16 or not 0 <= days_ago <= 7
        self.logs.append(
            (
                call["employee_id"],
                call["project_id"],
                work_date,
                hours,
                needs_review,
                False,
            )
        )
        return "logged"

    def _close_project(self, call: dict) -> str:
        project_id = call["project_id"]
        close_date = call["called_at"].date()
        if project_id not in self.projects:
            return "unknown_project"
        if self.projects[project_id]["is_active"] is False:
            return "already_closed"
        self.projects[project_id]["is_active"], estimated_hours = (
            False,
            self.projects[project_id]["estimated_time"],
        )
        logs = [log for log in self.logs if log[1] == project_id]
        logged_hours = sum(log[3] or 0 for log in logs)
        employee_ids = {log[0] for log in logs} - {None}
        if (
            logged_hours
            and estimated_hours is not None
            and logged_hours <= estimated_hours
        ):
            bonus_hours = math.floor(0.75 * (estimated_hours - logged_hours) + 0.5)
            for employee_id in employee_ids:
                self.logs.append(
                    (
                        employee_id,
                        project_id,
                        close_date,
                        min(16, bonus_hours // len(employee_ids)),
                        False,
                        False,
                    )
                )
        return "closed"


def _apply_rate_change(rate: int | None, pct: int | None) -> int | None:
    if rate is None or pct is None:
        return None
    return math.trunc(Fraction(rate, 100)) * (100 + pct)
