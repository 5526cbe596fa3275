"""Small input tables sampled from a few boundary values, so ties and edge cases are frequent.

All names, IDs, phone numbers and malformed JSON here are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

UUIDS = [f"{i:08x}-aaaa-4bbb-8ccc-00000000000d" for i in range(12)]
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    "Ёж",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "😀",
    'A, "B"\n\\',
]
MONEY = [
    Decimal(text) for text in ("0", "0.01", "-5.55", "10", "999.99", "1000", "1000.01")
]
PAYMENTS = [*MONEY, Decimal(10**12), Decimal("-999999999999.99")]
FLAGS = [0, 1, 1, 2]

_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_DATES = [
    (2021, 1, 1),
    (2021, 1, 2),
    (2021, 2, 28),
    (2021, 9, 5),
    (2021, 10, 1),
    (2021, 12, 30),
]
_BOUNDARY_DATES += [(2021, 12, 31), (2022, 1, 1)]
_OFFSETS = [-_MICROSECOND, 0 * _MICROSECOND, _MICROSECOND, timedelta(minutes=30)]
TIMES = [datetime(*day) + offset for day in _BOUNDARY_DATES for offset in _OFFSETS]
REPORT_DAYS = [
    date(year, month, 1) for year in range(2021, 2025) for month in (1, 7, 12)
]
WORK_DAYS = [
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2023, 10, 8),
    date(2023, 10, 31),
]
CALL_TIMES = [
    datetime(2023, *day) for day in [(9, 1), (10, 8), (10, 9), (10, 31), (11, 1)]
]
DATE_STRINGS = [
    "2022-01-01",
    "2022-12-31",
    "2023-01-01",
    "2021-12-28",
    "2022-01-03",
    "2022-01-04",
]
DATE_STRINGS += [
    "2000-02-29",
    "2000-12-31",
    "2001-01-01",
    "1990-12-31",
    "1981-01-03",
    "1500-01-01",
]
DATE_STRINGS += ["2021-02-29", "2021-12-32", " 2022-01-01", "31-12-2000", ""]

MENUS = [
    '{"Пицца": {"a": 10.5, "b": 11, "c": null}, "Суп": {"a": "5"}}',
    '{"Пицца": {"b": 10.499, "b": -0.5, "": 3000000000}, "Пицца ": {"z": 1}}',
    '{"Пицца": {"z": 99}, "Пицца": [], "Суп": {"x": {"y": 1}, "t": true}}',
    '{"Пицца": {"a": 1',
    '[{"Пицца": {"a": 1}}]',
    "{}",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, satisfying only the input data contract."""
    rng = random.Random(seed)

    def sample_nullable(choices):
        if rng.random() < 0.1:
            return None
        return choices() if callable(choices) else rng.choice(choices)

    def make_row(**columns) -> dict:
        return {name: sample_nullable(choices) for name, choices in columns.items()}

    def make_array_factory(**columns):
        return lambda: [
            sample_nullable(lambda: make_row(**columns))
            for _ in range(rng.randrange(5))
        ]

    def make_keyed_rows(key_column: str, key_values, **columns) -> list[dict]:
        return [{key_column: value, **make_row(**columns)} for value in key_values]

    def make_unkeyed_rows(count: int, **columns) -> list[dict]:
        return add_duplicates([make_row(**columns) for _ in range(count)])

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_square():
        west = rng.randint(-2, 1)
        south = rng.randint(-2, 1)
        side = rng.randint(1, 3)
        corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
        return [(west + dx, south + dy) for dx, dy in corners]

    def make_rate_changes_json():
        ids = rng.choices([*UUIDS, UUIDS[0].upper()], k=3)
        pcts = [-200, -100, -5, 0, 3, 10, 50] * 4 + [None]
        elements = [
            {"employee_id": key, "rate_change": rng.choice(pcts)} for key in ids
        ]
        return json.dumps(elements)[: rng.choice([None] * 9 + [-1])]

    proc_names = ["log_work", "close_project", "save_employee", "update_employees_rate"]
    proc_names = [
        *proc_names,
        "log_work",
        "place_order",
        "add_payment",
        "Log_work",
    ] * 25
    calls = make_keyed_rows(
        "call_id",
        rng.sample(range(-50, 500), len(proc_names) + 2),
        employee_id=UUIDS,
        project_id=UUIDS,
        work_date=WORK_DAYS,
        work_hours=[-1, 0, 1, 16, 17, 24, 25],
        employee_name=NAMES,
        rate=[-150, 99, 500, 1250],
        rate_changes=make_rate_changes_json,
        index_pct=[-3, 7],
        user_id=UUIDS,
        city_id=range(5),
        final_cost=MONEY,
        order_id=range(-5, 70),
        payment_sum=PAYMENTS,
    )
    for call, proc_name in zip(
        calls, [*proc_names, "indexing_salary", "indexing_salary"]
    ):
        call.update(proc_name=proc_name, called_at=rng.choice(CALL_TIMES))

    cars = make_keyed_rows(
        "id",
        range(-20, 130),
        auto=[
            "A x, red",
            "A x, Red",
            "A  x 2 ,a, Ё",
            "B x,",
            "A, red",
            "A\tx",
            " B",
            "",
            "a x",
        ],
        gasoline_consumption=[6.705, 8.125, -1.0, math.nan, math.inf],
        price=[0.0, 0.005, 1.005, -2.675, 999.99, 1e15, math.nan, -math.inf],
        sale_date=DATE_STRINGS,
        person_name=NAMES,
        phone=["+1 000", "+1", " +1 000", "001", ""],
        discount=[0, 10, 100, 150, -10],
        brand_origin=NAMES,
    )
    events = make_keyed_rows(
        "log_id", range(-9, 200), visitor_uuid=NAMES, event_name=NAMES, event_dt=TIMES
    )
    return {
        "car_raw": add_duplicates(cars),
        "cafe_raw": make_unkeyed_rows(
            120,
            cafe_name=NAMES,
            report_date=REPORT_DAYS,
            cafe_type=["bar", "bar", "pizzeria", "Bar"],
            avg_check=MONEY,
            manager=NAMES[:5],
            manager_phone=["1", ""],
            longitude=[0.0, 0.5, 1.0, -180.0, 180.0, 180.5, math.nan],
            latitude=[0.0, 0.5, 0.5005, 90.0, -91.0],
            menu=MENUS + [None] * 20,
        ),
        "districts": make_keyed_rows(
            "district_id",
            range(14),
            district_name=NAMES[:6],
            city_id=range(4),
            city_name=NAMES[:4],
            district_geom=lambda: [
                [make_square() for _ in range(rng.randint(1, 2))] for _ in range(2)
            ],
        ),
        "employees": make_keyed_rows(
            "employee_id",
            UUIDS[:9],
            employee_name=NAMES[:6],
            rate=[-150, 0, 499, 1250, 2**31 - 1],
        ),
        "projects": make_keyed_rows(
            "project_id",
            UUIDS[:10],
            is_active=[True, True, False],
            estimated_time=[-1, 300, 400],
        ),
        "work_logs": make_unkeyed_rows(
            150,
            employee_id=UUIDS,
            project_id=UUIDS[1:],
            work_date=[*WORK_DAYS, date(2023, 11, 1)],
            work_hours=[-60, 0, 1, 8, 170],
            required_review=[False, False, True],
            is_paid=[False, False, True],
        ),
        "procedure_calls": add_duplicates(calls),
        "delivery_users": make_keyed_rows(
            "user_id",
            [
                *UUIDS[:9],
                *(f" {key.upper()} " for key in UUIDS[5:]),
                f"\t{UUIDS[0]}",
                *NAMES,
            ],
            first_name=NAMES,
            last_name=["КЁЛБРЕЗОВА", "КЕЛБРЕЗОВА", "ЩЕКЦАЛОВА", "ЩЕКЦАЛОВА "],
            city_id=range(5),
            birth_date=DATE_STRINGS,
        ),
        "dishes": make_keyed_rows(
            "object_id",
            map(str, range(25)),
            dish_name=["salat", "salat b", "Salat", " salat", "soup"],
            rest_id=["a", " a ", "\ta", ""],
            chain_name=NAMES[:3],
            partner_type=["Пекарня", "пекарня"],
            city_id=range(5),
            spicy=FLAGS,
            fish=FLAGS,
            meat=FLAGS,
            prices=make_array_factory(
                price=MONEY, date_begin=TIMES, date_end=TIMES[12:] + [None] * 6
            ),
        ),
        "delivery_orders": make_keyed_rows(
            "order_id",
            range(-3, 55),
            order_dt=TIMES,
            user_id=[*UUIDS, UUIDS[0].upper(), "ann"],
            device_type=NAMES,
            city_id=range(5),
            final_cost=MONEY,
            order_items=make_array_factory(
                item=[*map(str, range(28))], quantity=[-1, 0, 1, 3, 2**31 - 1]
            ),
        ),
        "order_statuses": make_unkeyed_rows(
            180,
            order_id=range(-5, 70),
            status_id=[1, 2, 3, 9],
            status_name=NAMES[:2],
            status_dt=TIMES[:3],
            payment_id=[*range(-3, 40), *[None] * 30],
            payment_sum=PAYMENTS,
        ),
        "user_logs": add_duplicates(events),
    }
