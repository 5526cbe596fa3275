"""Schema definitions for the input tables.

An input directory contains one `<table>.parquet` per table, either a file or a directory of files.
"""

from __future__ import annotations

SCHEMAS = {
    "car_raw": """
        id bigint, auto string, gasoline_consumption float, price double, sale_date string,
        person_name string, phone string, discount int, brand_origin string""",
    "cafe_raw": """
        cafe_name string, report_date date, cafe_type string, avg_check decimal(18,2),
        manager string, manager_phone string, longitude double, latitude double, menu string""",
    "districts": """
        district_id bigint, district_name string, city_id bigint, city_name string,
        district_geom array<array<array<struct<lon: double, lat: double>>>>""",
    "employees": "employee_id string, employee_name string, rate int",
    "projects": "project_id string, is_active boolean, estimated_time int",
    "work_logs": """
        employee_id string, project_id string, work_date date, work_hours int,
        required_review boolean, is_paid boolean""",
    "procedure_calls": """
        call_id bigint, called_at timestamp_ntz, proc_name string, employee_id string,
        project_id string, work_date date, work_hours int, employee_name string, rate int,
        rate_changes string, index_pct int, user_id string, device_type string, city_id bigint,
        total_cost decimal(18,2), discount decimal(18,2), final_cost decimal(18,2),
        order_id bigint, payment_sum decimal(18,2)""",
    "delivery_users": """
        user_id string, first_name string, last_name string, city_id bigint, gender string,
        birth_date string""",
    "dishes": """
        object_id string, dish_name string, rest_id string, chain_name string,
        partner_type string, city_id bigint, spicy int, fish int, meat int,
        prices array<struct<
            price: decimal(18,2), date_begin: timestamp_ntz, date_end: timestamp_ntz>>""",
    "delivery_orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string,
        city_id bigint, total_cost decimal(18,2), discount decimal(18,2),
        final_cost decimal(18,2), order_items array<struct<item: string, quantity: int>>""",
    "order_statuses": """
        order_id bigint, status_id int, status_name string, status_dt timestamp_ntz,
        payment_id bigint, payment_sum decimal(18,2)""",
    "user_logs": "log_id bigint, visitor_uuid string, event_name string, event_dt timestamp_ntz",
}


def table_path(input_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{input_dir}/{table_name}.parquet"
