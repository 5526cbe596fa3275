"""DuckDB SQL equivalents of the car-sales jobs, run against views named after the input tables."""

from tallyhall.plans.sql import decimal_mean, parse_strict_date

_SALES_CTES = f"""
WITH sales AS (
    SELECT DISTINCT id, person_name, phone, discount, brand_origin,
        split_part(auto, ' ', 1) AS brand,
        trim(regexp_replace(split_part(auto, ',', 1), '^[^ ]* ', ''), ' ') AS model,
        trim(string_split(auto, ',')[-1], ' ') AS color,
        {parse_strict_date("sale_date")} AS sale_day,
        try_cast(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS cents,
        coalesce(cents::DOUBLE, CASE WHEN isfinite(price) THEN price END) AS any_price,
        try_cast(CAST(gasoline_consumption AS VARCHAR) AS DECIMAL(18, 2)) AS consumption
    FROM car_raw
    WHERE auto IS NOT NULL AND discount IS NOT NULL
        AND (sale_date IS NULL OR {parse_strict_date("sale_date")} IS NOT NULL)
), resolved AS (
    SELECT *,
        first_value(brand_origin) OVER (PARTITION BY brand ORDER BY id) AS country,
        first_value(consumption) OVER (PARTITION BY brand, model ORDER BY id)
            AS gasoline_consumption
    FROM sales
)"""

_MEAN_PRICE = (
    f"CASE WHEN count(cents) = count(any_price) THEN {decimal_mean('cents')} END"
)

RESOLVED_SALES = f"""{_SALES_CTES}
SELECT id, brand, model, CASE WHEN color = lower(color) THEN color END AS color, country,
    gasoline_consumption,
    CASE WHEN phone IS NOT NULL THEN person_name END AS person_name,
    CASE WHEN person_name IS NOT NULL THEN phone END AS phone,
    sale_day AS sale_date, discount, cents AS price
FROM resolved
"""

STAGED_LINES = "SELECT * FROM car_raw"

LOOKUP_LABELS = f"""{_SALES_CTES}
SELECT 'color' AS lookup, lower(color) AS label FROM sales
UNION
SELECT 'country', brand_origin FROM sales WHERE brand_origin IS NOT NULL
"""

MODELS = f"""{_SALES_CTES}
SELECT DISTINCT brand, model, country, gasoline_consumption FROM resolved
"""

CLIENTS_BY_LOAD = f"""{_SALES_CTES}
SELECT person_name, phone, id AS first_sale_id,
    CASE WHEN sale_day < DATE '2023-01-01' THEN 1 ELSE 2 END AS load_no
FROM sales
QUALIFY person_name IS NULL OR phone IS NULL
    OR row_number() OVER (PARTITION BY person_name, phone ORDER BY load_no, id) = 1
"""

VIOLATIONS = f"""
WITH lines AS (SELECT DISTINCT *, count(*) OVER (PARTITION BY id) AS row_count FROM car_raw)
SELECT id, 'null_auto' AS violation, row_count FROM lines WHERE auto IS NULL
UNION ALL SELECT id, 'null_discount', row_count FROM lines WHERE discount IS NULL
UNION ALL SELECT id, 'repeated_id', row_count FROM lines WHERE row_count > 1
UNION ALL SELECT id, 'bad_date', row_count FROM lines
    WHERE sale_date IS NOT NULL AND {parse_strict_date("sale_date")} IS NULL
"""

NULL_CONSUMPTION_PCT = f"""{_SALES_CTES}
SELECT 100 * avg(CAST(gasoline_consumption IS NULL AS INTEGER)) AS null_pct
FROM (SELECT DISTINCT brand, model, gasoline_consumption FROM resolved)
"""

BRAND_YEAR_AVG_PRICE = f"""{_SALES_CTES}
SELECT brand AS brand_name, CAST(year(sale_day) AS INTEGER) AS sale_year,
    {_MEAN_PRICE} AS price_avg
FROM sales GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

MONTHLY_AVG_PRICE = f"""{_SALES_CTES}
SELECT CAST(month(sale_day) AS INTEGER) AS sale_month, 2022 AS sale_year,
    {_MEAN_PRICE} AS avg_price
FROM sales WHERE year(sale_day) = 2022 GROUP BY 1
"""

CLIENT_PURCHASES = f"""{_SALES_CTES}
SELECT person_name AS person,
    string_agg(brand || ' ' || model, ', ' ORDER BY brand || ' ' || model) AS cars
FROM sales WHERE person_name IS NOT NULL AND phone IS NOT NULL GROUP BY 1
"""

ORIGIN_PRICE_RANGE = f"""{_SALES_CTES}
SELECT country AS brand_origin, max(list_price) AS price_max, min(list_price) AS price_min
FROM (SELECT country, any_price * 100 / nullif(100 - discount, 0) AS list_price FROM resolved)
GROUP BY 1
"""

US_CLIENT_COUNT = f"""{_SALES_CTES}
SELECT count(DISTINCT (person_name, phone)) FILTER (person_name IS NOT NULL)
    + count(*) FILTER (person_name IS NULL) AS client_count
FROM sales WHERE phone LIKE '+1%'
"""
