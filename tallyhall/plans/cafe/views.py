"""Reports published as views.

A view created from a DataFrame keeps the file listing from when it was created. These views are
defined in SQL over the table path instead, which Spark resolves again on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.cafe.entities import CAFE_TYPES

TOP_CHECKS_VIEW = "cafe_top_avg_check_by_type"

# With at most one check per cafe name and day, cents to 18 decimal places rank the averages exactly.
_TOP_CHECKS_DDL = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
WITH checks AS (
    SELECT cafe_name, min(avg_check) AS avg_check FROM {reports}
    WHERE report_date IS NOT NULL GROUP BY cafe_name, report_date
    HAVING count(avg_check) = 0 OR (count(avg_check) = count(*) AND min(avg_check) = max(avg_check))
), means AS (
    SELECT cafe_name, CAST(sum(avg_check) * 100 AS DECIMAL(28, 0)) AS cents,
        nullif(count(avg_check), 0) AS days
    FROM checks GROUP BY cafe_name
), candidates AS (
    SELECT * FROM (
        SELECT DISTINCT cafe_name, cafe_type FROM {reports}
        WHERE cafe_type IN {types} AND abs(longitude) <= 180 AND abs(latitude) <= 90)
    JOIN (SELECT DISTINCT cafe_name FROM {reports} WHERE menu IS NOT NULL) USING (cafe_name)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cafe_type ORDER BY
        (cents - pmod(cents, days)) div days DESC NULLS FIRST,
        pmod(cents, days) * 1000000000000000000BD div days DESC, cafe_name) AS place
    FROM candidates JOIN means USING (cafe_name)
)
SELECT cafe_type, place, cafe_name,
    CAST((2 * cents + IF(cents < 0, -days, days)) div (2 * days) * 0.01 AS DECIMAL(18, 2))
        AS avg_check
FROM ranked WHERE place <= {top:d}
"""


def create_top_checks_view(
    spark: SparkSession, reports_path: str, top: int
) -> DataFrame:
    """Create and return a view of the `top` cafe names per type by average check, nulls first."""
    reports_table = f"parquet.`{reports_path.replace('`', '``')}`"
    spark.sql(
        _TOP_CHECKS_DDL.format(
            view=TOP_CHECKS_VIEW, reports=reports_table, types=CAFE_TYPES, top=top
        )
    )
    return spark.table(TOP_CHECKS_VIEW)
