"""DuckDB SQL fragments shared by the domain-specific `sql` modules."""

from __future__ import annotations


def parse_strict_date(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd string, yielding NULL for invalid input."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def decimal_divide(dividend: str, divisor: str) -> str:
    """Return SQL that divides scale-2 decimals with integer arithmetic, rounding to two places."""
    numerator, denominator = (
        f"CAST(({operand}) * 100 AS HUGEINT)" for operand in (dividend, divisor)
    )
    cents = f"(200 * abs({numerator}) + abs({denominator})) // (2 * nullif(abs({denominator}), 0))"
    signed_cents = (
        f"CAST(sign({numerator}) * sign({denominator}) * ({cents}) AS DECIMAL(30, 0))"
    )
    return f"CAST({signed_cents} * 0.01 AS DECIMAL(18, 2))"


def decimal_mean(amount: str) -> str:
    """Return SQL for the exact mean of `amount`, rounded to two decimal places."""
    return decimal_divide(f"sum({amount})", f"count({amount})")


def calls_subquery(proc_name: str) -> str:
    """Return a subquery that selects the distinct calls to one routine."""
    return f"(SELECT DISTINCT * FROM procedure_calls WHERE proc_name = '{proc_name}')"
