"""Building blocks of the DuckDB reference queries kept beside each analysis.

The reference queries restate each analysis in plain SQL, written
independently of the DataFrame code (joins and distinct counts instead of
windows), and the tests compare both on the same tables.
"""

from __future__ import annotations

# One row per order line: copies of a line are identical rows.
LINES_CTE = "lines AS (SELECT DISTINCT * FROM order_lines)"


def r2(a: str, b: str) -> str:
    """SQL for a / b rounded to 2 places, half away from zero, on integers a and b."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ((CASE WHEN (({a}) < 0) <> (({b}) < 0) AND ({a}) <> 0 THEN -1 ELSE 1 END) * "
        f"((200 * abs(CAST({a} AS HUGEINT)) + abs(CAST({b} AS HUGEINT))) // (2 * abs(CAST({b} AS HUGEINT)))))"
        f"::DOUBLE / 100 END)"
    )


def int_mean(total: str, count: str) -> str:
    """SQL for total / count truncated toward zero, NULL when count is 0."""
    return (
        f"(CASE WHEN ({count}) > 0 THEN CAST((CASE WHEN ({total}) < 0 THEN -1 ELSE 1 END) * "
        f"(abs(CAST({total} AS HUGEINT)) // ({count})) AS INTEGER) END)"
    )


def cents(money: str) -> str:
    """SQL for a 2-place decimal amount as a whole number of cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"
