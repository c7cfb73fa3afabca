"""Exact integer arithmetic for reported ratios and averages.

Reports round to two places, half away from zero.  Rounding a double gives
the wrong answer on ties (0.285 is stored as 0.28499...), so every rounded
value here is computed from integers: counts, or money held as whole cents.
All of these are plain Catalyst expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

_WIDE = "decimal(38,0)"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: ColumnLike, b: ColumnLike) -> Column:
    """``a / b`` truncated toward zero for integral ``a`` and ``b`` (``-3 / 2`` is ``-1``).

    NULL when ``b`` is 0 or either side is NULL.  Computed in 38-digit
    decimals, where ``a - a % b`` is an exact multiple of ``b``.
    """
    num = _col(a).cast(_WIDE)
    den = _col(b).cast(_WIDE)
    return F.when(den != 0, ((num - num % den) / den).cast("long"))


def int_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Whole-number mean ``sum / count``, truncated toward zero, as int; NULL if count is 0."""
    return int_div(total, count).cast("int")


def hundredths(a: ColumnLike, b: ColumnLike) -> Column:
    """``a / b`` in hundredths, rounded half away from zero, as long, for integral ``a`` and ``b``.

    Evaluated as ``sign(a / b) * floor((200|a| + |b|) / 2|b|)`` in integers;
    NULL when ``b`` is 0 or either side is NULL.
    """
    num = _col(a).cast(_WIDE)
    den = _col(b).cast(_WIDE)
    h = int_div(F.abs(num) * 200 + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative & (num != 0), -h).otherwise(h))


def r2_ratio(a: ColumnLike, b: ColumnLike) -> Column:
    """``a / b`` rounded to 2 places, half away from zero, exactly, as double.

    ``a`` and ``b`` are integral (counts, cents).  NULL when ``b`` is 0 or
    NULL.  Zero is ``0.0``, never ``-0.0``.
    """
    return hundredths(a, b) / F.lit(100.0)


def cents(money: ColumnLike) -> Column:
    """A decimal amount with at most 2 places as a whole number of cents."""
    return (_col(money) * 100).cast(_WIDE)


def money_double(money: ColumnLike) -> Column:
    """An exact decimal amount as double; one rounding step, never ``-0.0``."""
    return (_col(money).cast("double") + F.lit(0.0))


def percent_label(hundredths_col: ColumnLike, suffix: str) -> Column:
    """Text of a non-negative value given in hundredths, without trailing zeros, plus ``suffix``.

    10000 gives ``"100"``, 1250 ``"12.5"``, 3333 ``"33.33"``.
    """
    h = _col(hundredths_col).cast("long")
    whole = int_div(h, F.lit(100))
    frac = h - whole * 100
    decimals = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("long").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    return F.when(h.isNotNull(), F.concat(whole.cast("string"), decimals, F.lit(suffix)))
