"""Calendar keys and calendar distances.

Day and month distances count calendar boundaries crossed, not elapsed time:
from 31 January 23:00 to 1 February 01:00 is one day and one month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.functions.rounding import ColumnLike, _col


def month_label(ts: ColumnLike) -> Column:
    """``yyyy-MM`` text of a time; its text order is time order."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: ColumnLike) -> Column:
    """First day of the time's month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_gap(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date, as int."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("int")


def month_gap(start: ColumnLike, end: ColumnLike) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 12 * year difference + month difference."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def hour_bucket(ts: ColumnLike, then_by: ColumnLike | None = None) -> Column:
    """Whole hours since the epoch (long); NULL times map below every real hour.

    Used to split one customer's long history into ordered pieces; the
    mapping is monotone, so piece order is time order.  Rows without a time
    are split by ranges of ``then_by``, the non-negative id that orders them.
    """
    c = _col(ts)
    hours = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(c)
    untimed = F.lit(-(2**62)).cast("long")
    if then_by is not None:
        untimed = untimed + F.shiftright(_col(then_by).cast("long"), 12)
    return F.coalesce(hours, untimed)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(ts: ColumnLike) -> Column:
    """A zoneless time as the instant with the same UTC wall clock (no session time zone involved).

    Streaming watermarks need instants; this mapping is monotone and exact,
    so hour windows over the instant are hour windows of the wall clock.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), _col(ts)))


def as_wall_clock(instant: ColumnLike) -> Column:
    """Inverse of :func:`as_instant`."""
    micros = F.timestamp_diff("MICROSECOND", F.timestamp_micros(F.lit(0)), _col(instant))
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def micros_since_epoch(ts: ColumnLike) -> Column:
    """Microseconds from the epoch to a zoneless time, as long (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def at_micros(micros: int | Column | None) -> Column:
    """The zoneless time ``micros`` microseconds after the epoch (NULL for None).

    Pass a value fetched once with ``first()`` rather than a scalar
    subquery: Spark evaluates every use of a subquery separately, each one
    another pass over the input.
    """
    if micros is None:
        return F.lit(None).cast("timestamp_ntz")
    amount = micros if isinstance(micros, Column) else F.lit(int(micros))
    return F.timestamp_add("MICROSECOND", amount.cast("long"), _epoch())
