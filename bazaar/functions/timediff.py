"""Time differences counted as boundaries crossed, and month truncation.

All inputs are zoneless timestamps (``timestamp_ntz``); none of these
expressions depends on the session time zone. Boundaries crossed means that
23:59:50 to 00:00:10 the next day is 1 day, 1 hour and 1 minute.
"""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start, end) -> Column:
    """Calendar-day boundaries from ``start`` to ``end`` (int); negative when reversed."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def hours_between(start, end) -> Column:
    """Hour boundaries from ``start`` to ``end`` (bigint)."""
    return (days_between(start, end).cast("long") * 24
            + F.hour(_col(end)) - F.hour(_col(start)))


def minutes_between(start, end) -> Column:
    """Minute boundaries from ``start`` to ``end`` (bigint)."""
    return hours_between(start, end) * 60 + F.minute(_col(end)) - F.minute(_col(start))


def month_start(ts) -> Column:
    """First instant of the month, still zoneless."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")
