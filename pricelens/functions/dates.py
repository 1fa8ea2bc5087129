"""Snapshot day parsing.

A snapshot's day is written as ``YYYY-MM-DD``, sometimes followed by a time of
day (``YYYY-MM-DD HH:MM:SS`` or with a ``T``).  The day is the first ten
characters; every spelling of one day gives the same date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def day_text(snapshot_date: Column | str) -> Column:
    c = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    return F.substring(c, 1, 10)


def try_day(snapshot_date: Column | str) -> Column:
    """The snapshot day as a date, or null when the text is not a valid day."""
    text = day_text(snapshot_date)
    return F.when(text.rlike(_DAY_PATTERN), F.try_to_date(text, DAY_FORMAT))


def strict_day(snapshot_date: Column | str) -> Column:
    """The snapshot day as a date; an unparseable value fails the job."""
    c = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    return F.coalesce(
        try_day(c),
        F.raise_error(F.concat(F.lit("unparseable snapshot_date: "),
                               F.coalesce(c, F.lit("NULL")))).cast("date"),
    )


def end_of_day(day: Column) -> Column:
    """Start of the next calendar day (UTC) as a timestamp."""
    return F.to_timestamp(F.date_add(day, 1))
