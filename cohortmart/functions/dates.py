"""Calendar expressions: report months, weeks and request periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one report request period, in days.
PERIOD_DAYS = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d="execution_date") -> Column:
    """First day of the month, as a DATE (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def week_start(d="execution_date") -> Column:
    """The Monday on or before the date, as a DATE."""
    return F.trunc(_col(d), "week")


def strict_date(text) -> Column:
    """Parse a ``yyyy-MM-dd`` string; anything else, or an impossible date, is NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
