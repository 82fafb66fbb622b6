"""Dates of the log: text that is a real calendar day written yyyy-MM-dd."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions._cols import col

# Exactly four, two and two ASCII digits; \z so that a trailing line end does not pass.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def calendar_date(c) -> Column:
    """The date when the text is a real calendar date written yyyy-MM-dd, else null.

    ``2021-3-4``, ``2021/03/04``, ``04.03.2021`` and ``2021-02-30`` all give null.
    """
    c = col(c)
    # Behind the pattern, a plain cast accepts and rejects exactly what parsing with the
    # yyyy-MM-dd format does (checked for every year 0000-9999, months 00-19 and days
    # 00-39), and it skips the formatter, which costs most of the time of this function.
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_calendar_date(c) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd (never null)."""
    return F.coalesce(calendar_date(c).isNotNull(), F.lit(False))


def week_start(d) -> Column:
    """The Monday that starts the calendar week of a date."""
    return F.trunc(col(d), "week")
