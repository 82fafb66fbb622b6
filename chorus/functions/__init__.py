"""Column expressions shared by the operators; all run JVM-side under code generation."""

from chorus.functions.dates import calendar_date, is_calendar_date, week_start
from chorus.functions.names import is_username, normalized_name
from chorus.functions.rounding import ratio_half_up, round_half_up

__all__ = [
    "calendar_date",
    "is_calendar_date",
    "week_start",
    "is_username",
    "normalized_name",
    "ratio_half_up",
    "round_half_up",
]
