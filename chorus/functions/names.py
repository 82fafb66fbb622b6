"""Usernames: nominal format and the normalized spelling used for loose matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions._cols import col

# A nominal username: user_ followed by one or more ASCII digits, nothing else.
USERNAME_PATTERN = r"^user_[0-9]+\z"


def is_username(c) -> Column:
    """True when the value is exactly user_<digits>; null stays null."""
    return col(c).rlike(USERNAME_PATTERN)


def normalized_name(c) -> Column:
    """Trim leading and trailing Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
