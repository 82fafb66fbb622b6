"""Decimal rounding with halves rounded up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions._cols import col


def ratio_half_up(numerator, denominator, places: int = 2) -> Column:
    """numerator / denominator rounded once to ``places`` decimals, halves up.

    Computed in exact integer arithmetic on non-negative integral inputs, so a tie
    such as 23/40 = 0.575 always gives 0.58.  Null when the denominator is 0 or null.
    """
    n, d = col(numerator).cast("long"), col(denominator).cast("long")
    scale = 10**places
    x = n * (2 * scale) + d
    quotient = (x - F.pmod(x, d * 2)) / (d * 2)
    return F.when(d > 0, quotient / F.lit(float(scale)))


def round_half_up(c, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    return F.round(col(c), places)
