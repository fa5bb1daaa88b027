"""Arithmetic column expressions that are safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total``, or null where ``total`` is 0."""
    return expr(f"try_divide(100D * {part}, {total})")


def percent_to_one_decimal(part: str, total: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even at one decimal place.

    Ties are detected with integer arithmetic because doubles are inexact: 0.15 is stored as slightly less than 0.15.
    """
    tenths = f"(1000 * {part} DIV {total})"
    twice_remainder = f"2 * (1000 * {part} % {total})"
    rounds_up = f"{twice_remainder} > {total} OR ({twice_remainder} = {total} AND {tenths} % 2 = 1)"
    return expr(f"if({total} = 0, NULL, ({tenths} + if({rounds_up}, 1, 0)) / 10D)")
