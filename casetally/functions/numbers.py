"""Numeric helpers, including sums and ratios that handle zero matches and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, try_divide, when

from casetally.functions import ColumnOrName, as_column


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a percentage with one decimal place; null if ``whole`` is 0.

    The division is done first, in double precision, so 23 of 80 is 28.7. Existing dashboard
    metrics were computed this way, and exact arithmetic would change some of them by 0.1.
    """
    return F.round(try_divide(part, whole) * 100, 1)


def sum_if(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, counting other rows as 0."""
    return F.sum(when(as_column(condition), as_column(amount)).otherwise(0))


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in column_names]


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))
