"""Window helpers for per-entity daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def running_sum(value: str | Column, keys: Sequence[str], order: str) -> Column:
    """Cumulative sum per key in ``order``; rows with an equal ``order`` share one total.

    The frame is RANGE from the start to the current value, the SQL default for
    an ordered window, so tied dates are summed together rather than row by row.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w)


def trailing_days(keys: Sequence[str], date_col: str, days: int) -> WindowSpec:
    """Window over the ``days`` calendar days ending on the row's date, whatever rows exist."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
