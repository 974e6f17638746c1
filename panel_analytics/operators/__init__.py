"""Reusable relational operators built from DataFrame primitives."""

from panel_analytics.operators.dedup import keep_first, keep_largest
from panel_analytics.operators.isotonic import isotonic_by_group, pool_adjacent_violators
from panel_analytics.operators.pivot import pivot_count, pivot_sum
from panel_analytics.operators.ranks import order_statistics
from panel_analytics.operators.windows import running_sum, trailing_days

__all__ = [
    "isotonic_by_group",
    "pool_adjacent_violators",
    "keep_first",
    "keep_largest",
    "order_statistics",
    "pivot_count",
    "pivot_sum",
    "running_sum",
    "trailing_days",
]
