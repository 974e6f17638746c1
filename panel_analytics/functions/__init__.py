"""Column expressions shared by the jobs; all are built-in Spark functions."""

from panel_analytics.functions.columns import (
    contains_text,
    dose_text_form,
    fold_text,
    month_index,
    month_start,
    parse_doses,
    ratio,
    to_bigint,
    trim_blank,
)

__all__ = [
    "contains_text",
    "dose_text_form",
    "fold_text",
    "month_index",
    "month_start",
    "parse_doses",
    "ratio",
    "to_bigint",
    "trim_blank",
]
