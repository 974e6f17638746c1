"""Fixed-width pivots written as conditional aggregates.

``groupBy().pivot()`` leaves NULL in empty cells and adds a distinct-values job
when no value list is given; one ``count_if``/``sum`` per output column is a
single hash aggregation with map-side combining and gives 0 directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    values: Sequence[int],
    prefix: str = "period_",
) -> DataFrame:
    """One row per key; column ``prefix + v`` counts rows whose ``on`` equals ``v``."""
    aggs = [F.count_if(F.col(on) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(*keys).agg(*aggs)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    values: Sequence[int],
    measure: str | Column,
    prefix: str = "period_",
    empty: float = 0.0,
) -> DataFrame:
    """One row per key; column ``prefix + v`` sums ``measure`` over rows whose ``on`` is ``v``."""
    m = F.col(measure) if isinstance(measure, str) else measure
    aggs = [
        F.coalesce(F.sum(F.when(F.col(on) == F.lit(v), m)), F.lit(empty)).alias(f"{prefix}{v}")
        for v in values
    ]
    return df.groupBy(*keys).agg(*aggs)
