"""Isotonic (never-decreasing) least-squares fit per group.

Spark has no grouped isotonic regression, and the closed form (a max-min over
all pairs of positions) would emit every pair within a group. The
pool-adjacent-violators algorithm is linear per group, so each group is fitted
inside one ``applyInPandas`` task. Callers pass one row per (group, order
value), which bounds a group's size by its distinct order values (for a daily
series, its number of days) rather than by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def pool_adjacent_violators(y: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``y`` in squared error, all weights equal."""
    means: list[float] = []
    sizes: list[int] = []
    for v in np.asarray(y, dtype=float):
        means.append(float(v))
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            n = sizes[-2] + sizes[-1]
            m = (means[-2] * sizes[-2] + means[-1] * sizes[-1]) / n
            means.pop()
            sizes.pop()
            means[-1], sizes[-1] = m, n
    return np.repeat(np.array(means, dtype=float), np.array(sizes, dtype=int))


def isotonic_by_group(
    df: DataFrame, keys: Sequence[str], order: str, value: str, fitted: str
) -> DataFrame:
    """Adds ``fitted``: the isotonic fit of ``value`` in ``order`` within each group of ``keys``."""
    schema = T.StructType(list(df.schema.fields) + [T.StructField(fitted, T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        pdf[fitted] = pool_adjacent_violators(pdf[value].to_numpy(dtype=float))
        return pdf

    return df.groupBy(*keys).applyInPandas(fit, schema)
