"""Keep one whole row per key under a fixed order.

``row_number() == 1`` over a key window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task already
reduces every key to one row before anything crosses the network; a key with
millions of copies costs one row per map partition, not millions.
``dropDuplicates`` is not used because it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        elif descending:
            out.append(F.desc_nulls_last(c))
        else:
            out.append(F.asc_nulls_first(c))
    return out


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str | None = None,
) -> DataFrame:
    """The first row of each key when sorted by ``order`` ascending, NULLs first.

    Rows that tie on every ordering column are interchangeable. With
    ``rank_col`` the row number (always 1) is kept under that name.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    name = rank_col or "__row_number"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    if rank_col:
        return out.withColumn(rank_col, F.col(rank_col).cast("bigint"))
    return out.drop(name)


def keep_largest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The largest row of each key when sorted by ``order``, NULL lowest."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("__row_number", F.row_number().over(w)).where(
        F.col("__row_number") == 1
    ).drop("__row_number")
