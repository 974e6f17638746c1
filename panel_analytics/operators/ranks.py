"""Exact order statistics of a distributed column, without sorting it in one task."""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices that a column's values are dealt into; only slices that hold a wanted rank are sorted.
SLICES = 256


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """The values at the given ranks (1 is the smallest) of a numeric column without NULLs.

    Approximate quantiles cut the values into slices of similar size. Counts per
    slice tell which slice holds each rank, and only those slices are sorted, by
    one task each, with equal values collapsed into one row beforehand. At most
    ``SLICES`` counts and one value per rank reach the caller.
    """
    if not ranks:
        return []
    probabilities = [i / SLICES for i in range(1, SLICES)]
    cuts = sorted(set(df.approxQuantile(column, probabilities, 1 / (4 * SLICES))))
    slice_no = F.lit(0)
    for cut in cuts:
        slice_no = slice_no + (F.col(column) > F.lit(cut)).cast("int")
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("slice", slice_no)
    sizes = dict(values.groupBy("slice").agg(F.sum("n")).collect())
    slices = sorted(sizes)
    ends = list(accumulate(sizes[s] for s in slices))

    wanted: dict[int, list[int]] = {}
    for rank in ranks:
        at = bisect.bisect_left(ends, rank)
        wanted.setdefault(slices[at], []).append(rank - (ends[at - 1] if at else 0))
    hit = F.lit(False)
    for s, places in wanted.items():
        for place in places:
            hit = hit | (
                (F.col("slice") == s) & (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
            )
    in_slice = Window.partitionBy("slice").orderBy(column)
    found = sorted(
        (r["slice"], r["upto"], r[column])
        for r in values.where(F.col("slice").isin(list(wanted)))
        .withColumn("upto", F.sum("n").over(in_slice))
        .where(hit)
        .collect()
    )
    out = []
    for rank in ranks:
        at = bisect.bisect_left(ends, rank)
        place = rank - (ends[at - 1] if at else 0)
        out.append(next(v for s, upto, v in found if s == slices[at] and upto >= place))
    return out
