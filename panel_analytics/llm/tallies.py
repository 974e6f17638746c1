"""Arrays of counters of a fixed size, filled by every task and added up by Spark.

Each task counts into its own array and hands it on in blocks; a block's counts
from all tasks are added up as they stream by. The sum has the size of one array,
however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 15
TALLY = "block int, counts binary"


def in_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each block of ``counts`` with anything in it."""
    counts = counts.reshape(-1, min(BLOCK, counts.size))
    used = np.flatnonzero(counts.any(axis=1))
    for part in range(0, len(used), 64):
        blocks = used[part : part + 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int32)), pa.array([counts[b].tobytes() for b in blocks], pa.binary())],
            ["block", "counts"],
        )


def added_up(tallies: DataFrame, size: int, kind: type) -> np.ndarray:
    """The sum over all tasks of arrays of ``size`` counters that were handed on as ``kind``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_buffer(), kind)
                if block in sums:
                    sums[block] += own
                else:
                    sums[block] = own.astype(np.int64)
        for block, own in sums.items():
            # Enough for telling large sums apart from small ones, in half the space.
            own = np.minimum(own, np.iinfo(np.uint32).max).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["block", "counts"]
            )

    total = np.zeros(size, np.uint32).reshape(-1, min(BLOCK, size))
    for row in tallies.repartition("block").mapInArrow(add, TALLY).toLocalIterator():
        total[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return total.reshape(-1)


def reaching(tallies: DataFrame, size: int, kind: type, least: int) -> np.ndarray:
    """One bit for each of ``size`` counters: whether its sum over all tasks is ``least`` or more.

    Sums stay with the tasks, so the caller gets an eighth of a byte for each counter.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_buffer(), kind)
                if block in sums:
                    # Neither is above ``least``, which is at most half of what 16 bits hold.
                    np.minimum(sums[block] + own, least, out=sums[block])
                else:
                    sums[block] = np.minimum(own, least).astype(np.uint16)
        for block, own in sums.items():
            bits = np.packbits(own >= least).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "counts"]
            )

    total = np.zeros(size // 8, np.uint8).reshape(-1, min(BLOCK, size) // 8)
    for row in tallies.repartition("block").mapInArrow(add, TALLY).toLocalIterator():
        total[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return total.reshape(-1)


def are_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the bits ``at`` are set in an array from :func:`reaching`."""
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
