"""The fixed quarter of all documents that no classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 3, by the CRC-32 of the id's digits; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation. Rows without an id are neither kept nor learned from."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(False))


def may_learn(doc_id: str = "doc_id") -> Column:
    return F.coalesce(fold(doc_id) != HELD_OUT_FOLD, F.lit(False))
