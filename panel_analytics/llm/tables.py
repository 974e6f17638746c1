"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.session import fresh_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the cluster's shared scratch folder and reads it back.

    Cuts the lineage: a lost executor costs its own tasks, not the steps before.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Marks a stored table for broadcast if it has at most ``max_rows`` narrow rows.

    Larger ones are returned as they are, for an ordinary shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key``, a hash that tells apart rows that share a doc_id."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.xxhash64("text").alias("text_key"),
    )


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, limit: int = 4 << 20
) -> Iterator[pa.Table]:
    """Joins batches sorted by ``key`` into tables of about ``limit`` bytes that split no group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each value of ``key``, by which the batches are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and end > start and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``gone`` (``doc_id``, ``text_key``) doesn't name."""
    gone = small_side(stored(gone.select("doc_id", "text_key").distinct(), "dropped-documents"))
    same = documents["doc_id"].eqNullSafe(gone["doc_id"]) & (
        F.xxhash64(documents["text"]) == gone["text_key"]
    )
    return documents.join(gone, same, "left_anti")
