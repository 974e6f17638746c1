"""Removal of long passages that an earlier document already has, word for word.

A window is ``WINDOW`` consecutive words of one document. Every word covered by
a window whose word sequence also starts in a document with a smaller doc_id is
removed; windows are judged on the input, not on what is left.

Windows are compared by super-k-mer partitioning. Each window has a minimiser,
the least hash among its runs of ``SEED`` words; consecutive windows with the
same minimiser travel together as one packed string to the minimiser's bucket,
where sorting the windows brings equal ones together. Minimisers that occur in
one document only cannot hide a repeat, so their words never travel. A
minimiser with more than ``CROWD`` runs (a passage that a large share of all
documents repeat) has its windows spread over the cluster one by one instead,
reduced to their 128-bit fingerprints and pre-aggregated before the shuffle.

Null and empty texts have no words and come back with the hash of the empty
string. Rows with a null doc_id keep all their words and remove none elsewhere.
Rows that share a doc_id don't count as earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.llm.tables import keyed_texts, read_corpus, stored, whole_groups
from panel_analytics.llm.words import Words, mix, range_hashes, sliding_min, split, word_slices

WINDOW = 50
SEED = 8
CROWD = 20_000


def _fingerprints(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the window at each of ``starts``."""
    return (
        range_hashes(words.hashes, starts, starts + WINDOW),
        range_hashes(mix(words.hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts, starts + WINDOW),
    )


def _window_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of consecutive windows with one minimiser: the document, minimiser, first window, length."""
    for batch in batches:
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        for row, _, words in word_slices(batch.column("text")):
            n = len(words.starts)
            if n < WINDOW:
                continue
            seeds = range_hashes(words.hashes, np.arange(n - SEED + 1), np.arange(SEED, n + 1))
            least = sliding_min(seeds, WINDOW - SEED + 1)
            text_of = words.text_of[: len(least)]
            whole = np.arange(len(least)) + WINDOW <= words.first[1:][text_of]
            fresh = whole.copy()
            fresh[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text_of[1:] != text_of[:-1])
            starts = np.flatnonzero(fresh)
            if not len(starts):
                continue
            counts = np.add.reduceat(whole, starts, dtype=np.int32)
            rows = pa.array(row + text_of[starts])
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(rows),
                    keys.take(rows),
                    pa.array(least[starts].view(np.int64)),
                    pa.array((starts - words.first[text_of[starts]]).astype(np.int32)),
                    pa.array(counts),
                ],
                ["doc_id", "text_key", "minimiser", "first", "windows"],
            )


RUN_TYPE = "minimiser long, first int, windows int"
PLACE = ["doc_id", "text_key"]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each run, as one string."""
    names = ["minimiser", "doc_id", "text_key", "first", "packed"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        for part in range(0, batch.num_rows, 200):
            rows = batch.slice(part, 200).to_pylist()
            out = []
            for row in rows:
                words = row["text"].encode().split()
                for run in row["runs"]:
                    first = run["first"]
                    packed = b" ".join(words[first : first + run["windows"] + WINDOW - 1])
                    out.append((run["minimiser"], row["doc_id"], row["text_key"], first, packed))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], names
            )


def _repeats_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the windows of each bucket and returns runs of those an earlier document has."""
    for table in whole_groups(batches, "minimiser"):
        table = table.combine_chunks()
        ids = table.column("doc_id").to_numpy()
        packed = table.column("packed").combine_chunks().cast(pa.large_binary())
        _, where, data = packed.buffers()
        offsets = np.frombuffer(where, np.int64)[packed.offset : packed.offset + len(packed) + 1]
        words = split(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
        starts = np.arange(len(words.starts))
        starts = starts[starts + WINDOW <= words.first[1:][words.text_of]]
        rows = words.text_of[starts]
        one, two = _fingerprints(words, starts)
        order = np.lexsort((ids[rows], two, one))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        least = ids[rows][order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = ids[rows][order] > least
        begins = repeated.copy()
        begins[1:] &= ~repeated[:-1] | (rows[1:] != rows[:-1])
        begins = np.flatnonzero(begins)
        if not len(begins):
            continue
        at = pa.array(rows[begins])
        first = table.column("first").to_numpy()[rows[begins]] + starts[begins] - words.first[rows[begins]]
        yield pa.RecordBatch.from_arrays(
            [
                table.column("doc_id").combine_chunks().take(at),
                table.column("text_key").combine_chunks().take(at),
                pa.array(first.astype(np.int32)),
                pa.array(np.add.reduceat(repeated, begins, dtype=np.int32)),
            ],
            ["doc_id", "text_key", "first", "windows"],
        )


def _prints_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of every window of the given runs."""
    for batch in batches:
        all_runs = batch.column("runs").to_pylist()
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        for row, end, words in word_slices(batch.column("text")):
            found = [
                (text, words.first[text - row] + run["first"] + np.arange(run["windows"]))
                for text in range(row, end)
                for run in all_runs[text]
            ]
            if not found:
                continue
            starts = np.concatenate([s for _, s in found])
            texts = np.repeat([t for t, _ in found], [len(s) for _, s in found])
            one, two = _fingerprints(words, starts)
            rows = pa.array(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(rows),
                    keys.take(rows),
                    pa.array((starts - words.first[texts - row]).astype(np.int32)),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                ],
                ["doc_id", "text_key", "first", "one", "two"],
            )


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have any of ``runs``, with an array of them."""
    by_text = runs.groupBy(*PLACE).agg(
        F.collect_list(F.struct("minimiser", "first", "windows")).alias("runs")
    )
    return texts.join(by_text, PLACE).select(*PLACE, "text", "runs")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the covered words of each text."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("repeats")):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words), bool)
            for run in runs.as_py() or ():
                gone[run["first"] : run["first"] + run["windows"] + WINDOW - 1] = True
            kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
            out.append((len(words), int(gone.sum()), b" ".join(kept).decode()))
        columns = zip(*out) if out else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")]
            + [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without passages of ``WINDOW`` or more words that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept
    words joined by single spaces), one row per row of ``documents``.
    """
    texts = keyed_texts(documents)
    runs = stored(
        texts.where("doc_id is not null").mapInArrow(
            _window_runs, f"doc_id long, text_key long, {RUN_TYPE}"
        ),
        "window-runs",
    )
    shared = (
        runs.groupBy("minimiser")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("crowd"))
        .where("least < most")
        .select("minimiser", "crowd")
    )
    runs = stored(runs.join(shared, "minimiser"), "shared-window-runs")

    repeats = (
        _with_runs(texts, runs.where(F.col("crowd") <= CROWD))
        .mapInArrow(_packed, "minimiser long, doc_id long, text_key long, first int, packed binary")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_repeats_in_buckets, "doc_id long, text_key long, first int, windows int")
    )
    crowded = runs.where(F.col("crowd") > CROWD)
    if not crowded.isEmpty():
        prints = stored(
            _with_runs(texts, crowded).mapInArrow(
                _prints_of_runs, "doc_id long, text_key long, first int, one long, two long"
            ),
            "crowded-windows",
        )
        earliest = prints.groupBy("one", "two").agg(F.min("doc_id").alias("least"))
        repeats = repeats.unionByName(
            prints.join(earliest, ["one", "two"])
            .where("doc_id > least")
            .select(*PLACE, "first", F.lit(1).alias("windows"))
        )
    repeats = repeats.groupBy(*PLACE).agg(
        F.collect_list(F.struct("first", "windows")).alias("repeats")
    )
    return (
        texts.join(stored(repeats, "repeated-windows"), PLACE, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the SHA-256 of what is left of every document."""
    return remove_repeated_passages(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
