"""Removing lines that an earlier document has already, up to ``EDITS`` edited bytes.

Lines within ``EDITS`` insertions, deletions and replacements of each other are
linked, and of each group of linked lines the first stays, by doc_id and line.
A line is cut into ``EDITS`` + 1 segments, one of which a similar line must hold
unchanged. Its segments are indexed with the line's length, and it looks for the
segments of lines of its own and shorter lengths among its substrings, only
where no more than ``EDITS`` edits can have moved them. Lines that meet there are
verified by a bit-parallel edit distance within the band of ``EDITS`` diagonals
either side, many pairs at a time.

A segment can be a phrase that many lines share. A line is therefore compared with
a few others first. What is still in different groups then must also share a rare
run of ``GRAM`` bytes: an edit changes ``GRAM`` runs at most, so the rarest run that
two similar lines share is among the first ``EDITS`` * ``GRAM`` + 1 of both.

Lines of fewer than ``LEAST_BYTES`` bytes are only removed as exact copies, blank
ones never. Null and empty texts have no lines to remove. Rows without a doc_id
keep all their lines and remove none elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.llm.grouping import (
    BUCKET_ENTRIES,
    PACKED,
    early_features,
    group_similar,
    packed_entries,
    pairs_by_features,
    shared_entries,
)
from panel_analytics.llm.tables import keyed_texts, read_corpus, small_side, stored
from panel_analytics.llm.words import mix, range_hashes, text_slices

EDITS = 2
LEAST_BYTES = 24
GRAM = 4
NEWLINE = 10
COMPACT_EVERY = 16


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every line of a slice of texts, and the text it is in."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    texts = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    last = np.append(texts[1:] != texts[:-1], True)
    ends = np.where(last, offsets[1:][texts], np.append(starts[1:], 0) - 1)
    return starts, ends, texts


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each line that isn't blank stands."""
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column("text")):
            starts, ends, texts = _lines(data, offsets)
            visible = np.concatenate([[0], np.cumsum(data > 32)])
            number = np.arange(len(starts)) - np.searchsorted(texts, texts)
            kept = visible[ends] > visible[starts]
            rows = pa.array(row + texts[kept])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range_hashes(data, starts[kept], ends[kept]).view(np.int64)),
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(number[kept].astype(np.int32)),
                ],
                ["node", "doc_id", "text_key", "line"],
            )


def _index(buckets: int):
    """Index entries of all long lines: each segment, and each place where a similar line's may be."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                starts, ends, _ = _lines(data, offsets)
                long = ends - starts >= LEAST_BYTES
                nodes, chosen = np.unique(range_hashes(data, starts[long], ends[long]), return_index=True)
                starts, ends = starts[long][chosen], ends[long][chosen]
                if not len(starts):
                    continue
                keys = []
                for shorter in range(EDITS + 1):
                    length = ends - starts - shorter
                    for segment in range(EDITS + 1):
                        low = segment * length // (EDITS + 1)
                        high = (segment + 1) * length // (EDITS + 1)
                        place = mix((length * (EDITS + 1) + segment).astype(np.uint64))
                        for moved in range(-EDITS, EDITS + 1):
                            if abs(moved) + abs(shorter - moved) > EDITS:
                                continue
                            first = np.clip(starts + low + moved, starts, ends)
                            last = np.clip(starts + high + moved, first, ends)
                            keys.append(mix(range_hashes(data, first, last) + place))
                entries = len(keys) * len(nodes)
                none = np.zeros(entries, np.uint8)
                yield packed_entries(np.concatenate(keys), np.tile(nodes, len(keys)), none, none, buckets)

    return run


def _texts_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            starts, ends, _ = _lines(data, offsets)
            long = ends - starts >= LEAST_BYTES
            nodes, chosen = np.unique(range_hashes(data, starts[long], ends[long]), return_index=True)
            places = zip(starts[long][chosen], ends[long][chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), pa.array([data[a:b].tobytes() for a, b in places], pa.binary())],
                ["node", "bytes"],
            )


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of ``GRAM`` bytes of each line; repeated ones are numbered and so differ."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("bytes")):
            starts = np.arange(max(0, len(data) - GRAM + 1))
            line = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + GRAM <= offsets[line + 1]
            starts, line = starts[inside], line[inside]
            grams = range_hashes(data, starts, starts + GRAM)
            order = np.lexsort((grams, line))
            grams, line = grams[order], line[order]
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (line[1:] != line[:-1])
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(grams)), 0))
            grams = mix(grams + (np.arange(len(grams)) - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(row + line)),
                    pa.array(np.bincount(line, minlength=end - row)[line]),
                    pa.array(grams.view(np.int64)),
                ],
                ["node", "size", "feature"],
            )


def within_edits(one: list[bytes], two: list[bytes], edits: int = EDITS) -> np.ndarray:
    """For each pair of byte strings, whether at most ``edits`` edits turn one into the other.

    Bit ``edits + o`` of ``reached[e]`` says that after j bytes of the second string,
    j + o bytes of the first can be matched with e edits or fewer.
    """
    width = 2 * edits + 1
    full = np.uint32((1 << width) - 1)
    flat_a, flat_b = (np.frombuffer(b"".join(x) + b"\0", np.uint8) for x in (one, two))
    size_a, size_b = (np.array([len(s) for s in x], np.int64) for x in (one, two))
    at_a, at_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    result = np.zeros(len(one), bool)
    pairs = np.flatnonzero(np.abs(size_a - size_b) <= edits)
    reached = [np.full(len(pairs), ((2 << e) - 1) << edits, np.uint32) & full for e in range(edits + 1)]
    step = 0
    while len(pairs):
        ended = size_b[pairs] == step
        if ended.any():
            goal = (size_a - size_b)[pairs[ended]] + edits
            result[pairs[ended]] = (reached[edits][ended] >> goal.astype(np.uint32)) & 1 == 1
        if ended.any() or step % COMPACT_EVERY == 0:
            alive = ~ended & (reached[edits] > 0)
            pairs, reached = pairs[alive], [r[alive] for r in reached]
            if not len(pairs):
                break
        byte = flat_b[at_b[pairs] + step]
        equal = np.zeros(len(pairs), np.uint32)
        for offset in range(-edits, edits + 1):
            where = step + offset
            inside = (where >= 0) & (where < size_a[pairs])
            same = inside & (flat_a[np.where(inside, at_a[pairs] + where, 0)] == byte)
            equal |= same.astype(np.uint32) << np.uint32(edits + offset)
        after = [reached[0] & equal]
        for e in range(1, edits + 1):
            replaced_or_added = reached[e - 1] | (reached[e - 1] >> np.uint32(1))
            left_out = after[e - 1] << np.uint32(1)
            after.append(((reached[e] & equal) | replaced_or_added | left_out) & full)
        reached = after
        step += 1
    return result


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = within_edits(batch.column("bytes_a").to_pylist(), batch.column("bytes_b").to_pylist())
        yield batch.select(["a", "b"]).filter(pa.array(same))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("gone")):
            lines = text.as_py().split("\n") if text.is_valid else []
            dropped = set(gone.as_py() or ())
            counts.append(len(lines))
            removed.append(len(dropped))
            kept = [line for i, line in enumerate(lines) if i not in dropped] if dropped else lines
            texts.append("\n".join(kept) if text.is_valid else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_removed", "text"],
        )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` that is left of every document."""
    texts = keyed_texts(documents)
    with_id = texts.where("doc_id is not null")
    lines = stored(with_id.mapInArrow(_places, "node long, doc_id long, text_key long, line int"), "line-places")
    per_line = (EDITS + 1) * (EDITS + 1) * (EDITS + 1)
    buckets = lines.count() * per_line // BUCKET_ENTRIES + 1
    members = shared_entries(with_id.select("text").mapInArrow(_index(buckets), PACKED), buckets)
    nodes = small_side(stored(members.select("node").distinct(), "compared-lines"))
    contents = stored(
        with_id.select("text").mapInArrow(_texts_of_lines, "node long, bytes binary")
        .join(nodes, "node").dropDuplicates(["node"]),
        "line-texts",
    )

    def similar(pairs: DataFrame) -> DataFrame:
        one, two = (contents.select(F.col("node").alias(c), F.col("bytes").alias(f"bytes_{c}")) for c in "ab")
        return pairs.join(one, "a").join(two, "b").mapInArrow(_verify, "a long, b long")

    def may_be_similar(left: DataFrame) -> DataFrame:
        lines = contents.join(left.select("node").distinct(), "node").select("node", "bytes")
        grams = lines.mapInArrow(_grams, "node long, size long, feature long")
        early = early_features(grams, F.col("size") - EDITS * GRAM)
        return pairs_by_features(left, early, F.abs(F.col("size_a") - F.col("size_b")) <= EDITS)

    groups = group_similar(members, similar, may_be_similar)
    grouped = lines.join(groups, "node", "left").select(
        "doc_id", "text_key", "line", F.coalesce("component", "node").alias("line_group")
    )
    firsts = (
        grouped.groupBy("line_group")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    gone = (
        grouped.join(firsts, "line_group")
        .where(F.struct("doc_id", "line") > F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("gone"))
    )
    return (
        texts.join(stored(gone, "repeated-lines"), ["doc_id", "text_key"], "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(_without_lines, "doc_id long, n_lines long, n_removed long, text string")
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    return remove_repeated_lines(read_corpus(spark, base_dir, "documents"))
