"""Exact Jaccard join of documents on word shingles, and the groups it forms.

A document's set holds its distinct runs of ``WORDS`` lower-cased words (all its
words as one run if it has fewer). Two documents are linked when their sets have
a Jaccard similarity of ``SIMILAR`` percent or more.

The join cuts the universe of shingles into segments by hash. Sets are banded by
size so that linked ones lie in the same or the next band, and each band has so
many segments that linked sets, which differ in H shingles at most, must agree
in one of any H + 1 segments that are not empty. A segment is indexed by a hash
of its shingles. Sets below ``WIDE`` shingles have few segments to choose from, so
theirs are also indexed with each shingle left out in turn, which finds segments
that differ by one; sets of ``TINY`` or fewer are indexed shingle by shingle.

All segments of a set are indexed, more than a match needs. A set that shares too
few of them with others has no similar one and drops out, which removes nearly
all that only have common phrases. Candidates are verified exactly. As only groups
are asked for, a set is first compared with one other where several meet, then
only with sets still in different groups. Those pairs are narrowed down further:
the rarest shingle that two linked sets share comes early in both, when each is
ordered from rare to common, since the ones before it are all differences. So
thousands of near copies mostly take thousands of comparisons, also where many
are just too different to be linked. Equal sets are one set throughout.

Null and empty texts have no shingles and are linked with nothing; their
component is their own doc_id. Rows that share a doc_id may lie in different
components. Rows without a doc_id take part, but a component's name is its
smallest doc_id.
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
from panel_analytics.llm.tables import keyed_texts, read_corpus, small_side, stored, without
from panel_analytics.llm.words import Words, mix, range_hashes, word_slices

WORDS = 5
SIMILAR = 75
TINY = 24
WIDE = 128
SPARE = 1.6
#: Bytes of text whose shingles a task works on at a time.
SLICE_BYTES = 1 << 19


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    grams, starts = words.grams(WORDS)
    first = np.searchsorted(starts, words.first)
    sets = []
    for text, (low, high) in enumerate(zip(first[:-1], first[1:])):
        if high > low:
            sets.append(np.unique(grams[low:high]))
        else:
            a, b = words.first[text : text + 2]
            sets.append(range_hashes(words.hashes, np.array([a]), np.array([b])) if b > a else grams[:0])
    return sets


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name for each set; 0 for the empty one."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    keys = range_hashes(np.concatenate([*sets, np.zeros(0, np.uint64)]), first[:-1], first[1:])
    return np.where(np.diff(first) > 0, keys, np.uint64(0))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in word_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
            sets = shingle_sets(words)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(row, end - row) for c in ("doc_id", "text_key")),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(_set_keys(sets).view(np.int64)),
                ],
                ["doc_id", "text_key", "n_shingles", "node"],
            )


def _bands() -> np.ndarray:
    """The smallest size of each band; sets linked with one band lie in it or beside it."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(least[-1] * 100 // SIMILAR + 1)
    return np.array(least)


BANDS = _bands()


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles in which linked sets of sizes ``a`` and ``b`` differ."""
    return (a + b) * (100 - SIMILAR) // (100 + SIMILAR)


def _entries(sets: list[np.ndarray], band_step: int) -> tuple[np.ndarray, ...]:
    """Index entries of all sets in their own band (step 0) or the next: key, set number, band, entries to spare."""
    sizes = np.array([len(s) for s in sets])
    band = np.searchsorted(BANDS, sizes, "right") - 1 + band_step
    largest = np.minimum(sizes * 100 // SIMILAR, BANDS[band + 1] - 1)
    need = _differ(sizes, largest) + 1
    segments = np.ceil(SPARE * (_differ(BANDS[band + 1] - 1, BANDS[band + 1] - 1) + 1)).astype(np.uint64)
    tiny = BANDS[band] <= TINY
    shingles = np.concatenate(sets)
    of_set = np.repeat(np.arange(len(sets)), sizes)
    segment = ((shingles >> np.uint64(32)) * segments[of_set]) >> np.uint64(32)
    segment = np.where(tiny[of_set], shingles, segment)  # shingles are sorted, and so are segments
    starts = np.ones(len(shingles), bool)
    starts[1:] = (segment[1:] != segment[:-1]) | (of_set[1:] != of_set[:-1])
    number = np.cumsum(starts) - 1
    starts = np.flatnonzero(starts)
    content = mix(shingles)
    sums = np.add.reduceat(content, starts)
    counts = np.diff(np.append(starts, len(shingles)))
    place = mix(segment[starts] * np.uint64(64) + band[of_set[starts]].astype(np.uint64))
    keys, owners = mix(sums + place), of_set[starts]
    # One shingle left out, where a segment keeps others; such segments count twice towards what is needed.
    loose = (BANDS[band] < WIDE) & ~tiny
    out = np.flatnonzero(loose[of_set] & (counts[number] > 1))
    worth = np.bincount(owners, 1 + (loose[owners] & (counts > 1)), minlength=len(sets)).astype(np.int64)
    # Fewer to spare than there are is safe, and takes one byte.
    spare = np.clip((worth - need) // (1 + loose), 0, 255)
    keys = np.concatenate([keys, mix(sums[number[out]] - content[out] + place[number[out]])])
    owners = np.concatenate([owners, of_set[out]])
    return keys, owners, band[owners], spare[owners]


def _index(buckets: int):
    """Writes index entries, packed by bucket; equal sets of a slice once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
                sets = shingle_sets(words)
                nodes, chosen = np.unique(_set_keys(sets), return_index=True)
                chosen, nodes = chosen[nodes != 0], nodes[nodes != 0]
                if not len(chosen):
                    continue
                parts = [_entries([sets[i] for i in chosen], step) for step in (0, 1)]
                keys, owners, bands, spares = (np.concatenate(p) for p in zip(*parts))
                yield packed_entries(keys, nodes[owners], bands, spares, buckets)

    return run


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in word_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
            sets = shingle_sets(words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").slice(row, end - row),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["node", "shingles"],
            )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    one, two = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    return pairs.join(two, "b").join(one, "a").where(both * 100 >= (sizes - both) * SIMILAR).select("a", "b")


def _early_shingles(sets: DataFrame) -> DataFrame:
    """The shingles by which each set meets all that are linked with it."""
    every = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("feature"))
    return early_features(every, F.col("size") * SIMILAR / 100)


def _may_be_linked(members: DataFrame, early: DataFrame) -> DataFrame:
    """The pairs of different groups that can share enough shingles, by their rarest shared one."""
    most = F.least("after_a", "after_b") * (100 + SIMILAR)
    return pairs_by_features(members, early, most >= (F.col("size_a") + F.col("size_b")) * SIMILAR)


def _components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component`` and ``component_id`` of every document.

    ``component`` tells groups apart even if no row of them has a doc_id; it is
    null for texts without words.
    """
    texts = keyed_texts(documents)
    profiles = stored(
        texts.mapInArrow(_profiles, "doc_id long, text_key long, n_shingles long, node long"), "shingle-profiles"
    )
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = total // BUCKET_ENTRIES + 1
    members = shared_entries(texts.select("text").mapInArrow(_index(buckets), PACKED), buckets)
    chosen = (
        profiles.join(members.select("node").distinct(), "node")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("place"))
        .select("node", F.col("place.text_key").alias("text_key"))
    )
    chosen = small_side(stored(chosen, "compared-sets"))
    sets = stored(
        texts.select("text_key", "text").join(chosen, "text_key").select("node", "text")
        .mapInArrow(_sets_of, "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingle-sets",
    )
    early = stored(_early_shingles(sets), "early-shingles")
    members = members.join(early.select("node").distinct(), "node", "left_semi")
    # Comparing sets costs more than listing pairs by their shingles, so all meetings count as large.
    groups = group_similar(
        members, lambda pairs: _linked(pairs, sets), lambda left: _may_be_linked(left, early), small=1
    )
    nodes = profiles.where("node != 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(grouped.join(names, "component").select("node", "component", "component_id"), "near-duplicate-groups")
    return profiles.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` of every document."""
    return _components(documents).drop("component")


def keep_one_copy(documents: DataFrame) -> DataFrame:
    """One document of each group, unchanged, and all texts without words.

    The one with the smallest doc_id stays, or one without a doc_id if the group
    has no other. Of rows that share that id, the smallest text hash decides, and
    of rows that share the text too, any one stays.
    """
    rows = stored(_components(documents).where("n_shingles > 0"), "copies")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("rows"))
    first = small_side(stored(first.where("rows > 1").select("component", "first"), "first-copies"))
    copies = rows.join(first, "component").groupBy("doc_id", "text_key", (place == F.col("first")).alias("stays"))
    copies = stored(copies.agg(F.count("*").alias("rows")).where("rows > 1 or not stays"), "surplus-copies")
    kept = without(documents, copies)
    repeated = copies.where("stays").select("doc_id", "text_key")
    if repeated.isEmpty():
        return kept
    # Whole rows in one column, so that no name of theirs can clash.
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    again = rows.join(small_side(repeated), same).dropDuplicates(["doc_id", "text_key"])
    return kept.unionByName(again.select("row.*"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(read_corpus(spark, base_dir, "documents")).drop("text_key")
