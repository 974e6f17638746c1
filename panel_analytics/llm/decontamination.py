"""Finding passages of benchmark items in documents, with some words replaced.

Texts are compared as lower-case words without punctuation. A spaced seed hashes
the words under the ones of a fixed mask and ignores those under its zeros, so a
replaced word spoils only the seeds that look at it. Seeds of documents are
tested against a Bloom filter of the benchmark's seeds, survivors are joined with
those, and each hit is verified by laying the item over the document there: the
best stretch counts a point for an equal word and loses ``PENALTY`` for another,
and must reach ``LEAST_MATCH`` equal words, or the item's length if it is shorter.

Items of fewer than ``LEAST_WORDS`` words are not searched for: such phrases occur
by chance. Items shorter than the masks are hashed whole. Null and empty texts
match nothing. Copies of a text are verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.llm.tables import keyed_texts, read_corpus, small_side, stored
from panel_analytics.llm.words import Words, mix, range_hashes, word_slices

MASKS = ("110111011011", "111010110111", "101101111101")
SPAN = len(MASKS[0])
LEAST_WORDS = 8
LEAST_MATCH = 12
PENALTY = 2
FILTER_BITS = 24


def _spaced(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The seed at each word that has ``len(mask)`` words of its text ahead, and those words."""
    starts = np.arange(len(words.starts))
    starts = starts[starts + len(mask) <= words.first[1:][words.text_of]]
    total = np.full(len(starts), len(mask), np.uint64)
    for at in (i for i, bit in enumerate(mask) if bit == "1"):
        total = (total + words.hashes[starts + at]) * np.uint64(0x9E3779B97F4A7C15 + 2 * at)
        total ^= total >> np.uint64(29)
    return mix(total), starts


def _all_masks(lengths: list[int]) -> list[str]:
    return [*MASKS, *("1" * n for n in lengths)]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of the benchmark, with the item's words and the seed's place in it."""
    for batch in batches:
        for row, end, words in word_slices(batch.column("text"), lower=True, letters=True):
            counts = np.diff(words.first)
            for mask in _all_masks(list(range(LEAST_WORDS, SPAN))):
                seeds, starts = _spaced(words, mask)
                if len(mask) < SPAN:  # only for items of exactly that length
                    fits = counts[words.text_of[starts]] == len(mask)
                    seeds, starts = seeds[fits], starts[fits]
                texts = words.text_of[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(row + texts)),
                        pa.array(seeds.view(np.int64)),
                        pa.array((starts - words.first[texts]).astype(np.int32)),
                        pa.array(np.where(len(mask) < SPAN, len(mask), 0) + np.zeros(len(seeds), np.int32), pa.int32()),
                    ],
                    ["item_id", "seed", "place", "short"],
                )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in word_slices(batch.column("text"), lower=True, letters=True):
            values = [words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").slice(row, end - row), pa.array(values, pa.binary())],
                ["item_id", "item_words"],
            )


def _filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return seeds >> shift, (seeds << np.uint64(FILTER_BITS)) >> shift


def _bloom_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        for where in _filter_bits(batch.column("seed").to_numpy().view(np.uint64)):
            bits[where] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["bits"])


def _bloom_filter(seeds: DataFrame) -> np.ndarray:
    """The filter of all seeds: a fixed 2 MB, put together from one part for each of a few tasks."""
    total = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in seeds.select("seed").coalesce(16).mapInArrow(_bloom_part, "bits binary").toLocalIterator():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total


def _passes(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    found = np.arange(len(seeds))
    for where in _filter_bits(seeds):
        where = where[found]
        found = found[(bits[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return found


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best stretch of each item that hits led to, if it is long enough."""
    names = ["doc_id", "text_key", "item_id", "first_word", "n_words", "n_equal"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    for batch in batches:
        ids, keys, all_hits = (batch.column(c).to_pylist() for c in ("doc_id", "text_key", "hits"))
        out = []
        for row, end, words in word_slices(batch.column("text"), lower=True, letters=True):
            for text in range(row, end):
                own = words.hashes[words.first[text - row] : words.first[text - row + 1]]
                best: dict[int, tuple] = {}
                for hit in all_hits[text]:
                    item = np.frombuffer(hit["item_words"], np.uint64)
                    low, high = max(0, hit["shift"]), min(len(own), hit["shift"] + len(item))
                    equal = own[low:high] == item[low - hit["shift"] : high - hit["shift"]]
                    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -PENALTY))])
                    gain = sums - np.minimum.accumulate(sums)
                    stop = int(gain.argmax())
                    start = int(sums[: stop + 1].argmin())
                    n_equal = int(equal[start:stop].sum())
                    if n_equal >= min(LEAST_MATCH, len(item)):
                        found = (n_equal, low + start, stop - start)
                        best[hit["item_id"]] = max(best.get(hit["item_id"], found), found)
                out += [(ids[text], keys[text], item, at, n, same) for item, (same, at, n) in best.items()]
        columns = list(zip(*out)) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item (``item_id``, ``text``) that share a passage.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``first_word`` (where in the
    document the stretch starts, from 0), ``n_words`` and ``n_equal``.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    seeds = stored(
        items.mapInArrow(_item_seeds, "item_id long, seed long, place int, short int").distinct(), "benchmark-seeds"
    )
    lengths = sorted(r["short"] for r in seeds.where("short > 0").select("short").distinct().collect())
    shared = documents.sparkSession.sparkContext.broadcast(_bloom_filter(seeds))

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in word_slices(batch.column("text"), lower=True, letters=True):
                for mask in _all_masks(lengths):
                    found, starts = _spaced(words, mask)
                    kept = _passes(shared.value, found)
                    texts = words.text_of[starts[kept]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("text_key").take(pa.array(row + texts)),
                            pa.array(found[kept].view(np.int64)),
                            pa.array((starts[kept] - words.first[texts]).astype(np.int32)),
                        ],
                        ["text_key", "seed", "at"],
                    )

    texts = keyed_texts(documents)
    hits = (
        texts.select("text_key", "text")
        .mapInArrow(survivors, "text_key long, seed long, at int")
        .join(small_side(seeds.drop("short")), "seed")
        .select("text_key", "item_id", (F.col("at") - F.col("place")).alias("shift"))
        .distinct()
    )
    item_words = stored(items.mapInArrow(_item_words, "item_id long, item_words binary"), "benchmark-words")
    by_text = stored(
        hits.join(small_side(item_words, 10_000), "item_id")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "shift", "item_words")).alias("hits")),
        "benchmark-hits",
    )
    return texts.join(small_side(by_text, 20_000), "text_key").mapInArrow(
        _verify, "doc_id long, text_key long, item_id long, first_word int, n_words int, n_equal int"
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that contain a passage of the benchmark, with the item and the place."""
    return find_benchmark_passages(
        read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark")
    ).drop("text_key")
