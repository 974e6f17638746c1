"""Phrases whose words occur together more often than their parts suggest.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line breaks, and
pieces into words. Everything is counted by language; a null language is ``und``.
A phrase has 2 to ``LONGEST`` words and occurs ``LEAST`` times or more.

Counting needs two passes. The first counts all runs of up to three words into
bins. A run in a bin with a total below ``LEAST`` can't be frequent, nor can any
longer run that holds it, so the second pass only counts, by their words, the runs
that the bins let through. There are more bins for larger corpora, so that rare
runs don't fill them together. Fuller bins would let more runs through; that costs
time and shuffle volume and never changes a count.

The counts are then read in two orders. In prefix order, phrases that start with
the same words lie together, which gives the count of every first part and the
most frequent extension to the right. In suffix order the same holds for last
parts and extensions to the left. Both streams are merged phrase by phrase.

Null and empty texts have no words. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from panel_analytics.llm.tables import read_corpus, stored
from panel_analytics.llm.tallies import TALLY, are_set, in_blocks, reaching
from panel_analytics.llm.words import range_hashes, text_slices

LONGEST = 5
LEAST = 100
TOP = 2000
#: Runs of up to this many words are counted in bins first.
BINNED = 3
#: Least and most bins for each of the two kinds of runs, and bytes of text for each bin.
BINS = 1 << 22, 1 << 27
BIN_BYTES = 64
UNDETERMINED = "und"
SLICE_BYTES = 1 << 21
#: Runs that are counted into bins between two cuts at the limit, so that 16 bits suffice.
STRIDE = 1 << 15
#: Different runs that a task holds before it hands their counts on.
HELD = 300_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True


class Pieces:
    """The words of a slice of texts; ``data`` has them lower-cased and one space apart."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = _GAPS[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(~gap[:-1] & (edge[:-1] | np.concatenate([[True], gap[:-2]])))
        ends = np.flatnonzero(~gap[:-1] & (edge[1:] | gap[1:])) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])[starts]
        #: For each word, a number that only words of the same piece share.
        self.piece = breaks + text
        self.language = languages[text]
        sizes = ends - starts
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if len(starts) else starts
        self.ends = self.starts + sizes
        keep = ~gap[:-1]
        self.data = np.full(int(sizes.sum() + len(sizes)), 32, np.uint8)
        filled = np.ones(len(self.data), bool)
        filled[self.ends] = False
        self.data[filled] = _LOWER[data[keep]]
        hashes = range_hashes(self.data, self.starts, self.ends)
        self.words = hashes ^ (self.language.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def runs(self, n: int) -> np.ndarray:
        """The first words of all runs of ``n`` words within a piece."""
        last = len(self.piece) - n + 1
        return np.flatnonzero(self.piece[: max(0, last)] == self.piece[n - 1 :][: max(0, last)])

    def hashes(self, starts: np.ndarray, n: int) -> np.ndarray:
        return range_hashes(self.words, starts, starts + n)


def bins_for(n_bytes: int) -> int:
    """How many bins a corpus of this size needs, a power of two."""
    least, most = BINS
    return min(most, max(least, 1 << (n_bytes // BIN_BYTES).bit_length()))


def _bins(hashes: np.ndarray, n: int, size: int) -> np.ndarray:
    return (hashes & np.uint64(size - 1)).astype(np.int64) + (size if n == BINNED else 0)


def _language_code(name: str) -> int:
    data = np.frombuffer(name.encode(), np.uint8)
    return int(range_hashes(data, np.array([0]), np.array([len(data)]))[0] >> np.uint64(2))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[dict[int, str], Pieces]]:
    """The words of a batch, slice by slice, and the names of its language codes."""
    names = batch.column("lang").to_pylist()
    codes = {x: _language_code(x) for x in set(names)}
    languages = np.array([codes[x] for x in names], np.int64)
    for row, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
        if len(data):
            yield {c: x for x, c in codes.items()}, Pieces(data, offsets, languages[row:end])


def _tally(least: int, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size, np.uint16)
        for batch in batches:
            for _, pieces in _slices(batch):
                for n in range(1, BINNED + 1):
                    bins = _bins(pieces.hashes(pieces.runs(n), n), n, size)
                    for at in range(0, len(bins), STRIDE):
                        some = bins[at : at + STRIDE]
                        np.add.at(total, some, np.uint16(1))
                        # What reaches the limit in one task is frequent, so its count can stop there.
                        total[some] = np.minimum(total[some], least)
        yield from in_blocks(total.astype(np.uint8) if least < 256 else total)

    return count


class RunCounts:
    """Counts of different runs by their hashes, in order, with the text of each."""

    def __init__(self) -> None:
        self.keys, self.counts, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.runs: list[tuple[str, bytes, int]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray, runs_at: Callable[[np.ndarray], list]) -> None:
        """Adds different ``keys``; ``runs_at`` gives the runs of those that are new."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        at = np.searchsorted(self.keys, keys)
        held = at < len(self.keys)
        held[held] = self.keys[at[held]] == keys[held]
        self.counts[at[held]] += counts[held]
        new = np.flatnonzero(~held)
        places = len(self.runs) + np.arange(len(new))
        self.runs += runs_at(order[new])
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.counts = np.insert(self.counts, at[new], counts[new])
        self.at = np.insert(self.at, at[new], places)

    def rows(self) -> pa.RecordBatch:
        names, phrases, words = zip(*self.runs)
        counts = np.empty(len(self.at), np.int64)
        counts[self.at] = self.counts
        return pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array(phrases, pa.binary()).cast(pa.string()),
                pa.array(words, pa.int32()),
                pa.array(counts),
            ],
            ["lang", "phrase", "words", "n"],
        )


def _count_runs(allowed, size: int, longest: int):
    """Counts the runs that the bins let through, and all words as a run of none."""

    def add(held: RunCounts, names: dict[int, str], pieces: Pieces, bins: np.ndarray) -> None:
        codes, sizes = np.unique(pieces.language, return_counts=True)
        held.add(codes.astype(np.uint64), sizes, lambda new: [(names[c], b"", 0) for c in codes[new].tolist()])
        text = pieces.data.tobytes()
        passes = np.zeros(0, bool)
        for n in range(1, longest + 1):
            starts = pieces.runs(n)
            if n > 1:  # both runs of one word less must have passed
                starts = starts[passes[starts] & passes[starts + 1]]
            hashes = pieces.hashes(starts, n)
            if n <= BINNED:
                good = are_set(bins, _bins(hashes, n, size))
                starts, hashes = starts[good], hashes[good]
            passes = np.zeros(len(pieces.piece) + 1, bool)
            passes[starts] = True
            keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            first = starts[first]

            def runs_at(new: np.ndarray) -> list[tuple[str, bytes, int]]:
                at = first[new]
                places = zip(pieces.language[at].tolist(), pieces.starts[at].tolist(), pieces.ends[at + n - 1].tolist())
                return [(names[code], text[begin:end], n) for code, begin, end in places]

            held.add(keys, counts, runs_at)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RunCounts()
        for batch in batches:
            for names, pieces in _slices(batch):
                add(held, names, pieces, allowed.value)
                if len(held.runs) > HELD:
                    yield held.rows()
                    held = RunCounts()
        if held.runs:
            yield held.rows()

    return count


def count_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: all runs of words with ``least`` occurrences or more.

    The row with no words holds the number of all words of a language.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"))
    limit = min(least, STRIDE)
    size = bins_for(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    tallies = texts.mapInArrow(_tally(limit, size), TALLY)
    reached = reaching(tallies, 2 * size, np.uint8 if limit < 256 else np.uint16, limit)
    allowed = documents.sparkSession.sparkContext.broadcast(reached)
    runs = texts.mapInArrow(_count_runs(allowed, size, longest), "lang string, phrase string, words int, n long")
    return runs.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("words") == 0)
    )


def _parts(counts: DataFrame, longest: int, reverse: bool) -> DataFrame:
    """Reads the counts in prefix order, or suffix order with ``reverse``.

    Adds ``parts``, the counts of the phrase's first (last) 1, 2, ... words, and
    ``extended``, the count of its most frequent extension by one word.
    """
    words = F.split("phrase", " ")
    words = F.reverse(words) if reverse else words
    ordered = counts.select("*", words.alias("w")).select(
        "*", *[F.get("w", F.lit(k)).alias(f"w{k}") for k in range(longest)]
    )
    parts, extended = [], []
    for k in range(1, longest + 1):
        # Phrases that share their first k words, the k words alone among them.
        shared = Window.partitionBy("lang", *[f"w{i}" for i in range(k)])
        ordered = ordered.withColumn(
            f"part{k}", F.max(F.when(F.col("words") == k, F.col("n"))).over(shared)
        ).withColumn(f"next{k}", F.max(F.when(F.col("words") == k + 1, F.col("n"))).over(shared))
        parts.append(F.col(f"part{k}"))
        extended.append(F.when(F.col("words") == k, F.col(f"next{k}")))
    return ordered.select(
        "lang", "phrase", "words", "n", F.array(*parts).alias("parts"), F.coalesce(*extended).alias("extended")
    )


def _score(a: Column, left: Column, right: Column, total: Column) -> Column:
    """floor(1000 * a * total / (left * right)), exact for counts of up to 16 digits."""
    a, left, right, total = (x.cast("decimal(16,0)") for x in (a, left, right, total))
    return F.call_function("div", a * total * F.lit(1000).cast("decimal(4,0)"), left * right)


def mine_collocations(
    documents: DataFrame, least: int = LEAST, top: int = TOP, longest: int = LONGEST
) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Cutting a phrase in two gives the score 1000 * a * n / (l * r), rounded down:
    ``a`` its own count, ``l`` and ``r`` those of its parts, ``n`` all words of the
    language. The lowest-scoring cut counts, the first of equal ones. A phrase that
    always occurs within one longer phrase is left out. Ties in score go to the
    larger count, then to the phrase first in byte order.
    """
    counts = stored(count_phrases(documents, least, longest), "phrase-counts")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    runs = counts.where("words > 0")
    lefts = _parts(runs, longest, reverse=False)
    rights = _parts(runs, longest, reverse=True).select(
        "lang", "phrase", F.col("parts").alias("last_parts"), F.col("extended").alias("extended_left")
    )
    phrases = (
        lefts.where("words > 1")
        .hint("merge")
        .join(rights, ["lang", "phrase"])
        .where(F.coalesce(F.greatest("extended", "extended_left"), F.lit(0)) < F.col("n"))
        .join(totals, "lang")
    )
    cuts = []
    for k in range(1, longest):
        left, right = F.get("parts", F.lit(k - 1)), F.get("last_parts", F.col("words") - k - 1)
        score = _score(F.col("n"), left, right, F.col("total"))
        cut = F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
        cuts.append(F.when(F.col("words") > k, cut))
    best = phrases.withColumn("cut", F.least(*cuts)).select(
        "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of each language, so that no task ranks all of its phrases.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    return (
        best.withColumn("rank", F.row_number().over(share))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of every language of the table ``documents``."""
    return mine_collocations(read_corpus(spark, base_dir, "documents"))
