"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased character by character and everything but letters becomes a
space. Runs of one to ``ORDERS`` characters are hashed into ``BINS`` bins. Training
counts the bins by language over all documents that may be learned from: each
task adds up its own counts and Spark sums them. The log probabilities, ``BINS``
numbers for each language, are broadcast, and a text's score for a language is
the sum over its n-grams.

Texts that are null or have no letter are ``und`` with score 0. If there is
nothing to learn from, all texts are. Ties go to the language first in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.llm.holdout import held_out, may_learn
from panel_analytics.llm.tables import read_corpus
from panel_analytics.llm.words import mix, text_slices

ORDERS = 3
BINS = 1 << 15
SMOOTHING = 0.5
UNDETERMINED = "und"
SLICE_BYTES = 1 << 20
SPACE = 32
#: Characters from here on (rare ideographs and symbols) count as one letter.
LAST_CHARACTER = 0x323B0


def _letter_table() -> np.ndarray:
    """For each character its lower case if it is a letter, else a space."""
    table = np.full(LAST_CHARACTER + 1, SPACE, np.uint32)
    for code in range(LAST_CHARACTER + 1):
        if (char := chr(code)).isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


_letters: list[np.ndarray] = []


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bins of all n-grams of a slice, the text each is in, and which texts have letters."""
    if not _letters:
        _letters.append(_letter_table())
    first_byte = (data & 0xC0) != 0x80
    codes = np.frombuffer(bytes(data).decode().encode("utf-32-le"), np.uint32)
    codes = _letters[0][np.minimum(codes, LAST_CHARACTER)]
    characters = np.concatenate([[0], np.cumsum(first_byte)])[offsets]
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(characters))
    letter = codes != SPACE
    lettered = np.bincount(text_of[letter], minlength=len(offsets) - 1) > 0
    bins, texts = [], []
    grams = np.zeros(len(codes), np.uint64)
    some = np.zeros(len(codes), bool)
    for n in range(ORDERS):
        size = max(0, len(codes) - n)
        grams = (grams[:size] << np.uint64(21)) | codes[n:].astype(np.uint64)
        some = some[:size] | letter[n:]
        inside = some & (text_of[:size] == text_of[n:])
        bins.append((mix(grams[inside] + np.uint64(n << 1)) >> np.uint64(49)).astype(np.int32))
        texts.append(text_of[:size][inside])
    return np.concatenate(bins), np.concatenate(texts), lettered


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-gram bins and documents by language; documents are in bin -1."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for row, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            bins, texts, _ = _ngrams(data, offsets)
            for lang in set(langs[row:end]):
                of_lang = langs[row:end] == lang
                total = counts.setdefault(lang, np.zeros(BINS + 1, np.int64))
                total[:BINS] += np.bincount(bins[of_lang[texts]], minlength=BINS)
                total[BINS] += of_lang.sum()
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
            ["lang", "bin", "n"],
        )


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log probability of each bin and language.

    The last row holds the languages' own log probabilities. Rows without a
    language teach nothing.
    """
    rows = (
        documents.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(_count, "lang string, bin int, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BINS + 1, len(languages)))
    counts[rows["bin"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    grams = counts[:BINS] + SMOOTHING
    logs = np.vstack([np.log(grams / grams.sum(axis=0)), np.log(counts[BINS:] / max(1.0, counts[BINS].sum()))])
    return languages, logs.astype(np.float32)


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, logs = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                bins, texts, lettered = _ngrams(data, offsets)
                best = np.full(end - row, len(languages))
                score = np.zeros(end - row)
                if languages:
                    sums = np.stack(
                        [np.bincount(texts, logs[bins, k], minlength=end - row) for k in range(len(languages))], 1
                    )
                    sums += logs[BINS]
                    best = np.where(lettered, sums.argmax(axis=1), best)
                    chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                    score = np.where(lettered, chance, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_corpus(spark, base_dir, "documents")
    found = identify(documents, train(documents.where(may_learn())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
