"""A convolutional text classifier for toxic documents.

Words (lower-cased, without punctuation) and their first ``STEM`` bytes are
hashed to embeddings that are added up. Filters of several widths slide over the
whole text, each keeps its largest response, and a logistic layer makes the
score of those. Everything is trained in numpy on a bounded sample of labelled
documents, at most ``SAMPLE`` of each label picked by hash, and the model is
broadcast to score all texts. Embeddings start from how much more often a word
occurs in toxic than in clean documents of the sample, which short training
would take long to find out.

The thresholds come from all labelled documents that weren't trained on, among
them a fixed quarter that never is. They are scored and counted by language,
label and score, and each label weighs as much as it does among all labelled
documents, however few of it the sample took. Scores are shifted so that ``CUT``
parts the labels best; languages with ``CALIBRATION`` documents of each label
get a threshold of their own.

A text without words gets the score that no responses at all give. Without
both labels to learn from, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panel_analytics.llm.holdout import held_out, may_learn
from panel_analytics.llm.tables import read_corpus
from panel_analytics.llm.words import Words, range_hashes, word_slices

SAMPLE = 5_000
CALIBRATION = 20
BUCKETS = 1 << 15
STEM = 5
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 12
EPOCHS = 3
LEAST_STEPS = 80
#: A word seen in this many documents is trusted half as much as one seen in many.
RARE = 5
BATCH = 32
RATE = 0.01
CUT = 0.3
#: Scores are counted in so many bins for each unit of their log-odds.
BINS = 32
#: One document in so many never trains but only sets thresholds.
ASIDE = 4
BLOCK_WORDS = 1 << 16
SEED = 5


def word_buckets(words: Words) -> np.ndarray:
    """For each word the buckets of the word and of its stem, as two columns."""
    stems = range_hashes(words.data, words.starts, np.minimum(words.ends, words.starts + STEM))
    shift = np.uint64(49)
    return np.stack([(words.hashes >> shift), (stems >> shift)], 1).astype(np.uint16)


@dataclass
class Model:
    """Embeddings, one filter bank for each width, and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        return self.embeddings[buckets[:, 0]] + self.embeddings[buckets[:, 1]]

    def responses(self, vectors: np.ndarray, width: int, bank: np.ndarray) -> np.ndarray:
        """Filter responses at each word; positions past the end see zeros."""
        out = vectors @ bank[0]
        for step in range(1, width):
            out[:-step] += vectors[step:] @ bank[step]
        return out

    def pooled(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The largest response, 0 at least, of each filter in each text ``first[i]:first[i + 1]``."""
        texts = len(first) - 1
        best = np.zeros((texts, len(self.weights)), np.float32)
        for begin in range(0, len(buckets), BLOCK_WORDS):
            end = min(len(buckets), begin + BLOCK_WORDS)
            vectors = self.embed(buckets[begin : end + max(WIDTHS) - 1])
            low = int(np.searchsorted(first, begin, "right")) - 1
            high = int(np.searchsorted(first, end, "left"))
            edges = np.clip(first[low : high + 1], begin, end) - begin
            some = np.flatnonzero(np.diff(edges))
            for k, (width, bank) in enumerate(zip(WIDTHS, self.filters)):
                found = self.responses(vectors, width, bank)[: end - begin]
                for back in range(1, width):  # windows that would reach into the next text
                    last = first[low + 1 : high + 1] - back - begin
                    found[last[(last >= 0) & (last < end - begin)]] = 0
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                best[low + some, columns] = np.maximum(
                    best[low + some, columns], np.maximum.reduceat(found, edges[:-1][some], axis=0)
                )
        return best

    def scores(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(buckets, first) @ self.weights + self.bias).astype(np.float64)))


class _Adam:
    def __init__(self, like: np.ndarray):
        self.mean, self.square, self.steps = np.zeros_like(like), np.zeros_like(like), 0

    def step(self, values: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        self.steps += 1
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = 0.99 * self.square[rows] + 0.01 * gradient**2
        scale = RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        values[rows] -= scale * self.mean[rows] / (np.sqrt(self.square[rows]) + 1e-7)


def _starting_model(texts: list[np.ndarray], labels: np.ndarray, random: np.random.Generator) -> Model:
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels):
        seen[int(label), np.unique(text)] += 1
    often = (seen + 0.5) / (np.array([[(~labels).sum()], [labels.sum()]]) + 1)
    sure = seen.sum(axis=0) / (seen.sum(axis=0) + RARE)
    lift = sure * np.log(often[1] / often[0])
    embeddings = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip(lift / 4, -1, 1)
    filters = [random.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[:, 0] = np.abs(bank[:, 0]) + 0.3
    count = len(WIDTHS) * FILTERS
    return Model(embeddings, filters, np.full(count, 1 / count, np.float32), -1.0)


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Trains on the word buckets of each text and whether it is toxic."""
    random = np.random.default_rng(SEED)
    model = _starting_model(texts, labels, random)
    tuned = [_Adam(a) for a in (model.embeddings, *model.filters, model.weights)]
    bias = np.array([model.bias], np.float32)
    tune_bias = _Adam(bias)
    balance = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum())) * len(labels)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(texts)))):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), BATCH):
            chosen = order[begin : begin + BATCH]
            buckets = np.concatenate([texts[i] for i in chosen])
            first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            vectors = model.embed(buckets)
            hits, pooled = [], np.zeros((len(chosen), len(model.weights)), np.float32)
            for k, (width, bank) in enumerate(zip(WIDTHS, model.filters)):
                found = model.responses(vectors, width, bank)
                at = np.full((len(chosen), FILTERS), -1)
                for i, (low, high) in enumerate(zip(first[:-1], first[1:] - width + 1)):
                    if high > low:
                        at[i] = low + found[low:high].argmax(axis=0)
                best = np.where(at >= 0, found[at, np.arange(FILTERS)], 0)
                at[best <= 0] = -1
                pooled[:, k * FILTERS : (k + 1) * FILTERS] = np.maximum(best, 0)
                hits.append(at)
            score = 1 / (1 + np.exp(-(pooled @ model.weights + bias[0])))
            error = ((score - labels[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * model.weights
            tuned[-1].step(model.weights, pooled.T @ error)
            tune_bias.step(bias, np.array([error.sum()], np.float32))
            touched, slopes = [], []
            for k, (width, bank) in enumerate(zip(WIDTHS, model.filters)):
                rows, columns = np.nonzero(hits[k] >= 0)
                at, slope = hits[k][rows, columns], back[rows, k * FILTERS + columns]
                change = np.zeros_like(bank)
                for step in range(width):
                    np.add.at(change[step].T, columns, slope[:, None] * vectors[at + step])
                    touched.append(buckets[at + step])
                    slopes.append(slope[:, None] * bank[step].T[columns])
                tuned[1 + k].step(bank, change)
            touched, slopes = np.concatenate(touched), np.concatenate(slopes)
            rows, place = np.unique(touched, return_inverse=True)
            change = np.zeros((len(rows), DIMENSIONS), np.float32)
            place = place.reshape(touched.shape)
            for side in range(2):
                np.add.at(change, place[:, side], slopes)
            tuned[0].step(model.embeddings, change, rows)
    model.bias = float(bias[0])
    return model


#: Documents of each label below which a model scores texts but rejects none.
ENOUGH = 30
#: A threshold that no score reaches.
NEVER = 2.0


def _best_cut(counts: pd.DataFrame) -> float | None:
    """The log-odds above which the best F1 is left, in the middle of the gap between scores.

    ``counts`` has the documents of each ``toxic`` and ``bin``, ``unseen`` in
    training and in ``total``. The unseen ones stand for all of their label.
    None if a label has too few of them.
    """
    by_label = counts.groupby("toxic")[["unseen", "total"]].sum().reindex([0, 1], fill_value=0)
    if by_label["unseen"].min() < 1:
        return None
    weight = counts["toxic"].map(by_label["total"] / by_label["unseen"])
    held = (counts["unseen"] * weight).groupby([counts["bin"], counts["toxic"]]).sum().unstack(fill_value=0.0)
    held = held[held.sum(axis=1) > 0].sort_index(ascending=False)
    right = held[1].cumsum().to_numpy()
    f1 = 2 * right / (held.sum(axis=1).cumsum().to_numpy() + right[-1])
    at = int(f1.argmax())
    bins = held.index.to_numpy()
    below = bins[at + 1] + 1 if at + 1 < len(bins) else bins[at]
    return float(bins[at] + below) / 2 / BINS


def _log_odds(chance: np.ndarray | float) -> np.ndarray:
    chance = np.clip(chance, 1e-9, 1 - 1e-9)
    return np.log(chance / (1 - chance))


def _learned_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in word_slices(batch.column("text"), lower=True, letters=True):
            buckets = word_buckets(words)
            values = [buckets[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, end - row) for c in ("toxic", "lang", "turn")), pa.array(values, pa.binary())],
                ["toxic", "lang", "turn", "buckets"],
            )


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learns from documents that ``labels`` (``doc_id``, ``toxic``) marks; None if a label is missing.

    Of each label, the ``sample`` documents that come first by a hash of their id
    are fitted, without those set aside for the thresholds. All others set the
    thresholds. Documents held out for evaluation do neither.
    """
    turn = F.xxhash64("doc_id")
    marked = (
        labels.where(may_learn()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .select("doc_id", "toxic", turn.alias("turn"), (F.pmod(turn, F.lit(ASIDE)) == 0).alias("aside"))
    )
    chosen = [marked.where(F.col("toxic") == label).orderBy("turn", "doc_id").limit(sample) for label in (0, 1)]
    # At most twice the sample's size, so small enough for every executor.
    picked = F.broadcast(chosen[0].unionByName(chosen[1]).where("not aside"))
    rows = (
        documents.select("doc_id", "text", "lang").join(picked, "doc_id")
        .select("text", "lang", "toxic", "turn")
        .mapInArrow(_learned_words, "toxic int, lang string, turn long, buckets binary")
        .toPandas()
        .sort_values(["turn", "lang"], kind="stable")
    )
    marks = rows["toxic"].to_numpy() == 1
    if not marks.any() or marks.all():
        return None
    model = fit([np.frombuffer(b, np.uint16).reshape(-1, 2) for b in rows["buckets"]], marks)
    last = F.when(F.col("toxic") == 1, int(rows["turn"][marks].max())).otherwise(int(rows["turn"][~marks].max()))
    if min(marks.sum(), (~marks).sum()) < ENOUGH:
        model.thresholds[None] = NEVER
        return model
    return calibrate(model, documents, marked.select("doc_id", "toxic", (F.col("aside") | (F.col("turn") > last)).alias("unseen")))


def calibrate(model: Model, documents: DataFrame, marked: DataFrame) -> Model:
    """Sets the thresholds by the documents that ``marked`` (``doc_id``, ``toxic``, ``unseen``) has."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.floor(_log_odds(_scores(shared.value, batch)) * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(bins)], ["doc_id", "lang", "bin"]
            )

    # Scored before they are joined, so that no text is shuffled.
    texts = documents.where(may_learn()).select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    counts = (
        texts.mapInArrow(run, "doc_id long, lang string, bin int")
        .join(marked.where("toxic in (0, 1)"), "doc_id")
        .groupBy("lang", "toxic", "bin")
        .agg(F.count_if("unseen").alias("unseen"), F.count("*").alias("total"))
        .toPandas()
    )
    model.thresholds[None] = CUT
    cut = _best_cut(counts)
    shift = 0.0 if cut is None else float(_log_odds(CUT)) - cut
    model.bias += shift
    for lang, own in counts.groupby("lang"):
        if own.groupby("toxic")["unseen"].sum().reindex([0, 1], fill_value=0).min() >= CALIBRATION:
            model.thresholds[lang] = float(1 / (1 + np.exp(-(_best_cut(own) + shift))))
    return model


def _scores(model: Model, batch: pa.RecordBatch) -> np.ndarray:
    found = np.zeros(batch.num_rows)
    for row, end, words in word_slices(batch.column("text"), lower=True, letters=True):
        found[row:end] = model.scores(word_buckets(words), words.first)
    return found


def _verdicts(model: Model | None, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The score of each text, and whether the threshold of its language rejects it."""
    found, cuts = np.zeros(batch.num_rows), np.ones(batch.num_rows)
    if model is not None:
        found = _scores(model, batch)
        cuts = np.array([model.thresholds.get(x, model.thresholds[None]) for x in batch.column("lang").to_pylist()])
    return found, found >= cuts


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` and ``rejected``, by the threshold of the document's language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rejected = _verdicts(shared.value, batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array(rejected)], ["doc_id", "score", "rejected"]
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        run, "doc_id long, score double, rejected boolean"
    )


def keep_clean(documents: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``documents`` that the model doesn't reject, unchanged and in one pass."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_verdicts(shared.value, batch)[1]))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read_corpus(spark, base_dir, "documents")
    found = score(documents, train(documents, read_corpus(spark, base_dir, "labels")))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"),
        "rejected",
    )
