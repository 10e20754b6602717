"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature is cut into bins.  Cyclic boosting visits the features in turn and
adds a small tree, fitted to the histogram of gradients, to the feature's lookup
table; then the strongest pairs of features get two-way tables in the same way.
A score is the sum of a text's table entries, so every contribution can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.figures import count_figures
from lakeworks.llm.lm import fold
from lakeworks.llm.words import slices, text_bytes
from lakeworks.sources.tables import read_table

#: Labelled texts that a model learns from at most.
TRAINING_ROWS = 20_000
BINS, COARSE = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 6
RATE, RIDGE = 0.1, 1.0
SHARES = {
    "symbols per character": ("n_symbols", "n_chars"), "capitals per character": ("upper", "n_chars"),
    "digits per character": ("digits", "n_chars"), "marks per character": ("marks", "n_chars"),
    "letters beyond ASCII per character": ("foreign", "n_chars"), "characters per word": ("word_chars", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"), "repeated words": ("n_repeat_words", "n_words"),
    "different words": ("n_distinct", "n_words"), "sentence ends": ("n_closed", "n_words"), "line breaks": ("lines", "n_words"),
}
FEATURES = ["words", *SHARES]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    found = count_figures(data, offsets)
    return np.column_stack([np.log1p(found["n_words"]), *(found[a] / np.maximum(found[b], 1) for a, b in SHARES.values())])


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and tables of pairs over coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, rows[:, k]) for k, edges in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        bins = self.bins(rows)
        total = np.full(len(rows), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        coarse = bins * COARSE // BINS
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + RIDGE)


def _small_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Values of a tree with ``splits`` cuts over histogram bins."""
    cuts = [0, len(gradient)]
    sums = [np.concatenate(([0], np.cumsum(x))) for x in (gradient, weight)]
    for _ in range(splits):
        best = (1e-9, None)
        for low, high in zip(cuts, cuts[1:]):
            inner = np.arange(low + 1, high)
            if len(inner):
                left, right, whole = ([s[b] - s[a] for s in sums] for a, b in ((low, inner), (inner, high), (low, high)))
                gain = left[0] ** 2 / (left[1] + RIDGE) + right[0] ** 2 / (right[1] + RIDGE) - whole[0] ** 2 / (whole[1] + RIDGE)
                best = max(best, (float(gain.max()), int(inner[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, _leaf(*(s[b] - s[a] for s in sums))) for a, b in zip(cuts, cuts[1:])])


def _four_corners(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cross that cuts a two-way histogram into four parts."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight)]
    inner = slice(1, -1)
    parts = [(s[inner, inner], s[inner, -1:] - s[inner, inner], s[-1:, inner] - s[inner, inner],
              s[-1, -1] - s[inner, -1:] - s[-1:, inner] + s[inner, inner]) for s in sums]
    gain = sum(g**2 / (w + RIDGE) for g, w in zip(*parts))
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = [_leaf(g[a, b], w[a, b]) for g, w in zip(*parts)]
    table = np.empty_like(gradient, dtype=float)
    table[: a + 1, : b + 1], table[: a + 1, b + 1 :], table[a + 1 :, : b + 1], table[a + 1 :, b + 1 :] = values
    return float(gain.max()), table


def fit_additive(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to one row of features per label (0 or 1).  Without both labels, the score is their mean."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(column, cuts) if len(rows) else np.zeros(BINS - 1) for column in rows.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((rows.shape[1], BINS)), {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(rows)
    total = np.full(len(rows), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for k in range(rows.shape[1]):
            step = RATE * _small_tree(*(np.bincount(bins[:, k], x, BINS) for x in slopes()))
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * COARSE // BINS
    cells = {(a, b): coarse[:, a] * COARSE + coarse[:, b] for a in range(rows.shape[1]) for b in range(a)}

    def cross(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _four_corners(*(np.bincount(cells[pair], x, COARSE**2).reshape(COARSE, COARSE) for x in slopes()))

    strongest = sorted(cells, key=lambda pair: -cross(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros((COARSE, COARSE)) for pair in strongest}
    for _ in range(PAIR_ROUNDS):
        for pair in strongest:
            step = RATE * cross(pair)[1]
            model.pairs[pair] += step
            total += step.reshape(-1)[cells[pair]]
    return model


def _featured(docs: DataFrame, keep: list[str], make, schema: str) -> DataFrame:
    """Apply ``make`` to the features of every whole text, beside the columns ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch[len(keep)])
            for first, last in slices(offsets):
                rows = features(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                own, made = batch.slice(first, last - first), make(rows)
                yield pa.RecordBatch.from_arrays([*(own[k] for k in range(len(keep))), *made.values()], names=[*keep, *made])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, ", ".join([*fields, schema]))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels`` (doc_id, quality) from the texts of ``docs`` (doc_id, text).

    Uses ``most`` labelled documents at most, chosen by a hash of doc_id.  Rows
    without a label are left out; a doc_id with several labels counts once.
    """
    chosen = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = _featured(sample, ["doc_id", "quality"], lambda rows: {
        "features": pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), len(FEATURES)).cast(pa.list_(pa.float64()))},
        "features array<double>").orderBy("doc_id").toArrow()
    rows = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive(rows, found["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``score``, the probability of good quality; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _featured(docs, keep, lambda rows: {"score": pa.array(shared.value.score(rows))}, "score double")


def document_quality(spark, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; 0.3 or more counts as good."""
    docs = read_table(spark, root, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = fit_quality(docs, read_table(spark, root, "labels").filter(fold("doc_id", 5) != 0))
    return score_quality(docs, model, ["doc_id", "held_out"]).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
