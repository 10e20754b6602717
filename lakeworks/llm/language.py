"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.figures import HEAD
from lakeworks.llm.lm import fold
from lakeworks.llm.words import LOWER, SPACE, STEP, slices, text_bytes
from lakeworks.sources.tables import read_table

#: Longest n-gram in characters, and the number of hash buckets as a power of two.
LONGEST = 4
BUCKET_BITS = 15
#: Labelled texts per language that a model learns from.
TEXTS_PER_LANGUAGE = 2_000
#: How far a text may fall below its language's median log probability, in distances from there to the lowest twentieth.
REACH = 2.5
#: The same at least, in standard deviations of single n-grams, as labelled texts may all be of one style.
LEAST_REACH = 1.5
#: Bytes of text that a task works on at a time; its arrays take about 70 times as much.
BYTES_AT_ONCE = 1 << 18


#: ASCII letters, bytes of characters beyond ASCII, and white space.
_WRITTEN = SPACE | (np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122))


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """For each n-gram length from 2 up: the bucket at each character, whether the n-gram has only letters
    and blanks, and where each row's n-grams start and end.

    ASCII letters count in lower case and all white space as one blank; no n-gram crosses rows.
    Numbers, marks and codes look alike in all languages.
    """
    codes = np.where(SPACE[data], 32, LOWER[data]).astype(np.uint64)
    others, rows = ~_WRITTEN[data], offsets
    heads = HEAD[data]
    if not heads.all():
        heads[offsets[:-1][offsets[:-1] < len(data)]] = True  # also where a row begins with a broken character
        at = np.flatnonzero(heads)
        length = np.diff(at, append=len(data))
        whole = codes[at]
        for k in range(1, 4):
            longer = length > k
            whole[longer] = whole[longer] * STEP + codes[at[longer] + k]
        codes, others, rows = whole, others[at], np.searchsorted(at, offsets)
    others = np.concatenate(([0], np.cumsum(others)))
    value = codes
    for size in range(2, LONGEST + 1):
        if len(value) < 2:
            return
        value = value[:-1] * STEP + codes[size - 1 :]
        buckets = ((value * STEP) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        starts = np.minimum(rows[:-1], len(buckets))
        yield buckets, others[size:] == others[:-size], (starts, np.maximum(rows[1:] - size + 1, starts))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and the log probability of each bucket in each language.

    ``floors`` has the least mean log probability of long texts in each language,
    ``spreads`` the standard deviation of single n-grams.
    """

    languages: list[str]
    logs: np.ndarray
    priors: np.ndarray
    floors: np.ndarray
    spreads: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of each row, its posterior probability, and whether the row reads like that language.

        N-grams that overlap repeat each other's evidence, so their log
        probabilities are divided by the n-gram length.  The posterior only
        compares the languages; a text in none of them has a low mean log
        probability in all, taken over n-grams of letters.  That of a short text
        varies more by chance.
        """
        total, weight = np.tile(self.priors, (len(offsets) - 1, 1)), np.zeros(len(offsets) - 1)
        written = np.zeros_like(total)
        for size, (buckets, plain, (starts, ends)) in enumerate(ngram_buckets(data, offsets), 2):
            for k, logs in enumerate(self.logs):
                found = logs[buckets]
                sums = np.concatenate(([0], np.cumsum(found, dtype=np.float64)))
                total[:, k] += (sums[ends] - sums[starts]) / size
                sums = np.concatenate(([0], np.cumsum(found * plain, dtype=np.float64)))
                written[:, k] += (sums[ends] - sums[starts]) / size
            sums = np.concatenate(([0], np.cumsum(plain)))
            weight += (sums[ends] - sums[starts]) / size
        best, most = total.argmax(axis=1), total.max(axis=1)
        weight = np.maximum(weight, 0.5)
        familiar = written[np.arange(len(best)), best] / weight >= self.floors[best] - 2 * self.spreads[best] / np.sqrt(weight)
        return best, 1 / np.exp(total - most[:, None]).sum(axis=1), familiar


def mean_without_own(counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> float | None:
    """Mean log probability of one text's n-grams of letters by ``counts`` less those of the text; None if it has none."""
    grams = [(size, buckets[plain]) for size, (buckets, plain, _) in enumerate(ngram_buckets(data, offsets), 2)]
    weights = np.concatenate([np.zeros(0), *(np.full(len(own), 1 / size) for size, own in grams)])
    if not len(weights):
        return None
    keys, back, own = np.unique(np.concatenate([own for _, own in grams]), return_inverse=True, return_counts=True)
    logs = np.log((counts[keys] - own) / (counts.sum() - len(weights)))
    return float((logs[back] * weights).sum() / weights.sum())


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language or text are left out.

    The model takes at most ``texts_per_language`` whole texts of each language,
    chosen by a hash of doc_id, so its cost does not grow with the corpus.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    ids = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("draw"))
    # about twice as many as wanted are drawn first, so that a frequent language does not pile up in one task
    # (one row per language, of which the driver holds a whole row of the model later on)
    drawn = ids.join(F.broadcast(ids.groupBy("lang").agg(F.count("*").alias("texts"))), "lang").filter(
        F.col("draw") * F.col("texts").cast("double") <= 2.0 * texts_per_language * (1 << 40))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = drawn.withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= texts_per_language).select("doc_id").distinct()
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch["lang"].to_pylist()
            data, offsets = text_bytes(batch["text"])
            for first, last in slices(offsets, BYTES_AT_ONCE):
                own = offsets[first : last + 1] - offsets[first]
                for buckets, _, (starts, ends) in ngram_buckets(data[offsets[first] : offsets[last]], own):
                    for k in range(last - first):
                        held = counts.setdefault(languages[first + k], np.zeros(1 << BUCKET_BITS, np.int64))
                        np.add.at(held, buckets[starts[k] : ends[k]], 1)
        for lang, held in counts.items():
            yield pa.record_batch({"lang": [lang], "counts": pa.array([held.tobytes()], pa.binary())})

    total: dict[str, np.ndarray] = {}
    # a few partitions, as each sends one row of counts per language to the driver
    for row in sample.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        total[row["lang"]] = total.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = sorted(total)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), *np.zeros((3, 0)))
    counts = np.array([total[lang] for lang in languages]) + smoothing
    shared = labelled.sparkSession.sparkContext.broadcast(dict(zip(languages, counts)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            means = [mean_without_own(shared.value[lang], data[a:b], np.array([0, b - a]))
                     for lang, a, b in zip(batch["lang"].to_pylist(), offsets[:-1], offsets[1:])]
            yield pa.record_batch({"lang": batch["lang"], "mean": pa.array(means, pa.float64())})

    # one number for each text of the sample
    means: dict[str, list[float]] = {lang: [] for lang in languages}
    for row in sample.repartition(8).mapInArrow(measure, "lang string, mean double").filter("mean is not null").toLocalIterator():
        means[row["lang"]].append(row["mean"])
    low, middle = np.array([np.percentile(means[lang] or [-np.inf], [5, 50], method="lower") for lang in languages]).T
    chances = counts / counts.sum(axis=1, keepdims=True)
    logs = np.log(chances)
    spreads = np.sqrt((chances * logs**2).sum(axis=1) - (chances * logs).sum(axis=1) ** 2)
    floors = np.where(np.isfinite(middle), middle - np.maximum(REACH * (np.nan_to_num(middle) - np.nan_to_num(low)), LEAST_REACH * spreads), -np.inf)
    return LanguageModel(languages, logs.astype(np.float32), np.zeros(len(languages)), floors, spreads)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows with lang_pred, score and familiar, from the whole ``text``.

    ``familiar`` is false where the text doesn't read like any learned language.
    ``keep`` may not hold a column of those names.
    ``und`` with score 0 where the text is null or has no letter, or no language was learned.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            data, offsets = text_bytes(batch["text_to_score"])
            letters = batch["has_letter"].to_numpy(zero_copy_only=False)
            for first, last in slices(offsets, BYTES_AT_ONCE):
                known = letters[first:last] & bool(model.languages)
                best, score = np.full(last - first, len(names) - 1), np.zeros(last - first)
                familiar = np.zeros(last - first, dtype=bool)
                if known.any():
                    found = model.predict(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                    best, score = np.where(known, found[0], best), np.where(known, found[1], score)
                    familiar = known & found[2]
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(own[name] for name in keep), pa.array(names[best], pa.string()), pa.array(score), pa.array(familiar)],
                                                 names=[*keep, "lang_pred", "score", "familiar"])

    text = F.col("text")
    return docs.select(*keep, text.alias("text_to_score"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter")).mapInArrow(
        run, f"{fields}, lang_pred string, score double, familiar boolean")


def document_language(spark, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.filter(fold("doc_id", 5) != 0))
    return identify_languages(docs.withColumn("held_out", fold("doc_id", 5) == 0), model, ["doc_id", "held_out"]).drop("familiar")
