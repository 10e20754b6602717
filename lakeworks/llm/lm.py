"""Word n-gram language model of order two or three with interpolated modified Kneser-Ney smoothing.

The texts are scanned once for each order and once to be scored.  Counts are taken per
task, shuffled as packed arrays by key range and kept as sorted hash arrays in the shared
folder, which scoring workers memory-map (see ``arrays``).  No count is dropped, and
nothing larger than one row of figures per range reaches the driver.  A frequent word adds
one entry per task, so it does not weigh on one range.

Words are known by their place among all words, pairs by their place among all pairs, and
a triple is a pair with the word after it.  Below the highest order, counts say after how
many different words an entry occurs, except at the start of a text.

Tokens are the words of a text, with A to Z in lower case, then one end mark.
The end mark of the text before is the context of a first word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import (
    KEYS_AT_ONCE,
    ShortKeys,
    SortedKeys,
    compact,
    count_keys,
    expanded,
    merged,
    packed,
    parts_of,
    range_starts,
    save,
    unpacked,
)
from lakeworks.llm.words import STEP, Words, slices, text_bytes
from lakeworks.session import job_dir, run_id
from lakeworks.sources.tables import read_table

#: Stands for the end of a text; word hashes are spread over all 64-bit values.
END = np.uint64(0x5D3C_0B1E_77A1_42F9)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of some rows, end marks included, and where each row starts."""
    words = Words(data, offsets)
    return np.insert(words.hashes(), words.rows[1:], END), words.rows + np.arange(len(words.rows))


@dataclass(frozen=True)
class Discounts:
    """What counts of one, two, and three or more lose to unseen followers."""

    one: float
    two: float
    more: float

    @staticmethod
    def of(seen: list[int]) -> Discounts:
        """From how many entries were counted once, twice, three and four times."""
        n1, n2, n3, n4 = (float(max(x, 1)) for x in seen)
        y = n1 / (n1 + 2 * n2)
        return Discounts(*(min(max(k - (k + 1) * y * b / a, 0.1 * k), 0.95 * k)
                           for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))

    def at(self, counts: np.ndarray) -> np.ndarray:
        """The discount of each count."""
        return np.array([0, self.one, self.two, self.more])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class NgramModel:
    """Where a model's arrays are, and the few figures that are not in them.

    ``discounts`` are those of words, pairs and, in a model of order three, triples.
    """

    folder: str
    word_sizes: list[int]
    pair_sizes: list[int]
    triple_sizes: list[int] | None
    total: int
    discounts: list[Discounts]
    left_to_unseen: float
    tokens: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = tokens

    @property
    def vocabulary(self) -> int:
        return sum(self.word_sizes)

    @property
    def pairs(self) -> int:
        return sum(self.pair_sizes)


class PairKeys:
    """Turns two word places into one well-spread key and back.

    Keys take no more bits than the vocabulary needs, at the upper end of 64, so that
    differences of sorted keys are short.
    """

    def __init__(self, vocabulary: int):
        self.bits = np.uint64(max(int(vocabulary).bit_length(), 1))
        self.shift = np.uint64(64) - np.uint64(2) * self.bits
        self.back = np.uint64(pow(int(STEP), -1, 1 << 64))

    def of(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        both = before.astype(np.uint64) << self.bits | after.astype(np.uint64)
        return both * STEP << self.shift

    def words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = (keys >> self.shift) * self.back << self.shift >> self.shift
        return both >> self.bits, both & ((np.uint64(1) << self.bits) - np.uint64(1))


def _sent(keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Cut sorted keys with their counts into parts, given the smallest key of each."""
    cuts = np.append(np.searchsorted(keys, starts), len(keys))
    for part in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[part], cuts[part + 1])
        yield int(part), (compact(keys[own]), compact(np.cumsum(counts[own], dtype=np.uint64)))


def _gathered(batches: Iterator[pa.RecordBatch], keys_of, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the keys of a task's texts and send them on by part, a few million at a time."""
    held, size = [], 0
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for first, last in slices(offsets):
            keys = keys_of(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            held.append(keys)
            size += len(keys)
            if size >= KEYS_AT_ONCE:
                yield from packed(_sent(*count_keys(np.concatenate(held)), starts))
                held, size = [], 0
    if held:
        yield from packed(_sent(*count_keys(np.concatenate(held)), starts))


def _figures(part: int, size: int, total: int, counts: np.ndarray) -> pa.RecordBatch:
    seen = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    return pa.record_batch({
        "part": pa.array([part], pa.int32()), "size": pa.array([size], pa.int64()),
        "total": pa.array([total], pa.int64()), "seen": pa.array([seen.tolist()], pa.list_(pa.int64())),
        "thrice": pa.array([int((counts >= 3).sum())], pa.int64()),
    })


FIGURES = "part int, size long, total long, seen array<long>, thrice long"


def _sorted_counts(folder: str, name: str):
    """Merge the counts of each part and write them as sorted arrays."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, arrays in zip(batch["part"].to_pylist(), batch["arrays"]):
                keys, sums = (expanded(np.frombuffer(a.as_buffer(), np.uint8)) for a in arrays)
                found.setdefault(part, []).append((keys, np.diff(sums, prepend=np.uint64(0)).astype(np.int64)))
        for part, held in found.items():
            keys, counts = count_keys(*(np.concatenate(x) for x in zip(*held)))
            if name == "word":  # hashes of 64 bits
                save(folder, f"{name}-{part}", keys)
                save(folder, f"{name}-count-{part}", counts.astype(np.min_scalar_type(int(counts.max(initial=0)))))
            else:
                ShortKeys.save_keys(folder, name, part, keys)
                ShortKeys.save_values(folder, f"{name}-count", part, counts)
            yield _figures(part, len(keys), int(counts.sum()), counts)
    return merge


def _sizes(rows: list, parts: int) -> list[int]:
    sizes = [0] * parts
    for row in rows:
        sizes[row["part"]] = row["size"]
    return sizes


def _total(rows: list) -> list[int]:
    return [sum(row["seen"][k] for row in rows) for k in range(4)]


def previous(places: np.ndarray, rows: np.ndarray, first: int) -> np.ndarray:
    """The place before each one in its row; ``first`` before the first."""
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[rows[:-1]] = first
    return before


def found_at(held: SortedKeys, keys: np.ndarray) -> np.ndarray:
    """Place of each key, in any order, in the whole array; -1 if it isn't there."""
    distinct, back = np.unique(keys, return_inverse=True)
    return held.find(distinct)[back]


def taken(held: SortedKeys, names: list[str], places: np.ndarray) -> np.ndarray:
    """A row for each name with the values beside the keys at places in any order; 0 at -1."""
    order = np.argsort(places)
    places = places[order]
    values = np.empty((len(names), len(places)))
    for row, name in zip(values, names):
        row[order] = held.take(name, places)
    return values


def triples_of(folder: str, sizes: list[int], pair_sizes: list[int], bits: np.uint64) -> ShortKeys:
    """Triples lie in the same parts as the pairs that they begin with."""
    held = ShortKeys(folder, "triple", sizes)
    held.starts = np.concatenate(([0], np.cumsum(pair_sizes)))[:-1].astype(np.uint64) << bits
    return held


def fit_ngrams(texts: DataFrame, order: int = 3, tokens: Callable = tokens) -> NgramModel:
    """Count the column ``text`` of all rows; null counts as an empty text.  ``order`` is two or three.
    ``tokens`` cuts texts into tokens, end marks included; words by default.

    An empty table gives a model in which every token has the probability of an unseen one.
    Raises ValueError if places of pairs and words don't fit one 64-bit key together.
    """
    spark = texts.sparkSession
    parts, folder = parts_of(spark), job_dir(spark, "ngrams", run_id())
    texts, ranges = texts.select("text"), spark.range(0, parts, 1, parts)

    def words(batches):
        return _gathered(batches, lambda data, offsets: tokens(data, offsets)[0], range_starts(parts))

    found = merged(texts, words, _sorted_counts(folder, "word"), parts, FIGURES)
    sizes, total = _sizes(found, parts), sum(row["total"] for row in found)
    pair_keys = PairKeys(sum(sizes))
    if pair_keys.bits > 32:
        raise ValueError("the vocabulary has more words than fit a 32-bit place")

    def pairs_in(known, end, data, offsets):
        own, rows = tokens(data, offsets)
        places = found_at(known, own)
        return pair_keys.of(previous(places, rows, end), places), places, rows

    def pairs(batches):
        known = SortedKeys(folder, "word", sizes)
        end = int(known.find(np.array([END]))[0])
        return _gathered(batches, lambda data, offsets: pairs_in(known, end, data, offsets)[0], range_starts(parts))

    found = merged(texts, pairs, _sorted_counts(folder, "pair"), parts, FIGURES)
    pair_sizes, triple_sizes, discounts = _sizes(found, parts), None, [Discounts.of(_total(found))]
    if order == 3:
        triple_sizes, discounts = _fit_triples(texts, ranges, folder, sizes, pair_sizes, pair_keys, pairs_in)
    weights, pair_discounts = "pair-count" if order == 2 else "pair-follows", discounts[0]
    first = np.concatenate(([0], np.cumsum(sizes)))

    def sides(batches):
        """For each part of the pairs: what each first word counts and leaves to unseen followers, and how many words each word follows."""
        for batch in batches:
            for part in batch["id"].to_pylist():
                if not pair_sizes[part]:
                    continue
                held = ShortKeys(folder, "pair", pair_sizes)
                before, after = pair_keys.words(held.keys(part))
                counts = held.all_values(weights, part).astype(np.int64)
                left, gives = count_keys(before, pair_discounts.at(counts))
                _, sums = count_keys(before, counts)
                right, times = count_keys(after)
                for k in range(parts):
                    a, b = (slice(*np.searchsorted(x, first[k : k + 2].astype(np.uint64))) for x in (left, right))
                    if a.stop > a.start or b.stop > b.start:
                        yield k, ((left[a] - np.uint64(first[k])).astype(np.uint32), gives[a].astype(np.float32), sums[a].astype(np.float64),
                                  (right[b] - np.uint64(first[k])).astype(np.uint32), times[b].astype(np.uint32))

    def beside(batches):
        for part, (left, gives, sums, right, times) in unpacked(
                batches, np.uint32, np.float32, np.float64, np.uint32, np.uint32).items():
            size = sizes[part]
            follows = np.bincount(right, times, minlength=size).astype(np.int64)
            save(folder, f"word-leaves-{part}", np.bincount(left, gives, minlength=size).astype(np.float32))
            save(folder, f"word-total-{part}", np.bincount(left, sums, minlength=size))
            save(folder, f"word-follows-{part}", follows.astype(np.uint32))
            yield _figures(part, size, int(follows.sum()), follows)

    found = merged(ranges, lambda batches: packed(sides(batches)), beside, parts, FIGURES)
    seen = _total(found)
    own = Discounts.of(seen)
    left = own.one * seen[0] + own.two * seen[1] + own.more * sum(row["thrice"] for row in found)
    return NgramModel(folder, sizes, pair_sizes, triple_sizes, total, [own, *discounts], left, tokens)


def _fit_triples(texts, ranges, folder, sizes, pair_sizes, pair_keys, pairs_in) -> tuple[list[int], list[Discounts]]:
    """Count triples, and after how many words each pair occurs; returns the triples' sizes and the discounts of pairs and triples."""
    parts, bits = len(sizes), pair_keys.bits
    if sum(pair_sizes).bit_length() + int(bits) > 64:
        raise ValueError("there are more pairs of words than fit a 64-bit key with a further word")
    first = np.concatenate(([0], np.cumsum(pair_sizes)))
    starts = first[:-1].astype(np.uint64) << bits

    def triples(batches):
        known, held = SortedKeys(folder, "word", sizes), ShortKeys(folder, "pair", pair_sizes)
        end = int(known.find(np.array([END]))[0])

        def keys(data, offsets):
            own, places, rows = pairs_in(known, end, data, offsets)
            context = previous(found_at(held, own), rows, -1)
            inside = context >= 0
            return context[inside].astype(np.uint64) << bits | places[inside].astype(np.uint64)
        return _gathered(batches, keys, starts)

    found = merged(texts, triples, _sorted_counts(folder, "triple"), parts, FIGURES)
    triple_sizes, discounts = _sizes(found, parts), Discounts.of(_total(found))

    def ends(batches):
        """Sum the triples up by the pair that they begin with, and send on the pair that each ends with."""
        for batch in batches:
            for part in batch["id"].to_pylist():
                pairs, held = ShortKeys(folder, "pair", pair_sizes), triples_of(folder, triple_sizes, pair_sizes, bits)
                size = pair_sizes[part]
                if not size:
                    continue
                keys, counts = (held.keys(part), held.all_values("triple-count", part).astype(np.int64)) if triple_sizes[part] else (
                    np.zeros(0, np.uint64), np.zeros(0, np.int64))
                own = (keys >> bits).astype(np.int64) - first[part]
                ShortKeys.save_values(folder, "pair-total", part, np.bincount(own, counts, minlength=size))
                ShortKeys.save_values(folder, "pair-leaves", part, np.bincount(own, discounts.at(counts), minlength=size).astype(np.float32))
                middle = pair_keys.words(pairs.keys(part))[1][own]
                last = keys & ((np.uint64(1) << bits) - np.uint64(1))
                yield from _sent(*count_keys(pair_keys.of(middle, last)), range_starts(parts))
                # every part of the pairs gets a row, so that its array is written
                yield part, (compact(np.zeros(0, np.uint64)),) * 2

    def follows(batches):
        known = SortedKeys(folder, "word", sizes)
        end = int(known.find(np.array([END]))[0])
        held, found = ShortKeys(folder, "pair", pair_sizes), {}
        for batch in batches:
            for part, arrays in zip(batch["part"].to_pylist(), batch["arrays"]):
                keys, sums = (expanded(np.frombuffer(a.as_buffer(), np.uint8)) for a in arrays)
                times = found.setdefault(part, np.zeros(pair_sizes[part], dtype=np.int64))
                times[held.find_in(part, keys)] += np.diff(sums, prepend=np.uint64(0)).astype(np.int64)
        for part, times in found.items():
            # nothing comes before the start of a text: there, plain counts stand
            start = pair_keys.words(held.keys(part))[0] == end
            times[start] = held.all_values("pair-count", part)[start]
            ShortKeys.save_values(folder, "pair-follows", part, times)
            yield _figures(part, len(times), int(times.sum()), times)

    found = merged(ranges, lambda batches: packed(ends(batches)), follows, parts, FIGURES)
    return triple_sizes, [Discounts.of(_total(found)), discounts]


class NgramScorer:
    """Scores texts with the mapped arrays of a model; made once per task."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.pair_keys = PairKeys(model.vocabulary)
        self.words = SortedKeys(model.folder, "word", model.word_sizes)
        self.pairs = ShortKeys(model.folder, "pair", model.pair_sizes)
        self.triples = model.triple_sizes and triples_of(model.folder, model.triple_sizes, model.pair_sizes, self.pair_keys.bits)
        self.end = int(self.words.find(np.array([END]))[0])

    def chances(self, own: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token, and its probability after the tokens before it in its row."""
        model = self.model
        distinct, back = np.unique(own, return_inverse=True)
        places = self.words.find(distinct)
        count, leaves, total, follows = taken(self.words, [f"word-{name}" for name in ("count", "leaves", "total", "follows")], places)
        if not model.pairs:
            return count[back], np.full(len(own), 1 / (model.vocabulary + 1))
        unseen = model.left_to_unseen / (model.vocabulary + 1)
        single = (np.maximum(follows - model.discounts[0].at(follows), 0) + unseen) / model.pairs
        # in an unknown context the shorter one decides
        before = previous(back, rows, int(np.searchsorted(distinct, END)))
        known = (places[back] >= 0) & (places[before] >= 0)
        pair = np.full(len(own), -1)
        pair[known] = found_at(self.pairs, self.pair_keys.of(places[before][known], places[back][known]))
        chance = self._mixed(taken(self.pairs, ["pair-count" if self.triples is None else "pair-follows"], pair)[0],
                             model.discounts[1], leaves[before], total[before], single[back])
        if self.triples is not None:
            context = previous(pair, rows, -1)
            known = (context >= 0) & (places[back] >= 0)
            triple = np.full(len(own), -1)
            triple[known] = found_at(self.triples, context[known].astype(np.uint64) << self.pair_keys.bits | places[back][known].astype(np.uint64))
            chance = self._mixed(taken(self.triples, ["triple-count"], triple)[0], model.discounts[2],
                                 *taken(self.pairs, ["pair-leaves", "pair-total"], context), chance)
        return count[back], chance

    @staticmethod
    def _mixed(times, discounts: Discounts, leaves, total, shorter) -> np.ndarray:
        both = np.maximum(times - discounts.at(times), 0) + leaves * shorter
        return np.where(total > 0, both / np.maximum(total, 1), shorter)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Per row: tokens, known tokens, log10 probability by add-one word counts and by the model."""
        own, rows = self.model.tokens(data, offsets)
        counts, chance = self.chances(own, rows)
        plain = np.log10((counts + 1) / (self.model.total + self.model.vocabulary + 1))
        return {
            "n_tokens": np.diff(rows),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), rows[:-1]),
            "base_score": np.add.reduceat(plain, rows[:-1]),
            "score": np.add.reduceat(np.log10(chance), rows[:-1]),
        }


SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame, model: NgramModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows with token counts and log10 probabilities of the whole ``text``.

    A null text counts as empty: its only token is the end mark.  ``keep`` must not name
    one of the columns in ``SCORES``.
    """
    if set(SCORES) & set(keep):
        raise ValueError(f"keep must not name any of {SCORES}")
    fields = docs.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields),
                        "n_tokens long, n_known long, train_tokens long, base_score double, score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NgramScorer(model)
        for batch in batches:
            data, offsets = text_bytes(batch["text_to_score"])
            for first, last in slices(offsets):
                found = scorer.score(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                own = batch.slice(first, last - first)
                found["train_tokens"] = np.full(last - first, model.total)
                yield pa.RecordBatch.from_arrays(
                    [*(own[name] for name in keep), *(pa.array(found[name]) for name in SCORES)], names=[*keep, *SCORES])

    return docs.select(*keep, F.col("text").alias("text_to_score")).mapInArrow(run, schema)


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number of a key, from the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def document_log_probability(spark, root: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of six sevenths of the corpus.

    The seventh with fold number 2 is held out of the counts.  ``base_score``
    is the score by add-one word counts, for comparison.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    model = fit_ngrams(docs.filter("not held_out"))
    return score_texts(docs, model, ["doc_id", "held_out"])
