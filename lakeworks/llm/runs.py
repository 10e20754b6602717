"""Periodic runs: stretches of words that repeat themselves four times or more.

Each run holds a Lyndon root, the smallest rotation of its period, under an
order of the words or under the reverse of that order.  Grouping suffixes by
their longest Lyndon prefix, as the first phase of Baier's suffix sorter does,
gives the longest Lyndon word at every place.  A root is then extended to both
sides for as long as words equal those one period further.

Only stretches whose three-word windows all occur three times or more in their
text are looked at: a run of four periods and six words has no other windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.words import STEP, Words, mix, ngrams, range_hashes, slices, text_bytes

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
WINDOW = 3


def lyndon_lengths(symbols: list[int], break_below: int = 0) -> list[int]:
    """Length of the longest Lyndon word at each place of a sequence.

    Suffixes are grouped by a Lyndon prefix, at first their first symbol.  Groups
    are taken from the highest down.  A suffix that is taken extends the prefix of
    the nearest suffix before it that lies in a lower group; that suffix moves to a
    new group right above its own, the higher the more of the taken ones it is
    nearest to.  Prefixes of taken suffixes are final.

    Symbols under ``break_below`` separate sequences; no prefix runs past one.
    """
    members: list[list[int]] = []
    length: list[int] = []
    lower: list[int] = []  # the next group down
    upper: list[int] = []
    group = [-1] * len(symbols)
    by_symbol: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        if symbol >= break_below:
            by_symbol.setdefault(symbol, []).append(place)
    for name, symbol in enumerate(sorted(by_symbol)):
        places = by_symbol[symbol]
        members.append(places)
        length.append(1)
        lower.append(name - 1)
        upper.append(name + 1)
        for place in places:
            group[place] = name
    top = len(members) - 1
    lengths = [0] * len(symbols)
    before = [-1] * len(symbols)  # nearest place before it in a lower group
    while top >= 0:
        size = length[top]
        taken = [place for place in members[top] if group[place] == top]
        taken.sort()
        members[top] = []
        nearest: dict[int, int] = {}
        for place in taken:
            lengths[place] = size
            at = place - 1
            while at >= 0 and lengths[at]:
                at = before[at]
            before[place] = at
            if at >= 0 and group[at] >= 0:
                nearest[at] = nearest.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in nearest.items():
            moved.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            places = moved[times, old]
            new = len(members)
            members.append(places)
            length.append(length[old] + times * size)
            lower.append(old)
            above = upper[old]
            upper.append(above)
            upper[old] = lower[above] = new
            for place in places:
                group[place] = new
        top = lower[top]
    return lengths


def agreement(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols from ``left`` on equal those from ``right`` on (right > left)."""
    codes = mix((symbols.astype(np.uint64) + np.uint64(1)) * STEP)
    low, high = np.zeros(len(left), dtype=np.int64), len(symbols) - right
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = range_hashes(codes, left, left + middle) == range_hashes(codes, right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def extended(symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch with each period around each root."""
    size = len(symbols)
    right = agreement(symbols, starts, starts + periods)
    left = agreement(symbols[::-1], size - starts - periods, size - starts)
    return starts - left, left + periods + right


def sequence_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in sequences of positive numbers, separated by zeros."""
    codes = mix((symbols.astype(np.uint64) + np.uint64(1)) * STEP)
    found = []
    for order in (symbols, np.where(symbols > 0, symbols.max(initial=0) + 1 - symbols, 0)):
        periods = np.array(lyndon_lengths(order.tolist(), 1), dtype=np.int64)
        roots = np.flatnonzero(periods)
        roots = roots[roots + 2 * periods[roots] <= len(symbols)]
        middle = roots + periods[roots]
        roots = roots[range_hashes(codes, roots, middle) == range_hashes(codes, middle, middle + periods[roots])]
        starts, lengths = extended(symbols, roots, periods[roots])
        found.append(np.stack((starts, lengths, periods[roots]), axis=1))
    runs = np.concatenate(found)
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])], axis=0)


def word_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in the words of some texts.

    ``words`` are hashes, ``rows`` the range of words of each text; a start counts from
    the first word of all texts.
    """
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    windows, own = ngrams(words, rows, WINDOW)
    places = np.flatnonzero(owner[: -WINDOW + 1] == owner[WINDOW - 1 :])
    _, back, times = np.unique(mix(windows + own.astype(np.uint64) * STEP), return_inverse=True, return_counts=True)
    places = places[times[back] >= LEAST_PERIODS - 1]
    first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    sizes = np.diff(np.append(first, len(places))) + WINDOW - 1
    first, sizes = places[first[sizes >= LEAST_WORDS]], sizes[sizes >= LEAST_WORDS]
    if not len(first):
        return np.zeros((0, 3), dtype=np.int64)
    ends = np.cumsum(sizes)
    stretch = np.repeat(np.arange(len(first)), sizes)
    symbols = np.unique(words[np.arange(ends[-1]) + (first - ends + sizes)[stretch]], return_inverse=True)[1] + 1
    found = sequence_runs(np.insert(symbols, ends[:-1], 0))
    begins = ends - sizes + np.arange(len(sizes))  # of each stretch, with the zeros between them
    at = np.searchsorted(begins, found[:, 0], side="right") - 1
    found[:, 0] += first[at] - begins[at]
    # stretches may share a word or two, but no run
    return found


def joined(data: np.ndarray, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words of each row with one blank between them, and where each row starts."""
    starts, ends = words.starts[kept], words.ends[kept]
    sizes = ends - starts + 1
    total = np.concatenate(([0], np.cumsum(sizes)))
    out = np.append(data, np.uint8(32))[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
    out[total[1:] - 1] = 32
    rows = np.concatenate(([0], np.cumsum(kept)))[words.rows]
    last = total[rows[1:]][np.diff(rows) > 0] - 1
    cuts = total[rows]
    keep = np.ones(len(out), dtype=bool)
    keep[last] = False
    return out[keep], cuts - np.searchsorted(last, cuts)


def find_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows with the periodic runs of the whole ``text``.

    Adds ``runs``, an array of (start, length, period) in words, by start and then
    period, and ``collapsed``, the words of the text without those that repeat an
    earlier period of a run, joined by blanks.  A null text counts as empty: it has
    no runs, and its collapsed text is empty.  ``keep`` must not name these two.
    """
    if {"runs", "collapsed"} & set(keep):
        raise ValueError("keep must not name runs or collapsed")
    fields = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(len(keep)))
            for first, last in slices(offsets):
                part = data[offsets[first] : offsets[last]]
                words = Words(part, offsets[first : last + 1] - offsets[first], lower=False)
                found = word_runs(words.hashes(), words.rows)
                row = np.searchsorted(words.rows, found[:, 0], side="right") - 1
                repeated = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(repeated, found[:, 0] + found[:, 2], 1)
                np.add.at(repeated, found[:, 0] + found[:, 1], -1)
                text, cuts = joined(part, words, np.cumsum(repeated[:-1]) == 0)
                found[:, 0] -= words.rows[row]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(last - first + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], names=fields))
                text = pa.Array.from_buffers(
                    pa.string(), last - first, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text)])
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*own.columns[: len(keep)], runs, text], names=[*keep, "runs", "collapsed"])

    schema = docs.select(*keep, F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
                         F.lit("").alias("collapsed")).schema
    return docs.select(*keep, F.col("text").alias("text_to_search")).mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): number of runs, the longest run, and checksums.

    Of runs of one length the first counts, then that of the shorter period.
    Without a run the four figures of the longest are null.  ``runs_sha256`` is the
    checksum of all runs as lines ``start,length,period``, ``collapsed_sha256`` that
    of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return find_runs(docs, ["doc_id"]).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
