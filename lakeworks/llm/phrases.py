"""Phrases whose words go together more often than chance.

All places of the texts at which a phrase may start are sent on by their leading
words, and each task sorts its places with a three-way quicksort over one word after
the other.  Places that share their first words meet in an equal part, whose size is
the phrase's count.  Parts smaller than the least count are given up unsorted.

Words that make up a great share of the corpus would gather in one task.  Places are
therefore routed by all words up to the first less frequent one, and phrases of
frequent words alone are counted before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.arrays import SortedKeys, packed, parts_of, range_of, save, shuffled
from lakeworks.llm.words import STEP, Words, byte_range_hashes, mix, slices, text_bytes
from lakeworks.session import job_dir, run_id
from lakeworks.sources.tables import read_table

LONGEST = 5
#: Words that a task gathers before it sends their places on.
WORDS_AT_ONCE = 1 << 21
#: Parts of each language that are ranked on their own before the best of all are ranked.
RANKED_PARTS = 64

#: Characters that end a piece of text; phrases don't run past them.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_BLANKED = np.where(ENDS_PIECE, 32, np.arange(256)).astype(np.uint8)


def piece_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """For runs of rows (lang, text): the words, a key of each word in its language, and the piece of each word."""
    names, ends = text_bytes(batch["lang"])
    languages = byte_range_hashes(names, ends[:-1], ends[1:])
    data, offsets = text_bytes(batch["text"])
    for first, last in slices(offsets):
        part, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        words = Words(_BLANKED[part], rows)
        owner = np.repeat(np.arange(last - first), np.diff(words.rows))
        pieces = np.concatenate(([0], np.cumsum(ENDS_PIECE[part])))[words.starts] + owner
        yield words, mix(words.hashes() + languages[first:last][owner] * STEP), pieces


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (lang, word, n, key) with all counts of each task; an empty word stands for all words of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0

        def merged() -> pa.Table:
            every = pa.concat_tables(held)
            keys, first, back = np.unique(every["key"].to_numpy(), return_index=True, return_inverse=True)
            n = np.bincount(back, every["n"].to_numpy(), minlength=len(keys)).astype(np.int64)
            return every.take(first).set_column(2, "n", pa.array(n))

        for batch in batches:
            languages, row = batch["lang"], 0
            for words, keys, _ in piece_words(batch):
                rows = len(words.rows) - 1
                owner = np.repeat(np.arange(row, row + rows), np.diff(words.rows))
                distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
                text = words.data.copy()
                upper = (text >= 65) & (text <= 90)
                text[upper] += 32
                starts, sizes = words.starts[first], (words.ends - words.starts)[first]
                total = np.concatenate(([0], np.cumsum(sizes)))
                text = text[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
                named = pa.Array.from_buffers(
                    pa.string(), len(first), [None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(text)])
                held.append(pa.table({"lang": languages.take(pa.array(owner[first])), "word": named,
                                      "n": n.astype(np.int64), "key": distinct.view(np.int64)}))
                own = pa.table({"lang": languages.slice(row, rows), "n": np.diff(words.rows)}).group_by("lang").aggregate([("n", "sum")])
                held.append(pa.table({"lang": own["lang"], "word": pa.array([""] * len(own)), "n": own["n_sum"].cast(pa.int64()),
                                      "key": byte_range_hashes(*_ranges(own["lang"])).view(np.int64)}))
                row += rows
                size += len(distinct)
                if size >= WORDS_AT_ONCE:
                    held, size = [merged()], 0
                    if len(held[0]) >= WORDS_AT_ONCE // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    return docs.mapInArrow(run, "lang string, word string, n long, key long")


def _ranges(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return data, offsets[:-1], offsets[1:]


class Vocabulary:
    """Numbers of the frequent words, from 1 on, found by their keys in arrays of the shared folder."""

    def __init__(self, folder: str, sizes: list[int]):
        self.keys = SortedKeys(folder, "key", sizes)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, 0 for a word that isn't frequent."""
        distinct, back = np.unique(keys, return_inverse=True)
        place = self.keys.find(distinct)
        part = range_of(distinct, self.keys.ranges)
        own = (place - self.keys.first[part]) * self.keys.ranges + part + 1
        return np.where(place < 0, 0, own).astype(np.uint32)[back]


def number_words(words: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write the keys of ``words`` (lang, word, n, key) as sorted arrays; returns lang, word, n, number and part."""
    high = F.expr("shiftrightunsigned(key, 32)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for part in np.unique(rows["part"].to_numpy()) if rows else ():
            own = rows.filter(pa.array(rows["part"].to_numpy() == part))
            keys = own["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            save(folder, f"key-{part}", keys[order])
            own = own.take(order).select(["lang", "word", "n", "part"])
            yield from own.append_column("number", pa.array(np.arange(len(own)) * parts + part + 1)).to_batches()

    return words.withColumn("part", F.shiftright(high * parts, 32).cast("int")).repartitionById(parts, "part").mapInArrow(
        run, "lang string, word string, n long, part int, number long")


def starts_of_phrases(numbers: np.ndarray, pieces: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """A row for each place at which a phrase of two words or more may start.

    Columns: the numbers of ``LONGEST`` words, 0 from the first on that is not frequent or
    lies in another piece; how many leading words are hot, if two or more; and a count of one.
    Phrases of hot words alone have rows of their own, which count for the whole phrase only.
    """
    size = len(numbers)
    rows = np.zeros((size, LONGEST + 2), dtype=np.uint32)
    rows[:, 0], rows[:, -1] = numbers, 1
    for k in range(1, min(LONGEST, size)):
        same = (pieces[k:] == pieces[:-k]) & (rows[: size - k, k - 1] > 0)
        rows[: size - k, k] = np.where(same, numbers[k:], 0)
    rows = rows[(rows[:, 0] > 0) & (rows[:, 1] > 0)]
    if not len(hot):
        return rows
    leading = np.logical_and.accumulate(np.isin(rows[:, :LONGEST], hot), axis=1).sum(axis=1)
    several = leading >= 2
    rows[several, LONGEST] = leading[several]
    whole = []
    for k in range(2, LONGEST + 1):
        own = rows[leading >= k]
        own[:, k:LONGEST], own[:, LONGEST] = 0, k - 1
        whole.append(own)
    # a row without a word after its hot ones has nothing more to count
    more = rows[np.arange(len(rows)), np.minimum(leading, LONGEST - 1)] > 0
    return np.concatenate([rows[~several | (more & (leading < LONGEST))], *whole])


def routed(rows: np.ndarray, parts: int) -> Iterator[tuple[int, tuple[np.ndarray]]]:
    """Count equal rows once, and cut them into parts by their leading words."""
    key = mix(rows[:, 0] + rows[:, 1] * STEP)
    route = key
    for k in range(2, LONGEST):
        key = mix(key * STEP + rows[:, k])
        route = np.where(rows[:, LONGEST] >= k, key, route)
    part = range_of(route, parts)
    key = mix(key * STEP + rows[:, LONGEST])
    order = np.argsort(part.astype(np.uint64) << np.uint64(44) | key >> np.uint64(20))
    rows, part = rows[order], part[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))))
    counts = np.add.reduceat(rows[:, -1], first, dtype=np.uint32)
    rows, part = rows[first], part[first]
    rows[:, -1] = counts
    cuts = np.searchsorted(part, np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        # bytes of equal weight side by side: the high ones are nearly all zero and take no space once compressed
        yield int(k), (np.ascontiguousarray(rows[cuts[k] : cuts[k + 1]].view(np.uint8).T),)


def frequent_prefixes(rows: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word sequences that ``least`` rows or more begin with, and their counts.

    Three-way quicksort of pointers to rows: in each step every part is cut into the
    rows whose word is lower than, equal to and higher than that of its middle row.
    The equal part goes on to the next word.  Parts below ``least`` are given up.
    """
    words, skipped, times = rows[:, :LONGEST], rows[:, LONGEST], rows[:, -1].astype(np.int64)
    pointers, starts, depth = np.arange(len(rows)), np.zeros(min(len(rows), 1), np.int64), np.zeros(1, np.int64)
    while len(pointers):
        sizes = np.diff(np.append(starts, len(pointers)))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = words[pointers, depth[part]]
        pivot = word[starts + sizes // 2]
        side = part * 3 + (word >= pivot[part]) + (word > pivot[part])
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        starts = np.flatnonzero(np.concatenate(([True], side[1:] != side[:-1])))
        part, equal = side[starts] // 3, side[starts] % 3 == 1
        total = np.add.reduceat(times[pointers], starts)
        depth = depth[part] + equal
        own = np.repeat(depth, np.diff(np.append(starts, len(pointers))))
        counted = np.add.reduceat(np.where(skipped[pointers] < own, times[pointers], 0), starts)
        alive = (total >= least) & ~(equal & (pivot[part] == 0))
        found = alive & equal & (depth >= 2) & (counted >= least)
        if found.any():
            phrases = words[pointers[starts[found]]].copy()
            phrases[np.arange(LONGEST) >= depth[found][:, None]] = 0
            yield phrases, counted[found]
        alive &= depth < LONGEST
        pointers = pointers[np.repeat(alive, np.diff(np.append(starts, len(pointers))))]
        sizes = np.diff(np.append(starts, len(order)))[alive]
        starts, depth = np.cumsum(sizes) - sizes, depth[alive]


def count_phrases(docs: DataFrame, folder: str, sizes: list[int], hot: list[int], least: int) -> DataFrame:
    """Phrases (word numbers) of two to five words that occur ``least`` times or more, with their counts ``a``."""
    parts, hot = len(sizes), np.array(hot, dtype=np.uint32)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder, sizes)
        held, size = [], 0
        for batch in batches:
            for _, keys, pieces in piece_words(batch):
                held.append(starts_of_phrases(vocabulary.numbers(keys), pieces, hot))
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    yield from packed(routed(np.concatenate(held), parts))
                    held, size = [], 0
        if size:
            yield from packed(routed(np.concatenate(held), parts))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, arrays in zip(batch["part"].to_pylist(), batch["arrays"]):
                columns = np.frombuffer(arrays[0].as_buffer(), dtype=np.uint8).reshape((LONGEST + 2) * 4, -1)
                found.setdefault(part, []).append(np.ascontiguousarray(columns.T).view(np.uint32))
        for rows in found.values():
            for phrases, counts in frequent_prefixes(np.concatenate(rows), least):
                inside = phrases > 0
                ends = np.concatenate(([0], np.cumsum(inside.sum(axis=1))))
                numbers = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(phrases[inside].astype(np.int64)))
                yield pa.record_batch({"phrase": numbers, "a": pa.array(counts)})

    return shuffled(docs, split, merge, parts, "phrase array<long>, a long")


def collocations(docs: DataFrame, least: int = 100, absorbed_percent: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language among those that occur ``least`` times or more in ``docs`` (lang, text).

    Texts are cut into pieces at ``.,;:!?`` and line breaks; phrases are two to five words
    in a row of one piece, with A to Z in lower case.  A phrase with a occurrences among n
    words, cut into parts with l and r occurrences, scores 1000 * a * n / (l * r), rounded
    down; its lowest cut counts, the first of equals.  A phrase goes if a longer one that
    holds it occurs at least ``absorbed_percent`` as often.

    Returns lang, rank, phrase, a, l, r, n and score.  A null language counts as ``und``, a
    null text as empty.  A language without such a phrase has no rows.
    """
    spark = docs.sparkSession
    parts, folder = parts_of(spark), job_dir(spark, "phrases", run_id())
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    count_words(docs).groupBy("lang", "word").agg(F.sum("n").alias("n"), F.first("key").alias("key")).filter(
        F.col("n") >= least).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    totals = counted.filter("word = ''").select("lang", F.col("n").alias("total"))
    number_words(counted.filter("word <> ''"), folder, parts).write.parquet(f"{folder}/numbers")
    words = spark.read.parquet(f"{folder}/numbers")
    sizes = [0] * parts
    for row in words.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    every = totals.agg(F.sum("total")).first()[0] or 0
    # at most as many words as there are parts can be that frequent
    hot = [row["number"] for row in words.filter(F.col("n") * parts > every).select("number").collect()]

    count_phrases(docs, folder, sizes, hot, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    counts = phrases.union(words.select(F.array("number"), "n"))
    cut = phrases.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).select(
        "phrase", "a", "k", F.expr("slice(phrase, 1, k)").alias("head"), F.expr("slice(phrase, k + 1, size(phrase))").alias("rest"))
    cut = cut.join(counts.select(F.col("phrase").alias("head"), F.col("a").alias("l")), "head").join(
        counts.select(F.col("phrase").alias("rest"), F.col("a").alias("r")), "rest")
    # one word more is enough to look at: longer phrases occur no more often
    longer = phrases.filter("size(phrase) > 2").select(F.col("a").alias("most"), F.explode(F.expr(
        "array(slice(phrase, 1, size(phrase) - 1), slice(phrase, 2, size(phrase)))")).alias("phrase"))
    longer = longer.groupBy("phrase").agg(F.max("most").alias("most"))
    kept = phrases.join(longer, "phrase", "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < absorbed_percent * F.col("a"))).select("phrase")
    named = kept.select("phrase", F.posexplode("phrase").alias("at", "number")).join(words, "number").groupBy("phrase").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
    whole = "decimal(18,0)"
    score = F.expr(f"(1000 * cast(a as {whole}) * cast(total as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = cut.join(named, "phrase").join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", F.array_join(F.col("named.word"), " ").alias("phrase")).agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each part first, so that no task orders all phrases of a language
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for keys in (["lang", part], ["lang"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= best)
    return lowest.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
