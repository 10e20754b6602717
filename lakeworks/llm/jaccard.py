"""Exact similarity join of documents on the Jaccard index of their word n-grams.

Two documents that reach the threshold must share at least T of their shingles,
so the join is a search for documents that occur at least T times in another
document's inverted lists.  It runs in these steps:

1. Count in how many documents each shingle occurs; keep the counts above one as
   sorted hash arrays (see ``arrays``).  Shingles with equal 32-bit places in
   their range share a count, which changes the work but not the result.
2. Drop documents in which fewer than T shingles occur elsewhere: they have no
   partner.  For most of a corpus the search ends here.
3. Collapse documents with the same shingle set into one.
4. Any partner shares one of a document's n - T + 1 rarest shingles.  Documents
   connected by such shingles form a group, and no link leaves a group.
5. In each group, every document merges its short inverted lists and probes the
   long ones by binary search (DivideSkip).  In a group too large for one task,
   documents meet at their rare shingles instead.

No pair is listed before step 5, and there only links that join two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import KEYS_AT_ONCE, count_keys, load, packed, parts_of, range_of, range_starts, save, shuffled, unpacked
from lakeworks.llm.components import connected_components
from lakeworks.llm.words import STEP, Words, mix, ngrams, slices, text_bytes
from lakeworks.session import job_dir, run_id
from lakeworks.sources.tables import read_table

#: Shingles that one task indexes, twice as many where a bucket had to be cut into blocks.
BLOCK_SHINGLES = 2_000_000
#: Lookups in inverted lists that one step makes.
PROBES_AT_ONCE = 1 << 20
LOW = np.uint64(0xFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in order, and where each row starts.

    A row with fewer words than ``n`` has one shingle, all its words; a row
    without words has none.
    """
    words = Words(data, offsets)
    hashes = words.hashes()
    values, owners = ngrams(hashes, words.rows, n)
    counts = np.diff(words.rows)
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = words.rows[short]
            value = hashes[at]
            for k in range(1, size):
                value = mix(value * STEP + hashes[at + k])
            values, owners = np.concatenate((values, value)), np.concatenate((owners, short))
    order = np.argsort(values)
    order = order[np.argsort(owners[order].astype(np.uint16), kind="stable")]
    values, owners = values[order], owners[order]
    if len(values):
        new = np.concatenate(([True], (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])))
        values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(len(offsets)))


def _places(keys: np.ndarray, parts: int) -> np.ndarray:
    """Range of each key in the high half, its 32-bit place in that range in the low half."""
    part = range_of(keys, parts)
    shift = np.uint64(max(0, (-(-(1 << 64) // parts) - 1).bit_length() - 32))
    return part.astype(np.uint64) << np.uint64(32) | ((keys - range_starts(parts)[part]) >> shift)


def _count_documents(docs: DataFrame, n: int, folder: str, parts: int) -> list[int]:
    """Write which shingles occur in several documents, and in how many; return the sizes of the arrays."""
    def sent(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = count_keys(_places(np.concatenate(held), parts))
        cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        yield from packed((int(k), ((keys[cuts[k] : cuts[k + 1]] & LOW).astype(np.uint32),
                                    counts[cuts[k] : cuts[k + 1]].astype(np.uint32)))
                          for k in np.flatnonzero(np.diff(cuts)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in slices(offsets):
                held.append(shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], n)[0])
                size += len(held[-1])
                if size >= KEYS_AT_ONCE:
                    yield from sent(held)
                    held, size = [], 0
        if held:
            yield from sent(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (keys, counts) in unpacked(batches, np.uint32, np.uint32).items():
            keys, counts = count_keys(keys, counts.astype(np.int64))
            save(folder, f"shared-{part}", keys[counts > 1])
            save(folder, f"documents-{part}", np.minimum(counts[counts > 1], LOW).astype(np.uint32))
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "size": pa.array([int((counts > 1).sum())])})

    sizes = [0] * parts
    for row in shuffled(docs.select("text"), split, merge, parts, "part int, size long").collect():
        sizes[row["part"]] = row["size"]
    return sizes


class _Shared:
    """Looks up in how many documents shingles occur."""

    def __init__(self, folder: str, sizes: list[int]):
        self.parts = len(sizes)
        self.arrays = {k: (load(folder, f"shared-{k}"), load(folder, f"documents-{k}")) for k, size in enumerate(sizes) if size}

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        places = _places(shingles, self.parts)
        order = np.argsort(places)
        places = places[order]
        found = np.ones(len(places), dtype=np.int64)
        cuts = np.searchsorted(places, np.arange(self.parts + 1, dtype=np.uint64) << np.uint64(32))
        for k, (keys, counts) in self.arrays.items():
            if cuts[k + 1] > cuts[k]:
                wanted = (places[cuts[k] : cuts[k + 1]] & LOW).astype(np.uint32)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found[cuts[k] : cuts[k + 1]] = np.where(keys[at] == wanted, counts[at], 1)
        out = np.empty_like(found)
        out[order] = found
        return out


def _sketch(docs: DataFrame, n: int, percent: int, folder: str, sizes: list[int]) -> DataFrame:
    """Per document its shingle count; where a partner is possible, also its set, the set's hash and the rarest shingles."""
    schema = "doc_id long, n_shingles long, same array<long>, rare array<long>, shingles binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _Shared(folder, sizes)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in slices(offsets):
                values, rows = shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], n)
                counts = shared.counts(values)
                elsewhere = np.concatenate(([0], np.cumsum(counts > 1)))
                size = np.diff(rows)
                least = -(-percent * size // 100)
                open_rows = (size > 0) & (elsewhere[rows[1:]] - elsewhere[rows[:-1]] >= least)
                same, rare, sets = [], [], []
                for k, possible in enumerate(open_rows):
                    if not possible:
                        same.append(None), rare.append(None), sets.append(None)
                        continue
                    own, times = values[rows[k] : rows[k + 1]], counts[rows[k] : rows[k + 1]]
                    order = np.lexsort((own, times))[: size[k] - least[k] + 1]
                    rare.append(own[order][times[order] > 1].view(np.int64))
                    same.append(np.array([own.sum(), mix(own ^ np.uint64(0xA5A5A5A5)).sum()], dtype=np.uint64).view(np.int64))
                    sets.append(own.tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:last].cast(pa.int64()), pa.array(size, pa.int64()), pa.array(same, pa.list_(pa.int64())),
                    pa.array(rare, pa.list_(pa.int64())), pa.array(sets, pa.binary()),
                ], names=["doc_id", "n_shingles", "same", "rare", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def search_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` (sorted, not empty) that connect all sets which links connect.

    For each set: T is the least overlap with any partner.  Any partner is in one
    of the n - T + 1 shortest inverted lists; these are merged.  The longer lists
    are probed for each candidate by binary search.  Sets already connected need no
    further link, so a list whose sets are all connected is not read again.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    everything = np.concatenate(sets)
    order = np.argsort(everything, kind="stable")
    posting = np.repeat(np.arange(len(sets)), sizes)[order]
    new = np.concatenate(([True], np.diff(everything[order]) != 0))
    list_start = np.append(np.flatnonzero(new), len(order))
    list_of = np.empty(len(order), dtype=np.int64)
    list_of[order] = np.cumsum(new) - 1
    entries = list_of[order] * len(sets) + posting  # ascending, to look a set up in a list
    lengths = np.diff(list_start)
    settled = lengths == 1
    label, members, links = np.arange(len(sets)), {}, []

    def connect(a: int, b: int) -> None:
        links.append((a, b))
        small, large = sorted((label[a], label[b]), key=lambda k: len(members.get(k, (k,))))
        moved = members.pop(small, [small])
        label[moved] = large
        members.setdefault(large, [large]).extend(moved)

    for q in range(len(sets)):
        own = list_of[starts[q] : starts[q + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        short = len(own) - -(-percent * len(own) // 100) + 1
        lists = own[:short][~settled[own[:short]]]
        if not len(lists):
            continue
        size = lengths[lists]
        first = np.cumsum(size) - size
        found = posting[np.repeat(list_start[lists] - first, size) + np.arange(size.sum())]
        apart = label[found] != label[q]
        settled[lists[~np.logical_or.reduceat(apart, first)]] = True
        # sets apart from this one are in no settled list, so those lists add nothing to an overlap
        found, overlap = np.unique(found[apart], return_counts=True)
        rest = own[short:][~settled[own[short:]]]
        able = (100 * sizes[found] >= percent * sizes[q]) & (100 * sizes[q] >= percent * sizes[found])
        able &= (100 + percent) * (overlap + len(rest)) >= percent * (sizes[found] + sizes[q])
        found, overlap = found[able], overlap[able]
        at_once = max(1, PROBES_AT_ONCE // max(len(rest), 1))
        while len(found):
            some, shared = found[:at_once], overlap[:at_once]
            if len(rest):
                wanted = rest * len(sets) + some[:, None]
                shared = shared + (entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted).sum(axis=1)
            for x in some[(100 + percent) * shared >= percent * (sizes[some] + sizes[q])]:
                if label[x] != label[q]:
                    connect(q, int(x))
            found, overlap = found[at_once:], overlap[at_once:]
            apart = label[found] != label[q]
            found, overlap = found[apart], overlap[apart]
    return links


def _places_to_meet(sketch: DataFrame, groups: DataFrame) -> DataFrame:
    """Where each document of ``groups`` (doc_id, component) is searched: doc_id, component, bucket, low, high.

    A group that fits in one task meets there.  In a larger one, documents meet at
    the buckets of their rare shingles, of which partners share at least one.  Only
    a bucket that is itself too large is cut into blocks that meet in pairs.
    """
    own = sketch.select("doc_id", "n_shingles", "rare").join(groups, "doc_id").dropDuplicates(["doc_id"])
    parts = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    buckets = own.join(own.groupBy("component").agg(parts.alias("buckets")), "component").select(
        "doc_id", "n_shingles", "component", F.explode(F.array_distinct(F.expr("transform(rare, s -> pmod(s, buckets))"))).alias("bucket"))
    unit = ["component", "bucket"]
    blocks = buckets.join(buckets.groupBy(*unit).agg(parts.alias("blocks"), F.count("*").alias("n")).filter("n > 1"), unit)
    own_block = F.pmod(F.xxhash64("doc_id"), "blocks")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own_block))
    return blocks.withColumn("other", F.explode(others)).select(
        "doc_id", *unit, F.least(own_block, "other").alias("low"), F.greatest(own_block, "other").alias("high"))


def _links(sketch: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Search each group for links (a, b)."""
    def search(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            found = np.array(search_links(sets, percent), dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch({name: pa.array(np.array(ids)[found[:, k]], pa.int64()) for k, name in enumerate("ab")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []
        for batch in batches:
            units = zip(*(batch[name].to_pylist() for name in unit))
            for place, doc, shingles in zip(units, batch["doc_id"].to_pylist(), batch["shingles"]):
                if place != now:
                    yield from search(ids, sets)
                    now, ids, sets = place, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles.as_py(), np.uint64))
        yield from search(ids, sets)

    unit = ["component", "bucket", "low", "high"]
    sets = sketch.select("doc_id", "shingles").join(_places_to_meet(sketch, groups), "doc_id").dropDuplicates(["doc_id", *unit])
    return sets.repartition(parts_of(sketch.sparkSession), *unit).sortWithinPartitions(*unit).mapInArrow(run, "a long, b long")


def similar_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, a whole number, and text): doc_id, n_shingles, component_id.

    Documents link when the Jaccard index of their sets of ``n``-word shingles
    (A to Z in lower case) is at least ``percent`` hundredths.  The component is
    the smallest doc_id reachable by links.  Null, empty and blank texts have no
    shingles and link with nothing.  Repeated rows are returned as often as they
    occur; a null doc_id stays null and is its own component.
    """
    spark = docs.sparkSession
    parts, folder = parts_of(spark), job_dir(spark, "jaccard", run_id())
    sizes = _count_documents(docs, n, folder, parts)
    _sketch(docs, n, percent, folder, sizes).write.parquet(f"{folder}/sketch")
    sketch = spark.read.parquet(f"{folder}/sketch")
    alone = sketch.filter("same is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    rest = sketch.filter("same is not null and doc_id is not null")

    classes = rest.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id")).distinct()
    rare = rest.select("doc_id", "rare").join(firsts, "doc_id", "left_semi").select(
        "doc_id", F.explode("rare").alias("shingle")).distinct()
    centres = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    near = rare.join(centres, "shingle").select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(near)
    linked = connected_components(_links(rest, groups.withColumnRenamed("node", "doc_id"), percent)).withColumnRenamed("node", "first")

    named = rest.select("doc_id", "n_shingles", "same").join(classes, ["n_shingles", "same"]).join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return alone.union(named)


def document_copies(spark, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard index of 0.85 or more over 4-word shingles."""
    return similar_components(read_table(spark, root, "documents"), 4, 85)
