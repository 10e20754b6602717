"""Sorted hash arrays in a shared folder, and shuffles of packed arrays.

Corpus statistics with a key per n-gram are far more compact as sorted arrays
than as rows.  Tasks count keys with numpy, Spark shuffles the packed counts by
key range, and each range becomes one sorted array file in the shared folder.
Workers memory-map those files, so only the pages that lookups touch are read,
and they take page cache, not heap.  A task that is run again writes the same
file again, whole, under the same name.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

#: Keys that a task gathers before it counts and sends them on.
KEYS_AT_ONCE = 1 << 22
#: Keys that share their upper bits, about, and the code of a value that has none of its own.
KEYS_IN_BUCKET, OTHER = 32, 255


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array to the shared folder; readers never see a part of it."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        np.save(out, np.ascontiguousarray(array), allow_pickle=False)
    system.move(draft, f"{path}/{name}.npy")


def load(folder: str, name: str) -> np.ndarray:
    """Memory-map an array; from a store without local paths, map a temporary copy."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    if isinstance(system, fs.LocalFileSystem):
        return _mapped(path)
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, system.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return _mapped(copy.name)  # the mapping outlives the file's name


def _mapped(path: str) -> np.ndarray:
    try:
        return np.asarray(np.load(path, mmap_mode="r"))  # a plain array, as lookups in np.memmap take longer
    except ValueError:  # an empty array can't be mapped
        return np.load(path)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range that each 64-bit key falls in when all keys are cut into equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def range_starts(ranges: int) -> np.ndarray:
    """The smallest key of each range."""
    return np.array([-(-(k << 32) // ranges) << 32 for k in range(ranges)], dtype=np.uint64)


def count_keys(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sums of ``counts``)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def packed(parts: Iterator[tuple[int, tuple[np.ndarray, ...]]]) -> Iterator[pa.RecordBatch]:
    """Arrow rows (part, arrays) of numpy arrays, one array of payloads per row."""
    for part, arrays in parts:
        yield pa.record_batch({
            "part": pa.array([part], pa.int32()),
            "arrays": pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary())),
        })


def compact(values: np.ndarray) -> np.ndarray:
    """Ascending 64-bit numbers as bytes that a shuffle compresses well.

    Holds the differences without the low bits that are zero in all numbers.  Bytes of
    equal weight lie side by side, so the upper ones, which are nearly all zero, take no space.
    """
    every = int(np.bitwise_or.reduce(values)) if len(values) else 1
    shift = (every & -every).bit_length() - 1 if every else 0
    steps = np.diff(values >> np.uint64(shift), prepend=np.uint64(0))
    return np.append(steps.view(np.uint8).reshape(-1, 8).T.ravel(), np.uint8(shift))


def expanded(data: np.ndarray) -> np.ndarray:
    """The numbers that ``compact`` packed."""
    steps = np.ascontiguousarray(data[:-1].reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64) << np.uint64(data[-1])


PACKED = "part int, arrays array<binary>"


def unpacked(batches: Iterator[pa.RecordBatch], *kinds: type) -> dict[int, list[np.ndarray]]:
    """For each part of a task, its arrays from all senders, joined end to end."""
    found: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        for part, arrays in zip(batch["part"].to_pylist(), batch["arrays"]):
            held = found.setdefault(part, [[] for _ in kinds])
            for k, kind in enumerate(kinds):
                held[k].append(np.frombuffer(arrays[k].as_buffer(), dtype=kind))
    return {part: [np.concatenate(x) for x in held] for part, held in found.items()}


def by_range(keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Cut sorted keys with their counts into ranges."""
    cuts = np.append(np.searchsorted(keys, range_starts(ranges)), len(keys))
    for part in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[part], cuts[part + 1])
        yield int(part), (keys[own], counts[own].astype(np.uint32))


def shuffled(
    frame: DataFrame,
    split: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    merge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    parts: int,
    schema: str,
) -> DataFrame:
    """Pack in every task, send each part to a task of its own, and merge there."""
    return frame.mapInArrow(split, PACKED).repartitionById(parts, "part").mapInArrow(merge, schema)


def merged(frame: DataFrame, split: Callable, merge: Callable, parts: int, schema: str) -> list[Row]:
    """The rows of ``shuffled``, few and small.  Its shuffle files are dropped at once, not when the driver next collects garbage."""
    conf, name = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return shuffled(frame, split, merge, parts, schema).collect()
    finally:
        conf.set(name, before)


def parts_of(spark: SparkSession) -> int:
    """How many ranges to cut keys into: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SortedKeys:
    """Key ranges in files of one folder, looked up as one sorted array."""

    def __init__(self, folder: str, name: str, sizes: list[int]):
        self.folder, self.name, self.ranges = folder, name, len(sizes)
        self.first = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        self.starts = range_starts(self.ranges)
        self.open: dict[tuple[str, int], np.ndarray] = {}

    def array(self, name: str, part: int) -> np.ndarray:
        """A mapped array of one range."""
        if (name, part) not in self.open:
            self.open[name, part] = load(self.folder, f"{name}-{part}")
        return self.open[name, part]

    def cuts(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The ranges that sorted keys fall in, with the keys' own places."""
        cuts = np.append(np.searchsorted(keys, self.starts), len(keys))
        for part in np.flatnonzero(np.diff(cuts)):
            if self.first[part + 1] > self.first[part]:
                yield int(part), slice(cuts[part], cuts[part + 1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each sorted key in the whole array, -1 if it isn't there."""
        found = np.full(len(keys), -1, dtype=np.int64)
        for part, own in self.cuts(keys):
            at = self.find_in(part, keys[own])
            found[own] = np.where(at >= 0, at + self.first[part], -1)
        return found

    def find_in(self, part: int, wanted: np.ndarray) -> np.ndarray:
        """Place of each sorted key in one range that isn't empty, -1 if it isn't there."""
        held = self.array(self.name, part)
        at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
        return np.where(held[at] == wanted, at, -1)

    def values(self, name: str, part: int, at: np.ndarray) -> np.ndarray:
        """Values stored beside the keys at places of one range."""
        return self.array(name, part)[at]

    def take(self, name: str, places: np.ndarray, missing: float = 0) -> np.ndarray:
        """Values stored beside the keys at sorted places; ``missing`` at -1."""
        values = np.full(len(places), missing, dtype=np.float64)
        cuts = np.searchsorted(places, self.first)
        for part in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[part], cuts[part + 1])
            values[own] = self.values(name, int(part), places[own] - self.first[part])
        return values


class ShortKeys(SortedKeys):
    """Sorted keys in four bytes each, with values in one byte each.

    Keys of a range lie in buckets of equal upper bits, of which only the starts are kept.
    This suits keys that take few bits more than 32 besides zeros at the lower end.  The
    255 commonest values of a range have codes; the others are listed by place.
    """

    @staticmethod
    def save_keys(folder: str, name: str, part: int, keys: np.ndarray) -> None:
        """Write the distinct sorted keys of a range."""
        every = int(np.bitwise_or.reduce(keys))
        zeros = max((every & -every).bit_length() - 1, 0)
        short = keys >> np.uint64(zeros)
        span = int(short[-1] - short[0]) if len(keys) else 0
        bits = min(max((span * KEYS_IN_BUCKET // max(len(keys), 1)).bit_length(), 1), 32)
        upper = short >> np.uint64(bits)
        first = upper[0] if len(keys) else np.uint64(0)
        starts = np.searchsorted(upper, first + np.arange(int(upper[-1] - first) + 2 if len(keys) else 1, dtype=np.uint64))
        save(folder, f"{name}-{part}", (short & np.uint64((1 << bits) - 1)).astype(np.uint32))
        save(folder, f"{name}-buckets-{part}", np.concatenate((np.array([zeros, bits, first], np.uint64), starts.astype(np.uint64))))

    @staticmethod
    def save_values(folder: str, name: str, part: int, values: np.ndarray) -> None:
        """Write the values beside the keys of a range."""
        distinct, code, times = np.unique(values, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        short = np.empty(len(distinct), dtype=np.uint8)
        short[order] = np.minimum(np.arange(len(distinct)), OTHER)
        codes = short[code]
        others = np.flatnonzero(codes == OTHER)
        save(folder, f"{name}-{part}", codes)
        save(folder, f"{name}-values-{part}", np.concatenate((distinct[order[:OTHER]], values[others])).astype(np.float64))
        save(folder, f"{name}-others-{part}", others)

    def _buckets(self, part: int) -> tuple[np.uint64, np.uint64, np.uint64, np.ndarray]:
        held = self.array(f"{self.name}-buckets", part)
        return *(np.uint64(x) for x in held[:3]), held[3:]

    def keys(self, part: int) -> np.ndarray:
        """All keys of one range."""
        zeros, bits, first, starts = self._buckets(part)
        upper = np.repeat(first + np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts).astype(np.int64))
        return (upper << bits | self.array(self.name, part)) << zeros

    def find_in(self, part: int, wanted: np.ndarray) -> np.ndarray:
        held, (zeros, bits, first, starts) = self.array(self.name, part), self._buckets(part)
        short = wanted >> zeros
        bucket = (short >> bits) - first  # wraps to a large number below the first
        there = (bucket < len(starts) - 1) & (short << zeros == wanted)
        bucket = np.where(there, bucket, 0).astype(np.int64)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        short = (short & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.uint32)
        high, last = end, len(held) - 1
        while (low < high).any():  # halves all buckets at once
            middle = (low + high) >> 1
            less = (held[np.minimum(middle, last)] < short) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        return np.where(there & (low < end) & (held[np.minimum(low, last)] == short), low, -1)

    def values(self, name: str, part: int, at: np.ndarray) -> np.ndarray:
        codes, values = self.array(name, part)[at], self.array(f"{name}-values", part)
        found = values[codes]
        other = codes == OTHER
        if other.any():
            found[other] = values[OTHER + np.searchsorted(self.array(f"{name}-others", part), at[other])]
        return found

    def all_values(self, name: str, part: int) -> np.ndarray:
        """The values beside all keys of one range."""
        return self.values(name, part, np.arange(self.first[part + 1] - self.first[part]))
