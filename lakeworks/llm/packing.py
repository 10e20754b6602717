"""Packing of tokenized documents into training sequences of one length.

The cost of a sequence is linear in its tokens plus quadratic in the length of
each piece, as attention stays inside a piece.  Pieces go, longest first, to the
cheapest sequence that has room.  What fits nowhere whole is cut to fill the
gaps, so full sequences have no padding.  What is left at the end of a partition
goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.figures import per_row
from lakeworks.llm.words import SPACE, byte_range_hashes, slices, text_bytes
from lakeworks.sources.tables import read_table

#: Sequences that are balanced against each other at a time.
SEQUENCES_AT_ONCE = 256
#: Share of the quadratic term: a piece of this many tokens costs twice its length.
QUADRATIC_FROM = 2048
#: Different words that a worker remembers; each takes about 40 bytes.
REMEMBERED = 4_000_000

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MAY_BE_OTHER_SPACE = np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin that are tokenized alike whatever surrounds them.

    A word with the blank before it is such a part, and so is the white space
    before that blank.  The last character of other white space stands alone.
    """
    space = SPACE[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begin = np.ones(len(data), dtype=bool)
    begin[1:] = space[1:] != space[:-1]
    begin[edges] = True
    before_word = np.zeros(len(data), dtype=bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    before_word[edges[edges > 0] - 1] = False
    begin |= before_word
    joined = np.flatnonzero(before_word & (data == 32))
    begin[joined + 1] = False
    return np.flatnonzero(begin)


class WordTokenizer:
    """Token ids of whole texts from the ranks of a byte-level BPE vocabulary.

    Each different word is tokenized once and then found by its hash.  Texts that
    hold an added token, such as an end mark, are tokenized whole by the
    vocabulary's JSON file, which lies beside the ranks and names these tokens.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole, self.added = None, []
        described = os.path.splitext(path)[0] + ".json"
        if os.path.exists(described):
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(described)
            self.added = [token.content.encode() for token in self.whole.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        encode = self.encoding.encode_ordinary
        found = [encode(word.decode("utf-8", "replace")) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        at = np.searchsorted(self.keys, keys)
        self.places = np.insert(self.places, at, np.arange(len(keys)) + len(self.starts) - 1)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.concatenate((self.starts, self.used + np.cumsum(sizes)))
        self.used += total

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each row."""
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, first, back = np.unique(byte_range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[starts[k] : ends[k]] for k in first[new]])
        place = self.places[np.searchsorted(self.keys, keys)][back]
        sizes = self.starts[place + 1] - self.starts[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[place] - total[:-1], sizes) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, offsets)]
        rows = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for row in np.flatnonzero(per_row(_MAY_BE_OTHER_SPACE[data], offsets)):
            text = data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")
            if _OTHER_SPACE.search(text):  # such characters join the white space around them
                rows[row] = np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)
        for row in self._with_added(data, offsets):
            text = data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")
            rows[row] = np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return rows

    def _with_added(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Rows that hold an added token."""
        raw, found = data.tobytes(), set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                if at + len(token) <= offsets[row + 1]:
                    found.add(row)
                    at = raw.find(token, int(offsets[row + 1]))
                else:
                    at = raw.find(token, at + 1)
        return sorted(found)


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept while the worker lives."""
    return WordTokenizer(path)


def balance(sizes: np.ndarray, length: int) -> tuple[list[tuple[int, int, int, int]], dict[int, int]]:
    """Fill as many whole sequences as the pieces give.

    Returns (piece, first token, tokens, sequence) for each part placed, and the
    first token not placed of each piece that is left.
    """
    count = int(sizes.sum()) // length
    room, cost = np.full(count, length), np.zeros(count)
    placed, left = [], {}
    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        fits = np.flatnonzero(room >= size)
        if not len(fits):
            left[int(piece)] = 0
            continue
        to = int(fits[cost[fits].argmin()])
        placed.append((int(piece), 0, size, to))
        room[to] -= size
        cost[to] += size + size**2 / QUADRATIC_FROM
    for to in np.flatnonzero(room):
        while room[to]:
            piece, first = next(iter(left.items()))
            size = min(int(room[to]), int(sizes[piece]) - first)
            placed.append((piece, first, size, int(to)))
            room[to] -= size
            left[piece] = first + size
            if left[piece] == sizes[piece]:
                del left[piece]
    return placed, left


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Returns doc_id, start, length, ids (little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset.  Each text is followed by the id ``end``; a null text
    counts as empty.  ``tokenizer`` is a file of token ranks and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; a JSON file
    of the same name beside it names the vocabulary's added tokens.
    Every partition packs its own rows, so nothing is shuffled.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    final = np.array([end], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_at(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        pool: list[tuple] = []  # doc_id, first token, ids, tokens of the document
        pooled = 0

        def put(doc, start: int, ids: np.ndarray, total: int, to: int, offset: int) -> None:
            rows.append((doc, start, len(ids), ids.tobytes(), total, to, offset))

        def settle() -> None:
            """Pack the pool; what fills no whole sequence stays in it."""
            nonlocal pool, pooled, sequence
            placed, left = balance(np.array([len(p[2]) for p in pool], dtype=np.int64), length)
            filled: dict[int, int] = {}
            for piece, first, size, to in placed:
                doc, start, ids, total = pool[piece]
                put(doc, start + first, ids[first : first + size], total, sequence + to, filled.get(to, 0))
                filled[to] = filled.get(to, 0) + size
            sequence += len(filled)
            pool = [(pool[k][0], pool[k][1] + first, pool[k][2][first:], pool[k][3]) for k, first in left.items()]
            pooled = sum(len(p[2]) for p in pool)

        def ready() -> Iterator[pa.RecordBatch]:
            if rows:
                kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)]
                rows.clear()
                yield pa.RecordBatch.from_arrays(columns, names=names)

        id_type = pa.int64()
        for batch in batches:
            id_type, docs_here = batch["doc_id"].type, batch["doc_id"].to_pylist()
            data, offsets = text_bytes(batch["text"])
            for low, high in slices(offsets):
                found = encoder.encode(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                for doc, ids in zip(docs_here[low:high], found):
                    ids = np.append(ids, final)
                    total = len(ids)
                    whole = total // length * length
                    for start in range(0, whole, length):
                        put(doc, start, ids[start : start + length], total, sequence, 0)
                        sequence += 1
                    if whole < total:
                        pool.append((doc, whole, ids[whole:].copy(), total))
                        pooled += total - whole
                if pooled >= SEQUENCES_AT_ONCE * length:
                    settle()
                yield from ready()
        settle()
        while pool:
            size = 1 << (pooled.bit_length() - 1)
            offset = 0
            while offset < size:
                doc, start, ids, total = pool.pop(0)
                own = ids[: size - offset]
                put(doc, start, own, total, sequence, offset)
                offset += len(own)
                if len(own) < len(ids):
                    pool.insert(0, (doc, start + len(own), ids[len(own) :], total))
            sequence += 1
            pooled -= size
        yield from ready()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece."""
    return pack(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
