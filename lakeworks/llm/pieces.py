"""SentencePiece BPE encoding and decoding of whole texts with numpy.

Texts are cut wherever no piece of the vocabulary spans two neighbouring
characters, so no merge can cross a cut.  Each different word between cuts is
merged once per run of rows: all words lie in one flat array of symbols, and in
every round each word merges its pair of lowest rank, leftmost first.  Finished
words leave the array, until no pair remains.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.figures import HEAD
from lakeworks.llm.words import STEP, mix, range_hashes, slices, text_bytes
from lakeworks.sources.tables import read_table

#: The character that stands for a blank in pieces.
BLANK = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Cells of the table of neighbouring characters; if it is too small for a vocabulary, words just get longer.
NEIGHBOUR_CELLS = 1 << 24


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of valid UTF-8 as numbers, and the byte at which each starts."""
    starts = np.flatnonzero(HEAD[data])
    lead = data[starts].astype(np.int64)
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    codes = lead & np.array([0, 0x7F, 0x1F, 0x0F, 0x07])[size]
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        codes[more] = codes[more] << 6 | (data[starts[more] + k] & 0x3F)
    return codes, starts


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges given by their starts and sizes, range after range."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def every_other(hits: np.ndarray) -> np.ndarray:
    """The first, third, fifth ... place of each run of neighbouring places."""
    first = np.concatenate(([True], np.diff(hits) > 1))
    begins = np.flatnonzero(first)
    return hits[(np.arange(len(hits)) - begins[np.cumsum(first) - 1]) % 2 == 0]


class PieceVocabulary:
    """A SentencePiece BPE model as arrays.

    Symbols are piece ids; a character that is no piece itself is the number of
    pieces plus its code point.  Takes models with byte fallback that leave texts
    as they are but for a blank put in front; raises ValueError for others.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        every = list(range(self.size))
        pieces, scores = model.id_to_piece(every), np.array(model.get_score(every))
        is_byte = np.array(model.is_byte(every))
        plain = ~(is_byte | np.array(model.is_control(every)) | np.array(model.is_unknown(every)))
        if is_byte.sum() != 256 or any(model.is_unused(every)) or model.normalize(" ﬁ  A\t") != f"{BLANK * 2}ﬁ{BLANK * 2}A\t":
            raise ValueError(f"{path} is no BPE model with byte fallback that keeps texts as they are")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.flatnonzero(is_byte)  # in the order of the bytes
        ids = {pieces[k]: k for k in np.flatnonzero(plain).tolist()}
        rank = np.unique(-scores, return_inverse=True)[1]  # equal scores share a rank: the leftmost pair goes first

        def symbol(text: str) -> int | None:
            return ids.get(text, self.size + ord(text) if len(text) == 1 else None)

        merges = {}
        for piece, k in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = k
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[key] for key in self.pairs.tolist()], dtype=np.int64)
        self.ranks = rank[self.merged].astype(np.int32)

        characters = sorted({c for piece in ids for c in piece})
        self.symbols = np.arange(0x110000) + self.size
        self.symbols[[ord(c) for c in characters if c in ids]] = [ids[c] for c in characters if c in ids]
        self.classes = np.zeros(0x110000, dtype=np.int64)
        self.classes[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.kinds = len(characters) + 1
        self.neighbours = np.zeros(NEIGHBOUR_CELLS, dtype=bool)
        spans = np.array(sorted({(ord(a), ord(b)) for piece in ids for a, b in zip(piece, piece[1:])})).reshape(-1, 2)
        self.neighbours[self._cell(spans[:, 0], spans[:, 1])] = True

        # the bytes of each id when it is decoded
        texts = [b""] * self.size
        for piece, k in ids.items():
            texts[k] = piece.replace(BLANK, " ").encode()
        for value, k in enumerate(self.byte_ids.tolist()):
            texts[k] = bytes([value])
        self.text_sizes = np.array([len(text) for text in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def _cell(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.classes[left] * self.kinds + self.classes[right]) % NEIGHBOUR_CELLS

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs in the table of merges, -1 if two symbols don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, at, -1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self._find(left, right)
        return np.where(at >= 0, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word; words are ranges from ``starts`` on.

        Returns the remaining symbols of all words, in order, and how many each word has.
        """
        words = np.arange(len(starts))
        sizes = np.zeros(len(starts), dtype=np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_PAIR, dtype=np.int32)  # of each symbol with the next one of its word
        inner = np.ones(len(symbols), dtype=bool)
        inner[starts[1:] - 1] = False
        inner[-1:] = False
        inner = np.flatnonzero(inner)
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(words):
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            open_ = best < NO_PAIR
            if not open_.all():
                ready = np.repeat(~open_, lengths)
                done.append((words[~open_], symbols[ready]))
                sizes[words[~open_]] = lengths[~open_]
                symbols, ranks = symbols[~ready], ranks[~ready]
                words, lengths, best = words[open_], lengths[open_], best[open_]
                starts = np.cumsum(lengths) - lengths
                if not len(words):
                    break
            owner = np.repeat(np.arange(len(words)), lengths)
            at = every_other(np.flatnonzero(ranks == best[owner]))
            at = self._before_better(symbols, ranks, owner, at, best)
            symbols[at] = self.merged[self._find(symbols[at], symbols[at + 1])]
            last = ranks[at + 1] == NO_PAIR
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # places once the second symbols are gone
            symbols, ranks, owner = symbols[keep], ranks[keep], owner[keep]
            ranks[at[last]] = NO_PAIR
            changed = np.concatenate((at, at - 1))
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            same = owner[changed] == owner[changed + 1]
            ranks[changed[~same]] = NO_PAIR
            changed = changed[same]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            starts = np.searchsorted(owner, np.arange(len(words)))
        # put the words back in order
        out = np.empty(int(sizes.sum()), dtype=np.int64)
        first = np.cumsum(sizes) - sizes
        for own, found in done:
            out[spread(first[own], sizes[own])] = found
        return out, sizes

    def _before_better(self, symbols, ranks, owner, at, best) -> np.ndarray:
        """Drop merges that must wait, as one to their left opens a pair of the same or a lower rank."""
        several = np.flatnonzero(owner[at][1:] == owner[at][:-1])
        if not len(several):
            return at
        new = self.merged[self._find(symbols[at[several]], symbols[at[several] + 1])]
        own, place = owner[at[several]], at[several]
        # only a later merge of the word can have to wait, so a next symbol exists
        opened = self._rank(new, symbols[place + 2]) <= best[own]
        inside = np.flatnonzero((place > 0) & (owner[place - 1] == own))
        before = symbols[place[inside] - 1]
        joined = np.flatnonzero(np.isin(place[inside] - 2, at) & (place[inside] >= 2))
        left = place[inside][joined] - 2
        same = owner[left] == own[inside][joined]
        joined, left = joined[same], left[same]
        before[joined] = self.merged[self._find(symbols[left], symbols[left + 1])]
        opened[inside] |= self._rank(before, new[inside]) <= best[own[inside]]
        if not opened.any():
            return at
        stop = np.full(len(best), len(symbols))
        np.minimum.at(stop, own[opened], place[opened])
        return at[at <= stop[owner[at]]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, begin and end ids included, and where each row starts."""
        codes, places = code_points(data)
        rows = np.searchsorted(places, offsets)
        filled = np.flatnonzero(np.diff(rows))
        codes = np.where(codes == 32, ord(BLANK), codes)
        codes = np.insert(codes, rows[filled], ord(BLANK))
        begins = rows[filled] + np.arange(len(filled))
        if not len(codes):
            ids, sizes = np.zeros(0, np.int64), np.zeros(len(rows) - 1, np.int64)
        else:
            cut = np.ones(len(codes), dtype=bool)
            cut[1:] = ~self.neighbours[self._cell(codes[:-1], codes[1:])]
            cut[begins] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(codes))
            hashes = range_hashes(mix((codes.astype(np.uint64) + np.uint64(1)) * STEP), starts, ends)
            _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            lengths = ends[first] - starts[first]
            word_ids, counts = self._to_ids(*self.merge(
                self.symbols[codes[spread(starts[first], lengths)]], np.cumsum(lengths) - lengths))
            ids = word_ids[spread((np.cumsum(counts) - counts)[back], counts[back])]
            total = np.concatenate(([0], np.cumsum(counts[back])))
            sizes = np.zeros(len(rows) - 1, dtype=np.int64)
            sizes[filled] = np.diff(total[np.append(np.searchsorted(starts, begins), len(starts))])
        cuts = np.concatenate(([0], np.cumsum(sizes)))
        ends_and_begins = np.concatenate((cuts[:-1], cuts[1:]))
        marks = np.repeat([self.begin, self.end], len(sizes))
        order = np.lexsort((np.repeat([1, 0], len(sizes)), np.concatenate((np.arange(len(sizes)), np.arange(1, len(sizes) + 1)))))
        return np.insert(ids, ends_and_begins[order], marks[order]), cuts + 2 * np.arange(len(cuts))

    def _to_ids(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that are no piece as the ids of their UTF-8 bytes."""
        other = np.flatnonzero(symbols >= self.size)
        if not len(other):
            return symbols, sizes
        text = "".join(map(chr, (symbols[other] - self.size).tolist())).encode()
        text = np.frombuffer(text, dtype=np.uint8)
        width = np.diff(np.append(np.flatnonzero(HEAD[text]), len(text)))
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[other] = width
        ids = np.repeat(symbols, widths)
        ids[spread((np.cumsum(widths) - widths)[other], width)] = self.byte_ids[text]
        total = np.concatenate(([0], np.cumsum(widths)))
        return ids, np.diff(total[np.concatenate(([0], np.cumsum(sizes)))])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all rows of ids, and where each row starts.

        The blank in front of a text is taken off; begin and end ids stand for nothing.
        """
        sizes = self.text_sizes[ids]
        data = self.text[spread(self.text_starts[ids], sizes)]
        cuts = np.concatenate(([0], np.cumsum(sizes)))[offsets]
        blank = cuts[:-1][np.diff(cuts) > 0]
        blank = blank[data[blank] == 32]
        keep = np.ones(len(data), dtype=bool)
        keep[blank] = False
        return data[keep], cuts - np.searchsorted(blank, cuts)


@cache
def vocabulary_at(path: str) -> PieceVocabulary:
    """The vocabulary of a file, kept while the worker lives."""
    return PieceVocabulary(path)


def _large(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of texts or byte strings from flat bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def encode_texts(docs: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """The columns ``keep`` of all rows with ``piece_ids``: the ids of the whole ``text``.

    Ids are little-endian 32-bit numbers in one byte string, with the begin id
    first and the end id last.  A null text counts as empty and has these two only.
    ``model`` is a SentencePiece file and defaults to ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.  ``keep`` must not name ``piece_ids``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "piece_ids" in keep:
        raise ValueError("keep must not name piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(model)
        for batch in batches:
            data, offsets = text_bytes(batch.column(len(keep)))
            for first, last in slices(offsets):
                ids, cuts = vocabulary.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                column = _large(pa.binary(), ids.astype("<u4").view(np.uint8), cuts * 4)
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*own.columns[: len(keep)], column], names=[*keep, "piece_ids"])

    schema = docs.select(*keep, F.lit(b"").alias("piece_ids")).schema
    return docs.select(*keep, F.col("text").alias("text_to_encode")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """The columns ``keep`` of all rows with ``decoded``: the text of the column ``piece_ids``.

    Takes ids as ``encode_texts`` gives them; null counts as no ids and gives an
    empty text.  ``keep`` may name ``piece_ids`` but not ``decoded``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "decoded" in keep:
        raise ValueError("keep must not name decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(model)
        for batch in batches:
            column = batch.column(len(keep)).cast(pa.large_binary()).fill_null(b"")
            offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
            for first, last in slices(offsets):
                ids = data[offsets[first] : offsets[last]].copy().view("<u4")
                text, cuts = vocabulary.decode(ids, (offsets[first : last + 1] - offsets[first]) // 4)
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[: len(keep)], _large(pa.string(), text, cuts)], names=[*keep, "decoded"])

    schema = encoded.select(*keep, F.lit("").alias("decoded")).schema
    return encoded.select(*keep, F.col("piece_ids").alias("ids_to_decode")).mapInArrow(run, schema)


def document_pieces(spark, root: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text they decode to."""
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ["doc_id"])
    return decode_ids(encoded, ["doc_id", "piece_ids"]).select(
        "doc_id", (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
