"""Surface figures of whole texts, taken for many rows at once from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from lakeworks.llm.words import STEP, Words, byte_range_hashes, mix, ngrams

SYMBOLS = b"#*$%&|<>"
CLOSING = b".!?"


def _is(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


TABLES = {
    "symbols": _is(SYMBOLS),
    "upper": _is(bytes(range(65, 91))),
    "digits": _is(bytes(range(48, 58))),
    "marks": _is(b"!?"),
    "lines": _is(b"\n"),
    "foreign": np.arange(256) >= 192,
}
#: UTF-8 bytes that begin a character.
HEAD = (np.arange(256) & 0xC0) != 0x80


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def repeats(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of entries whose key occurs more than once in their row, and of all but one of them."""
    keys = mix(keys + owners.astype(np.uint64) * STEP)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    later = np.concatenate(([False], equal)) if len(keys) else np.zeros(0, bool)
    either = later.copy()
    either[:-1] |= equal
    out = np.empty((2, len(keys)), dtype=bool)
    out[0, order], out[1, order] = either, later
    return out[0], out[1]


def count_figures(data: np.ndarray, offsets: np.ndarray, window: int = 5) -> dict[str, np.ndarray]:
    """Per row, as whole numbers:

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line),
    n_repeat_words (words in windows of five that occur twice or more), n_distinct
    (different words), n_closed (words that end a sentence), n_chars, and counts
    of upper-case letters, digits, marks, line breaks and letters beyond ASCII.
    """
    words = Words(data, offsets, lower=False)
    rows = len(offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(words.rows))
    hashes = words.hashes()
    heads = np.concatenate(([0], np.cumsum(HEAD[data])))

    starts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(data == 10) + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends[:0]
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_owner = np.searchsorted(offsets, starts, side="right") - 1
    lines_again = repeats(byte_range_hashes(data, starts, ends), line_owner)[1]

    grams, gram_owner = ngrams(hashes, words.rows, window)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(grams):
        counts = np.maximum(np.diff(words.rows) - window + 1, 0)
        place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts) + words.rows[gram_owner]
        again = place[repeats(grams, gram_owner)[0]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + window, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    last = data[words.ends - 1] if len(words.ends) else data[:0]
    found = {
        "n_words": np.diff(words.rows),
        "word_chars": np.bincount(owner, heads[words.ends] - heads[words.starts], minlength=rows).astype(np.int64),
        "n_symbols": per_row(TABLES["symbols"][data], offsets),
        "n_dup_lines": np.bincount(line_owner[lines_again], minlength=rows),
        "n_repeat_words": per_row(repeated, words.rows),
        "n_lines": np.bincount(line_owner, minlength=rows),
        "n_distinct": np.diff(words.rows) - per_row(repeats(hashes, owner)[1], words.rows),
        "n_closed": per_row(_is(CLOSING)[last], words.rows),
        "n_chars": heads[offsets[1:]] - heads[offsets[:-1]],
    }
    return found | {name: per_row(TABLES[name][data], offsets) for name in ("upper", "digits", "marks", "lines", "foreign")}
