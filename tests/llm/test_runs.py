"""Periodic runs, against plain loops over all periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from lakeworks.llm import runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found)


def collapsed(words, found):
    again = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def texts():
    draw = random.Random(3)
    made = ["", None, " \n ", "one", "a " * 5, "a " * 6, "a b " * 4, "a b c a b c a b c a b", "x " + "é b c\n" * 9 + "z", "a " * 3000]
    for _ in range(400):
        words = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(0, 40))
        unit = draw.choices("abc", k=draw.randint(1, 9))
        at = draw.randint(0, len(words))
        made.append(" ".join(words[:at] + unit * draw.randint(2, 6) + words[at:]))
    return made


def test_longest_lyndon_words():
    draw = random.Random(5)
    for _ in range(500):
        word = draw.choices(range(1, 4), k=draw.randint(1, 14))
        found = runs.lyndon_lengths(word)
        for i in range(len(word)):
            lyndon = [n for n in range(1, len(word) - i + 1) if all(word[i : i + n] < word[i + k : i + n] for k in range(1, n))]
            assert found[i] == max(lyndon), word


def test_runs_of_whole_texts(spark):
    rows = [(k, text, k) for k, text in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[8], (None, None, 0)], "doc_id long, text string, runs int").repartition(3)
    found = runs.run_summary(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", (rows[row.doc_id][1] if row.doc_id is not None else "") or "")
        wanted = plain_runs(words)
        start, length, period = min(wanted, key=lambda r: (-r[1], r[0], r[2])) if wanted else (None,) * 3
        milli = 1000 * length // period if wanted else None
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in wanted)
        assert tuple(row)[1:6] == (len(wanted), start, length, period, milli)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, wanted).encode()).hexdigest()
    assert runs.run_summary(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        runs.find_runs(docs, ["runs"])


def test_separated_sequences():
    symbols = np.array([1, 2] * 5 + [0] + [1, 2] * 4 + [0] + [3] * 7)
    assert runs.sequence_runs(symbols).tolist() == [[0, 10, 2], [11, 8, 2], [20, 7, 1]]
