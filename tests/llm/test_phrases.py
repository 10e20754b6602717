"""Collocations, against plain counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeworks.llm import phrases


def plain(rows, least, best):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang in f:
        frequent = {p: a for p, a in f[lang].items() if len(p) > 1 and a >= least}
        absorbed = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if a >= f[lang][p[i : i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in absorbed:
                cuts = [(1000 * a * n[lang] // (f[lang][p[:k]] * f[lang][p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[lang][p[:k]], f[lang][p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["the", "The", "of", "and", "é", "|", "new", "york", "city", "in", "a"]
    made = [(None, None), ("en", ""), ("en", " .,\n"), ("und", "new york"), ("xx", "one two")]
    for k in range(300):
        text = " ".join(draw.choices(words, [9, 2, 6, 4, 1, 1, 2, 2, 1, 2, 2], k=draw.randint(0, 60)))
        made.append((draw.choice(["en", "en", "fr", None]), re.sub(" (?=new)", draw.choice(["\t", ". ", "  "]), text)))
        made.append(("en", "all rights reserved by " + draw.choice(words) + "\nthe the the the the the"))
    return [*made, *made[:9]]


@pytest.mark.parametrize("best", [5, 2000])
def test_phrases_equal_plain_counts(spark, rows, best):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, a int").repartition(5)
    found = phrases.collocations(docs, least=20, best=best)
    assert sorted(map(tuple, found.collect())) == plain(rows, 20, best)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0


def test_prefixes_of_frequent_words_alone():
    draw = np.random.default_rng(1)
    numbers, pieces = draw.integers(0, 6, 3000).astype(np.uint32), np.sort(draw.integers(0, 200, 3000))
    found = []
    for hot in ([], [1, 2], [1, 2, 3, 4, 5]):
        rows = phrases.starts_of_phrases(numbers, pieces, np.array(hot, np.uint32))
        parts = [np.ascontiguousarray(a.T).view(np.uint32) for _, (a,) in phrases.routed(rows, 7)]
        found.append(Counter())
        for part in parts:
            for words, counts in phrases.frequent_prefixes(part, 9):
                for phrase, a in zip(map(tuple, words.tolist()), counts.tolist()):
                    assert phrase not in found[-1]  # each is counted in one place
                    found[-1][phrase] = a
    assert found[0] and found[0] == found[1] == found[2]
