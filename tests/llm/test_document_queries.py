"""The ready-made jobs over the documents table keep their folds, thresholds and settings."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import pytest

from lakeworks.llm import jaccard, language, lm, quality
from lakeworks.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r.doc_id: r for r in read_table(spark, sf001, "documents").select("doc_id", "text", "lang").collect()}


@pytest.mark.parametrize("job, folds, held", [(quality.document_quality, 5, 0), (language.document_language, 5, 0), (lm.document_log_probability, 7, 2)])
def test_held_out_documents(spark, sf001, documents, job, folds, held):
    rows = job(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {k: crc32(str(k).encode()) % folds == held for k in documents}
    if job is quality.document_quality:
        assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    if job is language.document_language:
        known = [r for r in rows if r.held_out and documents[r.doc_id].lang and re.search(r"[^\W\d_]", documents[r.doc_id].text or "")]
        assert sum(r.lang_pred == documents[r.doc_id].lang for r in known) >= 0.97 * len(known)


def test_copies_share_four_word_shingles(spark, sf001, documents):
    sets, holders, parent = {}, defaultdict(list), {k: k for k in documents}
    for k, row in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[k] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} - {()}
        for shingle in sets[k]:
            holders[shingle].append(k)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    shared = Counter(pair for own in holders.values() for pair in combinations(sorted(own), 2))
    for (a, b), n in shared.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.document_copies(spark, sf001).collect()}
    assert found == {(k, len(sets[k]), root(k)) for k in documents}
