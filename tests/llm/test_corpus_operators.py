"""Operators over whole corpora: joins, components, packing and the pipeline."""

import os
import random

import numpy as np
import pytest

from lakeworks.llm import decontaminate, jaccard, packing
from lakeworks.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1040)] + [(7, 7)]
    parent = {x: x for edge in edges for x in edge}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {x: root(x) for edge in edges if edge[0] != edge[1] for x in edge}


@pytest.mark.parametrize("n, percent", [(4, 85), (2, 60)])
def test_join_finds_every_link(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 500)  # groups are cut into blocks
    rng = random.Random(n)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(rng.randrange(5, 80))]
        for _ in range(rng.randrange(1, 14)):
            own = list(base)
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    rows = [(k, text) for k, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[5], (None, "one two")], "doc_id long, text string").repartition(3)
    found = jaccard.similar_components(frame, n, percent).collect()
    assert len(found) == len(rows) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {(k, len(sets[k]), root(k)) for k in range(len(texts))}
    assert jaccard.similar_components(frame.where("false"), n, percent).count() == 0


def test_links_of_one_task_connect_what_brute_force_connects():
    rng = np.random.default_rng(1)

    def connected(size, links):
        parent = list(range(size))

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        return [root(x) for x in range(size)]

    for percent in (50, 80, 85, 100) * 25:
        bases = [rng.choice(60, rng.integers(1, 30), replace=False) for _ in range(4)]
        sets = [np.unique(np.append(bases[rng.integers(4)], rng.integers(0, 60, rng.integers(4)))).astype(np.uint64) for _ in range(rng.integers(2, 40))]
        wanted = {(b, a) for a in range(len(sets)) for b in range(a)
                  if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
        found = jaccard.search_links(sets, percent)
        assert {tuple(sorted(link)) for link in found} <= wanted
        assert connected(len(sets), found) == connected(len(sets), wanted)


def test_every_member_of_a_large_group_of_near_copies_is_linked():
    rng = np.random.default_rng(2)
    sets = [np.unique(np.append(rng.permutation(100)[:97], rng.integers(1000, 10**9, 2))).astype(np.uint64) for _ in range(20_000)]
    assert len(jaccard.search_links(sets, 80)) == len(sets) - 1


def test_passages_with_replaced_words_are_found(spark):
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ret", "sun", "dol") for c in ("a", "en", "ist")]
    passage, other = ([rng.choice(words) for _ in range(40)] for _ in range(2))
    changed = [w if k % 11 else "changed" for k, w in enumerate(passage)]
    noise = [rng.choice(words) for _ in range(300)]
    docs = {1: noise, 2: noise[:50] + passage + noise[50:], 3: noise[:9] + changed, 4: other[:5], 5: passage[:20], 6: [w.upper() + "," for w in passage]}
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in docs.items()] + [(7, None), (8, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(passage)), (11, " ".join(other)), (12, None), (13, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in decontaminate.contaminated(frame, items).collect()}
    assert found == {(2, 10): 50, (3, 10): 9, (5, 10): 0, (6, 10): 0}
    assert decontaminate.contaminated(frame, items.where("false")).count() == 0
    assert decontaminate.contaminated(frame.where("false"), items).count() == 0


def test_neighbouring_replaced_words(spark):
    """Compare passages with replaced words, alone and in pairs, with the best stretch by brute force."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(34)] for _ in range(200)]
    docs = []
    for k, item in enumerate(items):
        places = {7, 8, 16, 17, 25, 26} if k == 0 else {at + j for at in rng.sample(range(33), rng.randrange(1, 5)) for j in range(rng.randrange(1, 3))}
        docs.append([f"new{rng.randrange(10**6)}" if at in places else w for at, w in enumerate(item)])
    wanted = set()
    for k, (doc, item) in enumerate(zip(docs, items)):
        now = best = 0
        for a, b in zip(doc, item):
            now = max(now + (1 if a == b else -3), 0)
            best = max(best, now)
        if best >= 10:
            wanted.add(k)
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert 0 in found and found <= wanted and len(found) >= 0.98 * len(wanted)


def test_passages_that_share_words_are_all_found(spark):
    desert = "which of these animals lives in the desert and drinks almost no water at all"
    text = "ships left the old harbour before dawn while gulls circled over nets that nobody had mended since autumn ended".split()
    docs = [(1, f"question {desert}"), (2, " ".join(text))]
    items = [(1, "question which of these animals lives in the sea today"), (2, desert), (3, " ".join(text[:12])), (4, " ".join(text[3:15])), (5, " ".join(text[6:]))]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(1, 2, 1), (2, 3, 0), (2, 4, 3), (2, 5, 6)}


def test_short_items_are_found_whole(spark):
    docs = ["So, who wrote the Odyssey? Homer.", "who wrote the other odyssey", "He asked: how many moons does the planet Mars have?", "how many moons does the planet have",
            "问题：中国的首都是哪个城市？北京", "中国的城市", "日本で一番高い山は何という山ですか。富士山", None]
    items = [(1, "Who wrote the Odyssey?"), (2, "How many moons does the planet Mars have"), (3, "中国的首都是哪个城市"), (4, "一番高い山"), (5, "日本で一番高い山は何という山ですか"), (6, "?"), (7, None)]
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, r.surplus) for r in found.collect()} == {(0, 1, 1, 4), (2, 2, 2, 8), (4, 3, 2, 10), (6, 4, 3, 5), (6, 5, 0, 17)}


def test_plan_does_not_grow_with_the_benchmark(spark, capsys):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = spark.range(400).selectExpr("id as item_id", "array_join(transform(sequence(1, if(id % 2 = 0, 30, 5)), k -> hex(hash(id, k))), ' ') as text")
    sizes = []
    for size in (4, 400):
        decontaminate.contaminated(docs, items.where(f"item_id < {size}")).explain(True)
        sizes.append(len(capsys.readouterr().out))
    assert sizes[1] < 1.1 * sizes[0]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    texts = [None, "", "  a\n\n b ", "x\x1f y  z", "日本語 été", "tie tie", "tie tie",
             "one<|endoftext|>two <|endoftext|> three", "<|endoftext|>", "cut <|endof", "text|> here"] + ["word " * rng.randrange(900) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(frame, length=256).collect()
    sequences = {}
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist() == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and own[0].doc_tokens == len(ids)
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(frame.where("false")).count() == 0


def test_pipeline_drops_unknown_languages(spark, sf001):
    import corpus_pipeline

    known = spark.read.parquet(f"{sf001}/documents.parquet").select(*corpus_pipeline.COLUMNS)
    # strings of random letters are made up for the test
    rng = random.Random(8)
    texts = ["Tämä on suomenkielinen lause, jossa kerrotaan säästä ja ihmisistä kaupungissa.", "To jest polskie zdanie o pogodzie i ludziach, którzy mieszkają w mieście.",
             "Это русское предложение о погоде и людях, которые живут в городе.", "これは天気と町に住む人々についての日本語の文章です。"]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(200)) for _ in range(100)]
    strange = spark.createDataFrame([(-1 - k, text, None, "s", len(text)) for k, text in enumerate(texts)], DOCS)
    kept = corpus_pipeline.known_language(spark, known.unionByName(strange), sf001).select("doc_id").collect()
    assert not [r.doc_id for r in kept if r.doc_id < 0]
    assert len(kept) > 0.98 * known.filter(r"text rlike '\\p{L}'").count()


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs.withColumn("key", docs["doc_id"]), sf001).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0] and counts[2] < counts[1] and counts[3] < counts[2]
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a text", None, None, None)], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf001).count() >= 0
        assert stage(spark, odd.where("false"), sf001).count() == 0
