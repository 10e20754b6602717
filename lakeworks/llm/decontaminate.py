"""Benchmark decontamination by spaced seeds, with Spark SQL functions only.

A seed looks at fixed places of a window of words and ignores the others, so a
replaced word in an ignored place leaves the hash as it was.  Only windows around
rare benchmark words are hashed.  Hashes of documents and benchmark are joined,
and each hit is verified by comparing the passage word by word in both directions.
Items too short for that are found where all their words follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

#: Places that count (1) and that are ignored (0); the last seed ignores neighbours.
SEEDS = ("11011011", "11101011", "11100111")
SPAN = len(SEEDS[0])
#: A word that differs costs as much as three that agree; a passage needs this surplus.
MISMATCH, NEEDED = 3, 10
#: Benchmark words that are searched for in one scan of the documents; every task holds their hashes.
WORDS_AT_ONCE = 200_000

#: Places that every seed sees.
SEEN = [k for k in range(SPAN) if all(seed[k] == "1" for seed in SEEDS)]
#: Scripts written without blanks between words: Thai and Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: Runs of letters and digits in lower case, and single characters of unspaced scripts; none for a null text.
WORDS = rf"""filter(split(regexp_replace(lower(coalesce(text, '')), r'{UNSPACED}', ' $0 '), r'[^\p{{L}}\p{{N}}]+'), w -> w != '')"""


def seed_hashes(words: str, start: str) -> str:
    """SQL for one hash per seed of the window of ``words`` that begins at ``start``."""
    return ", ".join(
        f"xxhash64({k}, " + ", ".join(f"get({words}, {start} + {place})" for place, mark in enumerate(seed) if mark == "1") + ")"
        for k, seed in enumerate(SEEDS))


def _windows(items: DataFrame) -> DataFrame:
    """Rows (item_id, item_words, item_start, anchor, key, before) of all windows.

    The anchor is the longest word that every seed sees; ``before`` is the same
    seed's key one word earlier in the item, null at its start.
    """
    rows = items.select("item_id", "item_words", F.expr(f"explode(sequence(0, size(item_words) - {SPAN})) as item_start"))
    seen = ", ".join(f"struct(length(get(item_words, item_start + {k})), get(item_words, item_start + {k}) as word)" for k in SEEN)
    rows = rows.selectExpr("*", f"array_max(array({seen})).word as anchor", f"array({seed_hashes('item_words', 'item_start')}) as keys",
                           f"array({seed_hashes('item_words', 'item_start - 1')}) as earlier")
    return rows.selectExpr("item_id", "item_words", "item_start", "anchor", "posexplode(keys) as (seed, key)", "earlier").selectExpr(
        "item_id", "item_words", "item_start", "anchor", "key", "if(item_start > 0, earlier[seed], null) as before")


def _table(values: DataFrame, slots: int) -> Column:
    """The distinct values of a one-column frame as one array of ``slots`` short arrays, each value at its hash."""
    held = values.toDF("value").dropna().distinct().groupBy(F.expr(f"pmod(hash(value), {slots})").alias("slot")).agg(F.collect_list("value").alias("held"))
    rows = values.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot")).join(held, "slot", "left")
    return rows.agg(F.array_sort(F.collect_list(F.struct("slot", "held"))).alias("rows")).select("rows.held").scalar()


def _in(name: str, value: str, slots: int) -> str:
    """SQL for whether ``value`` is in the table ``name`` of ``known``; null where its slot is empty."""
    return f"array_contains(get(known.{name}, pmod(hash({value}), {slots})), {value})"


def _hits(docs: DataFrame, tables: dict[str, Column], hits: str) -> DataFrame:
    """Rows (doc_id, hit) of the SQL array ``hits``, which sees the words of a text as ``own`` and the tables in ``known``."""
    # tables reach the tasks as results of subqueries, so plans stay small however large the benchmark is
    known = F.struct(*(table.alias(name) for name, table in tables.items()))
    rows = docs.select("doc_id", F.expr(WORDS).alias("words"), known.alias("tables"))
    rows = rows.select("doc_id", F.expr(f"transform(array(tables), known -> transform(array(words), own -> {hits})[0])[0]").alias("hits"))
    return rows.select("doc_id", F.explode("hits").alias("hit"))


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    windows = _windows(items)
    slots, longest = windows.agg(F.greatest(F.count("*"), F.lit(1)), F.coalesce(F.max(F.size("item_words")), F.lit(0))).first()
    # keys that follow one other key wherever they occur: after that key, a hit adds no item and no alignment
    follows = windows.groupBy("key").agg(F.min("before").alias("before"), F.max("before").alias("last"), F.count_if(F.col("before").isNull()).alias("first"))
    follows = follows.filter("first = 0 and before = last").select(F.xxhash64("before", "key"))
    tables = {"anchors": _table(windows.select("anchor"), slots), "keys": _table(windows.select("key"), slots), "follows": _table(follows, slots)}
    new = f"""array_compact(zip_with(array({seed_hashes('own', 'at')}), array({seed_hashes('own', 'at - 1')}),
        (key, before) -> if({_in('keys', 'key', slots)} and not coalesce({_in('follows', 'xxhash64(before, key)', slots)}, false), key, null)))"""
    # one expression that names each step, so that none is computed again for each use:
    # rare words, windows around them, their hashes, hits, and those that may tell something new with the words around them
    hits = f"""
        transform(array(array_compact(transform(own, (w, at) -> if({_in('anchors', 'w', slots)}, at, null)))), near ->
        transform(array(filter(array_distinct(flatten(transform(near, at -> array({", ".join(f"at - {k}" for k in SEEN)})))),
                               at -> at >= 0 and at + {SPAN} <= size(own))), starts ->
        transform(array(filter(starts, at -> exists(array({seed_hashes('own', 'at')}), key -> {_in('keys', 'key', slots)}))), hits ->
        filter(transform(hits, at -> struct(
            at as start, {new} as keys, greatest(at - {longest}, 0) as first,
            slice(own, greatest(at - {longest}, 0) + 1, {2 * longest + 1}) as around)), hit -> size(hit.keys) > 0)
        )[0])[0])[0]"""
    rows = _hits(docs, tables, hits).select("doc_id", "hit.start", "hit.first", "hit.around", F.explode("hit.keys").alias("key"))
    pairs = rows.join(windows.drop("anchor", "before"), "key")
    # the best stretch of the item at this alignment: agreeing words add one, others take off
    surplus = f"""
        aggregate(transform(item_words, (w, at) -> w <=> get(around, start - item_start - first + at)),
                  struct(0 as now, 0 as best),
                  (state, same) -> struct(greatest(state.now + if(same, 1, -{MISMATCH}), 0) as now,
                                          greatest(state.best, state.now + if(same, 1, 0)) as best),
                  state -> state.best)"""
    return pairs.selectExpr("doc_id", "item_id", "start - item_start as first_word", f"{surplus} as surplus").filter(f"surplus >= {NEEDED}")


def _search_short(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places where all words of an item follow each other."""
    slots, sizes = items.agg(F.greatest(F.count("*"), F.lit(1)), F.collect_set(F.size("item_words"))).first()
    tables = {"firsts": _table(items.select(F.get("item_words", F.lit(0))), slots), "keys": _table(items.select(F.xxhash64("item_words")), slots)}
    hits = f"""
        filter(flatten(transform(array_compact(transform(own, (w, at) -> if({_in('firsts', 'w', slots)}, at, null))), at ->
                                 transform(array({", ".join(map(str, sizes)) or "0"}), size -> struct(at as start, slice(own, at + 1, size) as item_words)))),
               hit -> {_in('keys', 'xxhash64(hit.item_words)', slots)})"""
    rows = _hits(docs, tables, hits).select("doc_id", "hit.start", "hit.item_words")
    return rows.join(items, "item_words").selectExpr("doc_id", "item_id", "start as first_word", "size(item_words) as surplus")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): doc_id, item_id, first_word, surplus.

    One row per document and item, for the best passage; documents without one
    have no row.  A passage has at least ten more agreeing words than three times
    its differing ones.  Shorter items are found only whole, with all words as they
    are, so an item of one word is found wherever that word stands.  Items without
    a word are never found.  A large benchmark is searched for in blocks of items.
    """
    items = benchmark.select("item_id", F.expr(WORDS).alias("item_words")).filter(F.size("item_words") > 0)
    short = F.size("item_words") < NEEDED
    found = None
    for search, wanted in ((_search, items.filter(~short)), (_search_short, items.filter(short))):
        words = wanted.agg(F.sum(F.size("item_words"))).first()[0] or 0
        if not words and found is not None:
            continue
        blocks = -(-words // WORDS_AT_ONCE) or 1
        for block in range(blocks):
            own = wanted.filter(F.pmod(F.xxhash64("item_words"), F.lit(blocks)) == block) if blocks > 1 else wanted
            part = search(docs, own)
            found = part if found is None else found.union(part)
    best = F.max(F.struct("surplus", (-F.col("first_word")).alias("before")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.surplus").alias("surplus"))


def document_leaks(spark, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
