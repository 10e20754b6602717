"""URL filter: host and path rules, and logistic regression for every other URL.

The classifier sees hashed character n-grams of the host and of the path, and
learns from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.words import STEP, mix, text_bytes
from lakeworks.sources.tables import read_table

BUCKET_BITS = 16
LENGTHS = (3, 4, 5)
#: Labelled URLs that a model learns from at most.
TRAINING_URLS = 50_000

#: Score from which a URL is blocked: a wrong block costs a page, a wrong pass is seen by later filters.
BLOCK_FROM = 0.9

#: Verdict, host and path of each rule.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Words of host names whose pages are of no use for training: gambling, pills, adult content, adverts, link farms, piracy.
UNWANTED = """
    casino poker slots jackpot bets betting bingo lottery gamble win pills viagra pharma dating
    adult porn xxx sexy cams escort ads adserver banner popup click track tracker affiliate spam
    farm linkfarm cheap discount free prize bonus loans payday crack warez torrent keygen replica
""".split()
#: Words of host names of ordinary sites.
ORDINARY = """
    library museum university school college science physics history nature garden weather ocean
    travel hotel kitchen recipes bakery music theatre cinema football cycling running news daily
    journal review archive village city council parks railway bridge harbour mountain forest river
    software linux python data maps photo studio design architect builder carpenter dentist clinic
    bookshop orchestra gallery observatory institute foundation lectures healthcare bank insurance
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table (url, blocked): pairs of neighbouring words and single words as hosts, with plain paths."""
    rows = []
    for blocked, words in ((1, UNWANTED), (0, ORDINARY)):
        for k, word in enumerate(words):
            for step in (0, 1, 5, 11):
                name = word if not step else f"{word}{'-' if step % 5 else ''}{words[(k + step) % len(words)]}"
                lead = ("", "www.", "blog.", "m.")[(k + step) % 4]
                tail = ("com", "org", "net")[(k * 7 + step) % 3]
                path = ("", "en/", "de/", "fr/", "es/")[(k + step) % 5]
                rows.append((f"https://{lead}{name}.example.{tail}/{path}{1 + 37 * k + step}", blocked))
    return spark.createDataFrame(rows, "url string, blocked int")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, A to Z in lower case; else empty."""
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark or number sign; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: list[tuple[str, str, str]], part: int | None = None) -> Column:
    """The longest rule that fits the columns host and path, or its ``part``; null if none fits."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])) & F.col("path").startswith(rule[2])
        fitting.append(F.when(fits, F.lit(rule[1] + rule[2] if part is None else rule[part])))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _weights(column: pa.Array, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets and rows of all n-grams of a column, with marks at both ends."""
    data, offsets = text_bytes(column)
    codes = np.insert(data, np.repeat(offsets[:-1], 1), 1).astype(np.uint64)
    starts = offsets + np.arange(len(offsets))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    for size in LENGTHS:
        count = max(len(codes) - size + 1, 0)
        value = np.full(count, seed * 31 + size, dtype=np.uint64)
        for k in range(size):
            value = mix(value * STEP + codes[k : count + k])
        whole = owner[:count] == owner[size - 1 :][:count]
        yield (value[whole] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), owner[:count][whole]


def url_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets, rows and values of all n-grams; those of a host, and of a path, have length 1 together."""
    found = []
    for seed, column in ((1, hosts), (2, paths)):
        parts = list(_weights(column, seed))
        buckets, rows = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        found.append((buckets, rows, 1 / np.sqrt(np.bincount(rows, minlength=len(column)))[rows]))
    return tuple(np.concatenate([f[k] for f in found]) for k in range(3))


def fit_urls(labelled: DataFrame, most: int = TRAINING_URLS, rounds: int = 300, ridge: float = 1e-3) -> np.ndarray:
    """Weights of all buckets and, last, the intercept, from ``labelled`` (url, blocked)."""
    rows = labelled.filter("blocked is not null").select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked")
    found = rows.orderBy("host", "path", "blocked").limit(most).toArrow()
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    target = found["blocked"].to_numpy().astype(float)
    if not len(target):
        return weights
    buckets, owner, value = url_features(found["host"], found["path"])
    seen = np.full(len(weights), 1e-8)
    for _ in range(rounds):
        total = np.bincount(owner, weights[buckets] * value, len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-total)) - target
        slope = np.bincount(buckets, error[owner] * value, len(weights)) / len(target) + ridge * weights / len(target)
        slope[-1] = error.mean()
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and score.

    The longest fitting rule decides; otherwise a score of ``BLOCK_FROM`` or more blocks.
    A null URL, or one without ``://``, has an empty host and path.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            buckets, owner, value = url_features(batch["host"], batch["path"])
            total = np.bincount(owner, weights[buckets] * value, len(batch)) + weights[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-total)))], names=["page_id", "host", "path", "score"])

    kind = dict(pages.dtypes)["page_id"]
    scored = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).mapInArrow(
        run, f"page_id {kind}, host string, path string, score double")
    verdict = F.coalesce(rule_for(rules, 0), F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", rule_for(rules).alias("rule"), verdict.alias("verdict"), "score")


def page_url_verdicts(spark, root: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"), fit_urls(labelled_urls(spark)), RULES)
