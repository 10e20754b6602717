"""Rule-based quality filter: surface counts and per-language perplexity bands.

The perplexity comes from a Kneser-Ney model (see ``lm``) whose tokens are pieces of words,
three characters long, of any script.  Each piece is judged after the one before it, also
across words.  Pieces repeat far more than words do, so the counts of a large corpus stay
small, though none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.figures import HEAD, count_figures
from lakeworks.llm.lm import END, NgramModel, NgramScorer, fit_ngrams
from lakeworks.llm.words import SPACE, Words, byte_range_hashes, slices, text_bytes
from lakeworks.session import job_dir, run_id
from lakeworks.sources.tables import read_table

#: How far a text may lie above the middle half of its language's log perplexities, in widths of that half.
BAND_WIDTH = 3.0
#: The same at least, in log10 perplexity a piece, as texts of one style hardly differ.
LEAST_REACH = 0.3
#: Below this share of the lower quartile a text is boilerplate that repeats the commonest pieces.
LEAST_SHARE = 0.4
#: A text of this many pieces counts half by its own perplexity, half by its language's median.
STEADY_PIECES = 40

#: Characters in a piece of a word; its last piece may be shorter.
PIECE = 3
#: Sets the first piece of a word apart from the same characters inside a word.
FIRST = np.uint64(0x3C6E_F372_FE94_F82B)


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pieces of all words, with A to Z in lower case and an end mark after each row; and where rows start."""
    words = Words(data, offsets)
    characters = np.flatnonzero(HEAD[data] & ~SPACE[data])
    first = np.searchsorted(characters, words.starts)
    sizes = np.diff(np.append(first, len(characters)))
    place = np.arange(len(characters)) - np.repeat(first, sizes)
    begins = place % PIECE == 0
    starts = characters[begins]
    ends = np.minimum(np.append(starts[1:], len(data)), np.repeat(words.ends, sizes)[begins])
    hashes = byte_range_hashes(data, starts, ends, lower=True) ^ np.where(place[begins] == 0, FIRST, np.uint64(0))
    rows = np.searchsorted(starts, offsets)
    return np.insert(hashes, rows[1:], END), rows + np.arange(len(rows))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): surface counts and log10 perplexity per piece of a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = NgramScorer(model)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in slices(offsets):
                part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                figures = count_figures(part, own)
                scores = scorer.score(part, own)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:last], batch["lang"][first:last], *(pa.array(figures[k], pa.int64()) for k in COUNTS),
                    pa.array(scores["n_tokens"]), pa.array(-scores["score"] / scores["n_tokens"]),
                ], names=["doc_id", "lang", *COUNTS, "n_tokens", "perplexity"])

    kinds = dict(docs.select("doc_id", "lang").dtypes)
    return docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, " + ", ".join(f"{k} long" for k in COUNTS) + ", n_tokens long, perplexity double")


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): surface counts, log10 perplexity, base_failed and kept.

    base_failed: fewer than ten words, or more than a fifth of the words in
    repeated five-word windows.  A text that passes is kept while its perplexity
    lies in the band of its language.  The band reaches
    ``BAND_WIDTH`` interquartile ranges, and ``LEAST_REACH`` at least, above the upper
    quartile of all texts of the language that pass, and down to ``LEAST_SHARE`` of the
    lower one; short texts are drawn towards the median, as their
    perplexity varies by chance.  Rows without a language share one band.
    A null text counts as empty and fails.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "rules", run_id())
    measure(docs, fit_ngrams(docs, 2, word_pieces)).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).write.parquet(f"{folder}/measured")
    rows = spark.read.parquet(f"{folder}/measured").withColumn("lang", F.coalesce("lang", F.lit("")))
    bands = rows.filter("not base_failed").groupBy("lang").agg(
        F.percentile_approx("perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
    # written first, so that the join is planned by their true size
    bands.write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    own = F.col("n_tokens") / (F.col("n_tokens") + STEADY_PIECES)
    steady = F.col("q")[1] + own * (F.col("perplexity") - F.col("q")[1])
    reach = F.greatest(BAND_WIDTH * (F.col("q")[2] - F.col("q")[0]), F.lit(LEAST_REACH))
    inside = steady.between(LEAST_SHARE * F.col("q")[0], F.col("q")[2] + reach)
    return rows.join(bands, "lang", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), "perplexity")


def document_rules(spark, root: str) -> DataFrame:
    """The rule verdict on every document."""
    return judge(read_table(spark, root, "documents"))
