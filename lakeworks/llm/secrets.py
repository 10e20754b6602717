"""Secret scanning with Spark SQL functions only: known patterns, and strings of high entropy.

Positions are counted in characters.  Splitting a text by a pattern gives the
stretches between matches; their lengths, with those of the matches, give the
position of every match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

#: Kind and pattern, in the order in which spans with the same start are listed.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
SHORTEST_VALUE = 6

#: Strings that may be keys: 20 or more characters with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes, narrowest first, with the entropy in bits per character from which a window counts as random.
CLASSES = [("[0-9a-fA-F]+", 3.0), ("[A-Za-z0-9]+", 3.7), (".+", 3.9)]
#: A part of a path: words, in capitals at the end at most, and a short number.
PATH_PART = r"(?:[A-Z]?[a-z]++)*+[A-Z]*+[0-9]{0,8}"
#: Strings that look random but are no secrets: UUIDs, dates and versions, paths, placeholders, alphabets, words joined by marks.
ALLOWED = [
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    rf"^(?=[^/]*/[^/]*/[^/]*/)[/_=+-]*+(?:{PATH_PART}(?:[/_=+-]++|$))++$",
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{6}|(.)\1{7}",
    r"(?i)0123456789|abcdefghij|1234567890",
    r"^(?:[A-Za-z]{2,}+|[0-9]{1,4}+)(?:[_=+-]++(?:[A-Za-z]{2,}+|[0-9]{1,4}+))++$",
]


def find(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs (start, end, value)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    ends = F.aggregate(
        F.arrays_zip(between.alias("gap"), matches.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"), (state["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"))))).alias("found")),
        lambda state: state["found"])
    return F.when(text.rlike(pattern), ends).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


#: Candidates hold no characters beyond these codes.
LOWEST, HIGHEST = ord("+"), ord("z")


def highest_entropy(value: Column, width: int = WINDOW) -> Column:
    """Shannon entropy of the most random window of ``width`` characters from ``+`` to ``z``.

    The window's entropy is log2(width) less the mean of log2(n) over its characters, n
    being how often each occurs.  The counts move along with the window: each step adds
    the character that enters and takes off the one that leaves, so the work grows with
    the length of the string.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    # the counts are a text with one character for each code, as Spark changes a text faster than an array
    none = "0"

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substr(counts, code, F.lit(1))) - ord(none)

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.overlay(counts, F.chr(count(counts, code) + (ord(none) + by)), code, 1)

    def moved(state: Column, at: Column, codes: Column, full: bool) -> Column:
        """Add the character at a place; take off the one that a full window leaves behind."""
        counts, enters = state["counts"], codes[at]
        now = state["now"] + weight(count(counts, enters) + 1) - weight(count(counts, enters))
        if not full:
            return F.struct(changed(counts, enters, 1).alias("counts"), now.alias("now"), F.lit(float("inf")).alias("least"))
        leaves = codes[at - width]
        now = F.when(enters == leaves, state["now"]).otherwise(now + weight(count(counts, leaves) - 1) - weight(count(counts, leaves)))
        both = F.when(enters == leaves, counts).otherwise(changed(changed(counts, enters, 1), leaves, -1))
        return F.struct(both.alias("counts"), now.alias("now"), F.least(state["least"], now).alias("least"))

    def windows(codes: Column) -> Column:
        start = F.struct(F.lit(none * (HIGHEST - LOWEST + 1)).alias("counts"), F.lit(0.0).alias("now"), F.lit(float("inf")).alias("least"))
        first = F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), start, lambda state, at: moved(state, at, codes, False))
        first = F.struct(first["counts"].alias("counts"), first["now"].alias("now"), first["now"].alias("least"))
        more = F.when(F.size(codes) > width, F.sequence(F.lit(width), F.size(codes) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(more, first, lambda state, at: moved(state, at, codes, True), lambda state: state["least"])

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - (LOWEST - 1))
    # as the only item of an array, the codes are taken once and not at every step
    return F.log2(F.lit(float(width))) - F.transform(F.array(codes), windows)[0] / width


def is_random(value: Column) -> Column:
    """Whether a candidate reaches the entropy of its character class and is on no allow-list."""
    needed = F.coalesce(*(F.when(value.rlike(f"^{kind}$"), F.lit(bits)) for kind, bits in CLASSES))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(highest_entropy(value) >= needed)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``secrets``: structs (start, rank, kind, end) in order of start, then kind.

    Kinds are assign, access, hex and entropy; a random string is reported only
    where no pattern matches.  A null text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("*", *(find(text, pattern).alias(f"_{kind}") for kind, pattern in PATTERNS.items()),
                        find(text, CANDIDATE).alias("_entropy"))

    def spans(kind: str, rank: int) -> Column:
        return F.transform(f"_{kind}", lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    found = found.withColumn("_assign", F.filter("_assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 1)) >= SHORTEST_VALUE))
    found = found.withColumn("_known", F.concat(*(spans(kind, rank) for rank, kind in enumerate(PATTERNS))))
    found = found.withColumn("_entropy", F.filter("_entropy", lambda x: ~F.exists(
        "_known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])) & is_random(x["value"])))
    secrets = F.array_sort(F.concat("_known", spans("entropy", len(PATTERNS))))
    return found.select(*docs.columns, secrets.alias("secrets"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; other texts stay as they are."""
    text = F.col("text")
    clean = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, x: F.when(x["end"] <= state["at"], state).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(state["out"], F.substr(text, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0))),
                     F.lit("["), x["kind"], F.lit("]")).alias("out"))),
        lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    # a column of the same name is put aside
    own = docs.withColumnRenamed("secrets", "_own_secrets") if "secrets" in docs.columns else docs
    found = scan(own).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")
    return found.withColumnRenamed("_own_secrets", "secrets")


def document_secrets(spark, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a checksum of those found by pattern."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda x: x["kind"] == kind)

    known = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return scan(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
