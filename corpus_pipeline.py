"""From raw documents to packed training sequences.

Each stage takes all rows that the one before it kept.  ``run`` writes the rows
of every stage as Parquet to the shared folder and reads them back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import decontaminate, jaccard, language, packing, secrets
from lakeworks.session import job_dir, run_id
from lakeworks.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a known language.

    Texts without a letter go, and texts that read like none of the corpus's labelled languages.
    """
    model = language.fit_languages(docs)
    found = language.identify_languages(docs, model, [*COLUMNS])
    return found.filter("familiar").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id."""
    groups = jaccard.similar_components(docs)
    copies = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secrets.redact(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into training sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret redaction", without_secrets),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
