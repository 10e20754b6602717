"""Incremental landing-to-trusted ingestion with exactly-once file output.

The landing folder is read as a file stream: each micro-batch takes only
files not seen before, filters them against the static trusted-customer table
(a stream-static semi-join) and appends to the trusted zone.  The file sink's
commit log and the checkpoint make the output exactly-once across stops and
restarts: a restart resumes after the last committed batch and a run with no
new files adds nothing.  Late rows are ordinary rows here -- nothing is
dropped for its timestamp.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.dedupe import keep_one_per_key
from lakeworks.plans.lakehouse import CUSTOMER_COLUMNS, FEEDS, READING_COLUMNS, trusted_customers
from lakeworks.session import job_dir, run_id
from lakeworks.sources.landing import parse_records
from lakeworks.sources.sinks import publish
from lakeworks.sources.tables import ACCELEROMETER_LANDING, CUSTOMER_LANDING, LANDING_LINES, read_table, table_path


def _new_files(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _append_all(stream: DataFrame, output_dir: str, partition_by: list[str] = ()) -> None:
    """Run the stream until all present files are processed; the sink's log makes each batch count once."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .outputMode("append")
        .partitionBy(*partition_by)
        .trigger(availableNow=True)
        .start(f"{output_dir}/data")
    )
    query.awaitTermination()


def _matching(path: str) -> str:
    """A pattern for exactly ``path``: it may match one file or a folder, where a plain path must be a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def _progress_dir(spark: SparkSession, root: str, job: str) -> str:
    """Where ``job`` keeps its output and progress for the landing location ``root``."""
    return job_dir(spark, "lakehouse", job, hashlib.md5(root.rstrip("/").encode()).hexdigest()[:16])


def stream_trusted_readings(
    spark: SparkSession,
    landing_dir: str,
    trusted: DataFrame,
    output_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landing file not yet processed, then return the whole trusted output.

    ``landing_dir`` may be a folder, a single file or a pattern.  A file counts as
    new by its path, however old its date is.
    ``output_dir`` holds the data (``data``) and the stream's checkpoint
    (``checkpoint``); keep it for the next run so progress carries over.
    """
    readings = _new_files(spark, landing_dir, ACCELEROMETER_LANDING, max_files_per_trigger)
    emails = trusted.select(F.col("email").alias("user"))
    filtered = readings.join(emails, on="user", how="left_semi").select(*READING_COLUMNS)
    _append_all(filtered, output_dir)
    return spark.read.schema(ACCELEROMETER_LANDING).parquet(f"{output_dir}/data")


def incremental_accelerometer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Stream the accelerometer landing table of ``root`` into its trusted zone.

    The output folder is derived from the landing location, so each landing
    source keeps its own progress and reruns continue where they stopped.
    """
    trusted = publish(trusted_customers(read_table(spark, root, "customer_landing")), "lakehouse", "customer_trusted")
    output = _progress_dir(spark, root, "accelerometer_trusted_stream")
    return stream_trusted_readings(spark, _matching(table_path(root, "accelerometer_landing")), trusted, output)


def ingest_reading_lines(
    spark: SparkSession, landing_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse every landing file of raw reading lines not yet processed; return all ``(readings, rejected)``.

    Good and rejected lines of a batch are committed together, in folders of
    their own, so a restart neither loses nor repeats either kind.
    """
    lines = _new_files(spark, landing_dir, LANDING_LINES, max_files_per_trigger)
    parsed = parse_records(lines, ACCELEROMETER_LANDING, FEEDS["accelerometer"][1])
    _append_all(parsed.withColumn("rejected", F.col("reason").isNotNull()), output_dir, ["rejected"])
    schema = T.StructType([*parsed.schema.fields, T.StructField("rejected", T.BooleanType())])
    loaded = spark.read.schema(schema).parquet(f"{output_dir}/data")
    return (
        loaded.where(~F.col("rejected")).select(*READING_COLUMNS, "file_name"),
        loaded.where(F.col("rejected")).select("file_name", "line", "reason"),
    )


def accelerometer_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw accelerometer lines of ``root`` into the typed landing zone, each file exactly once."""
    landing = _matching(table_path(root, "accelerometer_landing_lines"))
    readings, _ = ingest_reading_lines(spark, landing, _progress_dir(spark, root, "accelerometer_landing_stream"))
    return readings


def latest_registrations(customers: DataFrame) -> DataFrame:
    """The latest registration of each email; of equals the one with the greater values, column by column."""
    return keep_one_per_key(customers.select(*CUSTOMER_COLUMNS), ["email"], ["registrationDate"], ascending=False)


def update_customers(
    spark: SparkSession, landing_dir: str, start: DataFrame, output_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge every landing file of raw customer lines not yet processed into the stored customers.

    Returns all ``(customers, rejected)``.  ``start`` is the content before the first file.
    Each batch writes a whole new version of the table beside its rejected lines, then notes
    it in a log, which a restart reads.  The latest registration wins in whatever order the
    files come, so a batch that is run again after a failure changes nothing.
    """
    def note(batch: int, path: str) -> None:
        spark.createDataFrame([(batch, path)], "batch long, path string").coalesce(1).write.mode("append").parquet(f"{output_dir}/log")

    def log() -> DataFrame:
        return spark.read.schema("batch long, path string").parquet(f"{output_dir}/log")

    def current() -> DataFrame:
        path = log().agg(F.max_by("path", "batch")).first()[0]
        return spark.read.schema(CUSTOMER_LANDING).parquet(f"{path}/customers")

    def merge(parsed: DataFrame, batch: int) -> None:
        path = f"{output_dir}/versions/{batch}-{run_id()}"
        parsed.write.parquet(f"{path}/parsed")
        parsed = spark.read.schema(parsed.schema).parquet(f"{path}/parsed")
        records = parsed.where(F.col("reason").isNull()).select(*CUSTOMER_COLUMNS)
        latest_registrations(current().unionByName(records)).write.parquet(f"{path}/customers")
        note(batch, path)

    try:
        log().head()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        first = f"{output_dir}/versions/start-{run_id()}"
        latest_registrations(start).write.parquet(f"{first}/customers")
        note(-1, first)
    lines = _new_files(spark, landing_dir, LANDING_LINES, max_files_per_trigger)
    parsed = parse_records(lines, CUSTOMER_LANDING, FEEDS["customer"][1])
    parsed.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    # of a batch that ran twice, the last version counts
    batches = log().where("batch >= 0").groupBy("batch").agg(F.max("path").alias("path")).collect()
    folders = [f"{row.path}/parsed" for row in batches]
    every = spark.read.schema(parsed.schema).parquet(*folders) if folders else spark.createDataFrame([], parsed.schema)
    return current(), every.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer: the landed customers, updated by the stream of later registration lines."""
    landing = _matching(table_path(root, "customer_landing_lines"))
    start = read_table(spark, root, "customer_landing")
    return update_customers(spark, landing, start, _progress_dir(spark, root, "current_customers"))[0]
