"""Writing tables: versioned publishing, partition replacement and CSV export.

``publish`` writes a result into a fresh run folder and only then points the
catalog table at it, so readers never see a half-written or emptied table and a
failed run leaves the previous version in place.  Old run folders are left for
a retention policy to clear; nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import job_dir, run_id


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    """Escape a value for a single-quoted SQL string literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _ensure_database(spark: SparkSession, database: str) -> None:
    location = job_dir(spark, database, "_catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def _format_of(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Provider":
            return r[1]
    return ""


def publish(
    df: DataFrame,
    database: str,
    table: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``database.table`` and return the table.

    The data goes to ``<shared>/lakeworks/<database>/<table>/run-<id>``; once the
    write has committed, the catalog entry is switched to that folder.  A rerun
    replaces the table's content (never appends to it).
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, database, table)}/run-{run_id()}"
    opts = dict(options or {})
    writer = df.write.mode("errorifexists").format(fmt).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _ensure_database(spark, database)
    name = f"{_quote(database)}.{_quote(table)}"
    option_sql = ""
    if opts:
        option_sql = " OPTIONS (" + ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in opts.items()) + ")"
    schema_sql = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    if not partition_by and spark.catalog.tableExists(f"{database}.{table}"):
        current = spark.table(name)
        if current.schema.simpleString() == df.schema.simpleString() and _format_of(spark, name) == fmt:
            # same layout: repoint the existing entry in one catalog call
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    part_sql = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_sql}) USING {fmt}{option_sql}{part_sql} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def publish_partition(df: DataFrame, database: str, table: str, partition_col: str, values: list | None = None) -> DataFrame:
    """Replace only the partitions ``values`` of ``partition_col``; others stay untouched.

    Without ``values``, those present in ``df`` are replaced.  A named partition
    for which ``df`` has no rows becomes empty.

    Each partition value is written to a fresh folder, then that partition of
    the catalog table is pointed at it (added when new).  Readers see either
    the old or the new slice, never a partial one, and nothing is deleted.
    """
    spark = df.sparkSession
    base = job_dir(spark, database, table)
    _ensure_database(spark, database)
    name = f"{_quote(database)}.{_quote(table)}"
    data_cols = [c for c in df.columns if c != partition_col]
    if not spark.catalog.tableExists(f"{database}.{table}"):
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != partition_col)
        ptype = df.schema[partition_col].dataType.simpleString()
        spark.sql(
            f"CREATE TABLE {name} ({cols}, {_quote(partition_col)} {ptype}) USING parquet "
            f"PARTITIONED BY ({_quote(partition_col)}) LOCATION '{base}'"
        )
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    if values is None:
        # the distinct partition values of one slice: a handful of dates for a backfill
        values = [value for (value,) in df.select(partition_col).distinct().collect()]
    for value in values:
        spec = f"{partition_col}={value}"
        path = f"{base}/{spec}/run-{run_id()}"
        df.where(F.col(partition_col) == F.lit(value)).select(*data_cols).write.mode("errorifexists").parquet(path)
        clause = f"PARTITION ({_quote(partition_col)}='{value}')"
        if spec in existing:
            spark.sql(f"ALTER TABLE {name} {clause} SET LOCATION '{path}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {clause} LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def written(df: DataFrame, step: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that it is computed once."""
    spark = df.sparkSession
    path = f"{job_dir(spark, 'steps', step)}/run-{run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_table(spark: SparkSession, schema, database: str, table: str, partition_by: list[str]) -> None:
    """Start ``database.table`` anew: an empty table over a fresh folder, partitioned by ``partition_by``.

    Only the catalog entry is replaced; files of an earlier version stay where they are.
    """
    _ensure_database(spark, database)
    name = f"{_quote(database)}.{_quote(table)}"
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(_quote, partition_by))}) "
        f"LOCATION '{job_dir(spark, database, table)}/run-{run_id()}'"
    )


def grow_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Append ``df`` to a catalogued table, first declaring the columns that the table lacks.

    Rows written before a column was added read as null in it; their files are not rewritten.
    """
    spark = df.sparkSession
    name = f"{_quote(database)}.{_quote(table)}"
    known = set(spark.table(name).columns)
    added = [f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    target = spark.table(name)
    conform(df, target.schema).write.insertInto(f"{database}.{table}", overwrite=False)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def write_csv(df: DataFrame, database: str, table: str) -> DataFrame:
    """Publish ``df`` as CSV with a header; fields with commas, quotes or newlines are quoted.

    Nulls are written as ``\\N`` and empty strings as ``""``.  A text that begins with a
    backslash gets another one in front, so none can be taken for a null.  The frame
    returned reads the files back as they were; so does :func:`csv_table`.
    """
    options = {
        "header": "true",
        "nullValue": "\\N",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    marked = df.withColumns({c: F.when(_backslashed(c), F.concat(F.lit("\\"), F.col(_quote(c)))).otherwise(F.col(_quote(c))) for c in texts})
    publish(marked, database, table, fmt="csv", options=options)
    return csv_table(df.sparkSession, database, table)


def csv_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A table that :func:`write_csv` wrote, with its texts as they were."""
    df = spark.table(f"{_quote(database)}.{_quote(table)}")
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(_backslashed(c), F.expr(f"substring({_quote(c)}, 2)")).otherwise(F.col(_quote(c))) for c in texts})


def _backslashed(column: str) -> Column:
    return F.col(_quote(column)).startswith("\\")


def read_json_lines(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """JSON-lines files under ``path`` (nested folders included) with a declared schema.

    Returns ``(records, malformed)``: records that parsed, and the raw text of
    those that did not, set aside instead of failing the job.  The parsed lines are
    written to the shared folder once, so both come from one pass over the files.
    """
    from pyspark.sql import types as T

    corrupt = "_corrupt_record"
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType(), True)])
    raw = written(
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("recursiveFileLookup", "true")
        .json(path),
        "json_lines",
    )
    good = raw.where(F.col(corrupt).isNull()).drop(corrupt)
    bad = raw.where(F.col(corrupt).isNotNull()).select(corrupt)
    return good, bad


def read_raw_csv(spark: SparkSession, path: str, schema, null_token: str = "Null") -> DataFrame:
    """Headerless CSV with a byte-order mark, a null token and trailing blanks."""
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("nullValue", null_token)
        .option("ignoreTrailingWhiteSpace", "true")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    first = schema.fields[0]
    if first.dataType.typeName() == "string":
        df = df.withColumn(first.name, F.regexp_replace(F.col(first.name), r"^\x{FEFF}", ""))
    return df


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Files each holding one JSON array (or object) of nested documents; one row per document."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def stage_json(spark: SparkSession, path: str, schema, json_paths: list[str] | None = None) -> DataFrame:
    """Typed rows from JSON-lines text.

    Without ``json_paths`` fields map to the schema by name, case-insensitively
    (``auto``); with them, the i-th JSONPath feeds the i-th schema column.
    Values that do not convert become null.
    """
    text = spark.read.text(path)
    if json_paths is None:
        lower = {f.name.lower(): f for f in schema.fields}
        parsed = text.select(F.from_json("value", "map<string,string>").alias("m"))
        lowered = parsed.select(F.transform_keys("m", lambda k, v: F.lower(k)).alias("m"))
        return lowered.select(*[
            F.col("m")[name].try_cast(field.dataType).alias(field.name) for name, field in lower.items()
        ])
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSONPath per schema column is required")
    return text.select(*[
        F.get_json_object("value", p).try_cast(f.dataType).alias(f.name) for p, f in zip(json_paths, schema.fields)
    ])


def read_evolving(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a zone whose later files added columns: schemas are merged, old rows get nulls."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def external_table(spark: SparkSession, name: str, schema, location: str, fmt: str = "parquet",
                   partitioned_by: list[str] = ()) -> DataFrame:
    """Declare a typed table over existing files (schema on read); they are neither moved nor rewritten.

    With ``partitioned_by`` the folders ``<column>=<value>`` found now become partitions;
    :func:`find_partitions` adds those that arrive later.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{parts} LOCATION '{location}'")
    return find_partitions(spark, name) if partitioned_by else spark.table(name)


def find_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Make all partition folders under a table's location visible in it."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df``'s columns to a declared schema (names matched case-insensitively)."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) if f.name.lower() in by_lower
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
