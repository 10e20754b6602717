"""Data-quality checks and schema-constraint reports.

Checks are scalar queries compared with an expected value.  All checks of a
run are evaluated as one Spark job (their one-row results are unioned), the
report is returned whole, and only then does a failing run raise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised after reporting when a check fails or no check was given."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


@dataclass(frozen=True)
class Check:
    """A named scalar query: its first column of its first row must equal ``expected``."""

    name: str
    query: DataFrame
    expected: int = 0


def run_checks(
    spark: SparkSession, checks: list[Check], raise_on_failure: bool = True, fail_fast: bool = False
) -> DataFrame:
    """Evaluate every check and return the report ``(check_name, actual, expected, passed)``.

    A check whose query yields no row fails with a null result.  An empty list
    of checks is itself a failure.  With ``raise_on_failure`` the report is
    built first and a :class:`DataQualityError` carrying it is raised after.
    With ``fail_fast`` checks run one at a time and the first failure raises.
    """
    if not checks:
        raise DataQualityError("no data-quality checks were given")
    if fail_fast:
        done = []
        for c in checks:
            first = c.query.limit(1).collect()
            actual = None if not first or first[0][0] is None else int(first[0][0])
            done.append((c.name, actual, c.expected, actual is not None and actual == c.expected))
            if not done[-1][3]:
                raise DataQualityError(f"data-quality check failed: {c.name}", done)
        return spark.createDataFrame(done, "check_name string, actual bigint, expected bigint, passed boolean")
    parts = [
        c.query.limit(1).select(F.lit(c.name).alias("check_name"), F.col(c.query.columns[0]).cast("bigint").alias("actual"))
        for c in checks
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {r.check_name: r.actual for r in union.collect()}
    rows = []
    for c in checks:
        actual = found.get(c.name)
        rows.append((c.name, actual, c.expected, actual is not None and actual == c.expected))
    report = spark.createDataFrame(rows, "check_name string, actual bigint, expected bigint, passed boolean")
    failed = [r[0] for r in rows if not r[3]]
    if failed and raise_on_failure:
        raise DataQualityError("data-quality checks failed: " + ", ".join(failed), rows)
    return report


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One-row query: how many rows of ``df`` have ``column`` null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("n"))


def constraint_violations(
    table_name: str,
    df: DataFrame,
    primary_key: list[str] = (),
    not_null: list[str] = (),
    max_length: dict[str, int] | None = None,
) -> DataFrame:
    """Count violations of key, not-null and UTF-8 byte-length rules in one pass over ``df``.

    Primary key: rows minus distinct non-null values.  Not null: null rows.
    Max length: values longer than the limit in bytes.  Returns
    ``(table_name, column_name, rule, violations)``, zero counts included.
    """
    max_length = max_length or {}
    aggs, labels = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(primary_key):
        aggs.append(F.count_distinct(F.col(c)).alias(f"_pk{i}"))
        labels.append((c, "primary_key", F.col("_rows") - F.col(f"_pk{i}")))
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
        labels.append((c, "not_null", F.col(f"_nn{i}")))
    for i, (c, limit) in enumerate(max_length.items()):
        aggs.append(F.count_if(F.octet_length(F.col(c)) > limit).alias(f"_ml{i}"))
        labels.append((c, "max_length", F.col(f"_ml{i}")))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), value.cast("bigint").alias("violations"))
            for col, rule, value in labels
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.rule", "r.violations"
    )
