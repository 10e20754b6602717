"""Employee-table profiling and cleaning.

The profiles describe any table; here they run on the HR export.  The
cleaning job de-duplicates, drops incomplete rows, repairs negative salaries
and distances, keeps full-time rows and unifies the paycheck labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import profile
from lakeworks.operators.cleaning import clean_table
from lakeworks.operators.relational import filter_contains
from lakeworks.operators.stats import order_grid
from lakeworks.functions.text import canonicalize
from lakeworks.sources.sinks import write_csv
from lakeworks.sources.tables import read_table

# Ordered paycheck rules: (substring matched in any case, canonical label).
PAYCHECK_RULES = [("mail", "Mail Check"), ("direct", "Direct Deposit")]
NON_NEGATIVE = ["DrivingCommuterDistance", "AnnualSalary"]


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_records")


def employee_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean the employee table and publish it as CSV with a header."""
    cleaned = clean_table(
        _employees(spark, root), NON_NEGATIVE, F.col("HoursWeekly") == 40, "PaycheckMethod", PAYCHECK_RULES
    )
    return write_csv(cleaned, "hr", "employee_clean")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: SQL type, rows, missing values (null or NaN), and rows with any missing value."""
    return profile.null_profile(_employees(spark, root))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, distinct rows and rows repeating an earlier identical row."""
    return profile.duplicate_count(_employees(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value of each text column (null included) with its row count."""
    return profile.distinct_values(_employees(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of every numeric column."""
    return profile.describe_numeric(_employees(spark, root))


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: first by code point) and its count."""
    return profile.describe_categorical(_employees(spark, root))


def negative_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows below zero and the smallest value of measures that cannot be negative."""
    return profile.negative_values(_employees(spark, root), ["DrivingCommuterDistance", "AnnualSalary", "Age"])


def mail_paid_employees(spark: SparkSession, root: str) -> DataFrame:
    """Records whose paycheck method mentions mail in any spelling; rows without a method are left out."""
    return filter_contains(_employees(spark, root), "PaycheckMethod", "mail")


def hours_outlier_chart(spark: SparkSession, root: str) -> DataFrame:
    """Weekly hours against the records' order by employee number, as counts in a hundred slices of the table."""
    return order_grid(_employees(spark, root), ["EmployeeNumber", "HoursWeekly"], "HoursWeekly", 100)


MAIL_PAID_EMPLOYEES_SQL = "SELECT * FROM employee_records WHERE PaycheckMethod ILIKE '%mail%'"
HOURS_OUTLIER_CHART_SQL = """
WITH placed AS (
  SELECT HoursWeekly, row_number() OVER (ORDER BY EmployeeNumber NULLS FIRST, HoursWeekly NULLS FIRST) - 1 AS place,
    count(*) OVER () AS n
  FROM employee_records)
SELECT (100 * place // n)::INTEGER AS slice, HoursWeekly, count(*)::BIGINT AS records FROM placed GROUP BY ALL
"""


def canonical_paycheck_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw paycheck label with its canonical form and row count."""
    counts = _employees(spark, root).groupBy(F.col("PaycheckMethod").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", canonicalize(F.col("raw"), PAYCHECK_RULES).alias("canonical"), "rows")


_CANON_SQL = """CASE WHEN lower(CASE WHEN lower({c}) LIKE '%mail%' THEN 'Mail Check' ELSE {c} END) LIKE '%direct%'
  THEN 'Direct Deposit' ELSE CASE WHEN lower({c}) LIKE '%mail%' THEN 'Mail Check' ELSE {c} END END"""

EMPLOYEE_CLEAN_SQL = f"""
SELECT EmployeeNumber, Age, Tenure, Turnover, HourlyRate, HoursWeekly, CompensationType,
  abs(AnnualSalary) AS AnnualSalary, abs(DrivingCommuterDistance) AS DrivingCommuterDistance, JobRoleArea,
  Gender, MaritalStatus, NumCompaniesPreviouslyWorked, AnnualProfessionalDevHrs,
  {_CANON_SQL.format(c="PaycheckMethod")} AS PaycheckMethod, TextMessageOptIn
FROM (SELECT DISTINCT * FROM employee_records) d
WHERE COLUMNS(*) IS NOT NULL AND HoursWeekly = 40
"""
CANONICAL_PAYCHECK_LABELS_SQL = f"""
SELECT PaycheckMethod AS raw, {_CANON_SQL.format(c="PaycheckMethod")} AS canonical, count(*)::BIGINT AS rows
FROM employee_records GROUP BY PaycheckMethod
"""
DUPLICATE_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records))::BIGINT AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records)) AS duplicates
FROM employee_records
"""
_TEXT_COLS = ["Turnover", "CompensationType", "JobRoleArea", "Gender", "MaritalStatus", "PaycheckMethod", "TextMessageOptIn"]
DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n FROM employee_records GROUP BY {c}"
    for c in _TEXT_COLS
)
DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, count(DISTINCT {c})::BIGINT AS unique,
  (SELECT {c} FROM employee_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM employee_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)::BIGINT AS freq
FROM employee_records"""
    for c in _TEXT_COLS
)
_NUM_COLS = ["EmployeeNumber", "Age", "Tenure", "HourlyRate", "HoursWeekly", "AnnualSalary", "DrivingCommuterDistance",
             "NumCompaniesPreviouslyWorked", "AnnualProfessionalDevHrs"]
DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN lower({c}::VARCHAR) LIKE '%nan%' THEN NULL ELSE {c}::DOUBLE END AS v FROM employee_records) t"""
    for c in _NUM_COLS
)
NEGATIVE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0)::BIGINT AS negatives, min({c})::DOUBLE AS min_value FROM employee_records"
    for c in ["DrivingCommuterDistance", "AnnualSalary", "Age"]
)
_ALL_COLS = ["EmployeeNumber", "Age", "Tenure", "Turnover", "HourlyRate", "HoursWeekly", "CompensationType",
             "AnnualSalary", "DrivingCommuterDistance", "JobRoleArea", "Gender", "MaritalStatus",
             "NumCompaniesPreviouslyWorked", "AnnualProfessionalDevHrs", "PaycheckMethod", "TextMessageOptIn"]
_TYPES = {"EmployeeNumber": "bigint", "Age": "int", "Tenure": "int", "HourlyRate": "double", "HoursWeekly": "int",
          "AnnualSalary": "double", "DrivingCommuterDistance": "double", "NumCompaniesPreviouslyWorked": "int",
          "AnnualProfessionalDevHrs": "int"}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR lower({c}::VARCHAR) LIKE '%nan%')" if _TYPES.get(c) == "double" else f"({c} IS NULL)"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {_missing_sql(c)})::BIGINT AS nulls,
  count(*) FILTER (WHERE {' OR '.join(_missing_sql(x) for x in _ALL_COLS)})::BIGINT AS rows_with_missing
FROM employee_records"""
    for c in _ALL_COLS
)
