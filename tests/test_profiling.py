import os

import pytest

from lakeworks.operators import profile
from lakeworks.plans import employees as em
from lakeworks.plans import finance as fi
from tests.oracle import assert_same

CASES = [
    (em.employee_clean, em.EMPLOYEE_CLEAN_SQL),
    (em.canonical_paycheck_labels, em.CANONICAL_PAYCHECK_LABELS_SQL),
    (em.duplicate_count, em.DUPLICATE_COUNT_SQL),
    (em.distinct_values, em.DISTINCT_VALUES_SQL),
    (em.describe_categorical, em.DESCRIBE_CATEGORICAL_SQL),
    (em.describe_numeric, em.DESCRIBE_NUMERIC_SQL),
    (em.negative_values, em.NEGATIVE_VALUES_SQL),
    (em.null_profile, em.NULL_PROFILE_SQL),
    (em.mail_paid_employees, em.MAIL_PAID_EMPLOYEES_SQL),
    (em.hours_outlier_chart, em.HOURS_OUTLIER_CHART_SQL),
    (fi.state_finance_stats, fi.STATE_FINANCE_STATS_SQL),
    (fi.negative_debt_to_equity, fi.NEGATIVE_DEBT_TO_EQUITY_SQL),
    (fi.debt_to_income_ratio, fi.DEBT_TO_INCOME_RATIO_SQL),
    (fi.state_revenue_ranking, fi.STATE_REVENUE_RANKING_SQL),
    (fi.businesses_per_state, fi.BUSINESSES_PER_STATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def test_paycheck_rules_order(spark):
    from pyspark.sql import functions as F

    from lakeworks.functions.text import canonicalize

    # made-up label variants
    df = spark.createDataFrame([("Direct Mail Deposit",), ("DIRECT deposit",), ("mailed check",), ("Cash",), (None,)], "p string")
    got = [r[0] for r in df.select(canonicalize(F.col("p"), em.PAYCHECK_RULES)).collect()]
    assert got == ["Mail Check", "Direct Deposit", "Mail Check", "Cash", None]


def test_profiles_on_small_rows(spark):
    rows = [(1, 2.0, "a"), (1, 2.0, "a"), (None, float("nan"), None), (3, 4.0, "b")]
    df = spark.createDataFrame(rows, "i int, d double, s string")
    nulls = {r.column_name: (r.nulls, r.rows_with_missing) for r in profile.null_profile(df).collect()}
    assert nulls == {"i": (1, 1), "d": (1, 1), "s": (1, 1)}
    dup = profile.duplicate_count(df).collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.duplicates) == (4, 3, 1)
    desc = {r.column_name: r for r in profile.describe_numeric(df).collect()}
    assert desc["d"]["count"] == 3 and desc["d"].median == 2.0 and desc["i"].q3 == 2.0
    cat = profile.describe_categorical(df.select("s")).collect()[0]
    assert (cat["count"], cat.unique, cat.top, cat.freq) == (3, 2, "a", 2)
