"""Plan and partitioning invariants: no row-at-a-time Python, answers independent of partitioning."""


import pytest
from pyspark.sql import functions as F

from lakeworks.operators.baskets import build_baskets
from lakeworks.operators.sessions import events_between_markers
from lakeworks.plans import clickstream, employees, finance, lakehouse, transactions
from lakeworks.sources.tables import read_table

LAZY_QUERIES = [
    clickstream.hourly_plays, clickstream.downgrade_phase, clickstream.plays_between_home_visits,
    clickstream.normalized_song_titles, lakehouse.connected_sensor_rows, lakehouse.reduced_sensor_rows,
    transactions.transaction_products, transactions.clean_transaction_customers, employees.null_profile,
    finance.debt_to_income_ratio,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_row_at_a_time_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_answers_survive_repartitioning(spark, odd):
    customers = read_table(spark, odd, "customer_landing")
    assert _rows(lakehouse.trusted_customers(customers)) == _rows(lakehouse.trusted_customers(customers.repartition(7, "phone")))
    lines = read_table(spark, odd, "order_lines")
    a = build_baskets(lines, "OrderID", "ProductName", "Quantity")
    b = build_baskets(lines.repartition(5), "OrderID", "ProductName", "Quantity")
    assert _rows(a) == _rows(b)
    log = read_table(spark, odd, "play_log")
    args = ("userId", "ts", F.col("page") == "NextSong", F.col("page") == "Home")
    assert _rows(events_between_markers(log, *args)) == _rows(events_between_markers(log.repartition(3), *args))
