import itertools
import os
from fractions import Fraction

import pytest

from lakeworks.operators import baskets as mining
from lakeworks.plans import baskets as bk
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(bk.order_baskets, bk.ORDER_BASKETS_SQL), (bk.region_dimension, bk.REGION_DIMENSION_SQL)],
                         ids=["order_baskets", "region_dimension"])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def _brute(baskets, pct):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    frequent = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            if size > 1 and any(sub not in frequent for sub in itertools.combinations(combo, size - 1)):
                continue
            count = sum(1 for b in baskets if set(combo) <= b)
            if count * 100 >= pct * n:
                frequent[combo] = count
                found = True
        if not found:
            break
    rules = {}
    for s, cs in frequent.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                b = tuple(x for x in s if x not in a)
                ca, cb = frequent[a], frequent[b]
                if cs * n >= ca * cb:
                    rules[(a, b)] = (Fraction(cs, n), Fraction(cs, ca), Fraction(cs * n, ca * cb))
    return n, frequent, rules


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_itemsets_and_rules_against_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    baskets = [set(r.items) for r in bk.order_baskets(spark, root).collect()]
    n, frequent, rules = _brute(baskets, bk.MIN_SUPPORT_PCT)
    got_sets = {tuple(r["items"]): r.support for r in bk.frequent_itemsets(spark, root).collect()}
    assert set(got_sets) == set(frequent)
    for k, v in got_sets.items():
        assert abs(v - frequent[k] / n) < 1e-12
    got_rules = {(tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence, r.lift)
                 for r in bk.association_rules(spark, root).collect()}
    assert set(got_rules) == set(rules)
    for k, (s, c, l) in got_rules.items():
        assert abs(s - float(rules[k][0])) < 1e-12 and abs(c - float(rules[k][1])) < 1e-12 and abs(l - float(rules[k][2])) < 1e-9
    wanted = {}
    for order, items in ((r.OrderID, set(r["items"])) for r in bk.order_baskets(spark, root).collect()):
        for (a, b), (_, confidence, _) in rules.items():
            if len(b) == 1 and set(a) <= items and b[0] not in items:
                wanted[order, b[0]] = max(wanted.get((order, b[0]), 0), confidence)
    found = {(r.OrderID, r["product"]): r.confidence for r in bk.basket_recommendations(spark, root).collect()}
    assert set(found) == set(wanted) and all(abs(found[k] - float(wanted[k])) < 1e-12 for k in found)
    summary = bk.market_basket_job(spark, root).collect()[0]
    assert (summary.orders, summary.itemsets, summary.rules) == (n, len(frequent), len(rules))
    assert summary.empty_baskets == sum(1 for b in baskets if not b)


def test_support_exactly_at_threshold(spark):
    # 100 baskets: {a,b} in exactly 9 of them, c in 8
    rows = [(f"o{i}", ["a", "b"]) for i in range(9)] + [(f"p{i}", ["c"]) for i in range(8)] + [(f"q{i}", []) for i in range(83)]
    df = spark.createDataFrame(rows, "OrderID string, items array<string>")
    sets, n = mining.frequent_itemsets(df, 9)
    got = {tuple(r["items"]) for r in sets.collect()}
    assert n == 100 and got == {("a",), ("b",), ("a", "b")}


def test_net_quantities_and_empty_baskets(spark):
    rows = [("o1", "x", 2), ("o1", "x", -2), ("o1", "y", 1), ("o2", "x", -1), ("o2", "x", 0)]
    df = spark.createDataFrame(rows, "OrderID string, ProductName string, Quantity int")
    got = {r.OrderID: list(r["items"]) for r in mining.build_baskets(df, "OrderID", "ProductName", "Quantity").collect()}
    assert got == {"o1": ["y"], "o2": []}


def test_order_encoding(spark, odd):
    enc = bk.order_encoding(spark, odd)
    assert "Region" not in enc.columns and any(c.startswith("Region_") for c in enc.columns)
    codes = {r.OrderPriority for r in enc.select("OrderPriority").distinct().collect()}
    assert codes <= {0, 1, 2, None}
