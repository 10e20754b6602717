import os
import re
import unicodedata

import pytest

from lakeworks.plans import transactions as tx
from tests.oracle import assert_same

CASES = [
    (tx.transaction_headers, tx.TRANSACTION_HEADERS_SQL),
    (tx.transaction_items, tx.TRANSACTION_ITEMS_SQL),
    (tx.transaction_customers, tx.TRANSACTION_CUSTOMERS_SQL),
    (tx.transaction_products, tx.TRANSACTION_PRODUCTS_SQL),
    (tx.transactions_to_csv, tx.TRANSACTIONS_TO_CSV_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def _py_clean(row):
    def strip(s):
        return None if s is None else re.sub(r"^\s+|\s+$", "", s)

    def title(s):
        if s is None:
            return None
        return "".join(p[0].upper() + p[1:].lower() if p[0].isalpha() else p
                       for p in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))

    cid, name, email, phone, address = row
    return (
        strip(cid), title(strip(name)), None if email is None else strip(email).lower(),
        None if phone is None else "".join(ch for ch in phone if unicodedata.category(ch) == "Nd"),
        None if address is None else re.sub(r"\s+", " ", strip(address)),
    )


def test_clean_customers_against_python(spark, odd):
    raw = tx.transaction_customers(spark, odd)
    expected = sorted((_py_clean(tuple(r)) for r in raw.collect()), key=str)
    got = sorted((tuple(r) for r in tx.clean_customers(raw).collect()), key=str)
    assert got == expected


def test_clean_customers_edge_rows(spark):
    # made-up customer record with tabs, no-break spaces and an extension
    rows = [(" c1\t", "  o'neil-smith ", " Ann@X.Org ", "(555) 123-4567 ext. 89", " 1  Main\n\tSt "),
            ("c2", None, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string, phone string, address string")
    got = {r.customer_id: tuple(r) for r in tx.clean_customers(df).collect()}
    assert got["c1"] == ("c1", "O'Neil-Smith", "ann@x.org", "555123456789", "1 Main St")
    assert got["c2"] == ("c2", None, None, None, None)


def test_csv_round_trip(spark, odd):
    from lakeworks.sources.sinks import write_csv

    headers = tx.transaction_headers(spark, odd)
    back = write_csv(headers, "shop_test", "headers")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, headers.collect()), key=str)
