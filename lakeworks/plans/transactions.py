"""Nested web-shop transactions flattened into four cleaned tables.

Each document holds a customer struct and a shopping cart array.  Headers
lift the customer id out; items explode the cart with their position;
customers and products keep their first occurrence (smallest transaction id,
then cart position), picked by an aggregation so that a frequent customer or
product combines map-side instead of sorting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import collapse_ws, digits_only, strip_ws, title_case
from lakeworks.operators.relational import row_counts
from lakeworks.sources.sinks import read_json_documents, write_csv
from lakeworks.sources.tables import SHOP_TRANSACTIONS, read_table

CUSTOMER_FIELDS = ["name", "email", "phone", "address"]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_transactions")


def headers(docs: DataFrame) -> DataFrame:
    """One header row per document: id, customer id, date, shipping method and total, unchanged."""
    return docs.select(
        "transaction_id", F.col("customer.customer_id").alias("customer_id"), "transaction_date",
        "shipping_method", "total_amount",
    )


def cart_elements(docs: DataFrame) -> DataFrame:
    """One row per cart element with its 1-based position; empty and null carts give none."""
    return docs.select("transaction_id", F.posexplode("shopping_cart").alias("_pos", "item")).select(
        "transaction_id", (F.col("_pos") + 1).cast("int").alias("position"), "item"
    )


def items(docs: DataFrame) -> DataFrame:
    """One row per cart element with its position, product id, quantity and price."""
    return cart_elements(docs).select(
        "transaction_id", "position", "item.product_id", "item.quantity", "item.price"
    )


def customers(docs: DataFrame) -> DataFrame:
    """Customer attributes from each id's first document (smallest transaction id), taken together."""
    first = F.min(F.struct(F.col("transaction_id"), F.struct(*[F.col(f"customer.{f}") for f in CUSTOMER_FIELDS]).alias("c")))
    return (
        docs.where(F.col("customer.customer_id").isNotNull())
        .groupBy(F.col("customer.customer_id").alias("customer_id"))
        .agg(first.alias("_first"))
        .select("customer_id", *[F.col(f"_first.c.{f}").alias(f) for f in CUSTOMER_FIELDS])
    )


def vendor_of(item: str = "item"):
    """The vendor under the misspelt key ``vendor: `` or else ``vendor``, default empty, stripped."""
    return strip_ws(F.coalesce(F.col(f"{item}.`vendor: `"), F.col(f"{item}.vendor"), F.lit("")))


def products(docs: DataFrame) -> DataFrame:
    """Product attributes from each id's first cart element (transaction id, then position)."""
    elements = cart_elements(docs).where(F.col("item.product_id").isNotNull())
    attrs = F.struct(vendor_of().alias("vendor"), F.col("item.product_category").alias("product_category"),
                     F.col("item.product_name").alias("product_name"))
    first = F.min(F.struct("transaction_id", "position", attrs.alias("p")))
    return (
        elements.groupBy(F.col("item.product_id").alias("product_id"))
        .agg(first.alias("_first"))
        .select("product_id", "_first.p.vendor", "_first.p.product_category", "_first.p.product_name")
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trimmed title-case names, trimmed lower-case emails, digit-only phones, single-spaced addresses."""
    return raw.select(
        strip_ws(F.col("customer_id")).alias("customer_id"),
        title_case(strip_ws(F.col("name"))).alias("name"),
        F.lower(strip_ws(F.col("email"))).alias("email"),
        digits_only(F.col("phone")).alias("phone"),
        collapse_ws(F.col("address")).alias("address"),
    )


def transaction_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header row per transaction document with its customer id lifted out."""
    return headers(_documents(spark, root))


def transaction_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per cart element with its 1-based position; empty or null carts give none."""
    return items(_documents(spark, root))


def transaction_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer attributes taken together from each customer id's first document (smallest transaction id)."""
    return customers(_documents(spark, root))


def transaction_products(spark: SparkSession, root: str) -> DataFrame:
    """Product attributes from each product id's first cart element, vendor read under either key."""
    return products(_documents(spark, root))


def clean_transaction_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table standardized: title-case names, lower-case emails, digit-only phones, single-spaced addresses."""
    return clean_customers(customers(_documents(spark, root)))


def transactions_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the four tables as CSV folders (header, quoted where needed) and report row counts."""
    counts = row_counts(csv_tables(_documents(spark, root)), "table_name").collect()
    return spark.createDataFrame([tuple(r) for r in counts], "table_name string, row_count bigint")


def csv_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """Write the four flat tables of the documents as CSV; the frames returned read those files back, typed."""
    tables = {
        "transactions": headers(docs),
        "transaction_items": items(docs),
        "customers": clean_customers(customers(docs)),
        "products": products(docs),
    }
    return {name: write_csv(df, "shop", name) for name, df in tables.items()}


def sales_lines(spark: SparkSession, documents_dir: str) -> DataFrame:
    """One sales line per purchased item, from files that each hold one JSON array of shop documents.

    The documents are flattened into the four CSV tables first and joined from
    there.  An item without customer or product keeps its row with nulls; customer
    ids that differ only in outer white space share the name that sorts first.
    """
    tables = csv_tables(read_json_documents(spark, documents_dir, SHOP_TRANSACTIONS))
    names = tables["customers"].groupBy(F.col("customer_id").alias("_id")).agg(F.min("name").alias("customer_name"))
    sold = tables["transaction_items"].join(
        tables["transactions"].select("transaction_id", "transaction_date", "customer_id"), "transaction_id", "left"
    )
    named = sold.join(names, strip_ws(F.col("customer_id")) == F.col("_id"), "left")
    return named.join(tables["products"], "product_id", "left").select(
        "transaction_id", "position", "transaction_date", "customer_id", "customer_name", "product_id", "vendor",
        "product_category", "product_name", "quantity", "price", (F.col("quantity") * F.col("price")).alias("amount"),
    )


TRANSACTION_HEADERS_SQL = """
SELECT transaction_id, customer.customer_id AS customer_id, transaction_date, shipping_method, total_amount
FROM shop_transactions
"""
_ELEMENTS = """
SELECT transaction_id, i::INTEGER AS position, shopping_cart[i] AS item
FROM (SELECT transaction_id, shopping_cart, unnest(generate_series(1, len(shopping_cart))) AS i
      FROM shop_transactions WHERE len(shopping_cart) > 0) t
"""
TRANSACTION_ITEMS_SQL = f"""
SELECT transaction_id, position, item.product_id AS product_id, item.quantity AS quantity, item.price AS price
FROM ({_ELEMENTS}) e
"""
TRANSACTION_CUSTOMERS_SQL = """
WITH c AS MATERIALIZED (
  SELECT transaction_id, customer.customer_id AS customer_id, customer.name AS name, customer.email AS email,
    customer.phone AS phone, customer.address AS address FROM shop_transactions
)
SELECT customer_id, name, email, phone, address FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id) AS rn
  FROM c WHERE customer_id IS NOT NULL) t WHERE rn = 1
"""
_RE2_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TRANSACTION_PRODUCTS_SQL = f"""
SELECT product_id, vendor, product_category, product_name FROM (
  SELECT item.product_id AS product_id,
    regexp_replace(coalesce(item."vendor: ", item.vendor, ''), '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS vendor,
    item.product_category AS product_category, item.product_name AS product_name,
    row_number() OVER (PARTITION BY item.product_id ORDER BY transaction_id, position) AS rn
  FROM ({_ELEMENTS}) e WHERE item.product_id IS NOT NULL) t WHERE rn = 1
"""
TRANSACTIONS_TO_CSV_SQL = f"""
SELECT 'transactions' AS table_name, count(*)::BIGINT AS row_count FROM shop_transactions
UNION ALL SELECT 'transaction_items', count(*) FROM ({_ELEMENTS}) e
UNION ALL SELECT 'customers', count(DISTINCT customer.customer_id) FROM shop_transactions
UNION ALL SELECT 'products', count(DISTINCT item.product_id) FROM ({_ELEMENTS}) e
"""
SHOP_SALES_LINES_SQL = f"""
WITH names AS (
  SELECT regexp_replace(customer_id, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') AS id,
    min(regexp_replace(name, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g')) AS name
  FROM ({TRANSACTION_CUSTOMERS_SQL}) c GROUP BY 1)
SELECT i.transaction_id, i.position, h.transaction_date, h.customer_id, lower(n.name) AS customer_name, i.product_id,
  p.vendor, p.product_category, p.product_name, i.quantity, i.price, i.quantity * i.price AS amount
FROM ({TRANSACTION_ITEMS_SQL}) i JOIN ({TRANSACTION_HEADERS_SQL}) h USING (transaction_id)
LEFT JOIN names n ON regexp_replace(h.customer_id, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g') = n.id
LEFT JOIN ({TRANSACTION_PRODUCTS_SQL}) p ON i.product_id = p.product_id
"""
