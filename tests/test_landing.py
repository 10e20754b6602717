"""Raw landing files: strict parsing, exactly-once ingestion, growing tables, JSON and CSV round trips."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import lakehouse as lh
from lakeworks.plans import transactions, warehouse
from lakeworks.session import job_dir, run_id
from lakeworks.sources.landing import parse_records
from lakeworks.sources.tables import (
    ACCELEROMETER_LANDING,
    CUSTOMER_LANDING,
    SHOP_TRANSACTIONS,
    SONG_CATALOG,
    TABLE_SCHEMAS,
)
from lakeworks.streaming.incremental import current_customers, ingest_reading_lines, latest_registrations, update_customers
from tests.oracle import assert_same

# Made-up lines, good and broken, each with the reason expected for it.
LINES = [
    ('{"user": "a", "timeStamp": 5, "x": 1, "y": 0.5, "z": null}', None),
    (' \t{"timeStamp": 6, "user": "", "other": [1, {"k": 2}]}\r', None),
    ('{"user": "a", "timeStamp": 9223372036854775807, "x": 1e400}', None),
    ('{"user": "\\ud800", "timeStamp": 1}', None),
    ('{"user": "a", "timeStamp": 5} {}', "not_json"),
    ('{"user": "a", "timeStamp": 5', "not_json"),
    ('{"user": "a", "timeStamp": NaN}', "not_json"),
    ("null", "not_json"),
    ("[]", "not_json"),
    ("upload resumed", "not_json"),
    ('{"user": "a", "timeStamp": 5.0}', "wrong_type"),
    ('{"user": "a", "timeStamp": 5e0}', "wrong_type"),
    ('{"user": "a", "timeStamp": true}', "wrong_type"),
    ('{"user": "a", "timeStamp": 9223372036854775808}', "wrong_type"),
    ('{"user": 7}', "wrong_type"),
    ('{"user": "a", "timeStamp": 5, "x": "1"}', "wrong_type"),
    ('{"user": null, "timeStamp": 5}', "missing_value"),
    ('{"user": "a"}', "missing_value"),
]


def test_each_line_is_loaded_or_refused_with_the_first_reason(spark):
    rows = [("f", line) for line, _ in LINES] + [("f", ""), ("f", " \t"), ("f", None)]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    out = parse_records(lines, ACCELEROMETER_LANDING, ["user", "timeStamp"]).collect()
    assert {r.line: r.reason for r in out} == dict(LINES)
    assert len(out) == len(LINES)
    first = next(r for r in out if r.line == LINES[0][0])
    assert (first.user, first.timeStamp, first.x, first.y, first.z) == ("a", 5, 1.0, 0.5, None)


def test_quarantine_splits_the_feeds(spark, odd):
    refused = lh.lakehouse_quarantine(spark, odd).groupBy("feed").count().collect()
    for feed, count in refused:
        table = lh.FEEDS[feed][0]
        lines = spark.read.parquet(f"{odd}/{table}_lines.parquet").where(~F.col("line").rlike(r"^\s*$")).count()
        assert spark.table(f"lakehouse.{table}").count() + count == lines
    assert len(refused) == 3


def test_files_are_ingested_once_in_any_grouping(spark):
    folder = job_dir(spark, "test_ingest", run_id())
    lines = spark.createDataFrame([("f", line) for line, _ in LINES], "file_name string, line string").coalesce(1)
    good = sum(reason is None for _, reason in LINES)
    for runs in (1, 2):
        lines.write.mode("append").parquet(f"{folder}/landing")
        for _ in range(2):  # the second run finds no new file
            readings, refused = ingest_reading_lines(spark, f"{folder}/landing", f"{folder}/out", max_files_per_trigger=1)
            assert (readings.count(), refused.count()) == (runs * good, runs * (len(LINES) - good))


def test_growing_table_and_consent_audit(spark, odd):
    assert_same(lh.growing_readings_table(spark, odd), odd, lh.GROWING_READINGS_TABLE_SQL)
    assert_same(lh.consent_change_audit(spark, odd), odd, lh.CONSENT_CHANGE_AUDIT_SQL)
    assert_same(lh.consent_withdrawal_purge(spark, odd), odd, lh.CONSENT_WITHDRAWAL_PURGE_SQL)


def test_consent_given_and_withdrawn(spark):
    rows = [(None, mail, None, None, "s", day, None, share, None) for mail, day, share in
            [("a", 1, 5), ("a", 2, 0), ("b", 1, None), ("b", 2, 7), ("b", 2, 7), ("c", 1, 3), ("c", 2, 4)]]
    customers = spark.createDataFrame(rows, CUSTOMER_LANDING)
    readings = spark.createDataFrame([("a", 1, 0.0, 0.0, 0.0)] * 2, ACCELEROMETER_LANDING)
    out = {r.email: (r.change, r.readings) for r in lh.consent_changes(customers, readings).collect()}
    assert out == {"a": ("withdrawn", 2), "b": ("given", 0)}


def test_sales_lines_keep_values_through_json_and_csv(spark):
    # made-up names that a careless CSV writer or reader would change
    names = ['a,"b"', "line\nbreak", "back\\slash", "", None, " 007 ", "it's", "\\", '"', "tab\tend\t", "cr\rlf\r\n"]
    cart = [{"product_id": f"{i:03}", "vendor": "v", "product_name": n, "quantity": 2, "price": 0.1} for i, n in enumerate(names)]
    cart.append({"quantity": None, "price": 1.5})
    docs = [
        {"transaction_id": "0001", "transaction_date": "2024-02-29", "customer": {"customer_id": " c1", "name": "zoe"}, "shopping_cart": cart},
        {"transaction_id": "0002", "customer": {"customer_id": "c1 ", "name": "amy"}, "shopping_cart": cart[:1]},
        {"transaction_id": "0003", "customer": None, "shopping_cart": []},
    ]
    folder = job_dir(spark, "test_documents", run_id())
    spark.createDataFrame([(json.dumps(docs),)], "value string").coalesce(1).write.text(folder)
    out = {(r.transaction_id, r.position): r for r in transactions.sales_lines(spark, folder).collect()}
    assert len(out) == len(cart) + 1
    assert [out["0001", i + 1].product_name for i in range(len(names))] == names
    assert {r.customer_name for r in out.values()} == {"Amy"}
    row = out["0001", 1]
    assert (row.customer_id, row.transaction_date, row.product_id, row.amount) == (" c1", dt.date(2024, 2, 29), "000", 0.2)
    assert (out["0001", len(cart)].vendor, out["0001", len(cart)].amount) == (None, None)
    assert SHOP_TRANSACTIONS.names[0] == "transaction_id"


def test_backfill_by_date(spark):
    # made-up log of three dates; the second has no play
    events = [("2021-01-01", 1609459200000, "NextSong"), ("2021-01-01", 1609459300000, "NextSong"),
              ("2021-01-02", 1609545600000, "Home"), ("2021-01-03", 1609632000000, "NextSong")]
    lines = [(day, json.dumps({"ts": ts, "userId": "7", "sessionId": 1, "page": page})) for day, ts, page in events]
    folder = job_dir(spark, "test_backfill", run_id())
    spark.createDataFrame(lines, "ds string, value string").write.partitionBy("ds").text(folder)
    songs = warehouse.stage_songs(spark.createDataFrame([], SONG_CATALOG))
    out = [tuple(r) for r in warehouse.backfill(spark, folder, songs).collect()]
    assert out == [(dt.date(2021, 1, 1), 2, 2, 2), (dt.date(2021, 1, 2), 1, 0, 2), (dt.date(2021, 1, 3), 1, 1, 3)]


def test_purge_keeps_shared_devices(spark):
    def customer(mail, day, serial, share):
        return (None, mail, None, None, serial, day, None, share, None)

    folder = job_dir(spark, "test_purge", run_id())
    people = [customer("gone", 1, "s", 5), customer("gone", 2, "s", 0), customer("stays", 1, "s", 5), customer("left", 1, "t", 5), customer("left", 3, "t", None)]
    readings = [(mail, 7, 0.0, 0.0, 0.0) for mail in ("gone", "gone", "stays", "left")]
    for name, rows in (("customer_landing", people), ("accelerometer_landing", readings), ("step_trainer_landing", [(7, "s", 1), (7, "t", 1)])):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = {r.zone: (r.rows_before, r.rows_after) for r in lh.consent_withdrawal_purge(spark, folder).collect()}
    assert found == {
        "customer_trusted": (3, 1), "accelerometer_trusted": (4, 1), "customer_curated": (3, 1),
        "step_trainer_trusted": (2, 1), "machine_learning_curated": (8, 1),
    }


def test_customers_are_current_whatever_the_order_of_files(spark):
    def line(mail, day, name="n"):
        return json.dumps({"customerName": name, "email": mail, "serialNumber": "s", "registrationDate": day})

    start = spark.createDataFrame([("old", "a", None, None, "s", 5, None, None, None), ("b", "b", None, None, "s", None, None, None, None)], CUSTOMER_LANDING)
    files = [[line("a", 9), line("c", 1)], [line("a", 7), "broken", line("b", 2, "x"), line("b", 2, "y")], [line("c", None), line("a", 9)]]
    for order in ([0, 1, 2], [2, 1, 0]):
        folder = job_dir(spark, "test_customers", run_id())
        for k in order:
            spark.createDataFrame([(f"f{k}", text) for text in files[k]], "file_name string, line string").coalesce(1).write.mode(
                "append").parquet(f"{folder}/landing")
            for _ in range(2):  # the second run finds no new file
                customers, rejected = update_customers(spark, f"{folder}/landing", start, f"{folder}/out")
        assert sorted((r.email, r.registrationDate, r.customerName) for r in customers.collect()) == [("a", 9, "n"), ("b", 2, "y"), ("c", 1, "n")]
        assert [tuple(r) for r in rejected.collect()] == [("f1", "broken", "not_json")]


def test_current_customers_of_the_tables(spark, odd):
    lines = spark.read.parquet(f"{odd}/customer_landing_lines.parquet")
    records = parse_records(lines, CUSTOMER_LANDING, lh.FEEDS["customer"][1]).where("reason is null")
    every = spark.read.parquet(f"{odd}/customer_landing.parquet").unionByName(records.select(*CUSTOMER_LANDING.names))
    wanted = sorted(map(tuple, latest_registrations(every).collect()), key=repr)
    for _ in range(2):
        assert sorted(map(tuple, current_customers(spark, odd).collect()), key=repr) == wanted


def test_uploads_of_different_types_fail(spark):
    folder = job_dir(spark, "test_uploads", run_id())
    spark.createDataFrame([("a", 1.0)], "user string, x double").write.parquet(f"{folder}/upload=1")
    spark.createDataFrame([("a", 1.0, 2.0)], "user string, x double, z double").write.parquet(f"{folder}/upload=2")
    assert sorted(map(tuple, lh.upload_report(spark, folder).collect())) == [(1, 1, 1, 0), (2, 1, 1, 1)]
    spark.createDataFrame([("a", "far")], "user string, x string").write.parquet(f"{folder}/upload=3")
    with pytest.raises(Exception, match="(?i)merge"):
        lh.upload_report(spark, folder).collect()
