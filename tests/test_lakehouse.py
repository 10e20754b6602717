import os

import pytest

from lakeworks.operators.dedupe import keep_one_per_key
from lakeworks.plans import lakehouse as lh
from tests.oracle import assert_same

CASES = [
    (lh.customer_trusted, lh.CUSTOMER_TRUSTED_SQL),
    (lh.accelerometer_trusted, lh.ACCELEROMETER_TRUSTED_SQL),
    (lh.customer_curated, lh.CUSTOMER_CURATED_SQL),
    (lh.step_trainer_trusted, lh.STEP_TRAINER_TRUSTED_SQL),
    (lh.machine_learning_curated, lh.MACHINE_LEARNING_CURATED_SQL),
    (lh.lakehouse_zone_counts, lh.LAKEHOUSE_ZONE_COUNTS_SQL),
    (lh.connected_sensor_rows, lh.CONNECTED_SENSOR_ROWS_SQL),
    (lh.reduced_sensor_rows, lh.REDUCED_SENSOR_ROWS_SQL),
    (lh.step_trainer_duplicate_keys, lh.STEP_TRAINER_DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def test_rerun_replaces_zones(spark, odd):
    first = {r.zone: r.row_count for r in lh.lakehouse_zone_counts(spark, odd).collect()}
    second = {r.zone: r.row_count for r in lh.lakehouse_zone_counts(spark, odd).collect()}
    assert first == second
    assert first["customer_curated"] <= first["customer_trusted"]
    assert spark.table("lakehouse.customer_trusted").count() == first["customer_trusted"]


def test_keep_one_per_key_order_and_ties(spark):
    rows = [
        ("a", None, "z"), ("a", 5, "y"), ("a", 5, "b"), ("a", 7, "a"),
        ("b", None, "q"), ("b", None, "p"),
    ]
    df = spark.createDataFrame(rows, "k string, d long, other string")
    first = {(r.k, r.d, r.other) for r in keep_one_per_key(df, ["k"], ["d"]).collect()}
    assert first == {("a", 5, "b"), ("b", None, "p")}
    last = {(r.k, r.d, r.other) for r in keep_one_per_key(df, ["k"], ["d"], ascending=False).collect()}
    assert last == {("a", 7, "a"), ("b", None, "q")}


def test_consent_checked_after_pick(spark):
    # made-up customers: the earliest row of x@ lacks consent, a later one consents
    rows = [
        ("X", "x@", None, None, "s1", 1, 1, 0, None),
        ("X", "x@", None, None, "s1", 2, 2, 10, None),
        ("Y", "y@", None, None, "s2", None, 1, 10, None),
        ("Y", "Y@", None, None, "s2", 1, 1, None, None),
    ]
    schema = ", ".join(
        f"{c} {'bigint' if c in ('registrationDate', 'lastUpdateDate', 'shareWithResearchAsOfDate', 'shareWithPublicAsOfDate') else 'string'}"
        for c in lh.CUSTOMER_COLUMNS
    )
    df = spark.createDataFrame(rows, schema)
    got = [r.email for r in lh.trusted_customers(df).collect()]
    assert got == ["y@"]


def test_owner_matched_training_rows(spark):
    # made-up owners and readings
    devices = spark.createDataFrame([(10, "s1", 5), (10, "s2", 6)], "sensorReadingTime long, serialNumber string, distanceFromObject int")
    readings = spark.createDataFrame([("a@", 10, 1.0, 1.0, 1.0), ("b@", 10, 2.0, 2.0, 2.0)], "user string, timeStamp long, x float, y float, z float")
    owners = spark.createDataFrame([("a@", "s1"), ("b@", "s2"), ("b@", "s2")], "email string, serialNumber string")
    assert lh.training_rows(devices, readings).count() == 4
    paired = sorted((r.serialNumber, r.user) for r in lh.training_rows(devices, readings, owners).collect())
    assert paired == [("s1", "a@"), ("s2", "b@")]


def test_json_landing_sets_malformed_aside(spark, odd):
    import json
    import tempfile

    landing = tempfile.mkdtemp(prefix="customer-landing-")
    rows = lh.read_table(spark, odd, "customer_landing").collect()
    os.makedirs(os.path.join(landing, "2022", "06"))
    with open(os.path.join(landing, "2022", "06", "part.json"), "w") as fh:
        for r in rows:
            fh.write(json.dumps(r.asDict()) + "\n")
        # a made-up, deliberately truncated record
        fh.write('{"customerName": "Broken", "email": "bro\n')
    trusted = lh.customer_trusted_from_json(spark, landing)
    expected = lh.trusted_customers(lh.read_table(spark, odd, "customer_landing"))
    assert sorted(map(repr, trusted.collect())) == sorted(map(repr, expected.collect()))
    assert spark.table("lakehouse.customer_landing_malformed").count() == 1
