"""Sensor lakehouse: landing, trusted and curated zones gated by research consent.

Zones, in dependency order:

* ``customer_trusted`` -- per email the earliest registration, kept only if it
  consents to research (consent time neither null nor 0).  The consent test
  runs after the pick, so a later consenting registration never replaces an
  earlier one that did not consent.
* ``accelerometer_trusted`` -- readings of trusted customers (a semi-join, so
  repeated customer rows never multiply readings).
* ``customer_curated`` -- trusted customers with at least one reading.
* ``step_trainer_trusted`` -- device readings whose serial belongs to a
  curated customer.
* ``machine_learning_curated`` -- device readings paired with accelerometer
  readings taken at the same millisecond (time is the only condition).

Each zone is published as a new version and only then becomes visible, so a
failed run never leaves a zone empty, and a rerun replaces instead of appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.time import epoch_ms_date
from lakeworks.operators.dedupe import keep_one_per_key
from lakeworks.operators.relational import row_counts
from lakeworks.sources.landing import parse_records
from lakeworks.sources.sinks import grow_table, new_table, publish, read_evolving, read_json_lines, written
from lakeworks.sources.tables import CUSTOMER_LANDING, TABLE_SCHEMAS, read_table

DATABASE = "lakehouse"
CUSTOMER_COLUMNS = [
    "customerName", "email", "phone", "birthDay", "serialNumber", "registrationDate",
    "lastUpdateDate", "shareWithResearchAsOfDate", "shareWithPublicAsOfDate",
]
READING_COLUMNS = ["user", "timeStamp", "x", "y", "z"]
DEVICE_COLUMNS = ["sensorReadingTime", "serialNumber", "distanceFromObject"]


def consents(col: str = "shareWithResearchAsOfDate"):
    """Research consent: a consent time that is neither null nor 0."""
    return F.col(col).isNotNull() & (F.col(col) != 0)


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Earliest registration per exact email, kept only when it consents."""
    first = keep_one_per_key(customers.select(*CUSTOMER_COLUMNS), ["email"], ["registrationDate"])
    return first.where(consents())


def trusted_readings(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings whose user is a trusted customer's email; each reading kept as often as it occurs."""
    return readings.join(
        trusted.select(F.col("email").alias("user")), on="user", how="left_semi"
    ).select(*READING_COLUMNS)


def curated_customers(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Trusted customers with at least one reading."""
    return trusted.join(
        readings.select(F.col("user").alias("email")), on="email", how="left_semi"
    ).select(*CUSTOMER_COLUMNS)


def trusted_devices(devices: DataFrame, curated: DataFrame) -> DataFrame:
    """Device readings whose serial belongs to a curated customer; shared serials do not double rows."""
    return devices.join(curated.select("serialNumber"), on="serialNumber", how="left_semi").select(
        *DEVICE_COLUMNS
    )


def training_rows(devices: DataFrame, readings: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Device readings paired with accelerometer readings of the same millisecond.

    By default time is the only condition, so readings of different people
    taken at one instant pair up.  Given ``owners`` (customer rows with
    ``email`` and ``serialNumber``), a pair must also belong to one person:
    the reading's user owns the device's serial.
    """
    s, a = devices.alias("s"), readings.alias("a")
    cond = F.col("s.sensorReadingTime") == F.col("a.timeStamp")
    if owners is not None:
        pairs = owners.select(F.col("email").alias("_owner"), F.col("serialNumber").alias("_serial")).distinct().alias("o")
        s = s.join(pairs, F.col("s.serialNumber") == F.col("o._serial"), "inner")
        cond = cond & (F.col("o._owner") == F.col("a.user"))
    return s.join(a, cond, "inner").select(
        *[F.col(f"s.{c}") for c in DEVICE_COLUMNS], *[F.col(f"a.{c}") for c in READING_COLUMNS]
    )


LANDING = ("customer_landing", "accelerometer_landing", "step_trainer_landing")


def _landing(spark: SparkSession, root: str, tables: int = 3) -> list[DataFrame]:
    """The first ``tables`` of the landing tables; the others are not opened."""
    return [read_table(spark, root, name) for name in LANDING[:tables]]


def customer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trusted customer zone."""
    (customers,) = _landing(spark, root, 1)
    return publish(trusted_customers(customers), DATABASE, "customer_trusted")


def customer_trusted_from_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trusted customers from a JSON-lines landing folder (nested folders included).

    Records are read with the declared nine-column schema; lines that do not
    parse are published aside as ``lakehouse.customer_landing_malformed``
    instead of failing the job or silently becoming empty rows.
    """
    customers, malformed = read_json_lines(spark, landing_dir, CUSTOMER_LANDING)
    publish(malformed, DATABASE, "customer_landing_malformed")
    return publish(trusted_customers(customers), DATABASE, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trusted accelerometer zone."""
    customers, readings = _landing(spark, root, 2)
    return publish(trusted_readings(readings, trusted_customers(customers)), DATABASE, "accelerometer_trusted")


def customer_curated(spark: SparkSession, root: str) -> DataFrame:
    """Publish the curated customer zone."""
    customers, readings = _landing(spark, root, 2)
    return publish(curated_customers(trusted_customers(customers), readings), DATABASE, "customer_curated")


def step_trainer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trusted step-trainer zone."""
    customers, readings, devices = _landing(spark, root)
    curated = curated_customers(trusted_customers(customers), readings)
    return publish(trusted_devices(devices, curated), DATABASE, "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, root: str) -> DataFrame:
    """Publish the machine-learning training zone."""
    customers, readings, devices = _landing(spark, root)
    trusted = trusted_customers(customers)
    acc = trusted_readings(readings, trusted)
    dev = trusted_devices(devices, curated_customers(trusted, readings))
    return publish(training_rows(dev, acc), DATABASE, "machine_learning_curated")


def build_zones(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Run the whole lakehouse; each zone is built from the published zones before it."""
    customers, readings, devices = _landing(spark, root)
    zones = {"customer_landing": customers, "accelerometer_landing": readings, "step_trainer_landing": devices}
    zones["customer_trusted"] = publish(trusted_customers(customers), DATABASE, "customer_trusted")
    zones["accelerometer_trusted"] = publish(
        trusted_readings(readings, zones["customer_trusted"]), DATABASE, "accelerometer_trusted"
    )
    zones["customer_curated"] = publish(
        curated_customers(zones["customer_trusted"], zones["accelerometer_trusted"]), DATABASE, "customer_curated"
    )
    zones["step_trainer_trusted"] = publish(
        trusted_devices(devices, zones["customer_curated"]), DATABASE, "step_trainer_trusted"
    )
    zones["machine_learning_curated"] = publish(
        training_rows(zones["step_trainer_trusted"], zones["accelerometer_trusted"]),
        DATABASE,
        "machine_learning_curated",
    )
    return zones


def lakehouse_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the lakehouse end to end and report the row count of every zone."""
    counts = row_counts(build_zones(spark, root), "zone").collect()
    return spark.createDataFrame([tuple(r) for r in counts], "zone string, row_count bigint")


def connected_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count (customer, reading, device reading) triples among consenting landing customers.

    Every landing row counts, repeats included, so the count is a sum of
    products of per-key multiplicities: each side is aggregated to distinct
    keys first, which keeps the joins small and immune to repeated rows.
    """
    customers, readings, devices = _landing(spark, root)
    cust = (
        customers.where(F.col("shareWithResearchAsOfDate").isNotNull())
        .groupBy(F.col("email").alias("user"), "serialNumber")
        .agg(F.count(F.lit(1)).alias("nc"))
    )
    acc = readings.groupBy("user", "timeStamp").agg(F.count(F.lit(1)).alias("na"))
    dev = devices.groupBy(
        "serialNumber", F.col("sensorReadingTime").alias("timeStamp")
    ).agg(F.count(F.lit(1)).alias("ns"))
    by_serial_time = (
        acc.join(cust, on="user", how="inner")
        .groupBy("serialNumber", "timeStamp")
        .agg(F.sum(F.col("na") * F.col("nc")).alias("nca"))
    )
    joined = by_serial_time.join(dev, on=["serialNumber", "timeStamp"], how="inner")
    return joined.agg(
        F.coalesce(F.sum(F.col("nca") * F.col("ns")), F.lit(0)).cast("bigint").alias("connected_rows")
    )


CONNECTED_SENSOR_ROWS_SQL = """
SELECT count(*)::BIGINT AS connected_rows
FROM customer_landing c
JOIN accelerometer_landing a ON c.email = a.user
JOIN step_trainer_landing s ON c.serialNumber = s.serialNumber AND a.timeStamp = s.sensorReadingTime
WHERE c.shareWithResearchAsOfDate IS NOT NULL
"""


def reduced_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct connected rows when each email keeps only its latest registration.

    With one customer row per email, a joined row is determined by its
    reading and its device reading, so de-duplicating each side first and
    counting the join gives the distinct count without a wide final distinct.
    """
    customers, readings, devices = _landing(spark, root)
    latest = keep_one_per_key(customers.select(*CUSTOMER_COLUMNS), ["email"], ["registrationDate"], ascending=False)
    acc = readings.select(*READING_COLUMNS).distinct()
    dev = devices.select(*DEVICE_COLUMNS).distinct().withColumnRenamed("sensorReadingTime", "timeStamp")
    joined = (
        latest.select(F.col("email").alias("user"), "serialNumber")
        .join(acc, on="user", how="inner")
        .join(dev, on=["serialNumber", "timeStamp"], how="inner")
    )
    return joined.agg(F.count(F.lit(1)).alias("reduced_rows"))


def consent_changes(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Emails whose first and latest registration disagree on consent, with the number of their readings.

    Readings are counted per user before the join, so a user with very many of
    them adds one row to it.
    """
    shown = ["registrationDate", "serialNumber", "shareWithResearchAsOfDate"]

    def registration(suffix: str, ascending: bool) -> DataFrame:
        picked = keep_one_per_key(customers.select(*CUSTOMER_COLUMNS), ["email"], ["registrationDate"], ascending=ascending)
        return picked.select("email", consents().alias(f"_consents{suffix}"), *[F.col(c).alias(c + suffix) for c in shown])

    both = registration("_first", True).join(registration("_latest", False), "email")
    changed = both.where(F.col("_consents_first") != F.col("_consents_latest"))
    per_user = readings.groupBy(F.col("user").alias("email")).agg(F.count(F.lit(1)).alias("readings"))
    return changed.join(per_user, "email", "left").select(
        "email", F.when(F.col("_consents_first"), "withdrawn").otherwise("given").alias("change"),
        *[c + suffix for c in shown for suffix in ("_first", "_latest")],
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
    )


def consent_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Privacy audit of customers who gave or withdrew research consent after their first registration."""
    customers, readings = _landing(spark, root, 2)
    return consent_changes(customers, readings)


def purge_customers(zones: dict[str, DataFrame], emails: DataFrame) -> dict[str, DataFrame]:
    """Publish the five trusted and curated zones again without the customers in ``emails`` (email).

    A device's readings stay while another curated customer owns its serial; a training row
    goes with either of its two readings.
    """
    def without(zone: str, column: str) -> DataFrame:
        return zones[zone].join(emails.select(F.col("email").alias(column)), column, "left_anti").select(*zones[zone].columns)

    kept = {
        "customer_trusted": publish(without("customer_trusted", "email"), DATABASE, "customer_trusted"),
        "accelerometer_trusted": publish(without("accelerometer_trusted", "user"), DATABASE, "accelerometer_trusted"),
        "customer_curated": publish(without("customer_curated", "email"), DATABASE, "customer_curated"),
    }
    serials = kept["customer_curated"].select("serialNumber")
    for zone, rows in (
        ("step_trainer_trusted", zones["step_trainer_trusted"]),
        ("machine_learning_curated", without("machine_learning_curated", "user")),
    ):
        kept[zone] = publish(rows.join(serials, "serialNumber", "left_semi").select(*rows.columns), DATABASE, zone)
    return kept


def consent_withdrawal_purge(spark: SparkSession, root: str) -> DataFrame:
    """Build the lakehouse, purge everyone who withdrew research consent, and report each zone's rows before and after."""
    customers, readings = _landing(spark, root, 2)
    changes = consent_changes(customers, readings)
    withdrawn = written(changes.where(F.col("change") == "withdrawn").select("email"), "withdrawn_consents")
    zones = {name: zone for name, zone in build_zones(spark, root).items() if name not in LANDING}
    before = dict(row_counts(zones, "zone").collect())
    after = row_counts(purge_customers(zones, withdrawn), "zone").collect()
    return spark.createDataFrame(
        [(zone, before[zone], rows) for zone, rows in after], "zone string, rows_before bigint, rows_after bigint")


CONSENT_CHANGE_AUDIT_SQL = """
WITH r AS (
  SELECT *, coalesce(shareWithResearchAsOfDate, 0) <> 0 AS ok,
    row_number() OVER (PARTITION BY email ORDER BY registrationDate NULLS LAST, customerName NULLS LAST,
      phone NULLS LAST, birthDay NULLS LAST, serialNumber NULLS LAST, lastUpdateDate NULLS LAST,
      shareWithResearchAsOfDate NULLS LAST, shareWithPublicAsOfDate NULLS LAST) AS up,
    row_number() OVER (PARTITION BY email ORDER BY registrationDate DESC NULLS LAST, customerName NULLS LAST,
      phone NULLS LAST, birthDay NULLS LAST, serialNumber NULLS LAST, lastUpdateDate NULLS LAST,
      shareWithResearchAsOfDate NULLS LAST, shareWithPublicAsOfDate NULLS LAST) AS down
  FROM customer_landing)
SELECT a.email, CASE WHEN a.ok THEN 'withdrawn' ELSE 'given' END AS change,
  a.registrationDate AS registrationDate_first, b.registrationDate AS registrationDate_latest,
  a.serialNumber AS serialNumber_first, b.serialNumber AS serialNumber_latest,
  a.shareWithResearchAsOfDate AS shareWithResearchAsOfDate_first,
  b.shareWithResearchAsOfDate AS shareWithResearchAsOfDate_latest,
  (SELECT count(*) FROM accelerometer_landing x WHERE x.user = a.email)::BIGINT AS readings
FROM r a JOIN r b ON a.email = b.email AND a.up = 1 AND b.down = 1 WHERE a.ok <> b.ok
"""

# The raw feeds: landing table of each, and the fields that no record may lack.
FEEDS = {
    "customer": ("customer_landing", ["customerName", "email", "serialNumber"]),
    "accelerometer": ("accelerometer_landing", ["user", "timeStamp"]),
    "step_trainer": ("step_trainer_landing", ["sensorReadingTime", "serialNumber"]),
}


def lakehouse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw lines of all three feeds into typed landing tables; return the rejected lines.

    Each feed's accepted records become ``lakehouse.<feed>_landing``; lines that
    are no JSON object, hold a value of the wrong type or lack a needed field go
    to ``lakehouse.landing_rejected`` unchanged, with the first reason that applies.
    """
    rejected = []
    for feed, (table, needed) in FEEDS.items():
        schema = TABLE_SCHEMAS[table]
        # the lines are parsed once, into a table that both outcomes are taken from
        parsed = publish(parse_records(read_table(spark, root, f"{table}_lines"), schema, needed), DATABASE, f"{table}_parsed")
        publish(parsed.where(F.col("reason").isNull()).select(*schema.names), DATABASE, table)
        bad = parsed.where(F.col("reason").isNotNull())
        rejected.append(bad.select(F.lit(feed).alias("feed"), "file_name", "line", "reason"))
    return publish(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), DATABASE, "landing_rejected")


GROWTH_START_MS = 1_656_633_600_000  # 2022-07-01 UTC: the device also reports z from here on


def growing_readings_table(spark: SparkSession, root: str) -> DataFrame:
    """Trusted readings in one catalogued table by day, grown by a second run that brings a new column.

    The first run adds the readings before July 2022, without ``z``; the second
    adds the later ones with ``z`` and new day partitions.  The first run's files
    are left as they are and read as null in the new column.
    """
    customers, readings = _landing(spark, root, 2)
    trusted = trusted_readings(readings, trusted_customers(customers)).withColumn("day", epoch_ms_date(F.col("timeStamp")))
    early = F.col("timeStamp") < F.lit(GROWTH_START_MS)
    first = trusted.where(early).drop("z")
    new_table(spark, first.schema, DATABASE, "readings_by_day", ["day"])
    grow_table(first, DATABASE, "readings_by_day")
    return grow_table(trusted.where(~early), DATABASE, "readings_by_day").select(*READING_COLUMNS, "day")


def upload_report(spark: SparkSession, uploads_dir: str) -> DataFrame:
    """Rows and known measurements of each upload in a folder of Parquet files whose columns grew over time.

    ``uploads_dir`` holds folders ``upload=<number>``.  Columns that an upload lacks read as
    null in it; files that give one column incompatible types make the read fail.
    """
    readings = read_evolving(spark, uploads_dir)
    measured = [F.count(c).alias(f"known_{c}") for c in ("x", "y", "z") if c in readings.columns]
    return readings.groupBy("upload").agg(F.count(F.lit(1)).alias("readings"), *measured)


READINGS_UPLOAD_REPORT_SQL = """
SELECT CASE WHEN "timeStamp" < 1656633600000 THEN 1 ELSE 2 END AS upload, count(*) AS readings, count(x) AS known_x,
  count(y) AS known_y, count(z) FILTER ("timeStamp" >= 1656633600000) AS known_z
FROM accelerometer_landing WHERE "timeStamp" IS NOT NULL GROUP BY upload
"""


def step_trainer_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(sensorReadingTime, serialNumber) pairs occurring on more than one landing row."""
    devices = read_table(spark, root, "step_trainer_landing")
    return (
        devices.groupBy("sensorReadingTime", "serialNumber")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


STEP_TRAINER_DUPLICATE_KEYS_SQL = """
SELECT sensorReadingTime, serialNumber, count(*)::BIGINT AS n FROM step_trainer_landing
GROUP BY 1, 2 HAVING count(*) > 1
"""

_TRUSTED_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY email ORDER BY registrationDate ASC NULLS LAST, customerName ASC NULLS LAST,
      phone ASC NULLS LAST, birthDay ASC NULLS LAST, serialNumber ASC NULLS LAST,
      lastUpdateDate ASC NULLS LAST, shareWithResearchAsOfDate ASC NULLS LAST,
      shareWithPublicAsOfDate ASC NULLS LAST) AS rn
  FROM customer_landing
), trusted AS (
  SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
         shareWithResearchAsOfDate, shareWithPublicAsOfDate
  FROM ranked WHERE rn = 1 AND shareWithResearchAsOfDate IS NOT NULL AND shareWithResearchAsOfDate <> 0
), acc_trusted AS (
  SELECT a.* FROM accelerometer_landing a WHERE a.user IN (SELECT email FROM trusted)
), curated AS (
  SELECT * FROM trusted WHERE email IN (SELECT user FROM accelerometer_landing)
), step_trusted AS (
  SELECT s.* FROM step_trainer_landing s WHERE s.serialNumber IN (SELECT serialNumber FROM curated)
)
"""

CUSTOMER_TRUSTED_SQL = _TRUSTED_CTE + "SELECT * FROM trusted"
ACCELEROMETER_TRUSTED_SQL = _TRUSTED_CTE + "SELECT * FROM acc_trusted"
CUSTOMER_CURATED_SQL = _TRUSTED_CTE + "SELECT * FROM curated"
STEP_TRAINER_TRUSTED_SQL = _TRUSTED_CTE + "SELECT * FROM step_trusted"
MACHINE_LEARNING_CURATED_SQL = _TRUSTED_CTE + """
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject, a.user, a.timeStamp, a.x, a.y, a.z
FROM step_trusted s JOIN acc_trusted a ON s.sensorReadingTime = a.timeStamp
"""
LAKEHOUSE_ZONE_COUNTS_SQL = _TRUSTED_CTE + """
SELECT 'customer_landing' AS zone, count(*)::BIGINT AS row_count FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', count(*) FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'customer_trusted', count(*) FROM trusted
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM acc_trusted
UNION ALL SELECT 'customer_curated', count(*) FROM curated
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trusted
UNION ALL SELECT 'machine_learning_curated', count(*)
  FROM step_trusted s JOIN acc_trusted a ON s.sensorReadingTime = a.timeStamp
"""
REDUCED_SENSOR_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY email ORDER BY registrationDate DESC NULLS LAST, customerName DESC NULLS LAST,
      phone DESC NULLS LAST, birthDay DESC NULLS LAST, serialNumber DESC NULLS LAST,
      lastUpdateDate DESC NULLS LAST, shareWithResearchAsOfDate DESC NULLS LAST,
      shareWithPublicAsOfDate DESC NULLS LAST) AS rn
  FROM customer_landing
), j AS (
  SELECT DISTINCT c.customerName, c.email, c.phone, c.birthDay, c.serialNumber, c.registrationDate,
    c.lastUpdateDate, c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate,
    a.user, a.timeStamp, a.x, a.y, a.z, s.sensorReadingTime, s.serialNumber AS s_serial, s.distanceFromObject
  FROM ranked c JOIN accelerometer_landing a ON a.user = c.email
  JOIN step_trainer_landing s ON s.serialNumber = c.serialNumber AND s.sensorReadingTime = a.timeStamp
  WHERE c.rn = 1
)
SELECT count(*)::BIGINT AS reduced_rows FROM j
"""

GROWING_READINGS_TABLE_SQL = _TRUSTED_CTE + """
SELECT "user", "timeStamp", x, y, CASE WHEN "timeStamp" >= 1656633600000 THEN z END AS z,
  CAST(make_timestamp("timeStamp" * 1000) AS DATE) AS day FROM acc_trusted
"""
_REMAINING_CTE = _TRUSTED_CTE + f""", changed AS ({CONSENT_CHANGE_AUDIT_SQL}),
gone AS (SELECT email FROM changed WHERE change = 'withdrawn'),
left_curated AS (SELECT * FROM curated WHERE email NOT IN (FROM gone)),
left_steps AS (SELECT * FROM step_trusted WHERE serialNumber IN (SELECT serialNumber FROM left_curated)),
left_readings AS (SELECT * FROM acc_trusted WHERE "user" NOT IN (FROM gone))
"""
CONSENT_WITHDRAWAL_PURGE_SQL = _REMAINING_CTE + """
SELECT 'customer_trusted' AS zone, (SELECT count(*) FROM trusted) AS rows_before,
  (SELECT count(*) FROM trusted WHERE email NOT IN (FROM gone)) AS rows_after
UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM acc_trusted), (SELECT count(*) FROM left_readings)
UNION ALL SELECT 'customer_curated', (SELECT count(*) FROM curated), (SELECT count(*) FROM left_curated)
UNION ALL SELECT 'step_trainer_trusted', (SELECT count(*) FROM step_trusted), (SELECT count(*) FROM left_steps)
UNION ALL SELECT 'machine_learning_curated',
  (SELECT count(*) FROM step_trusted s JOIN acc_trusted a ON s.sensorReadingTime = a.timeStamp),
  (SELECT count(*) FROM left_steps s JOIN left_readings a ON s.sensorReadingTime = a.timeStamp)
"""
